"""Stored tables and exports read back as written."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, features, marts
from shelfwise.plans import jobs, queries
from shelfwise.session import apply_settings, warehouse_root
from shelfwise.sources.warehouse import Warehouse
from tests.compare import mismatches, rows_of


def test_clean_export_reads_back_equal(spark, data_root, scratch):
    wh = Warehouse(spark, f"{scratch}/export_wh")
    jobs.run_clean(spark, f"{data_root}/odd", wh)
    stored = wh.read(jobs.CLEAN)
    exported = (
        spark.read.schema(stored.schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(wh.path(f"export/{jobs.CLEAN}"))
    )
    assert mismatches(rows_of(exported), rows_of(stored)) == []


def test_jobs_over_one_folder_run_at_the_same_time(spark, data_root):
    source = f"{data_root}/sf0.001"
    first = queries.ingest_inventory(spark, source)
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(job, spark, source) for job in (queries.run_quality_report, queries.run_clean, queries.run_ingest)]
        assert all(r.result().count() for r in runs)
    assert first.count() == queries.ingest_inventory(spark, source).count()


def test_folders_of_the_same_name_have_their_own_warehouse(spark, scratch):
    assert queries.warehouse_for(spark, f"{scratch}/a/retail").root != queries.warehouse_for(spark, f"{scratch}/b/retail").root


def test_encoding_and_split_need_no_inventory(spark, data_root, scratch):
    source = f"{scratch}/no_inventory"
    for table in ("demand_forecasting", "pricing_optimization"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{source}/{table}.parquet")
    encoded = queries.run_encode(spark, source)
    assert encoded.count() == spark.read.parquet(f"{source}/demand_forecasting.parquet").count()
    assert queries.run_split(spark, source).count() == 2


def test_very_large_and_very_precise_numbers(spark):
    demand = spark.createDataFrame(
        [(1, "2024-01-01", 2, 3.0, 1e13, True, None, None, "Stable", "Regular", None)],
        "product_id long, date string, store_id long, sales_quantity double, price double, promotions boolean, seasonality_factors string, external_factors string, demand_trend string, customer_segments string, received_at timestamp",
    ).withColumn("date", F.to_date("date"))
    pricing = spark.createDataFrame([(1, 2, 5.0, 4.0, 1.234567891234)], "product_id long, store_id long, price double, competitor_prices double, elasticity_index double")
    clean = cleaning.enrich_with_pricing(demand, pricing)
    assert clean.first()["elasticity_index"] == 1.234567891234
    assert marts.weekly_sales(clean).first()["total_revenue"] == 3e13
    assert features.demand_features(clean).first()["revenue"] == 3e13


def test_a_cluster_needs_shared_storage():
    def session(master, folder):
        return SimpleNamespace(conf={"spark.sql.warehouse.dir": folder}, sparkContext=SimpleNamespace(master=master))

    own = f"file:{os.getcwd()}/spark-warehouse"
    assert warehouse_root(session("local[4]", own)) == f"{own}/shelfwise"
    assert warehouse_root(session("yarn", "hdfs:///lake")) == "hdfs:///lake/shelfwise"
    with pytest.raises(ValueError, match="share"):
        warehouse_root(session("yarn", own))


def test_tables_of_a_cluster_go_to_its_shared_folder_without_a_warehouse():
    own = f"file:{os.getcwd()}/spark-warehouse"
    for master, folder, root in (("yarn", own, "hdfs:///kept"), ("local-cluster[3,2,1024]", own, "hdfs:///kept"), ("local[4]", own, own), ("yarn", "hdfs:///lake", "hdfs:///lake")):
        conf = {"spark.sql.warehouse.dir": folder, "spark.checkpoint.dir": "hdfs:///kept/"}
        assert warehouse_root(SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))) == f"{root}/shelfwise"


def test_tasks_read_small_shares_unless_the_session_says_otherwise(spark):
    split, session = "spark.sql.files.maxPartitionBytes", spark.newSession()
    apply_settings(session)
    assert session.conf.get(split) == "32m"
    session.conf.set(split, "64m")
    apply_settings(session)
    assert session.conf.get(split) == "64m"


def test_tasks_fetch_small_shares_unless_the_session_says_otherwise(spark):
    share, session = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.newSession()
    apply_settings(session)
    assert session.conf.get(share) == "32m"
    session.conf.set(share, "8m")
    apply_settings(session)
    assert session.conf.get(share) == "8m"


def test_sparks_own_folder_is_known_after_a_change_of_directory():
    jvm = SimpleNamespace(System=SimpleNamespace(getProperty={"user.dir": "/where/it/started"}.get))
    for folder, root in (("file:/where/it/started/spark-warehouse", "hdfs:///kept"), ("file:/mnt/shared/spark-warehouse", "file:/mnt/shared/spark-warehouse")):
        conf = {"spark.sql.warehouse.dir": folder, "spark.checkpoint.dir": "hdfs:///kept"}
        assert warehouse_root(SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="yarn", _jvm=jvm))) == f"{root}/shelfwise"


def test_views_follow_their_table(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/views")
    wh.write(spark.range(3), "numbers")
    wh.publish("even_numbers", "numbers", lambda df: df.where("id % 2 = 0"))
    assert spark.table("even_numbers").count() == 2
    Warehouse(spark, f"{scratch}/views").write(spark.range(9), "numbers")
    Warehouse(spark, f"{scratch}/other").write(spark.range(99), "numbers")
    assert spark.table("even_numbers").count() == 5


def test_old_versions_expire(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/expiry")
    first = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for month in range(6):
        wh.write(spark.range(month + 1), "numbers", dated=first + dt.timedelta(days=30 * month))
    wh.write(spark.range(1), "others", dated=first)
    reader = spark.read.parquet(wh.versions("numbers")[3])
    assert [wh.written_at(v) for v in wh.versions("numbers")][0] == first
    assert len(wh.expire("numbers", keep=2, days=60)) == 3
    assert reader.count() == 4 and wh.read("numbers").count() == 6 and wh.exists("others")
    assert len(wh.expire("numbers", keep=2, days=60)) == 3
    assert len(wh.expire("numbers", keep=0, days=0)) == 1


def test_exported_files_are_in_order(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/ordered")
    folder = wh.export_csv(spark.range(20000).select(F.hash("id").alias("n"), F.lit("x").alias("t")), "numbers", ["n"])
    files = sorted(Path(folder).glob("part-*"))
    numbers = [int(line.split(",")[0]) for file in files for line in file.read_text().splitlines()[1:]]
    assert len(numbers) == 20000 and numbers == sorted(numbers)
