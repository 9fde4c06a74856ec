"""Command line: run one job over a folder of raw tables.

    python -m shelfwise ingest  --source DIR --warehouse DIR
    python -m shelfwise clean   --source DIR --warehouse DIR
    python -m shelfwise quality --source DIR --warehouse DIR
    python -m shelfwise marts   --warehouse DIR
    python -m shelfwise encode  --warehouse DIR
    python -m shelfwise split   --warehouse DIR [--fraction 0.8]
    python -m shelfwise train   --warehouse DIR [--trees 300]
    python -m shelfwise score   --warehouse DIR

Streaming jobs read delivery files from a landing folder and keep their
progress in a checkpoint folder; with --interval they keep running,
otherwise they process what has been delivered and stop:

    python -m shelfwise stream-ingest   --landing DIR --warehouse DIR --checkpoint DIR
    python -m shelfwise stream-clean    --landing DIR --warehouse DIR --checkpoint DIR
    python -m shelfwise stream-weekly   --landing DIR --warehouse DIR --checkpoint DIR
    python -m shelfwise stream-monthly  --landing DIR --warehouse DIR --checkpoint DIR
    python -m shelfwise stream-overview --landing DIR --warehouse DIR --checkpoint DIR
    python -m shelfwise stream-profile  --landing DIR --warehouse DIR --checkpoint DIR

The clean and overview streams read typed pricing (and inventory) from the
warehouse, as stored by the ingest or clean job; the clean stream also looks
there for pairs that hold much of the demand. A streaming mart keeps its own
running totals from the first delivery on, in stream/NAME under the warehouse;
start it on a landing folder that holds every delivery.

--format csv reads raw CSV folders instead of Parquet. Without --master the
session comes from spark-submit. The marts job exits with status 1 when a
data test finds violations (after the marts are stored).
"""

from __future__ import annotations

import argparse
import logging
import sys

from shelfwise import KEY
from shelfwise.operators.model import ModelSettings
from shelfwise.operators.skew import hot_keys
from shelfwise.plans import jobs
from shelfwise.session import apply_settings, build_session
from shelfwise.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise", description="Retail demand analytics jobs on Spark")
    streams = ["stream-ingest", "stream-clean", "stream-weekly", "stream-monthly", "stream-overview", "stream-profile"]
    parser.add_argument("job", choices=["ingest", "clean", "quality", "marts", "encode", "split", "train", "score", *streams])
    parser.add_argument("--landing", help="folder where demand delivery files land (streaming jobs)")
    parser.add_argument("--checkpoint", help="folder for a streaming job's progress")
    parser.add_argument("--interval", default=None, help="run a streaming job continuously, e.g. '1 minute'")
    parser.add_argument("--files-per-batch", type=int, default=1, help="delivery files that a micro-batch takes")
    parser.add_argument("--source", help="folder holding the raw tables")
    parser.add_argument("--warehouse", required=True, help="folder for stored tables")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--fraction", type=float, default=0.8)
    parser.add_argument("--trees", type=int, default=ModelSettings.max_iter)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(message)s")

    spark = build_session(args.master)
    apply_settings(spark)
    wh = Warehouse(spark, args.warehouse)
    needs_source = {"ingest", "clean", "quality"}
    if args.job in needs_source and not args.source:
        parser.error(f"{args.job} needs --source")
    if args.job in streams:
        if not (args.landing and args.checkpoint):
            parser.error(f"{args.job} needs --landing and --checkpoint")
        run_stream(spark, args, wh)
        spark.stop()
        return 0

    status = 0
    if args.job == "ingest":
        jobs.run_ingest(spark, args.source, wh, args.format).show(truncate=False)
    elif args.job == "clean":
        jobs.run_clean(spark, args.source, wh, args.format).show(truncate=False)
    elif args.job == "quality":
        jobs.run_quality_report(spark, args.source, wh, args.format).show(100, truncate=False)
    elif args.job == "marts":
        run = jobs.run_marts(spark, wh)
        run.tests.show(truncate=False)
        status = 1 if run.failed else 0
    elif args.job == "encode":
        print(f"stored {len(jobs.run_encode(spark, wh).columns)} columns")
    elif args.job == "split":
        jobs.run_split(spark, wh, args.fraction).show(truncate=False)
    elif args.job == "train":
        run = jobs.run_training(spark, wh, ModelSettings(max_iter=args.trees))
        run.metrics.show(truncate=False)
        run.importance.show(truncate=False)
    elif args.job == "score":
        jobs.score_demand(spark, wh).write.mode("overwrite").parquet(wh.path("demand_scores"))
    spark.stop()
    return status


def run_stream(spark, args, wh: Warehouse) -> None:
    from shelfwise.streaming import demand_stream as S

    settings = S.StreamSettings(args.files_per_batch, args.interval)
    job = args.job.removeprefix("stream-")
    mart = f"{wh.root}/stream"
    if job == "ingest":
        query = S.stream_ingest(spark, args.landing, f"{mart}/demand_forecasting", args.checkpoint, settings)
    elif job == "clean":
        hot = hot_keys(wh.read("demand_forecasting"), list(KEY)) if wh.exists("demand_forecasting") else None
        query = S.stream_clean(spark, args.landing, wh.read("pricing_optimization"), f"{mart}/{jobs.CLEAN}",
                               args.checkpoint, settings, hot)
    elif job == "weekly":
        query = S.stream_weekly_sales(spark, args.landing, f"{mart}/{jobs.WEEKLY}", args.checkpoint, settings)
    elif job == "monthly":
        query = S.stream_monthly_sales(spark, args.landing, f"{mart}/{jobs.MONTHLY}", args.checkpoint, settings)
    elif job == "overview":
        query = S.stream_overview(spark, args.landing, wh.read("inventory_monitoring"), wh.read("pricing_optimization"),
                                  f"{mart}/{jobs.OVERVIEW}", args.checkpoint, settings)
    else:
        query = S.stream_null_profile(spark, args.landing, f"{mart}/demand_null_profile", args.checkpoint, settings)
    if args.interval is not None:
        query.awaitTermination()


if __name__ == "__main__":
    sys.exit(main())
