"""A training corpus from raw documents: known languages, no near-duplicates, no personal data, mixed and packed.

Each stage takes the documents that the one before it kept and returns them with the same columns;
the last returns their batches. `run` applies all of them in memory; a scheduler may as well store
the result of each stage and start the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.joins import join_few
from shelfwise.llm.language import identify
from shelfwise.llm.mixing import mix
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import pack
from shelfwise.llm.personal_data import redact
from shelfwise.llm.queries import document_evidence
from shelfwise.llm.storage import discard, stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no known language.

    NULL and empty texts are in none. Rows that share an id and a text have one fate. An empty table
    stays empty, as in every stage.
    """
    rejected = identify(document_evidence(docs), docs).where("not accepted").select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return join_few(docs, stored(rejected, narrow=True), [F.col("doc_id"), F.xxhash64("text")], [F.col("_id"), F.col("_hash")], "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: five-word shingles, similarity 0.8.

    The one with the smallest id stays. Rows without id or without words are in no group and stay;
    rows that share an id stay or go together.
    """
    removed = near_duplicates(docs).where("not kept").select(F.col("id").alias("_id")).distinct()
    return join_few(docs, stored(removed, narrow=True), [F.col("doc_id").cast("long")], [F.col("_id")], "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind. Every row stays; a NULL text stays NULL."""
    return redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights: rows are left out or repeated.

    Rows without a source form a source of their own. Equal rows are taken alike.
    """
    return mix(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document of the mix a batch; repeated rows are packed one by one."""
    return pack(docs)


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each_group", one_of_each_group),
    ("without_personal_data", without_personal_data),
    ("mixed", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = None
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
        if before is not None:
            discard(before)
        before = docs
    return STAGES[-1][1](spark, docs, data_dir)
