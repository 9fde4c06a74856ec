"""Named corpus queries over a folder that holds the tables as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .alignment import default_tokenizers, token_alignment
from .language import identify, page_evidence
from .lattice import default_subwords, text_likelihoods
from .licenses import license_notices
from .mixing import mix_plan
from .near_duplicates import NearDuplicateSettings, near_duplicates
from .neighbors import nearest_neighbors
from .packing import pack
from .personal_data import personal_data
from .repeated_passages import without_repeated_passages
from .token_lengths import default_vocabulary, length_histogram, token_lengths
from .vector_duplicates import vector_duplicates


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by word pairs: `doc_id`, `n_shingles`, `component_id`, `kept`."""
    found = near_duplicates(_table(spark, data_dir, "documents"), settings=NearDuplicateSettings(words=2))
    return found.withColumnRenamed("id", "doc_id")


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of documents of similar length within a budget of 65,536 padded tokens."""
    return pack(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    return mix_plan(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, with its declared language and its source as evidence."""
    docs = _table(spark, data_dir, "documents")
    return identify(document_evidence(docs), docs).withColumnRenamed("id", "doc_id").drop("text_hash")


def document_evidence(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each web page, with its markup, address and host as evidence."""
    pages = identify(page_evidence(_table(spark, data_dir, "pages")), _table(spark, data_dir, "documents"))
    return pages.withColumnRenamed("id", "page_id").drop("text_hash")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return personal_data(_table(spark, data_dir, "documents")).drop("text_hash")


def licenses_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents mention."""
    return license_notices(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document, or the same one, already has."""
    return without_repeated_passages(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every embedding whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.where("vec_id % 20 = 0"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vector_duplicates(_table(spark, data_dir, "embeddings"))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of document lengths in tokens, with running sums for every context limit."""
    return length_histogram(token_lengths(_table(spark, data_dir, "documents"), default_vocabulary()))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document, learnt from all but one in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_likelihoods(_table(spark, data_dir, "documents"), held_out, default_subwords())


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in each document."""
    return token_alignment(_table(spark, data_dir, "documents"), default_tokenizers())
