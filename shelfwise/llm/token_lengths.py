"""Token counts of a corpus as an exact histogram of encoded lengths.

Every document is encoded once. All later questions (how many tokens in all, which length holds for
nine in ten documents, how many tokens are left when texts are cut at a context limit) are answered
from running sums over the histogram, which has one row for each length that occurs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def token_lengths(docs: DataFrame, ranks_path: str) -> DataFrame:
    """`doc_id` and `length`, the number of tokens of the whole text, 0 for NULL.

    `ranks_path` is a byte-pair vocabulary in the tiktoken rank format, read by the driver and sent
    to the tasks.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())], ["doc_id", "length"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encoded, f"doc_id {kind}, length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """For each `length` that occurs, the documents of that length and the running sums around it.

    `documents_from` and `tokens_from` count documents of that length or more, `quantile` is the share
    of documents of that length or less, and `tokens_cut` is what remains of all tokens when every
    text is cut at that length. An empty table gives an empty histogram.
    """
    counts = stored(lengths.groupBy("length").agg(F.count("*").alias("documents")), narrow=True)
    longer = Window.orderBy(F.desc("length"))
    sums = counts.withColumn("documents_from", F.sum("documents").over(longer)).withColumn("tokens_from", F.sum(F.col("documents") * F.col("length")).over(longer))
    everything = Window.partitionBy()
    all_documents, all_tokens = F.max("documents_from").over(everything), F.max("tokens_from").over(everything)
    return sums.select(
        "length", "documents", "documents_from", "tokens_from",
        ((all_documents - F.col("documents_from") + F.col("documents")) / all_documents).alias("quantile"),
        (all_tokens - F.col("tokens_from") + F.col("length") * F.col("documents_from")).alias("tokens_cut"),
    )


def default_vocabulary() -> str:
    """The multilingual byte-pair ranks in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
