"""Language identification by fusing the text with what is known about where it came from.

Four kinds of evidence are multiplied as in Bayes' rule: how likely the text's letter triples are in
each language, the language that the markup declares, the suffix of the address, and how often the
host, its parent domain and all hosts publish each language. Host counts come from one grouped
aggregation over all texts; a host with few texts leans on its domain, a domain on the total.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

UNKNOWN = "und"
BINS = 1 << 16

# Letters stay as they are in lower case, bytes of other scripts too; all else separates words.
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageSettings:
    """`train_rows`: labelled texts of each language that the letter model is fitted on, up to `train_chars` of each.

    `trust`: chance that a declared language or a suffix is right. `most_triples`: a text counts as
    at most so many independent letter triples. `lean`: texts that a host's parent domain counts as.
    """

    train_rows: int = 4000
    train_chars: int = 5000
    trust: float = 0.9
    most_triples: int = 40
    lean: float = 10.0


def triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the letter triples of all rows, and the row of each triple."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
    data = _FOLD[np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    real = (row[:-2] == row[2:]) & (data[1:-1] != 32)
    return ((code[real] * np.uint32(2654435761)) >> np.uint32(16)), row[:-2][real]


def letter_model(labelled: DataFrame, settings: LanguageSettings) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bin in each of them; the last is no language at all.

    Every label is a language if its texts have letters. Tasks draw and count the texts, so the driver
    only gets the counts of each language.
    """
    usable = labelled.select(F.substring("text", 1, settings.train_chars).alias("text"), F.lower("lang").alias("lang")).where(F.length("text") > 2).where(~F.col("lang").isin("", UNKNOWN))
    sizes = stored(usable.groupBy("lang").agg(F.count("*").alias("n")), narrow=True)
    drawn = usable.join(F.broadcast(sizes), "lang").where(F.rand(1) * F.col("n") < settings.train_rows).select("text", "lang")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                bins, row = triples(part.column(0))
                labels = part.column(1).dictionary_encode()
                found, n = np.unique(labels.indices.to_numpy().astype(np.int64)[row] * BINS + bins, return_counts=True)
                yield pa.RecordBatch.from_arrays([labels.dictionary.take(pa.array(found // BINS)), pa.array(found % BINS), pa.array(n, pa.int64())], ["lang", "bin", "n"])

    counts = drawn.mapInArrow(counted, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    smooth = np.full((len(languages), BINS), 0.05)
    smooth[np.searchsorted(languages, counts["lang"].to_numpy(dtype=str)) if languages else [], counts["bin"].to_numpy(dtype=np.int64)] += counts["n"].to_numpy(dtype=np.int64)
    return [*languages, UNKNOWN], np.vstack([np.log(smooth / smooth.sum(axis=1, keepdims=True)), np.full((1, BINS), -np.log(BINS))])


def identify(texts: DataFrame, labelled: DataFrame, settings: LanguageSettings | None = None) -> DataFrame:
    """The most likely language of each text.

    `texts` has `id`, `text`, and the evidence `declared`, `suffix` and `host`, all text and each
    possibly NULL, which counts as no evidence. `labelled` has `text` and `lang`.

    Returns `id`, `text_hash`, `language`, `probability`, `text_language` (by the text alone) and
    `accepted`, one row for each input row. A text that fits no known language better than random
    letters do, or that has no letters at all, has the language `und` and isn't accepted. Ties go to
    the language first in order.
    """
    settings = settings or LanguageSettings()
    languages, model = letter_model(labelled, settings)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                bins, row = triples(part.column(1))
                count = np.bincount(row, minlength=len(part))
                weight = np.minimum(1, settings.most_triples / np.maximum(count, 1))
                fit = np.stack([np.bincount(row, weights=own[bins], minlength=len(part)) * weight for own in model], axis=1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * len(model), pa.int32()), pa.array(fit.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), *[part.column(k) for k in range(2, 6)], pa.array(count, pa.int64()), lists], ["id", "text_hash", "declared", "suffix", "host", "n", "fit"])

    columns = texts.select("id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_hash"), *[F.lower(F.col(c).cast("string")).alias(c) for c in ("declared", "suffix", "host")])
    kind = columns.schema["id"].dataType.simpleString()
    rows = stored(columns.mapInArrow(scored, f"id {kind}, text_hash long, declared string, suffix string, host string, n long, fit array<double>"))
    names = F.array(*[F.lit(x) for x in languages])
    by_text = rows.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn("text_language", _best(F.col("fit"), names))
    priors = _host_priors(by_text, languages, settings)
    joined = by_text.join(priors.withColumnRenamed("host", "_host"), F.col("host") == F.col("_host"), "left")

    def claims(column: str) -> Column:
        """Log-probability of a declared language or suffix in each language; unknown ones say nothing."""
        wrong = (1 - settings.trust) / max(1, len(languages) - 1)
        code = F.regexp_extract(column, "^[a-z]+", 0)
        said = F.transform(names, lambda x: F.when(x == code, F.lit(float(np.log(settings.trust)))).otherwise(F.lit(float(np.log(wrong)))))
        return F.when(F.array_contains(names, code), said).otherwise(F.array_repeat(F.lit(0.0), len(languages)))

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    prior = F.coalesce("prior", F.array_repeat(F.lit(0.0), len(languages)))
    total = add(add(add(F.col("fit"), claims("declared")), claims("suffix")), prior)
    found = joined.withColumn("total", total).withColumn("language", F.when(F.col("n") > 0, _best(F.col("total"), names)).otherwise(UNKNOWN))
    top = F.array_max("total")
    chance = 1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - top))
    return found.select("id", "text_hash", "language", F.when(F.col("n") > 0, chance).otherwise(0.0).alias("probability"), "text_language", (F.col("language") != UNKNOWN).alias("accepted"))


def _best(scores: Column, names: Column) -> Column:
    return F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int"))


def _host_priors(by_text: DataFrame, languages: list[str], settings: LanguageSettings) -> DataFrame:
    """Log-probability of each language on each host, leaning on its domain and that on all hosts."""
    names = F.array(*[F.lit(x) for x in languages])
    counted = stored(by_text.where("host is not null and n > 0").groupBy("host", "domain", "text_language").agg(F.count("*").alias("n")), narrow=True)
    each = [F.coalesce(F.sum(F.when(F.col("text_language") == x, F.col("n"))), F.lit(0)).cast("double") for x in languages]

    def leaning(counts: Column, above: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
        return F.zip_with(counts, above, lambda n, p: (n + p * settings.lean) / (total + settings.lean))

    overall = counted.agg(F.array(*each).alias("all_counts"))
    domains = counted.groupBy("domain").agg(F.array(*each).alias("domain_counts"))
    hosts = counted.groupBy("host", "domain").agg(F.array(*each).alias("counts"))
    flat = F.transform(names, lambda _: F.lit(1.0 / len(languages)))
    joined = hosts.join(domains, "domain").join(F.broadcast(overall))
    share = leaning(F.col("counts"), leaning(F.col("domain_counts"), leaning(F.col("all_counts"), flat)))
    return stored(joined.select("host", F.transform(share, lambda p: F.ln(p)).alias("prior")), narrow=True)


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text and language evidence of web pages with `page_id`, `url` and `html`."""
    host = F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/:?#]+)", 1)
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), r"<[^>]*>|&[#\w]+;", " ")
    return pages.select(F.col("page_id").alias("id"), visible.alias("text"), F.regexp_extract("html", r"""(?i)<html[^>]*\slang=["']?([a-z]+)""", 1).alias("declared"), F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"), F.nullif(host, F.lit("")).alias("host"))
