"""Personal data in texts: fixed forms first, then identifiers that appear in the same contexts.

E-mail addresses, IP addresses, card and phone numbers have forms of their own. They serve as seeds:
the two words before a seed make a lexical pattern. Patterns and the identifiers they introduce form
a graph, in which Spark scores both sides in turn: a pattern is as good as the share of its uses
that introduce likely identifiers, and an identifier as its best pattern. Identifiers without a
known form that follow a high-scoring pattern are found as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import mix, word_hashes
from .joins import join_few
from .storage import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Whole words with a digit. Only their beginnings are tried, so long words take linear time.
IDENTIFIER = re.compile(r"(?<![^\s\"'<>(),;:=])[^0-9\s\"'<>(),;:=]*+[0-9][^\s\"'<>(),;:=]*+")
CONTEXT_CHARS = 80
SPACES = "\t\n\v\f\r "
MARKS = "\"'<>(),;:="
# Words end at spaces and after punctuation, which stays with them: `id=12` is `id=` and `12`.
WORD = re.compile(f"[^{SPACES}{MARKS}]*+[{MARKS}]+|[^{SPACES}{MARKS}]+")

Span = tuple[int, int, int]


@dataclass(frozen=True)
class PersonalDataSettings:
    """A pattern needs `least_seeds` different seeds and a score of `least_score`."""

    least_seeds: int = 5
    least_score: float = 0.5
    passes: int = 3
    least_digits: int = 5


def luhn(digits: str) -> bool:
    """Whether a digit string has a valid check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def known_spans(text: str) -> list[Span]:
    """Start, kind and end of all e-mail addresses, IP addresses, card and phone numbers, in order."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 12 <= len(digits := re.sub("[ -]", "", m.group())) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _other_identifiers(text: str, known: list[Span], least_digits: int) -> Iterator[tuple[int, int]]:
    """Tokens with several digits outside all known spans."""
    at = 0
    for m in IDENTIFIER.finditer(text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        clear = all(s >= m.end() or e <= m.start() for s, _, e in known[at : at + 4])
        if clear and sum(c.isdigit() for c in m.group()) >= least_digits:
            yield m.start(), m.end()


def words_before(text: str, start: int) -> list[str]:
    """The whole words of a line that end before `start`, as far as the window reaches."""

    def cuts_word(at: int) -> bool:
        last, following = text[at - 1], text[at]
        return last not in SPACES and following not in SPACES and (last not in MARKS or following in MARKS)

    begin = max(0, start - CONTEXT_CHARS)
    _, line_break, line = text[begin:start].rpartition("\n")
    words = WORD.findall(line)
    if words and cuts_word(start):
        words.pop()
    if words and begin and not line_break and cuts_word(begin):
        del words[0]
    return words


def split_words(column: pa.Array) -> pa.Array:
    """Texts with spaces between all words, and a word of its own for each line break."""
    spaced = pc.replace_substring_regex(column.cast(pa.large_string()), f"([{MARKS}]+)", r"\1 ")
    return pc.replace_substring(spaced, "\n", " \0 ")


def _pairs(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of two words in a row, and whether both belong to one text."""
    inside = np.ones(max(0, len(hashes) - 1), dtype=bool)
    ends = at[1:-1]
    inside[ends[(ends > 0) & (ends < len(hashes))] - 1] = False
    return mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]).view(np.int64), inside


def personal_data(docs: DataFrame, settings: PersonalDataSettings | None = None) -> DataFrame:
    """All personal data in `doc_id` and `text`, one row for each input row.

    Returns `doc_id`, `text_hash`, `n_email`, `n_ip`, `n_card`, `n_phone` and `base_sha256` for the
    fixed forms, and `spans` with everything found: `kind:start:end`, joined by commas, in characters
    with an exclusive end. Identifiers found by context carry the kind that their pattern mostly
    introduces. A NULL text counts as empty; spans of different kinds may overlap.
    """
    settings = settings or PersonalDataSettings()
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                counts, digests, spans, uses, contexts = [], [], [], [], []
                for text in part.column(1):
                    text = text.as_py()
                    known = known_spans(text)
                    own = []
                    others = [(s, e, -1) for s, e in _other_identifiers(text, known, settings.least_digits)]
                    for start, end, kind in [*((s, e, k) for s, k, e in known), *others]:
                        before = words_before(text, start)
                        if len(before) >= 2:
                            identifier = hashlib.blake2b(text[start:end].encode(), digest_size=8).digest()
                            own.append({"start": start, "end": end, "kind": kind, "identifier": int.from_bytes(identifier, "big", signed=True)})
                            contexts.append(" ".join(before[-2:]))
                    counts.append([sum(k == kind for _, k, _ in known) for kind in range(4)])
                    spans.append(named(known))
                    digests.append(hashlib.sha256(spans[-1].encode()).hexdigest())
                    uses.append(own)
                hashes, at = word_hashes(pa.array(contexts, pa.string()))
                patterns = iter(_pairs(hashes, at)[0][at[:-1]].tolist() if contexts else [])
                for own in uses:
                    for use in own:
                        use["pattern"] = next(patterns)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *[pa.array([c[k] for c in counts], pa.int64()) for k in range(4)], pa.array(digests), pa.array(spans), pa.array(uses, USES)], ["doc_id", "text_hash", *[f"n_{k}" for k in KINDS], "base_sha256", "known", "uses"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(scan, f"doc_id {kind}, text_hash long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, known string, uses array<struct<start:int,end:int,kind:int,identifier:long,pattern:long>>"))
    uses = rows.select("doc_id", "text_hash", F.inline("uses"))
    patterns = _good_patterns(uses, texts, settings)
    kinds = F.array(*[F.lit(k) for k in KINDS])
    fresh = uses.where("kind < 0").join(patterns, "pattern").select("doc_id", "text_hash", F.struct("start", F.col("pattern_kind").alias("kind"), "end").alias("span"))
    found = fresh.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("more")).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    parts = F.transform(F.filter(F.split("known", ","), lambda x: x != ""), lambda x: F.struct(F.split(x, ":")[1].cast("int").alias("start"), (F.array_position(kinds, F.split(x, ":")[0]) - 1).cast("int").alias("kind"), F.split(x, ":")[2].cast("int").alias("end")))
    text = F.array_join(F.transform(F.array_sort(F.concat(parts, "more")), lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
    return joined.select("doc_id", "text_hash", *[f"n_{k}" for k in KINDS], "base_sha256", F.when(F.col("more").isNull(), F.col("known")).otherwise(text).alias("spans"))


USES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("identifier", pa.int64()), ("pattern", pa.int64())]))
FILTER_BITS = 1 << 22


def _good_patterns(uses: DataFrame, texts: DataFrame, settings: PersonalDataSettings) -> DataFrame:
    """Patterns (`pattern`, `pattern_kind`) that mostly introduce identifiers."""
    links = stored(uses.groupBy("pattern", "identifier").agg(F.max("kind").alias("kind"), F.count("*").alias("n")), narrow=True)
    seeded = links.where("kind >= 0").groupBy("pattern").agg(F.count("*").alias("seeds"), F.mode("kind").alias("pattern_kind")).where(F.col("seeds") >= settings.least_seeds)
    seeded = stored(seeded.select("pattern", "pattern_kind"), narrow=True)
    # A bitmap of fixed size tells each task which word pairs to count in all texts.
    places = seeded.select(F.pmod("pattern", F.lit(FILTER_BITS)).alias("place"))
    words = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    if not bitmap.any():
        return seeded

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)
        for batch in batches:
            pairs, inside = _pairs(*word_hashes(split_words(batch.column(0))))
            found, n = np.unique(pairs[inside & wanted[pairs % FILTER_BITS]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["pattern", "n"])

    total = texts.select("text").mapInArrow(occurrences, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("total"))
    seeded = stored(seeded.join(total, "pattern"), narrow=True)
    links = stored(links.join(seeded, "pattern"), narrow=True)
    worth = F.when(F.col("kind") >= 0, 1.0).otherwise(0.0)
    for _ in range(settings.passes):
        patterns = links.withColumn("worth", worth).groupBy("pattern").agg((F.sum(F.col("worth") * F.col("n")) / F.first("total")).alias("score"))
        patterns = stored(patterns, narrow=True)
        identifiers = stored(links.join(patterns, "pattern").groupBy("identifier").agg(F.max("score").alias("best")), narrow=True)
        links = links.select("pattern", "identifier", "kind", "n", "total").join(identifiers, "identifier")
        worth = F.when(F.col("kind") >= 0, 1.0).otherwise(F.col("best"))
    return seeded.join(patterns.where(F.col("score") >= settings.least_score), "pattern").select("pattern", "pattern_kind")


def redact(docs: DataFrame, settings: PersonalDataSettings | None = None) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, such as `<EMAIL>`.

    All columns stay; `n_chars`, where there is one, follows the new text. Overlapping spans become
    one, named after the first.
    """
    spans = personal_data(docs, settings).where("spans <> ''").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")).distinct()
    joined = join_few(docs, stored(spans), [F.col("doc_id"), F.xxhash64("text")], [F.col("_id"), F.col("_hash")], "left")

    @F.pandas_udf("string")
    def hidden(texts, spans):
        return texts.combine(spans, lambda text, own: _hide(text, own) if own else text)

    clean = joined.withColumn("text", F.when(F.col("_spans").isNotNull(), hidden("text", "_spans")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return clean.select(*[F.col(f"`{c}`") for c in docs.columns])


def _hide(text: str, spans: str) -> str:
    parts, done = [], 0
    for kind, start, end in sorted((x.split(":") for x in spans.split(",")), key=lambda x: int(x[1])):
        if int(start) >= done:
            parts += [text[done : int(start)], f"<{kind.upper()}>"]
        done = max(done, int(end))
    return "".join([*parts, text[done:]])
