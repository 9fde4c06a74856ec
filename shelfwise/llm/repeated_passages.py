"""Removing passages that repeat across documents.

A window slides over the sentences of each text. Every run of consecutive sentences that is long
enough is hashed, equal runs are joined over all documents, and what lies in any but the first
occurrence of a run is removed. Passages that begin or end within a sentence are found in the same
way: every run of `lone_words` words is hashed too, wherever it begins.

Most runs occur once, so they are not written out. Each run is marked by the smallest hash of the
shorter word runs in it; neighbouring runs share their marks and equal runs have equal ones. Only
runs whose mark occurs more than once are hashed and joined themselves. Exact copies of a text are
found before that, by a hash of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import BASE, hashes_at, list_column, mix, word_places
from .joins import join_few
from .storage import discard, stored

SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+|\n|\Z)\s*")
WORD = re.compile(r"[^\t\n\v\f\r ]+")
STOPS = np.frombuffer(b".!?", dtype=np.uint8)
TEXTS_AT_ONCE = 200


@dataclass(frozen=True)
class PassageSettings:
    """A run has at least two sentences and `run_words` words; any `lone_words` words in a row also count."""

    run_words: int = 25
    lone_words: int = 50

    def __post_init__(self) -> None:
        if not 2 <= self.run_words <= self.lone_words <= 2 * self.run_words:
            raise ValueError("lone_words must lie between run_words and twice as many")


@dataclass
class Runs:
    """Runs of words in some texts: the text, first word and end of each, its mark and its hash.

    `parts` are the hashes from which marks are taken, one for each word that begins such a part, and
    `at` is where the words of each text begin.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    mark: np.ndarray
    digest: np.ndarray
    parts: np.ndarray
    at: np.ndarray


def sentences(text: str) -> list[str]:
    """The text cut after sentence ends and line breaks; the parts joined give the text again."""
    return [m for m in SENTENCE.findall(text) if m]


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each word on."""
    if len(hashes) < size:
        return hashes[:0]
    out, at, length = np.full(len(hashes) - size + 1, size, dtype=np.uint64), 0, 1
    while length <= size:
        if size & length:
            out = mix(out * np.uint64(BASE) + hashes[at : at + len(out)])
            at += length
        hashes = mix(hashes[:-length] * np.uint64(BASE) + hashes[length:])
        length *= 2
    return out


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the `size` values from each place on."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = np.minimum(values[:-step], values[step:])
        length += step
    return values


def _sentence_runs(cuts: np.ndarray, settings: PassageSettings) -> tuple[np.ndarray, np.ndarray]:
    """The shortest runs long enough that start at, or end with, each sentence, below `lone_words` words."""
    places = np.arange(len(cuts))
    until = np.maximum(places + 2, np.searchsorted(cuts, cuts + settings.run_words))
    since = np.minimum(places - 2, np.searchsorted(cuts, cuts - settings.run_words, side="right") - 1)
    ahead, back = until < len(cuts), since >= 0
    start = np.concatenate([cuts[ahead], cuts[since[back]]])
    size = np.concatenate([cuts[until[ahead]], cuts[back]]) - start
    short = size < settings.lone_words
    start, size = np.divmod(np.unique(start[short] * settings.lone_words + size[short]), settings.lone_words)
    return start, start + size


def runs(texts: pa.Array, settings: PassageSettings) -> Runs:
    """All runs of sentences and of `lone_words` words in the texts, none of which spans two texts."""
    data, starts, ends, at = word_places(texts)
    hashes, n, half = hashes_at(data, starts, ends), len(starts), settings.run_words // 2
    parts = _run_hashes(hashes, half)
    if n < settings.run_words:
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none, parts[:0], parts[:0], parts, at)
    lines = np.flatnonzero(data == ord("\n"))
    cut = np.zeros(n + 1, dtype=bool)
    cut[1:n] = np.isin(data[ends[:-1] - 1], STOPS) | (np.searchsorted(lines, starts[1:]) > np.searchsorted(lines, ends[:-1]))
    cut[at] = True
    start, end = _sentence_runs(np.flatnonzero(cut), settings)
    marks = np.minimum.reduceat(np.append(parts, parts[-1]), np.stack([start, end - half + 1], axis=1).ravel())[::2] if len(start) else parts[:0]
    if n >= settings.lone_words:
        every = np.arange(n - settings.lone_words + 1)
        start, end = np.concatenate([start, every]), np.concatenate([end, every + settings.lone_words])
        marks = np.concatenate([marks, _smallest(parts, settings.lone_words - half + 1)])
    row = np.searchsorted(at, start, side="right") - 1
    own = end <= at[row + 1]
    row, start, end, marks = row[own], start[own], end[own], marks[own]
    # The first and the last `run_words` words cover a run, as none has more than twice as many.
    long = _run_hashes(hashes, settings.run_words)
    digest = mix(mix(long[start] * np.uint64(BASE) + long[end - settings.run_words]) + (end - start).astype(np.uint64))
    return Runs(row, start - at[row], end - at[row], marks, digest, parts, at)


def _marked(settings: PassageSettings):
    """The marks of each text that has any, once for each place, and its number of words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                found = runs(part.column(2), settings)
                marks = np.unique(found.mark[np.append(True, found.mark[1:] != found.mark[:-1])]) if len(found.mark) else found.mark
                places = np.flatnonzero(np.isin(found.parts, marks))
                bounds = np.searchsorted(places, found.at)
                some = np.unique(found.row)
                lists = list_column([found.parts[places[bounds[i] : bounds[i + 1]]].view(np.int64) for i in some], pa.int64())
                take = pa.array(some)
                yield pa.RecordBatch.from_arrays([part.column(0).take(take), part.column(1).take(take), pa.array(np.diff(found.at)[some], pa.int32()), lists], ["doc_id", "text_hash", "n_words", "marks"])

    return rows


def _hashed(settings: PassageSettings):
    """The runs with one of the marks given for their text; `after` is the end of an earlier equal run there."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = runs(batch.column(2).slice(i, 1), settings)
                wanted = np.flatnonzero(np.isin(found.mark, batch.column(3)[i].values.to_numpy().view(np.uint64)))
                wanted = wanted[np.argsort(found.start[wanted], kind="stable")]
                digest, start, end = found.digest[wanted], found.start[wanted], found.end[wanted]
                _, first, same = np.unique(digest, return_index=True, return_inverse=True)
                after = np.where(start > start[first][same], end[first][same], 0)
                take = pa.array(np.full(len(wanted), i))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(1).take(take), pa.array(digest.view(np.int64)), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(after, pa.int32())], ["doc_id", "text_hash", "digest", "start", "end", "after"])

    return rows


def repeated_runs(docs: DataFrame, settings: PassageSettings | None = None) -> DataFrame:
    """Words that an earlier passage already has: `doc_id`, `text_hash` and `spans` of `start` and `end` (exclusive).

    The first occurrence of a run is the one in the smallest `doc_id`, and the first there. A repeat
    that overlaps it in the same text starts after it. Runs are equal if their 64-bit hashes are.
    """
    settings = settings or PassageSettings()
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.lower(F.col("text").cast("string")).alias("text"))
    key, other = [F.col("doc_id"), F.col("text_hash")], [F.col("_id"), F.col("_hash")]
    names = {"doc_id": "_id", "text_hash": "_hash"}

    marks = stored(texts.mapInArrow(_marked(settings), "doc_id long, text_hash long, n_words int, marks array<long>"))
    several = marks.groupBy("text_hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    copies = stored(marks.join(several, "text_hash").where("doc_id > first_doc").select("doc_id", "text_hash", "n_words").distinct().withColumnsRenamed(names), narrow=True)
    each = join_few(marks, copies.drop("n_words"), key, other, "left_anti").select("doc_id", "text_hash", F.explode("marks").alias("mark"))
    common = stored(each.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark"), narrow=True)
    chosen = stored(each.join(common, "mark").groupBy("doc_id", "text_hash").agg(F.collect_set("mark").alias("wanted")).withColumnsRenamed(names))
    likely = join_few(texts, chosen, key, other, "left").where("wanted is not null").select("doc_id", "text_hash", "text", "wanted")
    found = stored(likely.mapInArrow(_hashed(settings), "doc_id long, text_hash long, digest long, start int, end int, after int"))
    # Partial aggregation leaves one row of a frequent run for each task.
    repeated = stored(found.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = found.join(repeated, "digest").where("doc_id <> first_doc or after > 0")
    start = F.when(F.col("doc_id") == F.col("first_doc"), F.greatest("start", "after")).otherwise(F.col("start"))
    spans = later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(start.alias("start"), "end")).alias("spans"))
    whole = copies.select(F.col("_id").alias("doc_id"), F.col("_hash").alias("text_hash"), F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end"))).alias("spans"))
    out = stored(spans.unionByName(whole))
    discard(marks, copies, common, chosen, found, repeated)
    return out


def without_repeated_passages(docs: DataFrame, settings: PassageSettings | None = None) -> DataFrame:
    """The documents (`doc_id`, `text`) without passages that repeat earlier ones.

    Returns `doc_id`, `text`, `n_sentences` and `n_removed` (sentences of which nothing is left), one
    row for each input row. NULL and empty texts stay as they are, and an empty table stays empty. Rows
    that share an id and a text are one document; rows without id aren't compared.
    """
    spans = repeated_runs(docs, settings).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    joined = join_few(texts, spans, [F.col("doc_id").cast("long"), F.xxhash64("text")], [F.col("_id"), F.col("_hash")], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                parts = sentences(text or "")
                totals.append(len(parts))
                if not spans.is_valid:
                    texts.append(text)
                    removed.append(0)
                    continue
                # A word goes with the space behind it, the first one also with that before it.
                words = np.array([*(m.start() for m in WORD.finditer(text)), len(text)])
                words[0] = 0
                # How many spans begin less how many end at each character.
                turns = np.zeros(len(text) + 1, dtype=np.int64)
                start, end = (spans.values.field(k).to_numpy() for k in range(2))
                np.add.at(turns, words[start], 1)
                np.add.at(turns, words[end], -1)
                left = np.concatenate([[0], np.cumsum(np.cumsum(turns[:-1]) == 0)])
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.diff(left), [0]])))
                texts.append("".join(text[a:b] for a, b in edges.reshape(-1, 2).tolist()))
                ends = np.cumsum([0, *map(len, parts)])
                removed.append(int((left[ends[1:]] == left[ends[:-1]]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_sentences", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, text string, n_sentences long, n_removed long")
