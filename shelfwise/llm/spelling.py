"""Spelling variants: rare words led back to the frequent words that they differ from by one letter.

Trying out all edits of a word finds its neighbours without comparing words with each other, but
makes hundreds of strings for each word, nearly all of which are no words. A Bloom filter for each
word length answers for most of them at once. Only edits that pass it are shuffled, to be joined
with the vocabulary, which removes those that passed by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import BASE, mix
from .storage import discard, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
CELLS = 1 << 20
SHARDS = 64
MIN_BLOCKS = 1024


@dataclass(frozen=True)
class SpellingSettings:
    """Words have `letters` letters and occur `times` times, at least.

    A word's form must occur `ratio` times as often. Filters hold `blocks` blocks of 64 bits at
    most; a larger vocabulary is probed in several passes.
    """

    letters: int = 5
    times: int = 3
    ratio: int = 2
    blocks: int = 1 << 22


def counted_words(docs: DataFrame, settings: SpellingSettings) -> DataFrame:
    """`word` and `n`, its occurrences in the column `text`, with A-Z in lower case."""
    lower = {code: code + 32 for code in range(65, 91)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(LETTERS)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = Counter()
                for text in batch.column(0).slice(at, 1000).to_pylist():
                    found.update(runs.findall((text or "").translate(lower)))
                words = [w for w in found if len(w) >= settings.letters]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= settings.times)


@dataclass(frozen=True)
class LengthFilters:
    """One part of the Bloom filters of all lengths; lengths from the last shard on share it."""

    starts: np.ndarray
    first: int
    blocks: np.ndarray

    def places(self, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key, and the bits that it sets there."""
        shard = min(length, SHARDS)
        start, size = self.starts[shard], np.uint64(self.starts[shard + 1] - self.starts[shard])
        bits, mask = mix(keys), np.uint64(0)
        for k in range(5):
            mask = mask | np.uint64(1) << (bits >> np.uint64(6 * k) & np.uint64(63))
        return start + ((keys >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64), mask

    def hold(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Whether each key may be in this part."""
        place, mask = self.places(keys, length)
        place -= self.first
        inside = (place >= 0) & (place < len(self.blocks))
        return inside & (self.blocks[np.where(inside, place, 0)] & mask == mask)


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Letters of words of equal length, in rows, in parts of bounded size."""
    words = sorted(words, key=len)
    at = 0
    while at < len(words):
        length, until = len(words[at]), at
        while until < len(words) and len(words[until]) == length and (until - at) * length < CELLS // 16:
            until += 1
        yield np.frombuffer("".join(words[at:until]).encode("utf-32-le"), np.uint32).reshape(-1, length)
        at = until


def _values(letters: np.ndarray) -> np.ndarray:
    return mix(letters.astype(np.uint64) + np.uint64(1))


def _sums(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The powers that belong to the places of letters, and each word's sums up to each place."""
    powers = np.full(letters.shape[1], BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.zeros((letters.shape[0], letters.shape[1] + 1), dtype=np.uint64)
    np.cumsum(_values(letters) * powers, axis=1, out=sums[:, 1:])
    return powers, sums


def word_keys(letters: np.ndarray) -> np.ndarray:
    """A hash for each row of letters."""
    return mix(_sums(letters)[1][:, -1])


def edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Row and hash of every word that lacks one letter or has a larger one in its place, and the word's length.

    Every two words that differ by one letter appear once: from the longer one, or from the one with
    the smaller letter.
    """
    length = letters.shape[1]
    powers, sums = _sums(letters)
    whole = sums[:, -1:]
    shorter = sums[:, :-1] + (whole - sums[:, 1:]) * INVERSE
    # Any letter of a double letter may go, with the same result.
    row, place = np.nonzero(np.diff(letters, axis=1, prepend=np.uint32(0)))
    yield row, mix(shorter[row, place]), length - 1
    step = max(1, CELLS // (len(letters) * len(alphabet)))
    for at in range(0, length, step):
        own = letters[:, at : at + step, None]
        row, place, letter = np.nonzero(alphabet > own)
        change = (_values(alphabet)[letter] - _values(own[row, place, 0])) * powers[at + place]
        yield row, mix(whole[row, 0] + change), length


def near_words(vocabulary: DataFrame, settings: SpellingSettings) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both orders.

    `vocabulary` is a stored table of `key`, `word` and `n`. Returns `word`, `n`, `near`, `near_n`.
    """
    spark = vocabulary.sparkSession
    size = F.least(F.length("word"), F.lit(SHARDS))
    counts = dict(vocabulary.groupBy(size).count().collect())
    starts = np.concatenate([[0], np.cumsum([max(MIN_BLOCKS, counts.get(s, 0) // 4) for s in range(SHARDS + 1)])])
    alphabet = np.array(sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect() if r[0]), dtype=np.uint32)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = LengthFilters(starts, 0, starts[:0])
        for batch in batches:
            for letters in _by_length(batch.column(0).to_pylist()):
                place, mask = filters.places(word_keys(letters), letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(mask.view(np.int64))], ["place", "mask"])

    def probed(batches: Iterator[pa.RecordBatch], part) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters in _by_length(batch.column(0).to_pylist()):
                keys = word_keys(letters)
                for row, edit, length in edits(letters, alphabet):
                    passed = part.value.hold(edit, length)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[row[passed]].view(np.int64)), pa.array(edit[passed].view(np.int64))], ["key", "near_key"])

    found = []
    for first in range(0, int(starts[-1]), settings.blocks):
        blocks = np.zeros(min(settings.blocks, int(starts[-1]) - first), dtype=np.uint64)
        bits = vocabulary.select("word").mapInArrow(placed, "place long, mask long").where(F.col("place").between(first, first + len(blocks) - 1))
        bits = bits.groupBy("place").agg(F.bit_or("mask").alias("mask")).toPandas()
        blocks[bits["place"].to_numpy() - first] = bits["mask"].to_numpy().view(np.uint64)
        part = spark.sparkContext.broadcast(LengthFilters(starts, first, blocks))
        found.append(stored(vocabulary.select("word").mapInArrow(lambda batches, part=part: probed(batches, part), "key long, near_key long")))
    passed = found[0]
    for more in found[1:]:
        passed = passed.unionByName(more)
    near = vocabulary.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Two words may share a hash, so the words themselves decide.
    pairs = stored(passed.join(near, "near_key").join(vocabulary, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))
    discard(*found)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last form that following `form` from `word` leads to.

    Each pass doubles the steps that are taken at once. Forms never lead back to an earlier word.
    """
    current = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not current.join(further, "root", "left_semi").head(1):
            return current
        longer = stored(current.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        discard(current)
        current = longer


def spelling_forms(docs: DataFrame, settings: SpellingSettings | None = None) -> DataFrame:
    """Each word of `text` with the more frequent spelling that it may stand for.

    Returns `word`, `form`, `root`, `n` (occurrences), `n_near` (words that differ by one letter)
    and `form_n`. The form is the most frequent near word, the first in code-point order among
    equals, and NULL unless it is frequent enough. The root is what following forms ends with, the
    word itself where it has none. NULL texts have no words, repeated rows count again, and an empty
    table gives an empty result.
    """
    settings = settings or SpellingSettings()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            order = pa.array(sorted(range(len(words)), key=lambda i: len(words[i])), pa.int64())
            keys = np.concatenate([word_keys(letters) for letters in _by_length(words)] or [np.zeros(0, np.uint64)])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(order), batch.column(1).take(order)], ["key", "word", "n"])

    vocabulary = stored(counted_words(docs, settings).mapInArrow(keyed, "key long, word string, n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(vocabulary, settings).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= F.col("n") * settings.ratio
    forms = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, -F.col("best.less")).alias("form_n"),
    ))
    ends = roots(forms.where("form is not null"))
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
