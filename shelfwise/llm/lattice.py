"""How likely a text is, summed over all ways to build its words from subwords.

The subwords and the order of their weights come from an existing vocabulary. Each distinct word of
the corpus forms a lattice: every subword that fits between two of its bytes is an edge, and so is
the word itself if the training texts hold it. A forward recursion in logarithms sums the weights of
all paths. Texts then add up the values of their words.

Every language has weights of its own. A text's probability is the sum over the languages that it
might be in, so its own label is never needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import BASE, list_column, mix, word_hashes
from .keyed_sums import keyed_sums
from .storage import discard, stored

CELLS = 1 << 21
TEXTS = 1000
WORDS = 1 << 16
WORD_BYTES = 1 << 23


@dataclass(frozen=True)
class LatticeSettings:
    """`rounds` of fitting the weights; words longer than `fitted_bytes` are cut into such parts for it, not for scoring.

    Languages with at least one in `languages` of the training texts have their own weights; all others share one set.
    """

    rounds: int = 3
    fitted_bytes: int = 256
    languages: int = 16


@dataclass(frozen=True)
class Subwords:
    """Subwords by hash, with the natural logarithms of their weights."""

    hashes: np.ndarray
    weights: np.ndarray
    longest: int


class Lookup:
    """Finds subwords by hash in a table that the top bits of the hash lead into."""

    BITS = 18

    def __init__(self, subwords: Subwords):
        self.hashes, self.longest = np.append(subwords.hashes, np.uint64(0)), subwords.longest
        places = subwords.hashes >> np.uint64(64 - self.BITS)
        self.table = np.full(1 << self.BITS, -1, dtype=np.int32)
        self.table[places] = np.arange(len(places))
        # Places that several subwords share need a search of their own.
        self.shared = np.bincount(places.astype(np.int64), minlength=1 << self.BITS) > 1
        self.index = pd.Index(subwords.hashes)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each subword, or -1."""
        places = (hashes >> np.uint64(64 - self.BITS)).view(np.int64)
        found = self.table.take(places)
        found = np.where(self.hashes.take(found) == hashes, found, -1)
        again = np.nonzero(self.shared.take(places))
        found[again] = self.index.get_indexer(hashes[again])
        return found


def default_subwords() -> str:
    """The piece vocabulary in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_subwords(path: str) -> Subwords:
    """The pieces of a vocabulary file as bytes, a space marking the start of a word.

    The scores of a merge vocabulary are ranks, so the weights start in proportion to 1 / rank.
    Every single byte is a subword too, which lets any text be built.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    ranked = sorted((i for i in range(len(pieces)) if not pieces.is_control(i) and not pieces.is_unknown(i) and not pieces.is_byte(i)), key=lambda i: -pieces.get_score(i))
    texts = dict.fromkeys(pieces.id_to_piece(i).replace("▁", " ").encode() for i in ranked)
    texts |= dict.fromkeys(bytes([i]) for i in range(256))
    weights = 1 / np.arange(2, len(texts) + 2)
    hashes = np.array([edge_hashes(np.frombuffer(t, np.uint8)[:, None], len(t))[-1][0, 0] for t in texts])
    return Subwords(hashes, np.log(weights / weights.sum()), max(map(len, texts)))


def edge_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each size from 1 on, a hash of the bytes of that size from each place on; words stand in columns."""
    letters = mix(words.astype(np.uint64) + np.uint64(1))
    sums = [letters]
    for size in range(2, min(longest, len(words)) + 1):
        sums.append(sums[-1][:-1] * np.uint64(BASE) + letters[size - 1 :])
    return sums


def _log_sum(parts: np.ndarray) -> np.ndarray:
    top = parts.max(axis=0)
    parts -= top
    return np.log(np.exp(parts, out=parts).sum(axis=0)) + top


def forward(edges: list[np.ndarray]) -> np.ndarray:
    """Logarithm of the summed weight of all paths from the start to each place, a row for each place.

    `edges` has the logarithms of the weights of all edges of each size, minus infinity where there is none.
    """
    length, n = edges[0].shape
    sums = np.zeros((length + 1, n))
    for at in range(1, length + 1):
        parts = np.empty((min(len(edges), at), n))
        for k in range(len(parts)):
            np.add(sums[at - k - 1], edges[k][at - k - 1], out=parts[k])
        sums[at] = _log_sum(parts)
    return sums


def _backward(edges: list[np.ndarray]) -> np.ndarray:
    length, n = edges[0].shape
    sums = np.zeros((length + 1, n))
    for at in range(length - 1, -1, -1):
        parts = np.empty((min(len(edges), length - at), n))
        for k in range(len(parts)):
            np.add(sums[at + k + 1], edges[k][at], out=parts[k])
        sums[at] = _log_sum(parts)
    return sums


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of equal length, and their bytes in columns, in parts of bounded size."""
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if len(own):
            step = max(1, CELLS // (16 * int(sizes[own[0]])))
            for at in range(0, len(own), step):
                part = own[at : at + step]
                yield part, np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), -1).T.copy()


def subword_scores(words: list[bytes], models: list[Subwords]) -> np.ndarray:
    """Natural logarithm of the summed weight of all ways to build each word, a row for each set of weights.

    Words begin with a space. The models differ in their weights only.
    """
    lookup, weights = Lookup(models[0]), [np.append(m.weights, -np.inf) for m in models]
    out = np.zeros((len(models), len(words)))
    for own, letters in _by_length(words):
        edges = [lookup(h) for h in edge_hashes(letters, lookup.longest)]
        for k in range(len(models)):
            out[k, own] = forward([weights[k].take(e) for e in edges])[-1]
    return out


def expected_uses(words: list[bytes], subwords: Subwords) -> np.ndarray:
    """How often each subword is used, on average over all ways to build each word."""
    lookup, weights = Lookup(subwords), np.append(subwords.weights, -np.inf)
    uses = np.zeros(len(weights))
    for _, letters in _by_length(words):
        edges = [lookup(h) for h in edge_hashes(letters, lookup.longest)]
        own = [weights.take(e) for e in edges]
        before, after = forward(own), _backward(own)
        after -= before[-1]
        for k, (edge, weight) in enumerate(zip(edges, own), 1):
            there = np.flatnonzero(edge >= 0)
            share = np.exp(before[:-k].take(there) + weight.take(there) + after[k:].take(there))
            uses += np.bincount(edge.take(there), share, len(weights))
    return uses[:-1]


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, each ended by its first `WORDS` rows or `WORD_BYTES` bytes.

    Words of equal length are worked on together, so many of them take little longer than a few.
    """
    held, rows, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, size = rows + len(batch), size + batch.nbytes
        if rows >= WORDS or size >= WORD_BYTES:
            yield pa.concat_batches(held)
            held, rows, size = [], 0, 0
    if held:
        yield pa.concat_batches(held)


def word_counts(docs: DataFrame, languages: int) -> DataFrame:
    """Every distinct word of `text`: `key` (its hash), `word`, `total` and `n_0`, `n_1`... by `language`.

    `language` is a number below `languages`, or NULL for texts that only count in `total`. A-Z count
    as lower case. Each text ends with one empty word.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                texts = part.column(1).cast(pa.binary()).fill_null(b"")
                hashes, starts = word_hashes(texts)
                words = [b"", *b" ".join(texts.to_pylist()).lower().split()]
                language = part.column(0).fill_null(languages).to_numpy()
                # The end of each text stands before the words of all.
                keys, first, same = np.unique(np.concatenate([np.zeros(len(part), np.uint64), hashes]), return_index=True, return_inverse=True)
                cells = same * (languages + 1) + np.concatenate([language, np.repeat(language, np.diff(starts))])
                n = np.bincount(cells, minlength=len(keys) * (languages + 1)).reshape(-1, languages + 1)
                own = pa.array([words[max(0, i - len(part) + 1)] for i in first], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), own, pa.array(n.sum(axis=1)), *(pa.array(n[:, k]) for k in range(languages))], ["key", "word", "total", *names])

    names = [f"n_{k}" for k in range(languages)]
    parts = docs.select("language", "text").mapInArrow(counted, f"key long, word binary, total long, {', '.join(f'{n} long' for n in names)}")
    return parts.groupBy("key", "word").agg(*(F.sum(c).alias(c) for c in ["total", *names]))


def fitted(words: DataFrame, subwords: Subwords, languages: int, settings: LatticeSettings) -> list[Subwords]:
    """Weights for each language that make its distinct training words most likely, by expectation maximisation.

    Each distinct word counts once: subwords have to build words that training texts lack, and those
    resemble the many rare words more than the few frequent ones.
    """
    models = [subwords] * languages
    for _ in range(settings.rounds):
        now = words.sparkSession.sparkContext.broadcast(models)

        def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in gathered(batches):
                for k, model in enumerate(now.value):
                    parts = []
                    for word in batch.column(0).filter(pc.greater(batch.column(k + 1), 0)).to_pylist():
                        parts += [(b" " + word)[i : i + settings.fitted_bytes] for i in range(0, len(word) + 1, settings.fitted_bytes)]
                    uses = expected_uses(parts, model)
                    own = np.flatnonzero(uses)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), k)), pa.array(own), pa.array(uses[own])], ["language", "subword", "uses"])

        counts = words.select("word", *(f"n_{k}" for k in range(languages)))
        uses = counts.mapInArrow(used, "language long, subword long, uses double").groupBy("language", "subword").agg(F.sum("uses").alias("uses")).toPandas()
        # A hundredth of a use keeps every subword possible.
        weights = np.full((languages, len(subwords.weights)), 0.01)
        weights[uses["language"], uses["subword"]] += uses["uses"]
        models = [Subwords(subwords.hashes, np.log(w / w.sum()), subwords.longest) for w in weights]
    return models


def _numbered_languages(docs: DataFrame, settings: LatticeSettings) -> tuple[F.Column, list[float]]:
    """The number of each text's language, and the languages' shares of the texts; the last is for all others."""
    counts = docs.groupBy("lang").agg(F.count("*").alias("n"))
    texts = docs.count()
    own = counts.where((F.col("n") * settings.languages >= texts) & F.col("lang").isNotNull()).orderBy("lang").collect()
    number = F.lit(len(own))
    for k, row in enumerate(own):
        number = F.when(F.col("lang") == row["lang"], k).otherwise(number)
    rest = texts - sum(row["n"] for row in own)
    return number.cast("long"), [(n + 1) / (texts + len(own) + 1) for n in [*(row["n"] for row in own), rest]]


def text_likelihoods(docs: DataFrame, held_out: F.Column, subwords_path: str, settings: LatticeSettings | None = None) -> DataFrame:
    """Log10 probability of every text, from what the texts outside `held_out` teach.

    Returns `doc_id`, `held_out`, `n_tokens` (words and one end), `n_known` (tokens that training
    texts hold), `train_tokens`, `base_score` (each token by its smoothed training frequency) and
    `score`, one row for each input row, repeated rows included. NULL texts count as empty ones and
    have the end alone; a NULL `held_out` is false. An empty table gives an empty result; without
    training texts the vocabulary's own weights decide.

    A word keeps its share of a language's training tokens less a discount for each distinct word.
    What the discounts leave is spread in the same way by its share of all training tokens, and what
    is left then by its subwords.
    """
    settings = settings or LatticeSettings()
    spark = docs.sparkSession
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    number, shares = _numbered_languages(marked.where("not held_out"), settings)
    languages = len(shares)
    names = [f"n_{k}" for k in range(languages)]
    words = stored(word_counts(marked.select(F.when(~F.col("held_out"), number).alias("language"), "text"), languages))
    everywhere = sum(map(F.col, names), F.lit(0))
    figures = [[F.sum(n), F.count_if(n > 0), F.count_if(n == 1), F.count_if(n == 2)] for n in [everywhere, *map(F.col, names)]]
    sizes = np.array([x or 0 for x in words.agg(*sum(figures, [])).first()], dtype=np.int64).reshape(-1, 4)
    tokens, distinct = map(int, sizes[0, :2])
    discounts = [once / (once + 2 * twice) if once and twice else 0.5 for once, twice in sizes[:, 2:].tolist()]
    model = spark.sparkContext.broadcast(fitted(words, read_subwords(subwords_path), languages, settings))

    def kept(n: np.ndarray, k: int) -> np.ndarray:
        return np.maximum(n - discounts[k], 0) / max(1, sizes[k, 0])

    def left(k: int) -> float:
        return discounts[k] * sizes[k, 1] / sizes[k, 0] if sizes[k, 0] else 1.0

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            counts = [c.to_numpy() for c in batch.columns[3:]]
            n = sum(counts)
            built = subword_scores([b" " + w for w in batch.column(1).to_pylist()], model.value) + np.log(left(0))
            scores = []
            with np.errstate(divide="ignore"):
                for k in range(languages):
                    backed = np.logaddexp(np.log(kept(n, 0)), built[k]) + np.log(left(k + 1))
                    scores.append(pa.array(np.logaddexp(np.log(kept(counts[k], k + 1)), backed) / np.log(10)))
            base = np.log10((n + 1) / (tokens + distinct + 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array((n > 0).astype(np.int64)), pa.array(base), *scores], ["key", "total", "n_known", "base_score", *by_language])

    by_language = [f"score_{k}" for k in range(languages)]
    values = stored(words.select("key", "word", "total", *names).mapInArrow(scored, f"key long, total long, n_known long, base_score double, {', '.join(f'{c} double' for c in by_language)}"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                hashes, starts = word_hashes(part.column(2))
                keys, times = zip(*(np.unique(np.append(hashes[a:b], np.uint64(0)), return_counts=True) for a, b in zip(starts[:-1], starts[1:])))
                lists = [list_column([k.view(np.int64) for k in keys], pa.int64()), list_column(list(times), pa.int64())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(np.diff(starts) + 1), *lists], ["doc_id", "held_out", "n_tokens", "keys", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = marked.select("doc_id", "held_out", "text").mapInArrow(listed, f"doc_id {kind}, held_out boolean, n_tokens long, keys array<long>, times array<long>")
    sums = keyed_sums(texts, values)
    discard(words)
    best = F.greatest(*by_language) if languages > 1 else F.col(by_language[0])
    score = best + F.log10(sum((F.lit(share) * F.pow(F.lit(10.0), F.col(c) - best) for share, c in zip(shares, by_language)), F.lit(0.0)))
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", score.alias("score"))
