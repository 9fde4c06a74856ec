"""Aligning the tokens of two tokenizers on the same texts.

Both token sequences of a text are sorted by where their tokens end. Merging them finds the places
where both end a token; between two such places lies a group of tokens that stand for each other.
The merge is cut along diagonals into pieces of equal work, wherever texts begin, so a very long text
takes no more memory at a time than many short ones. Each piece is merged on its own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import list_column
from .keyed_sums import keyed_sums
from .storage import discard, stored
from .token_lengths import SPLIT

PIECE = 1 << 16
TEXT_BYTES = 1 << 22
LONG_WORD = 500
LONG_GAP = re.compile(r"\s\s{499}")


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level vocabulary in JSON, and a piece model with byte fallback."""

    byte_level: str
    pieces: str


def default_tokenizers() -> TokenizerPair:
    """The two vocabularies in the folder that `TOKENIZER_DIR` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in seen)}


class ByteLevel:
    """Encodes with the merges of a byte-level vocabulary."""

    def __init__(self, data: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        model, letters = json.loads(data)["model"], _byte_letters()
        special = {t["content"] for t in json.loads(data)["added_tokens"] if t["special"]}
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items() if token not in special}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary must list tokens in the order of their merges")
        self.fast = tiktoken.Encoding("pair", pat_str=SPLIT, mergeable_ranks={t: i for i, t in self.tokens.items()}, special_tokens={})
        self.steady = Tokenizer.from_str(data.decode())
        self.steady.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        # The fast encoder takes quadratic time on very long words.
        if max(map(len, text.split()), default=0) >= LONG_WORD or LONG_GAP.search(text):
            return self.steady.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def decode(self, ids: list[int]) -> bytes:
        return self.fast.decode_bytes(ids)


class Pieces:
    """Encodes with a piece model, which puts a space before each text."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=data)
        ids = range(len(self.model))
        self.tokens = {i: bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids}

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of all pieces, the space before the text included."""
        return b"".join([self.tokens[i] for i in ids])


@cache
def _byte_level(data: bytes) -> ByteLevel:
    return ByteLevel(data)


@cache
def _pieces(data: bytes) -> Pieces:
    return Pieces(data)


def diagonal_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many entries of each sorted array come before every `piece`-th entry of their merge.

    A binary search along each diagonal finds the cut; of equal entries, that of `a` comes first.
    """
    whole = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, whole - len(b)), np.minimum(whole, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        other = np.where(open_, whole - middle - 1, 0)
        before = open_ & (a[np.where(open_, middle, 0)] <= b[other])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, whole - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in `a` and in `b` of their common entries; both are sorted and have no entry twice."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut_a, cut_b = diagonal_cuts(a, b, piece)
    found = []
    for i, j, next_i, next_j in zip(cut_a[:-1], cut_b[:-1], cut_a[1:], cut_b[1:]):
        # An end that two pieces share lies last in `a` of one and first in `b` of the next.
        if i and j < len(b) and a[i - 1] == b[j]:
            found.append((np.array([i - 1]), np.array([j])))
        own, other = a[i:next_i], b[j:next_j]
        if len(own) and len(other):
            at = np.searchsorted(other, own)
            same = np.flatnonzero(other[np.minimum(at, len(other) - 1)] == own)
            found.append((i + same, j + at[same]))
    ours, theirs = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    first = np.append(True, np.diff(ours) > 0)[: len(ours)]
    return ours[first], theirs[first]


@cache
def _digits(width: int) -> np.ndarray:
    """The decimal digits of all numbers of at most that width, a row for each, padded with zero bytes."""
    return np.arange(10**width).astype(f"S{width}").view(np.uint8).reshape(-1, width)


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, ours: np.ndarray, theirs: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> list[bytes]:
    """The groups of each text as `a1,a2|b1;a3|b2,b3`. Each `stop` is where a text's tokens end."""
    a_group = np.searchsorted(ours, np.arange(len(a_ids)))
    b_group = np.searchsorted(theirs, np.arange(len(b_ids)))
    a_at = np.arange(len(a_ids)) + np.append(0, theirs + 1)[a_group]
    b_at = np.arange(len(b_ids)) + (ours + 1)[b_group]
    width = len(str(max(a_ids.max(initial=0), b_ids.max(initial=0))))
    cells = np.zeros((len(a_ids) + len(b_ids), width + 1), dtype=np.uint8)
    for ids, at, last, mark in ((a_ids, a_at, ours, b"|"), (b_ids, b_at, theirs, b";")):
        cells[at, :width] = _digits(width)[ids]
        cells[at, width] = ord(",")
        cells[at[last], width] = ord(mark)
    stops = a_stops + b_stops
    return [cells[i:j].tobytes().replace(b"\0", b"")[:-1] for i, j in zip(np.append(0, stops[:-1]), stops)]


def _aligned(rows: list[tuple], columns: list[pa.Array]) -> pa.RecordBatch:
    """One batch of texts, given for each the ids and the token lengths of both tokenizers."""
    sizes = np.array([int(r[1].sum()) for r in rows])
    begins = np.cumsum(sizes) - sizes
    a_ids, b_ids = (np.concatenate([r[k] for r in rows]) for k in (0, 2))
    a_ends, b_ends = (np.concatenate([begin + np.cumsum(r[k]) for begin, r in zip(begins, rows)]) for k in (1, 3))
    a_stops, b_stops = (np.cumsum([len(r[k]) for r in rows]) for k in (0, 2))
    ours, theirs = common_ends(a_ends, b_ends)
    texts = group_texts(a_ids, b_ids, ours, theirs, a_stops, b_stops)
    stops = np.searchsorted(ours, a_stops)
    links = np.split(a_ids[ours] << 32 | b_ids[theirs], stops[:-1])
    keys, times = zip(*(np.unique(own, return_counts=True) for own in links))
    groups = np.diff(stops, prepend=0)
    counts = [np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0), groups, groups]
    hashes = pa.array([sha256(t).hexdigest() if t else "" for t in texts], pa.string())
    return pa.RecordBatch.from_arrays([*columns, *map(pa.array, counts), hashes, *(list_column(list(x), pa.int64()) for x in (keys, times))], ["doc_id", *COUNTS, "groups_sha256", "keys", "times"])


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def aligned_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """How the tokens of each text correspond: one row for each input row.

    Texts are encoded with a space before them and without special tokens. `n_a` and `n_b` count
    tokens, `n_groups` the groups between common ends, `n_links` the pairs of tokens that end
    together. `groups_sha256` is a hash of all groups. `keys` lists the distinct linked id pairs, the
    byte-level id in the upper half, and `times` how often each is linked. NULL and empty texts, and
    texts that a tokenizer doesn't give back byte for byte, have no tokens.
    """
    files = []
    for path in (tokenizers.byte_level, tokenizers.pieces):
        with open(path, "rb") as file:
            files.append(docs.sparkSession.sparkContext.broadcast(file.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _byte_level(files[0].value), _pieces(files[1].value)
        lengths = [np.zeros(max(t.tokens) + 1, dtype=np.int64) for t in (first, second)]
        for tokenizer, own in zip((first, second), lengths):
            own[list(tokenizer.tokens)] = [len(t) for t in tokenizer.tokens.values()]
        nothing = np.zeros(0, dtype=np.int64)
        for batch in batches:
            rows, begun, size = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                text = text.as_py()
                row = (nothing,) * 4
                if text:
                    wanted = b" " + text.encode()
                    a, b = first.encode(" " + text), second.encode(text)
                    if first.decode(a) == wanted == second.decode(b):
                        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
                        row = (a, lengths[0][a], b, lengths[1][b])
                    size += len(wanted)
                rows.append(row)
                if size >= TEXT_BYTES or i == len(batch) - 1:
                    yield _aligned(rows, [batch.column(0).slice(begun, len(rows))])
                    rows, begun, size = [], i + 1, 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(aligned, f"doc_id {kind}, {counts}, groups_sha256 string, keys array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked in all texts: `key`, `total` and `best`, 1 where no pair with the same second id has more."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, same = np.unique(batch.column(0).flatten().to_numpy(), return_inverse=True)
            totals = np.zeros(len(keys), dtype=np.int64)
            np.add.at(totals, same, batch.column(1).flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(totals)], ["key", "total"])

    counts = stored(aligned.select("keys", "times").mapInArrow(counted, "key long, total long").groupBy("key").agg(F.sum("total").alias("total")))
    second = F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second")
    highest = counts.groupBy(second).agg(F.max("total").alias("highest"))
    return counts.select("key", "total", second).join(highest, "second").select("key", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))


def token_alignment(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """The alignment of each text, and how usual its links are in all texts.

    Returns `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links with the most frequent
    partner of their second id), `count_sum` (the counts of all links' id pairs) and
    `groups_sha256`, one row for each input row; see `aligned_tokens`. Repeated rows count again, and
    an empty table gives an empty result.
    """
    aligned = stored(aligned_tokens(docs, tokenizers))
    counts = stored(pair_counts(aligned).withColumn("count_sum", F.col("total")))
    sums = keyed_sums(aligned, counts)
    discard(aligned)
    return sums.select("doc_id", *COUNTS, F.col("best").alias("n_best"), "count_sum", "groups_sha256")
