"""Likelihoods, token alignment and spelling variants against plain versions of themselves.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256
from time import process_time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.alignment import _pieces, common_ends, default_tokenizers, group_texts, token_alignment
from shelfwise.llm.keyed_sums import keyed_sums
from shelfwise.llm.lattice import Subwords, default_subwords, edge_hashes, expected_uses, gathered, read_subwords, subword_scores, text_likelihoods
from shelfwise.llm.spelling import SpellingSettings, spelling_forms
from shelfwise.llm.storage import stored

DOCS = "doc_id long, text string, lang string, keys string, total int"
ODD = ["", None, " \n\t ", "ＡＢＣ ▁ \x00 é", "a" * 3000, "<s> <|endoftext|> </s>", "tabs\t\tand  spaces \n\n end ", "naïve  👍🏽 naïve"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(texts)], DOCS)


def subwords(weights):
    own = {bytes([i]): 1e-6 for i in range(256)} | weights
    hashes = np.array([edge_hashes(np.frombuffer(t, np.uint8)[:, None], len(t))[-1][0, 0] for t in own])
    return own, Subwords(hashes, np.log(list(own.values())), max(map(len, own)))


def splits(word, weights):
    if not word:
        yield []
    for k in range(1, len(word) + 1):
        if word[:k] in weights:
            yield from ([word[:k], *rest] for rest in splits(word[k:], weights))


def test_lattice_sums_all_segmentations():
    weights, model = subwords({b" th": 0.1, b"e": 0.2, b"the": 0.05, b"he": 0.1, b" ": 0.1, b"re": 0.1, b"r": 0.05})
    words = [b" the", b" there", b" e", b" ", b" thethe"]
    likely = [sum(math.prod(weights[p] for p in s) for s in splits(w, weights)) for w in words]
    assert np.allclose(subword_scores(words, [model])[0], np.log(likely))
    uses = Counter()
    for word, whole in zip(words, likely):
        for s in splits(word, weights):
            for piece in s:
                uses[piece] += math.prod(weights[p] for p in s) / whole
    assert np.allclose(expected_uses(words, model), [uses[p] for p in weights])


def test_existing_subwords_hold_every_byte():
    model = read_subwords(default_subwords())
    assert np.isclose(np.exp(model.weights).sum(), 1) and len(np.unique(model.hashes)) == len(model.hashes) > 30000
    assert np.isfinite(subword_scores([b" \xff\x00"], [model])).all()


def test_likelihoods_of_known_texts(spark):
    rng = random.Random(3)
    syllables = ["ka", "to", "mi", "ren", "so"]
    texts = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(60)) for _ in range(60)] + ODD
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 3"))
    found = {r["doc_id"]: r for r in text_likelihoods(docs, F.col("doc_id") % 5 == 1, default_subwords()).collect()}
    assert len(found) == len(texts)
    train, tokens = Counter(), {}
    for i, text in enumerate(texts):
        tokens[i] = [*(w for w in (text or "").encode().lower().split()), b""]
        if i % 5 != 1:
            train.update(tokens[i] * (2 if i == 3 else 1))
    n, v = sum(train.values()), len(train)
    for i, row in found.items():
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens[i]), sum(w in train for w in tokens[i]), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((train[w] + 1) / (n + v + 1)) for w in tokens[i]))
        assert math.isfinite(row["score"]) and row["score"] < 0
    held_out = [r for i, r in found.items() if i % 5 == 1 and i < 60]
    noise = documents(spark, texts[:60] + ["xq zzv qqj wvx " * 15])
    strange = text_likelihoods(noise, F.col("doc_id") == 60, default_subwords()).where("doc_id = 60").first()
    assert strange["score"] < min(r["score"] for r in held_out)


def test_word_probabilities_add_up_to_at_most_one(spark):
    docs = documents(spark, ["a b a", "b c", "a"] + [f"{c}" for c in "abcdefgh"])
    scores = text_likelihoods(docs, F.col("doc_id") > 2, default_subwords()).where("doc_id > 2").collect()
    assert sum(10 ** r["score"] for r in scores) < 1


def test_keyed_sums_of_frequent_and_rare_keys(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([1, 1, 1, *range(2, 40)]) for _ in range(rng.randint(0, 30))]) for i in range(50)]
    total = Counter(k for _, keys in rows for k in keys)
    lists = [(i, sorted(set(keys)), [keys.count(k) for k in sorted(set(keys))]) for i, keys in rows] + [(50, None, None), (51, [99], [3])]
    frame = spark.createDataFrame(lists, "id long, keys array<long>, times array<long>")
    values = stored(spark.createDataFrame([(k, n, k * 10**15, k / 3) for k, n in total.items()], "key long, total long, whole long, part double"))
    for frequent in (1, 10, 1000):
        found = {r["id"]: (r["whole"], r["part"]) for r in keyed_sums(frame, values, frequent).collect()}
        assert len(found) == 52 and found[50] == found[51] == (0, 0)
        for i, keys in rows:
            assert found[i][0] == sum(keys) * 10**15 and found[i][1] == pytest.approx(sum(keys) / 3)


def test_common_ends_in_pieces_of_any_size():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(rng.integers(1, 60, rng.integers(0, 40))) for _ in range(2))
        for piece in (1, 2, 7, 1000):
            ours, theirs = common_ends(a, b, piece)
            assert a[ours].tolist() == b[theirs].tolist() == np.intersect1d(a, b).tolist()


def test_words_are_gathered_from_small_batches():
    """Rows stay in order; only words of many bytes end a batch early."""
    small = [pa.record_batch({"word": [f"{i}-{k}".encode() for k in range(10_000)]}) for i in range(20)]
    joined = list(gathered(iter(small)))
    assert [len(b) for b in joined] == [70_000, 70_000, 60_000]
    assert pa.Table.from_batches(joined).equals(pa.Table.from_batches(small))
    long = [pa.record_batch({"word": [b"a" * 5_000_000]})] * 3
    assert [len(b) for b in gathered(iter(long))] == [2, 1]


def test_group_texts_are_cheaper_than_formatting_each_id():
    ids = np.random.default_rng(1).integers(0, 50_000, 1_000_000)
    every, stop = np.arange(len(ids)), np.array([len(ids)])
    group_texts(ids[:1], ids[:1], every[:1], every[:1], stop // len(ids), stop // len(ids))
    begun = process_time()
    text = group_texts(ids, ids, every, every, stop, stop)[0]
    own = process_time() - begun
    begun = process_time()
    plain = [ids.astype("S5") for _ in range(2)][0]
    assert own < process_time() - begun
    assert text == b";".join(t + b"|" + t for t in plain.tolist())


def test_alignment_groups_and_counts(spark):
    files = default_tokenizers()
    texts = ["The ship's crew reached Narvik in 1923.", "The ship reached Narvik, the crew didn't.", *ODD]
    found = {r["doc_id"]: r for r in token_alignment(documents(spark, texts), files).collect()}
    first = Tokenizer.from_file(files.byte_level)
    first.encode_special_tokens = True
    with open(files.pieces, "rb") as file:
        second = _pieces(file.read())
    links, groups = {}, {}
    for i, text in enumerate(texts):
        links[i], groups[i] = [], []
        if not text or "▁" in text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        ends = [np.cumsum(sizes) for sizes in (_sizes(first, a), [len(second.tokens[t]) for t in b])]
        at = {int(e): k for k, e in enumerate(ends[0])}
        last_a = last_b = 0
        for k, end in enumerate(ends[1].tolist()):
            if end in at:
                links[i].append((a[at[end]], b[k]))
                groups[i].append(",".join(map(str, a[last_a : at[end] + 1])) + "|" + ",".join(map(str, b[last_b : k + 1])))
                last_a, last_b = at[end] + 1, k + 1
        assert (found[i]["n_a"], found[i]["n_b"]) == (len(a), len(b))
    counts = Counter(link for own in links.values() for link in own)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, row in found.items():
        assert row["n_groups"] == row["n_links"] == len(links[i])
        assert row["n_best"] == sum(counts[k] == best[k[1]] for k in links[i]) and row["count_sum"] == sum(counts[k] for k in links[i])
        assert row["groups_sha256"] == (sha256(";".join(groups[i]).encode()).hexdigest() if groups[i] else "")


def _sizes(tokenizer, ids):
    """Bytes of each byte-level token: one for each letter that stands for a byte."""
    return [len(tokenizer.id_to_token(i)) for i in ids]


@pytest.mark.parametrize("blocks", [1 << 22, 5000])
def test_spelling_forms_against_all_pairs(spark, blocks):
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 7))): rng.choice([1, 3, 4, 7, 15, 40]) for _ in range(150)} | {"ab" * 40: 9, "ab" * 40 + "a": 3}
    texts = [" ".join(w if rng.random() < 0.5 else w.replace("a", "A") for w, n in words.items() for _ in range(n)), None, "", "12 - ?"]
    found = {r["word"]: tuple(r)[1:] for r in spelling_forms(documents(spark, texts), SpellingSettings(blocks=blocks)).collect()}
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: sorted((v for v in kept if near(w, v)), key=lambda v: (-kept[v], v)) for w in kept}
    form = {w: vs[0] if vs and kept[vs[0]] >= 2 * kept[w] else None for w, vs in around.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert found == {w: (form[w], root(w), kept[w], len(around[w]), kept.get(form[w])) for w in kept}


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert text_likelihoods(empty, F.lit(False), default_subwords()).count() == 0
    assert token_alignment(empty, default_tokenizers()).count() == 0
    assert spelling_forms(empty).count() == 0
