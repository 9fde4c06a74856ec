"""Text operators against plain versions of themselves, on small made-up documents."""

import random
import re
import time
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.language import identify
from shelfwise.llm.licenses import TEMPLATES, bigrams, license_notices
from shelfwise.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from shelfwise.llm.personal_data import PHONE, CARD, known_spans, luhn, named, personal_data, redact, words_before
from shelfwise.llm.repeated_passages import PassageSettings, sentences, without_repeated_passages
from shelfwise.llm.storage import BATCH_BYTES, stored
from shelfwise.llm.token_lengths import default_vocabulary, length_histogram, token_lengths

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, id string"


def table(spark, texts, start=0):
    return spark.createDataFrame([(i + start, t, "en", "a", len(t or ""), "x", "y") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t", "one", "one", "two words", "é ß 漢字   x", "a" * 50_000, "long text " * 20_000]


def components_of(sets, percent):
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_tasks_get_whole_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], ["rows", "size"])

    before = spark.conf.get(BATCH_BYTES)
    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = stored(texts.mapInArrow(sizes, "rows long, size long")).collect()
    assert sum(r["rows"] for r in found) == 2000 and max(r["size"] for r in found) < 10_000_000
    assert spark.conf.get(BATCH_BYTES) == before


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    rng = random.Random(words)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(60)) for _ in range(20)]
    for _ in range(120):  # copies of copies, with a few words changed
        new = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            new[rng.randrange(len(new))] = rng.choice("xyz")
        texts.append(" ".join(new).upper())
    docs = table(spark, texts + ODD)
    found = {r["id"]: r for r in near_duplicates(docs, settings=NearDuplicateSettings(words=words)).collect()}
    sets = {}
    for i, text in enumerate(texts + ODD):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in found.items()} == components_of(sets, 80)
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_licenses_match_the_coefficient(spark):
    texts = ["Intro line here.\nReleased under the MIT License!\nMore text.", "released UNDER the mit", "This work is licensed under the GNU\nGeneral Public License, version 3.", "nothing to see"]
    found = {(r["doc_id"], r["license"]): r["dice"] for r in license_notices(table(spark, texts + ODD)).collect()}
    assert found[0, "MIT"] == 1.0 and found[2, "GPL-3.0"] == 1.0 and not any(i > 2 for i, _ in found)
    a, b = set(bigrams(texts[1])), set(bigrams("Released under the MIT License."))
    assert found[1, "MIT"] == pytest.approx(2 * len(a & b) / (len(a) + len(b)))


def test_licenses_within_a_line(spark):
    texts = ["Copyright 2024 Example Authors. Released under the MIT License. See the file LICENSE for details.", "Some words first. This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/. And more words follow here, on and on."]
    found = [tuple(r) for r in license_notices(table(spark, texts)).orderBy("doc_id").collect()]
    assert [(i, name, n) for i, name, _, n in found] == [(0, "MIT", 1), (1, "MPL-2.0", 1)] and found[0][2] == 1.0


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(1)
    sentence = lambda: " ".join(str(rng.random()) for _ in range(11)).replace(".", "") + ". "
    passage = "".join(sentence() for _ in range(5))
    own = [[sentence(), sentence()] for _ in range(4)]
    texts = [a + passage + b for a, b in own[:3]] + ["".join(own[3])]
    rows = {r["doc_id"]: r for r in without_repeated_passages(table(spark, texts + ODD)).collect()}
    assert rows[0]["text"] == texts[0] and rows[3]["text"] == texts[3]
    assert [rows[i]["text"] for i in (1, 2)] == ["".join(own[1]), "".join(own[2])]
    assert rows[4]["text"] is None and len(rows) == len(texts) + len(ODD)
    assert all("".join(sentences(t or "")) == (t or "") for t in texts + ODD)


def test_passages_copied_from_mid_sentence_go(spark):
    rng = random.Random(6)
    words = lambda n: "".join(f"{rng.random()} ".replace(".", "") for _ in range(n))
    passage, short, loop = words(45) + "end. " + words(15), words(49), words(10) * 12
    own = [words(20) for _ in range(8)]
    texts = [own[0] + passage + own[1], own[2] + passage + own[3], own[4] + short + own[5], own[6] + short + own[7], loop]
    rows = {r["doc_id"]: r["text"] for r in without_repeated_passages(table(spark, texts)).collect()}
    assert rows[1] == own[2] + own[3] and all(rows[i] == texts[i] for i in (0, 2, 3))
    assert rows[4] == " ".join(loop.split()[:50]) + " "  # the first whole window


def test_each_template_is_reported_once_under_its_own_name(spark):
    texts = [f"Some words come first.\n{notice}\nOthers follow." for _, notice in TEMPLATES]
    found = [(r["doc_id"], r["license"], r["n_notices"]) for r in license_notices(table(spark, texts)).orderBy("doc_id").collect()]
    assert found == [(i, name, 1) for i, (name, _) in enumerate(TEMPLATES)]


def test_licenses_in_a_paragraph_of_many_lines(spark):
    lines = ["a line of a long list"] * 50_000
    begun = time.monotonic()
    found = license_notices(table(spark, ["\n".join(lines + ["Released under the MIT License."] + lines[:9])])).collect()
    assert [(r["license"], r["n_notices"]) for r in found] == [("MIT", 1)] and time.monotonic() - begun < 60


def without_repeats(texts, run_words, lone_words):
    """The texts without words that an earlier equal run already has, by looking at every run."""
    words = [re.findall(r"[^\t-\r ]+[\t-\r ]*", t) for t in texts]
    first, places = {}, []
    for i, own in enumerate(words):
        cuts = [k for k in range(len(own) + 1) if k in (0, len(own)) or own[k - 1].rstrip()[-1] in ".!?" or "\n" in own[k - 1]]
        spans = {(a, b) for x, a in enumerate(cuts) for b in cuts[x + 2 :] if run_words <= b - a} | {(a, a + lone_words) for a in range(len(own) - lone_words + 1)}
        for a, b in sorted(spans):
            run = tuple(w.strip().lower() for w in own[a:b])
            places.append((i, a, b, first.setdefault(run, (i, b))))
    gone = {(i, k) for i, a, b, (j, end) in places for k in range(a if i != j else max(a, end), b) if i != j or b > end}
    return ["".join(w for k, w in enumerate(own) if (i, k) not in gone) for i, own in enumerate(words)]


def test_repeated_passages_match_a_plain_search(spark):
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") + rng.choice(["", "", "", ".", "!", "\n"])
    texts = [" ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(60)]
    for _ in range(140):  # parts of earlier texts, put together anew
        parts = [(rng.choice(texts).split(" "), rng.randrange(20), rng.randint(1, 20)) for _ in range(3)]
        texts.append(" ".join(w for own, at, n in parts for w in own[at : at + n]))
    texts += texts[:10]
    found = {r["doc_id"]: r["text"] for r in without_repeated_passages(table(spark, texts), PassageSettings(run_words=6, lone_words=9)).collect()}
    want = without_repeats(texts, 6, 9)
    assert [found[i] for i in range(len(texts))] == want and sum(a != b for a, b in zip(texts, want)) > 50


def test_token_histogram_answers_totals(spark):
    docs = table(spark, ["hello world", "hello", "a longer text, with more words in it."] * 3 + ODD)
    lengths = [r["length"] for r in token_lengths(docs, default_vocabulary()).collect()]
    rows = length_histogram(token_lengths(docs, default_vocabulary())).collect()
    for r in rows:
        limit = r["length"]
        assert r["tokens_cut"] == sum(min(x, limit) for x in lengths)
        assert r["tokens_from"] == sum(x for x in lengths if x >= limit)
        assert r["quantile"] == pytest.approx(sum(x <= limit for x in lengths) / len(lengths))


def test_language_of_unseen_texts(spark):
    words = {"en": "the house and water with that which have from this", "de": "das haus und wasser mit dass welche haben von diese", "fr": "la maison et eau avec que laquelle avoir depuis cette"}
    rng = random.Random(2)
    text = lambda lang, n: " ".join(rng.choice(words[lang].split()) for _ in range(n))
    train = spark.createDataFrame([(text(l, 30), l) for l in words for _ in range(40)], "text string, lang string")
    wanted = [rng.choice(list(words)) for _ in range(60)]
    rows = [(i, text(l, 15), None, None, "host.example") for i, l in enumerate(wanted)] + [(100, None, "en", "de", None), (101, "12 34 !!", "en", None, None), (102, "zqxj wvkq xxzq jjqz qqqz " * 9, None, None, None)]
    found = {r["id"]: r for r in identify(spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string"), train).collect()}
    assert sum(found[i]["language"] == l for i, l in enumerate(wanted)) >= 57
    assert not any(found[i]["accepted"] for i in (100, 101, 102))


def test_rare_languages_and_those_of_long_texts_are_known(spark):
    words = {"en": "the house and water with that which have from this", "fi": "talo ja vesi kanssa joka olla tämä yksi kaksi", "sw": "nyumba na maji pamoja ambayo kuwa hii moja mbili"}
    rng = random.Random(4)
    text = lambda lang, n: " ".join(rng.choice(words[lang].split()) for _ in range(n))
    train = [(text("en", 20), "en") for _ in range(20_000)] + [(text("fi", 60), "fi"), (text("sw", 3000), "sw")]
    rows = [(i, text(lang, 20), None, None, None) for i, lang in enumerate(words)]
    found = identify(spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string"), spark.createDataFrame(train, "text string, lang string"))
    assert {r["id"]: r["language"] for r in found.collect()} == dict(enumerate(words))


# Made-up personal data in the forms that the library looks for.
PRIVATE = ["mail a.b+c@x-y.example.com, or a@b and @c.d", "ip 10.0.0.255 not 10.0.0.256 nor 1.2.3", "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (017) 555-7713. or +12", "x@y.z@q.r.s", "1.2.3.4.5.6.7.8"]


def test_fixed_forms_match_plain_patterns(spark):
    rng = random.Random(3)
    texts = PRIVATE + ["".join(rng.choice("ab1234567890.@-+ ()%") for _ in range(80)) for _ in range(3000)]
    for text in texts:
        want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m.group().split("."))]
        want += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := re.sub(r"\D", "", m.group())) <= 19 and luhn(d)]
        want += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(re.sub(r"\D", "", m.group())) <= 15]
        assert known_spans(text) == sorted(want), text


def test_contexts_reveal_unknown_identifiers(spark):
    # Made-up members: most numbers are IP addresses, one is in a form of its own.
    texts = [f"some words then login from 10.0.0.{i} today" for i in range(12)] + ["again a login from AB-77123456 today", "order of AB-99123456 today"] + PRIVATE + ODD
    docs = table(spark, texts)
    rows = {r["doc_id"]: r for r in personal_data(docs).collect()}
    assert rows[12]["spans"] == "ip:19:30" and rows[13]["spans"] == ""
    assert all(rows[i]["spans"] == named(known_spans(t or "")) for i, t in enumerate(texts) if i != 12)
    clean = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert clean[12] == "again a login from <IP> today" and clean[13] == texts[13] and redact(docs).columns == docs.columns


def test_contexts_may_start_a_line_anywhere(spark):
    # Made-up members after a long first line.
    intro = "words of an introduction " * 6
    texts = [f"{intro}\nlogin from 10.0.0.{i}" for i in range(12)] + [f"{intro}\nlogin from AB-77123456"]
    start = len(intro) + 12
    assert {r["doc_id"]: r["spans"] for r in personal_data(table(spark, texts)).collect()}[12] == f"ip:{start}:{start + 11}"
    assert words_before("x" * 100 + " to 5", 104) == ["to"] and words_before("a b " + "x" * 76 + " to 5", 84) == ["x" * 76, "to"]


def test_contexts_may_end_in_punctuation(spark):
    # Made-up members.
    starts = ["member id=", "reach me (", "write to <", "office phone:"]
    texts = [f"{before}10.0.0.{i}" for before in starts for i in range(8)] + [f"{before}AB77123456" for before in starts]
    found = {r["doc_id"]: r["spans"] for r in personal_data(table(spark, texts)).collect()}
    assert [found[32 + i] for i in range(4)] == [f"ip:{len(before)}:{len(before) + 10}" for before in starts]


@pytest.mark.parametrize("operator", [near_duplicates, license_notices, without_repeated_passages, personal_data, redact, lambda d: token_lengths(d, default_vocabulary())])
def test_empty_tables_and_repeated_rows(spark, operator):
    docs = table(spark, ODD)
    assert operator(docs.limit(0)).count() == 0
    odd = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert operator(odd).count() in (0, odd.count())


def test_long_words_and_blank_lines_take_linear_time(spark):
    # Made up for the test: a sequence without digits or spaces, and blank lines.
    notice = "Released under the MIT License."
    texts = ["ACGT" * 250_000 + " +49 170 1234567", notice + "\n" * 100_000 + "End"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    begun = time.monotonic()
    phones = {r["doc_id"]: r["n_phone"] for r in personal_data(docs).collect()}
    assert phones == {0: 1, 1: 0}
    assert {(r["doc_id"], r["license"], r["n_notices"]) for r in license_notices(docs).collect()} == {(1, "MIT", 1)}
    assert time.monotonic() - begun < 120
