"""Licence notices in texts, by the Dice coefficient over word bigrams.

Each run of neighbouring sentences or lines in a paragraph is normalised to words and compared with
the licence templates that its length allows: two sets of a and b bigrams cannot reach a coefficient t unless the
smaller holds at least t / (2 - t) of the larger. Everything is one Spark SQL projection, so texts
are never shuffled. Texts without any of the bigrams that a notice cannot lack are skipped. Bigrams that a text repeats count each time in its size, but once as common.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices as the licences ask authors to print them, and short forms in common use.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    # All BSD licences begin alike; the clause on names is in the longer one only.
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

COMMON = {"a", "and", "be", "by", "for", "from", "in", "is", "of", "or", "that", "the", "this", "to", "under", "with", "without", "you", "0", "2", "3", "4"}


def bigrams(text: str) -> list[str]:
    """The distinct pairs of neighbouring words, in lower case and without punctuation."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _telling(known: list[tuple[str, list[str]]], ratio: float) -> tuple[list[str], list[str]]:
    """Words and bigrams of which every text close to a template has at least one.

    Such a text has at least `ratio` of the template's bigrams, so it has one of any set that leaves
    fewer. Those with long words are taken, as they are rare in other texts.
    """
    words, needed = set(), set()
    for _, grams in known:
        fewest, own = int(len(grams) * (1 - ratio) + 1e-9) + 1, set()
        for word in sorted({w for g in grams for w in g.split()}, key=lambda w: (w in COMMON, -len(w), w)):
            if len(own) < fewest:
                words.add(word)
                own |= {g for g in grams if word in g.split()}
        needed |= own
    return sorted(w for w in words if not any(o in w for o in words - {w})), sorted(needed)


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licences that documents (`doc_id`, `text`) mention in sentences or lines close to a template.

    Returns `doc_id`, `license`, `dice` (of the closest template) and `n_notices` (different ones), one row
    for each document and licence. Of matches that overlap only the closest counts, whatever its licence; ties
    go to the first and shortest, then by name. Texts that are NULL, empty
    or shorter than two words have no notices; rows that share an id are one document.
    """
    known = [(name, bigrams(text)) for name, text in templates or TEMPLATES]
    ratio = least / (2 - least)
    fewest, most = max(1, min(len(g) for _, g in known) * ratio), max(len(g) for _, g in known) / ratio
    literal = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*[F.lit(g) for g in grams]).alias("grams")) for name, grams in known])
    words, grams = _telling(known, ratio)
    needed = r"(?:^|[ \n])(?:" + "|".join(g.replace(" ", r"[ \n]+") for g in grams) + r")(?:$|[ \n])"
    text = F.lower(F.col("text").cast("string"))
    words_of = lambda column: F.regexp_replace(column, r"[^\p{L}\p{N}\n]+", " ")
    # Looking for plain words first spares most texts the patterns.
    telling = reduce(Column.__or__, (text.contains(w) for w in words))
    likely = docs.where(F.when(telling, words_of(text).rlike(needed)))
    paragraphs = likely.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(text, r"\n[^\p{L}\p{N}]*\n")).alias("paragraph", "part")).where(words_of("part").rlike(needed))
    units = F.filter(F.transform(F.split("part", r"(?<=[.!?])[\"')\]]*\s+|\n"), lambda u: F.trim(F.regexp_replace(u, r"[^\p{L}\p{N}]+", " "))), lambda u: u != "")
    opens = F.flatten(F.transform("units", lambda u: F.transform(F.split(u, " "), lambda _, i: i == 0)))
    ends = F.concat(F.filter(F.transform(opens, lambda first, i: F.when(first, i)), lambda i: i.isNotNull()), F.array(F.size(opens)))
    cut = paragraphs.select("doc_id", "text_hash", "paragraph", units.alias("units")).withColumn("ends", ends).withColumn("words", F.split(F.array_join("units", " "), " "))
    # A run of n words has n - 1 bigrams, and each sentence has a word at least. Each start takes along only the words within reach.
    reach = int(most) + 1
    until = lambda a, i: F.filter(F.slice("ends", i + 2, F.lit(reach)), lambda b: (b - a - 1).between(fewest, most))
    starts = F.transform("ends", lambda a, i: F.struct(a.alias("start"), until(a, i).alias("until"), F.slice("words", a + 1, F.lit(reach)).alias("ahead")))
    near = cut.select("doc_id", "text_hash", "paragraph", F.inline(starts)).where(F.array_join("ahead", " ").rlike(needed))
    each = near.select("*", F.explode("until").alias("end")).withColumn("words", F.slice("ahead", F.lit(1), F.col("end") - F.col("start"))).where(F.array_join("words", " ").rlike(needed))
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1), lambda a, b: F.concat(a, F.lit(" "), b))
    sized = each.select("doc_id", F.struct("text_hash", "paragraph", "start", "end", F.xxhash64("words").alias("run")).alias("place"), F.explode(F.array(pairs)).alias("pairs"))
    fitting = F.filter(literal, lambda t: (F.size(t["grams"]) >= F.size("pairs") * ratio) & (F.size("pairs") >= F.size(t["grams"]) * ratio))
    scored = F.transform(fitting, lambda t: F.struct(t["license"].alias("license"), (F.size(F.array_intersect("pairs", t["grams"])) * 2 / (F.size("pairs") + F.size(t["grams"]))).alias("dice")))
    found = sized.select("doc_id", "place", F.inline(F.filter(scored, lambda s: s["dice"] >= least)))
    of_paragraph = found.groupBy("doc_id", "place.text_hash", "place.paragraph").agg(F.collect_set(F.struct((-F.col("dice")).alias("order"), "place.start", "place.end", "license", "dice", "place.run")).alias("hits"))
    best = F.filter("hits", lambda h: ~F.exists("hits", lambda o: (o["start"] < h["end"]) & (h["start"] < o["end"]) & (o < h)))
    return of_paragraph.select("doc_id", F.inline(best)).groupBy("doc_id", "license").agg(F.max("dice").alias("dice"), F.count_distinct("run").alias("n_notices"))
