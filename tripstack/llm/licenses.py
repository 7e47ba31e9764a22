"""Finds licence texts and notices in documents.

Official licence texts, file headers and short notices serve as templates.  Texts are compared
to them by the Dice coefficient over pairs of consecutive words, at every place and whatever the
line breaks.  The best passage for a template begins and ends at words that it shares with it,
next to words that it doesn't, so only such runs of words are compared.  A run of n pairs can't
reach a coefficient d with a template of m pairs unless they share d / (2 - d) * m, which rules out
most texts and templates before any run is formed.  All of it is Spark's own column functions.
"""

from __future__ import annotations

import pathlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence identifiers with the notices and texts that grant them.  Official texts and file headers are added from files.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
# The GNU licences and their versions, and the Creative Commons licences; each has the same notices but for its name.
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3")]
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _id, _kind, _version in GNU:
    TEMPLATES += [
        (_id, f"This work is licensed under the GNU {_kind} Public License, version {_version}."),
        (_id, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_kind} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."),
    ]
for _id, _kind in COMMONS.items():
    TEMPLATES += [(f"CC-{_id}-4.0", f"Licensed under CC {_id} 4.0."), (f"CC-{_id}-4.0", f"This work is licensed under a Creative Commons {_kind} 4.0 International License.")]
TEMPLATES += [(p.stem.split("_")[0], p.read_text()) for p in sorted((pathlib.Path(__file__).parent / "license_texts").glob("*.txt"))]
# Templates of more words are ruled out by the length of a text, not by its words.
LONG = 500
# Words that a licence's version follows.
VERSIONED = ["version", "v", "license", "by", "sa", "nc", "nd", "attribution", "sharealike", "noncommercial", "noderivatives"]


def _words(text: Column) -> Column:
    """Lower-case words and numbers, without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """Hashes of the pairs of consecutive words; a single word pairs with nothing."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))


def _version(words: Column) -> Column:
    """Hashes of the pairs that tell a notice's version.  One word hardly changes the coefficient, but here it is another licence."""
    told = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.when(a.isin(VERSIONED) & b.rlike("^[0-9]+$"), F.xxhash64(a, b)))
    return F.when(F.size(words) <= LONG, F.array_distinct(F.filter(told, lambda p: p.isNotNull()))).otherwise(F.array().cast("array<long>"))


def telling_words(templates: list[list[str]], dice: float) -> list[str]:
    """Words of which every passage that reaches ``dice`` with a template contains one.

    Such a passage shares at least dice / (2 - dice) of the template's pairs, so it is enough
    that the pairs without any of these words are fewer.  Long words come first, being rare.
    """
    told: list[str] = []
    for words in templates:
        pairs = set(zip(words, words[1:]))
        for word in sorted(set(words), key=lambda w: (w not in told, -len(w), w)):
            if sum(not {*p} & {*told} for p in pairs) < dice / (2 - dice) * len(pairs) - 1e-9:
                break
            told += [] if word in told else [word]
    return told


def _may_match(text: Column, templates: list[list[str]], dice: float) -> Column:
    """Whether a text is long enough for a long template, or has a telling word of a short one."""
    low, out = F.lower(text), F.lit(False)
    for word in telling_words([t for t in templates if len(t) <= LONG], dice):
        out = out | low.contains(word)
    for words in templates:
        if len(words) > LONG:
            # The shortest text that shares enough pairs: each takes at least its first word and a blank.
            first = sorted(len(a) + 1 for a, _ in set(zip(words, words[1:])))
            out = out | (F.length(text) >= sum(first[: int(dice / (2 - dice) * len(first))]))
    return out


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _runs(pairs: Column, template: Column, dice: float) -> Column:
    """Runs of a text's pairs that reach ``dice`` with a template: first and last place, pairs shared, coefficient."""
    m = F.size(template["pairs"])
    least = m * (dice / (2 - dice)) - 1e-9

    def edges(hits: Column) -> Column:
        """Stretches of shared pairs, each with its bounds and how many shared pairs come before them."""
        first = F.filter(F.transform(hits, lambda x, j: F.struct(x.alias("at"), j.alias("n"))), lambda h: (h["n"] == 0) | (F.get(hits, h["n"] - 1) != h["at"] - 1))
        last = F.filter(F.transform(hits, lambda x, j: F.struct(x.alias("at"), j.alias("n"))), lambda h: (h["n"] == F.size(hits) - 1) | (F.get(hits, h["n"] + 1) != h["at"] + 1))
        return F.zip_with(first, last, lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def bounds(stretches: Column) -> Column:
        # A stretch at either end must outweigh the gap next to it, or the run is better without it.
        def worth(s: Column, gap: Column) -> Column:
            held = s["b"]["n"] - s["a"]["n"] + 1
            return (held >= least) | F.coalesce((2 - dice) * held >= dice * gap, F.lit(False))

        begins = F.filter(stretches, lambda s, j: worth(s, F.get(stretches, j + 1)["a"]["at"] - s["b"]["at"] - 1))
        ends = F.filter(stretches, lambda s, j: worth(s, s["a"]["at"] - F.get(stretches, j - 1)["b"]["at"] - 1))
        return _let(ends, lambda ends: F.flatten(F.transform(begins, lambda s: F.transform(F.filter(ends, lambda e: fits(s["a"], e["b"])), lambda e: compared(s["a"], e["b"])))))

    def fits(a: Column, b: Column) -> Column:
        return (b["n"] - a["n"] + 1 >= least) & (b["at"] - a["at"] - b["n"] + a["n"] <= m * (2 / dice - 2) + 1e-9)

    def compared(a: Column, b: Column) -> Column:
        both = F.size(F.array_intersect(F.slice(pairs, a["at"] + 1, b["at"] - a["at"] + 1), template["pairs"]))
        other = b["at"] - a["at"] - b["n"] + a["n"]
        return F.struct(both.alias("both"), (2 * both / (m + both + other)).alias("dice"), (a["at"] - b["at"]).alias("brevity"), template["license"].alias("license"), a["at"].alias("first"), b["at"].alias("last"))

    places = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(template["pairs"], p), i)), lambda i: i.isNotNull())
    alike = F.filter(_let(_let(places, edges), bounds), lambda r: r["dice"] >= dice)
    return F.filter(alike, lambda r: F.size(F.array_except(template["version"], F.slice(pairs, r["first"] + 1, r["last"] - r["first"] + 1))) == 0)


def _best_apart(runs: Column) -> Column:
    """The runs that share most with their template, without those that overlap a better one."""
    best = F.sort_array(runs, asc=False)
    overlaps = lambda r: lambda k: (k["first"] <= r["last"]) & (r["first"] <= k["last"])
    return F.aggregate(best, F.slice(best, 1, 0), lambda kept, r: F.when(F.exists(kept, overlaps(r)), kept).otherwise(F.concat(kept, F.array(r))))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, dice: float = 0.85) -> DataFrame:
    """The licences that each document names or quotes: doc_id, license, dice and the passage's line.

    ``docs`` has doc_id and text.  A passage may lie anywhere in a text, within a line or over
    several, and matches if its coefficient with a template reaches ``dice`` and it names the version that a
    notice names.  Where passages
    overlap, the one that shares most words with its template holds, and of equal ones the licence
    last in the alphabet.  ``line`` is where the passage begins, counted from 1, or 0 where it
    makes up a whole text of several lines.  Null and empty texts match nothing.
    """
    templates = templates or TEMPLATES
    known = docs.sparkSession.createDataFrame(templates, "license string, text string").select("license", _words(F.col("text")).alias("words"))
    may_match = _may_match(F.col("text"), [k.words for k in known.collect()], dice)
    known = known.select("license", F.array_distinct(_pairs(F.col("words"))).alias("pairs"), _version(F.col("words")).alias("version"))
    known = known.agg(F.collect_list(F.struct("license", "pairs", "version")).alias("known"), F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("known_pairs"))
    found = docs.where(may_match).select(F.col("doc_id").cast("long").alias("doc_id"), "text", _pairs(_words(F.col("text"))).alias("pairs"))
    found = found.crossJoin(F.broadcast(known)).withColumn("shared", F.array_intersect("pairs", "known_pairs"))
    enough = lambda k: F.size(F.array_intersect("shared", k["pairs"])) >= F.size(k["pairs"]) * (dice / (2 - dice)) - 1e-9
    long_enough = lambda k: F.size("shared") >= F.size(k["pairs"]) * (dice / (2 - dice)) - 1e-9
    likely = F.filter("known", lambda k: F.when(long_enough(k), enough(k)).otherwise(False))
    runs = F.flatten(F.transform(likely, lambda k: _runs(F.col("pairs"), k, dice)))
    found = found.select("doc_id", "text", F.size("pairs").alias("n"), F.explode(_let(runs, _best_apart)).alias("run"))
    # Words before the end of each line; a passage begins in the first line that ends behind its first word.
    lines = F.split("text", "\n", -1)
    sizes = F.transform(lines, lambda l: F.size(F.filter(_words(l), lambda w: w != "")))
    start = F.struct(F.lit(0).alias("words"), F.lit(1).alias("line"))
    step = lambda s, n: F.struct((s["words"] + n).alias("words"), (s["line"] + (s["words"] + n <= F.col("run.first")).cast("int")).alias("line"))
    line = F.aggregate(sizes, start, step)["line"]
    whole = (F.size(lines) > 1) & (F.col("run.first") == 0) & (F.col("run.last") == F.col("n") - 1)
    return found.select("doc_id", "run.license", "run.dice", F.when(whole, 0).otherwise(line).alias("line"))
