"""Each operator against a plain version of what it computes, over rows built here."""

import collections
import functools
import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tests.llm.corpus import corpus, texts
from tripstack.llm import benchmark_leaks, fingerprints, language_model, licenses, mixing, similarity_join, tables, text, token_counts, toxicity, url_filter
from tripstack.llm.repeated_passages import remove_repeats
from tripstack.llm.tables import components


def words(text):
    return (text or "").encode().split()


def smallest_reachable(nodes, links):
    top = {n: n for n in nodes}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(50, 60), (60, 55), (7, 7)]
    found = spark.createDataFrame(links, "a long, b long").transform(components).collect()
    assert dict(map(tuple, found)) == smallest_reachable({x for a, b in links for x in (a, b)}, links)


def test_components_of_links_in_many_batches(spark):
    r = random.Random(3)
    links = [(r.randrange(4000), r.randrange(4000)) for _ in range(2500)] + [(k, k + 1) for k in range(5000, 5300)]
    links = [(a, b) for a, b in links if a != b]
    found = spark.createDataFrame(links, "a long, b long").repartition(9).transform(components).collect()
    assert dict(map(tuple, found)) == smallest_reachable({x for a, b in links for x in (a, b)}, links)


def test_links_of_one_batch_need_no_rounds(spark, monkeypatch):
    names, write = [], tables.saved
    monkeypatch.setattr(tables, "saved", lambda df, name: (names.append(name), write(df.coalesce(1), name))[1])
    found = components(spark.createDataFrame([(k, k + 1) for k in range(300)], "a long, b long")).collect()
    assert {r.component for r in found} == {0} and len(found) == 301
    assert len(names) == 2


def test_few_texts_take_little_memory_to_hash(monkeypatch):
    monkeypatch.setattr(text, "_tables", [])
    short, long = (text.Words(pa.array([x], pa.binary())).hashes for x in (b"one two", b"one two " * 500))
    assert long[:2].tolist() == short.tolist()
    assert sum(x.nbytes for x in text._tables) <= 16 * 2 * 4000


def test_sketches_are_as_long_as_their_texts_need():
    assert [8 * similarity_join._sketch(np.arange(n, dtype=np.uint64)).nbytes for n in (1, 256, 300, 5000)] == [512, 512, 1024, 16384]


@pytest.mark.parametrize("cell", [3, 1000])
def test_similar_groups_lose_no_link(spark, monkeypatch, cell):
    monkeypatch.setattr(similarity_join, "CELL", cell)
    sets = {}
    for k, t in texts().items():
        w = [x.lower() for x in words(t)]
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert 0 < len(links)
    group = smallest_reachable(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_groups(corpus(spark)).collect()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}


@pytest.fixture
def row_counts(monkeypatch):
    """How many rows the similarity join's intermediate tables have."""
    found, write = {}, similarity_join.saved
    monkeypatch.setattr(similarity_join, "saved", lambda df, name: (out := write(df, name), found.update({name: out.count()}))[0])
    return found


def with_passage(spark, n):
    """Made-up texts that share a passage and nothing else."""
    return corpus(spark, {k: " ".join([*(f"w{k}x{i}" for i in range(60)), *(f"shared{i}" for i in range(20))]) for k in range(n)})


def test_large_regions_keep_only_possible_partners(spark, monkeypatch, row_counts):
    monkeypatch.setattr(similarity_join, "CELL", 3)
    monkeypatch.setattr(similarity_join, "SCREENED", 1, raising=False)
    found = similarity_join.similar_groups(with_passage(spark, 24).repartitionByRange(24, "doc_id")).collect()
    assert all(r.doc_id == r.component_id for r in found)
    assert row_counts["gathered"] > 3 and row_counts["merged"] == 0


def test_widespread_passages_are_known_from_all_texts(spark, row_counts):
    similarity_join.similar_groups(with_passage(spark, 40).coalesce(1))
    assert row_counts["gathered"] == 0


def test_one_of_each_keeps_one_of_repeated_rows(spark):
    docs = corpus(spark, {1: "a b c d e f", 2: "A B C D E F", 3: "other words", 4: None})
    left = similarity_join.one_of_each(docs.union(docs.where("doc_id = 3")))
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


def test_remove_repeats(spark):
    held = {k: words(t) for k, t in texts().items()}
    runs = collections.Counter(tuple(w[i : i + 35]) for w in held.values() for i in range(len(w) - 34))
    expected = {}
    for k, w in held.items():
        gone = {j for i in range(len(w) - 34) if runs[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[k] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    assert any(n for _, n, _ in expected.values())
    found = remove_repeats(corpus(spark)).select("rest.doc_id", "n_words", "n_removed", "kept").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_language_model_counts_and_probabilities(spark):
    rows = {r.doc_id: r for r in language_model.score_texts(corpus(spark), F.col("doc_id") % 4 == 2).collect()}
    tokens = {k: [*(w.lower() for w in words(t)), None] for k, t in texts().items()}
    count = collections.Counter(w for k, ws in tokens.items() if k % 4 != 2 for w in ws)
    total = sum(count.values())
    assert rows.keys() == tokens.keys()
    for k, ws in tokens.items():
        r = rows[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k % 4 == 2, len(ws), sum(w in count for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws))
        assert r.score < 0


def plain_context_tree(data, depth, least):
    """Probabilities of the next byte under context-tree weighting, from dictionaries of counts."""
    counts, longer = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)
    for text in data:
        padded = b"\n" * depth + text
        for i in range(depth, len(padded)):
            node = 1
            for bit in f"{padded[i]:08b}":
                for d in range(depth + 1):
                    counts[padded[i - d : i], node][int(bit)] += 1
                    if d:
                        longer[padded[i - d + 1 : i], node].add(padded[i - d : i])
                node = 2 * node + int(bit)
    log_kt = lambda n0, n1: math.lgamma(n0 + 0.5) + math.lgamma(n1 + 0.5) - math.log(math.pi) - math.lgamma(n0 + n1 + 1)

    @functools.cache
    def weighted(context, node):
        alone = log_kt(*counts[context, node])
        return alone if len(context) == depth else np.logaddexp(alone, sum(weighted(c, node) for c in longer[context, node])) - math.log(2)

    def probability(before, byte):
        out, node = 1.0, 1
        for bit in f"{byte:08b}":
            one, rest = 0.0, 1.0
            for d in range(depth + 1):
                context = before[len(before) - d :]
                if (context, node) not in counts or d > 1 and sum(counts[context, node]) < least:
                    break
                n0, n1 = counts[context, node]
                own = 1.0 if d == depth else math.exp(log_kt(n0, n1) - math.log(2) - weighted(context, node))
                one, rest = one + rest * own * (n1 + 0.5) / (n0 + n1 + 1), rest * (1 - own)
            one += rest / 2
            out *= one if bit == "1" else 1 - one
            node = 2 * node + int(bit)
        return out

    return probability


def test_language_model_scores_equal_a_plain_context_tree(spark):
    held = {k: t for k, t in texts().items() if t and len(t) < 400 and t.isascii()}
    rows = {r.doc_id: r.score for r in language_model.score_texts(corpus(spark, held), F.col("doc_id") % 4 == 2).collect()}
    streams = {k: b" ".join(w.lower() for w in words(t)) + language_model.END for k, t in held.items()}
    depth = language_model.DEPTH
    probability = plain_context_tree([s for k, s in streams.items() if k % 4 != 2], depth, language_model.LEAST_SEEN)
    for k in list(streams)[:40]:
        padded = b"\n" * depth + streams[k]
        expected = sum(math.log10(probability(padded[i - depth : i], padded[i])) for i in range(depth, len(padded)))
        assert rows[k] == pytest.approx(expected, rel=2e-3)  # the model keeps odds as half-precision numbers


def test_language_model_spreads_all_probability(spark):
    model = language_model.train(spark.createDataFrame([(b"abra cadabra",), (b"abba",)], "text binary"))
    for context in (b"\n\n\n\n\n", b" abra", b"zzzab"):
        before = int.from_bytes(context, "big") << 8
        assert (10 ** model.log10(np.arange(256, dtype=np.uint64) | np.uint64(before))).sum() == pytest.approx(1)


def test_fingerprints(spark):
    held = {k: t or "" for k, t in texts().items()}
    order = sorted(held, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    prints = {}
    for r in fingerprints.fingerprint(corpus(spark)).collect():
        t, n = held[r.doc_id], held[following[r.doc_id]]
        edited = t[: len(t) - len(t) // 2] + n[: len(t) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(t, r.fingerprint) == r.fingerprint and 0 <= r.near_next <= 1
    assert len(set(prints.values())) > 60


def test_fingerprints_do_not_depend_on_the_ranges(spark, monkeypatch):
    whole = sorted(map(tuple, fingerprints.fingerprint(corpus(spark)).collect()))
    monkeypatch.setattr(fingerprints, "GROUP_BYTES", 20_000)
    assert sorted(map(tuple, fingerprints.fingerprint(corpus(spark)).collect())) == whole


def test_fingerprints_cover_tables(spark):
    r = random.Random(1)
    table = lambda: ("name | size\n" + "\n".join(f"{r.choice('bcdfg')}{r.randrange(10**6)} | {r.randrange(10**6)}" for _ in range(40))).encode()
    one, other = table(), table()
    changed = one[: len(one) // 2] + other[len(other) // 2 :]
    a, b, c = fingerprints.signature_sets([one, other, changed])
    assert len(a) > 15 and fingerprints.likeness(a, b) < 0.1 and 0.15 < fingerprints.likeness(a, c) < 0.6
    # A text's fingerprint doesn't depend on the texts around it.
    assert all((fingerprints.signature_sets([t])[0] == s).all() for t, s in zip((one, other, changed), (a, b, c)))
    common = lambda x, y: len(set(x.tolist()) & set(y.tolist())) / len(set(x.tolist()) | set(y.tolist()))
    assert fingerprints.likeness(a, c) == common(a, c)


def test_token_counts_equal_a_tokenizers(spark):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *((f"<0x{k:02X}>", -1.0) for k in range(256)), *vocabulary.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex("[ \\t-\\r]+"), "removed"), pre_tokenizers.Metaspace("▁", "always", False)])
    held = texts() | {200: "日本語 𝄞𝄞 ж", 201: "aaaaaaaaaaaaaaaa"}
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(corpus(spark, held)).collect()}
    assert found == {k: len(tokenizer.encode(t or "").ids) for k, t in held.items()}


def test_licenses(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    held = {1: f"some text\n{notice.upper()}\nmore", 2: licenses.TEMPLATES[2][1].replace(", ", ",\n"), 3: "the license of poets", 4: None, 5: "", 6: "released under the mit license"}
    found = {(r.doc_id, r.license, r.line) for r in licenses.find_licenses(corpus(spark, held)).collect()}
    assert found == {(1, "Apache-2.0", 2), (2, "MIT", 0), (6, "MIT", 1)}


def test_licenses_that_differ_in_a_word(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    commons = "This work is licensed under a Creative Commons {} International License."
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", gnu.format("General", 2): "GPL-2.0", gnu.format("General", 3): "GPL-3.0",
        gnu.format("Affero General", 3): "AGPL-3.0", gnu.format("Lesser General", 3): "LGPL-3.0", gnu.format("General", 1): None,
        commons.format("Attribution-ShareAlike 4.0"): "CC-BY-SA-4.0", commons.format("Attribution-NonCommercial 4.0"): "CC-BY-NC-4.0", commons.format("Attribution 4.0"): "CC-BY-4.0",
        commons.format("Attribution 3.0"): None, "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under the Apache License, Version 1.1.": None,
    }
    held = {k: f"A note on tables.\n{text}\nThe end of it." for k, text in enumerate(notices)}
    found = [(r.doc_id, r.license) for r in licenses.find_licenses(corpus(spark, held)).collect()]
    assert sorted(found) == [(k, name) for k, name in enumerate(notices.values()) if name]


def test_licenses_equal_a_search_of_every_passage(spark):
    r = random.Random(2)
    templates = [("one", "alpha beta gamma delta epsilon zeta eta theta"), ("two", "alpha beta kappa"), ("three", "lorem ipsum dolor sit amet version 2 consectetur")]
    pool = " ".join(text for _, text in templates).split()
    held = {}
    for k in range(120):
        text = r.choice(templates)[1].split()
        for _ in range(r.randrange(3)):
            text[r.randrange(len(text))] = r.choice([*pool, "3"])
        held[k] = " ".join([*r.choices(pool, k=r.randrange(6)), *text, *r.choices(pool, k=r.randrange(6))])
    pairs = lambda w: set(zip(w, w[1:]))
    best = {}
    for k, text in held.items():
        w = text.split()
        for name, template in templates:
            t = pairs(template.split())
            needed = {("version", "2")} & t
            passages = (pairs(w[i:j]) for i in range(len(w)) for j in range(i + 2, len(w) + 1))
            top = max((2 * len(p & t) / (len(p) + len(t)) for p in passages if needed <= p), default=0)
            if top >= 0.85:
                best[k] = max(best.get(k, 0), top)
    found = collections.defaultdict(float)
    for row in licenses.find_licenses(corpus(spark, held), templates).collect():
        found[row.doc_id] = max(found[row.doc_id], row.dice)
    assert 20 < len(best) < 110 and found.keys() == best.keys()
    assert all(found[k] <= best[k] + 1e-9 for k in best)


def test_licenses_at_every_place(spark):
    official = {(name, len(text) > 1000): text for name, text in licenses.TEMPLATES}
    mit = "The MIT License\n\nCopyright (c) 2001 A. Nobody\n\n" + official["MIT", True]
    header = next(text for name, text in licenses.TEMPLATES if name == "GPL-3.0" and "ABSOLUTELY" not in text and "WITHOUT ANY WARRANTY" in text)
    code = "\n".join(f"int f{k}(int a) {{ return a * {k} + g{k}(a); }}" for k in range(300))
    notice = "This is a parser for tables. It is released under the MIT License. See the manual for more."
    twice = "Licensed under CC BY 4.0.\nLicensed under CC BY 4.0."
    held = {1: mit, 2: f"{mit}\n{code}", 3: header, 4: f"# x.c\n# {header}\n{code}".replace("\n", "\n * "), 5: notice, 6: f"{code}\n{notice}\n{code}", 7: twice, 8: code, 9: official["GPL-3.0", True], 10: official["BSD-2-Clause", True]}
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(corpus(spark, held)).collect())
    assert found == [(1, "MIT"), (2, "MIT"), (3, "GPL-3.0"), (4, "GPL-3.0"), (5, "MIT"), (6, "MIT"), (7, "CC-BY-4.0"), (7, "CC-BY-4.0"), (9, "GPL-3.0"), (10, "BSD-2-Clause")]


def test_benchmark_leaks_finds_paraphrases(spark):
    held = {k: t for k, t in texts().items() if k < 60}
    item = held[next(k for k, t in held.items() if len(t.split()) == 40)].split()
    changed = [w for k, w in enumerate(item) if k % 9] + ["indeed"]
    docs = {1: " ".join(["before"] * 50 + item + ["after"] * 50), 2: " ".join(changed), 3: " ".join(reversed(item)), 4: None, 5: ""}
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(corpus(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}


def test_benchmark_leaks_weighs_words_by_all_documents(spark):
    n = 30_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "common rare").otherwise("common").cast("binary").alias("text"))
    weights = benchmark_leaks.inverse_frequencies(docs)
    held = weights[weights < weights.max()]
    assert sorted(held) == pytest.approx([0.1, math.log((1 + n) / (0.5 + n / 3))])


def test_url_rules(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]
    urls = {"http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"), "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "x://b.com/de/1": ("b.com", "/de/1", "com/de/", "block"), "x://b.com?/de/": ("b.com", "", None, "allow"), "b.com/de/": ("", "", None, "allow"), None: ("", "", None, "allow")}
    urls |= {f"http://h{k}.example.org/en/{k}": (f"h{k}.example.org", f"/en/{k}", *(("example.org/en/1", "block") if str(k)[0] == "1" else ("org/", "allow"))) for k in range(2000)}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == list(urls.values())


def test_cascade_is_exact_where_one_filter_is_not(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("h"))
    inside, outside = keys.where("pmod(h, 5) = 0"), keys.where("pmod(h, 5) > 0")
    levels = url_filter.build_cascade(inside, outside)
    h = np.array([r.h for r in keys.collect()], dtype=np.int64)
    assert len(levels) > 1 and (url_filter.listed(h.view(np.uint64), levels) == (h % 5 == 0)).all()


def test_raking_meets_all_marginals(spark):
    tokens = np.array([[900.0, 50], [30, 20], [0, 5]])
    raked = mixing.rake(tokens, [np.array([0.5, 0.3, 0.2]), np.array([0.4, 0.6])])
    assert raked.sum(axis=1) == pytest.approx([0.5, 0.3, 0.2]) and raked.sum(axis=0) == pytest.approx([0.4, 0.6])
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").alias("source"), F.lit("en").alias("lang"))
    drawn = mixing.mix(docs, {"source": {"big": 0.5}, "lang": {"en": 1.0}}, F.lit(1), fraction=0.5)
    shares = dict(map(tuple, drawn.groupBy("source").agg(F.sum("mix_copies")).collect()))
    assert shares["big"] == pytest.approx(10_000, rel=0.05) and shares[None] == pytest.approx(10_000, rel=0.05)


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults in made-up texts.
    rows = [(k, f"{t} you {['blorp', 'snarg'][k % 2]} thing" if k % 3 == 0 else t, int(k % 3 == 0)) for k, t in enumerate(t for s in range(8) for t in texts(s).values() if t)]
    data = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = toxicity.fit(data.where("doc_id % 5 > 0"))
    found = toxicity.score(data.where("doc_id % 5 = 0"), weights).select("row.label", "score").collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in found]) > 0.95


def test_empty_tables(spark):
    none = corpus(spark).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    rules = spark.createDataFrame([], "rule string, verdict string")
    for found in (
        similarity_join.similar_groups(none), remove_repeats(none), language_model.score_texts(none, F.lit(True)),
        fingerprints.fingerprint(none), token_counts.count_tokens(none), licenses.find_licenses(none),
        benchmark_leaks.find_leaks(none, items), mixing.mix(none, {"lang": {"en": 1.0}}, F.lit(1)),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules),
        toxicity.score(none, toxicity.fit(none.withColumn("label", F.lit(1)))),
    ):
        assert found.count() == 0
