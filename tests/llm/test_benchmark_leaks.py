"""Benchmark items copied into longer texts, against a search for their words one after the other."""

import random

import pandas as pd

from tests.llm.corpus import texts
from tripstack.llm import benchmark_leaks

LENGTHS = (8, 10, 13, 16, 20, 33, 60)


def copies():
    """Items cut from made-up texts, and documents that hold one each between the words of another text."""
    r = random.Random(4)
    long = [t.split() for seed in range(12) for k, t in texts(seed).items() if k < 60 and len(t.split()) == 200]
    items, docs = {}, {}
    for k in range(60 * len(LENGTHS)):
        source, host = r.sample(long, 2)
        n = LENGTHS[k % len(LENGTHS)]
        at, to = r.randrange(len(source) - n), r.randrange(len(host))
        items[k] = source[at : at + n]
        docs[k] = host[:to] + items[k] + host[to:]
    return items, docs


def found(spark, items, docs):
    table = lambda rows, key: spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], f"{key} long, text string")
    return benchmark_leaks.find_leaks(table(docs, "doc_id"), table(items, "item_id")).toPandas()


def test_copies_of_every_length_are_found(spark, monkeypatch):
    items, docs = copies()
    joined = {k: f" {' '.join(w)} " for k, w in docs.items()}
    held = {(d, i) for i, w in items.items() for d, t in joined.items() if f" {' '.join(w)} " in t}
    rows = found(spark, items, docs)
    whole = set(zip(rows.doc_id, rows.item_id))
    for n in LENGTHS:
        own = {(d, i) for d, i in held if len(items[i]) == n}
        assert len(own) >= 60 and len(own & whole) >= 0.95 * len(own)
    # How many items are searched at a time changes nothing.
    monkeypatch.setattr(benchmark_leaks, "BATCH_ITEMS", 150)
    columns = ["doc_id", "item_id"]
    again = found(spark, items, docs).sort_values(columns, ignore_index=True)
    pd.testing.assert_frame_equal(again, rows.sort_values(columns, ignore_index=True))


def test_a_few_common_words_are_no_leak(spark):
    docs = {1: "the cat is of a kind that the man saw".split(), 2: "so what is the size of a whale then".split()}
    rows = found(spark, {5: "what is the size of a whale".split()}, docs)
    assert list(rows.doc_id) == [2]
