"""Removal of repeated bytes, and the order of suffixes behind it, against plain versions."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tests.llm.corpus import corpus, texts
from tripstack.llm import byte_repeats, suffix_order


@pytest.mark.parametrize("held, chunk", [(1 << 23, 1 << 20), (40, 7), (5, 3)])
def test_suffixes_and_common_prefixes(monkeypatch, held, chunk):
    monkeypatch.setattr(suffix_order, "MOST_HELD", held)  # the small ones use the disk all the time
    monkeypatch.setattr(suffix_order, "CHUNK", chunk)
    r = random.Random(1)
    for k in range(150):
        text = bytes(r.choices(r.choice([b"ab", b"abc\0", bytes(range(256)), b"a"]), k=r.randint(1, 60))) * (1 + 2 * (k % 3 == 0))
        text, width = text.rstrip(b"\0") or b"a", r.choice([3, 9, 20, 100])
        found = [x for chunk in suffix_order.Suffixes(np.frombuffer(text + b"\0", np.uint8), width) for x in zip(*chunk)]
        assert sorted(place for place, _ in found) == list(range(len(text)))
        start = lambda place: (text + bytes(width + 1))[place : place + width]
        for (a, _), (b, common) in zip(found, found[1:]):
            assert start(a) >= start(b)
            assert common == next((i for i, (x, y) in enumerate(zip(start(a), start(b))) if x != y), width)


def plain_version(held, width):
    """held: lists of (id, text) in order."""
    seen, out = set(), {}
    for doc, text in held:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - width + 1):
            if text[i : i + width] in seen:
                gone[i : i + width] = True
            seen.add(text[i : i + width])
        spans = np.count_nonzero(np.diff(np.append(False, gone).astype(int)) > 0)
        out[doc] = (len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("block, held", [(4_000_000, 1 << 23), (20_000, 1000)])
def test_equals_a_plain_version(spark, monkeypatch, block, held):
    monkeypatch.setattr(byte_repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(byte_repeats, "SHARD_BYTES", block)
    monkeypatch.setattr(byte_repeats, "BUCKET_BYTES", block)
    made = texts() | {400: "x" * 9000, 401: "ab" * 4000, 402: "x" * 99, 403: "\0" * 300, -5: texts()[10], 404: "é" * 500}
    docs = corpus(spark, made)
    found = byte_repeats.remove_repeated_bytes(docs.union(docs.where("doc_id in (5, 61, 401)"))).collect()
    expected = plain_version(sorted((k, (t or "").encode()) for k, t in made.items()), 100)
    assert len(found) == len(made) + 3 and sum(n > 0 for _, n, _, _ in expected.values()) > 20
    for r in found:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.rest.doc_id], r.rest.doc_id
        assert r.rest.row == "x"


def test_empty_table(spark):
    assert byte_repeats.remove_repeated_bytes(corpus(spark).limit(0)).count() == 0


def test_columns_that_are_never_null_pass_through(spark):
    docs = corpus(spark, {1: "a" * 150, 2: "a" * 150}).withColumn("fixed", F.lit("x"))
    assert {r.fixed for r in byte_repeats.remove_repeated_bytes(docs).select("rest.fixed").collect()} == {"x"}
