"""Rearranged texts against a plain version, and back again."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import corpus, texts
from tripstack.llm import fill_in_middle as fim


def plain_version(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_a_plain_version_and_goes_back(spark):
    held = texts() | {300: "a text with <M> in it", 301: "x" * 5000, 302: "1\n" * 70_000, 303: "<P" * 40, 304: "𝄞é日 ab\r\n" * 900, 305: "<", 306: "ab"}
    docs = corpus(spark, held)
    made = fim.fill_in_middle(docs.union(docs.where("doc_id = 306"))).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(held) + 1
    for r in made:
        text = held[r.rest.doc_id] or ""
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.rest.doc_id, text)
        assert r.back == text and r.rest.score == 0.5
    assert {r.form for r in made} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_index_finds_every_unit(monkeypatch, piece):
    monkeypatch.setattr(fim, "_PIECE", piece)
    monkeypatch.setattr(fim, "_STEP", 3)
    for text in ("", "word", "two words, and 3 more: é日本 end", " . ", "a1b2" * 50):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        index = fim.UnitIndex(text)
        assert index.units == len(units)
        assert [index.character(k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]


def test_empty_table(spark):
    assert fim.fill_in_middle(corpus(spark).limit(0)).count() == 0
