"""Removal of passages that recur anywhere in a corpus.

A passage recurs where some run of ``width`` words starts at two places or more.

1. Every run has an anchor, its lowest hash of ANCHOR consecutive words.  Equal runs have
   equal anchors, so only runs whose anchor was seen twice can recur.  A bitmap of fixed
   size carries that to the workers; what it lets through needlessly is sorted out next.
2. Documents lie in blocks of a few MB.  A block sends the hash of each run it may share
   once, however often the run occurs in it, and gets back those that other blocks hold.
3. Each block compiles its confirmed passages into an Aho-Corasick automaton of its own and
   streams its documents through it, which marks every occurrence by its actual words.

Automata are sharded by block, not by phrase: a document then passes through one automaton
instead of all of them, and the work grows in proportion to the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstack.llm.text import Words, as_long, blocks, has_bit, hash_runs, shared_bits

ANCHOR = 8
SEEN_BITS = 27
SHARD_BYTES = 3_000_000
BUCKET_RUNS = 1_000_000


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of each ``width`` consecutive values, in log2(width) passes."""
    step = 1
    while 2 * step <= width:
        x = pick(x[:-step], x[step:])
        step *= 2
    return pick(x[: len(x) - (width - step)], x[width - step :]) if width > step else x


def _runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and anchor of the run at each word, which of them lie in one text, and the hashes anchors come from."""
    runs, short = hash_runs(words.hashes, width), hash_runs(words.hashes, ANCHOR)
    inside = np.ones(len(runs), dtype=bool)
    for edge in words.starts[1:-1]:
        inside[max(0, edge - width + 1) : edge] = False
    anchors = _sliding(short, width - ANCHOR + 1, np.minimum) if len(runs) else runs
    return runs, anchors, inside, short


def _anchors(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            runs, anchors, inside, short = _runs(Words(batch.column("text")), width)
            if len(runs):
                # A hash is an anchor if some run over it, in one text, has no lower one.
                span = width - ANCHOR
                over = np.concatenate([np.zeros(span, np.uint64), np.where(inside, anchors, np.uint64(0)), np.zeros(span, np.uint64)])
                held, times = np.unique(short[_sliding(over, span + 1, np.maximum) == short], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(as_long(held)), pa.array(times)], names=["h", "times"])

    return run


def _once_and_again(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    held, times = np.unique(hashes, return_counts=True)
    return held[times == 1], held[times > 1]


def _offered(width: int, seen: np.ndarray, buckets: int) -> Callable:
    """The runs that a block may share with others, packed by bucket."""

    def run(table: pa.Table) -> pa.Table:
        words = Words(table.column("text").combine_chunks())
        runs, anchors, inside, _ = _runs(words, width)
        once, again = _once_and_again(runs[inside & has_bit(seen, anchors, SEEN_BITS)])
        out = {"bucket": [], "block": [], "once": [], "again": []}
        parts = [np.split(x[o := np.argsort(k := (x % np.uint64(buckets)).astype(np.int64), kind="stable")], np.searchsorted(k[o], np.arange(1, buckets))) for x in (once, again)]
        for b, (x, y) in enumerate(zip(*parts)):
            if len(x) or len(y):
                for name, value in (("bucket", b), ("block", table.column("block")[0].as_py()), ("once", x.tobytes()), ("again", y.tobytes())):
                    out[name].append(value)
        return pa.table(out, schema=pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("once", pa.binary()), ("again", pa.binary())]))

    return run


def _confirmed(table: pa.Table) -> pa.Table:
    """For each block, the runs it holds once that other blocks hold too."""
    once = [np.frombuffer(x, dtype=np.uint64) for x in table.column("once").to_pylist()]
    again = np.frombuffer(b"".join(table.column("again").to_pylist()), dtype=np.uint64)
    held, times = np.unique(np.concatenate([*once, again, again]), return_counts=True)
    shared = held[times > 1]
    found = [x[_among(x, shared)].tobytes() for x in once]
    return pa.table({"block": table.column("block"), "shared": pa.array(found, pa.binary())})


def _among(x: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(x), dtype=bool)
    at = np.searchsorted(ordered, x)
    at[at == len(ordered)] = 0
    return ordered[at] == x


def _spread(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n words lie in a run that starts at one of the given words."""
    step = np.zeros(n + 1, dtype=np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + width, -1)
    return np.cumsum(step[:-1]) > 0


def _occurrences(words: Words, recurs: np.ndarray, width: int) -> np.ndarray:
    """Marks every word of the recurring passages, found with an automaton over word numbers.

    ``recurs``: the words at which a recurring run starts.
    """
    marked = np.zeros(len(words.hashes), dtype=bool)
    if not len(recurs):
        return marked
    _, number = np.unique(words.hashes, return_inverse=True)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    text = np.searchsorted(words.starts, recurs, side="right")
    cuts = np.flatnonzero((np.diff(recurs) > 1) | (np.diff(text) > 0)) + 1
    for passage in np.split(recurs, cuts):
        automaton.add_word(tuple(number[passage[0] : passage[-1] + width].tolist()))
    automaton.make_automaton()
    for k in np.unique(text) - 1:
        a, b = words.starts[k], words.starts[k + 1]
        for last, length in automaton.iter(tuple(number[a:b].tolist())):
            marked[a + last + 1 - length : a + last + 1] = True
    return marked


def _removed(width: int, layout: bool) -> Callable:
    def run(table: pa.Table, confirmed: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        words = Words(texts)
        runs, _, inside, _ = _runs(words, width)
        _, again = _once_and_again(runs[inside])
        shared = np.unique(np.concatenate([again, np.frombuffer(b"".join(confirmed.column("shared").to_pylist()), dtype=np.uint64)]))
        marked = _occurrences(words, np.flatnonzero(inside & _among(runs, shared)), width)
        n, gone, kept = [], [], []
        for text, (a, b) in zip(texts.to_pylist(), words.spans()):
            here = marked[a:b]
            n.append(b - a)
            gone.append(int(here.sum()))
            if layout and not gone[-1]:
                kept.append(text)
                continue
            each = (text or b"").split()
            kept.append(b" ".join([each[i] for i in np.flatnonzero(~here)] if gone[-1] else each))
        return pa.table({"rest": table.column("rest"), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return run


def remove_repeats(docs: DataFrame, width: int = 35, layout: bool = False) -> DataFrame:
    """Removes each word that lies in a run of ``width`` words which also starts anywhere else.

    ``docs`` has doc_id and text.  Returns a row for each row of it: n_words, n_removed, kept
    (the words left, joined by single spaces) and, in the struct ``rest``, its other columns.
    With ``layout``, a text that loses nothing comes back in kept as it was.  Runs are judged
    on the texts as given.  Null texts have no words; texts of fewer than ``width`` words lose
    none, and neither does an empty table.
    """
    text = F.col("text").cast("binary").alias("text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchors = docs.select(text).mapInArrow(_anchors(width), "h long, times long")
    seen = shared_bits(anchors.groupBy("h").agg(F.sum("times").alias("n")).where("n > 1"), F.col("h"), SEEN_BITS)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // SHARD_BYTES)).alias("block")
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    # Both uses of the blocks share one shuffle of the texts.
    texts = docs.select(block, rest, text)
    offered = texts.groupBy("block").applyInArrow(_offered(width, seen, 1 + size // (6 * BUCKET_RUNS)), "bucket long, block long, once binary, again binary")
    confirmed = offered.groupBy("bucket").applyInArrow(_confirmed, "block long, shared binary")
    # The field itself, since its type's text wouldn't say which columns are never null.
    out = StructType([texts.schema["rest"], *StructType.fromDDL("n_words long, n_removed long, kept binary")])
    found = texts.groupBy("block").cogroup(confirmed.groupBy("block")).applyInArrow(_removed(width, layout), out)
    return found.withColumn("kept", F.col("kept").cast("string"))
