"""Finds benchmark passages in a corpus by latent semantic retrieval.

1. Benchmark items are cut into overlapping windows of words and weighted by TF-IDF, with
   document frequencies from the corpus.  A randomised singular value decomposition, whose
   passes over the windows run as Spark jobs, gives every benchmark word a latent vector.
2. Every window of every document is projected with them.  Windows are about as long as the items
   they are compared with, so that the words around a short item don't hide it.  Those that hold
   too little of the benchmark's vocabulary to be near any item are skipped.  The others are
   candidates for the items whose windows lie within a cosine bound.
3. A candidate counts if the longest common subsequence of words covers enough of the item,
   and of its answer, the last words of the item.  Paraphrases that swap, add or drop a few
   words still match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.text import Words, blocks

WINDOW, STRIDE = 32, 16
WIDTHS = (8, 16, WINDOW)  # of the windows searched; an item of up to WINDOW words uses the first that holds it
LEAST_WORDS = 8  # a shorter item must occur whole
TERM_BITS = 18
BATCH_ITEMS = 5_000
TERMS_PER_PART = 1024
CHUNK = 4096  # words whose latent vectors are in memory at once


@dataclass
class Index:
    """What retrieval needs of one batch of items."""

    idf: np.ndarray  # of each hashed term
    place: np.ndarray  # row of each hashed term in ``vectors``, or -1: the last row, all zeros
    vectors: np.ndarray  # latent vectors of the benchmark's terms
    windows: dict[int, tuple[np.ndarray, np.ndarray]]  # by width: unit vectors of the items' windows, and the item of each
    ids: list[int | None]
    words: list[np.ndarray]


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _window_starts(n: int) -> np.ndarray:
    """Windows begin every STRIDE words; the last one ends with the text."""
    return np.unique(np.append(np.arange(0, max(1, n - WINDOW + 1), STRIDE), max(0, n - WINDOW)))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << TERM_BITS, dtype=np.int64)
    for batch in blocks(batches):
        words = Words(batch.column("text"), lower=True, plain=True)
        terms = _terms(words.hashes)
        for a, b in words.spans():
            total[np.unique(terms[a:b])] += 1
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "docs"])


def frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each hashed term occurs."""
    rows = docs.select("text").mapInArrow(_frequencies, "term long, docs long")
    out = np.zeros(1 << TERM_BITS)
    term, n = rows.groupBy("term").agg(F.sum("docs")).toArrow().columns
    out[term.to_numpy()] = n.to_numpy()
    return out


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """IDF weight of each hashed term, from all documents."""
    return np.log((1 + docs.count()) / (0.5 + frequencies(docs))).clip(0.1).astype(np.float32)


def _product(idf: np.ndarray, place: np.ndarray, basis: np.ndarray) -> Callable:
    """A^T (A basis) over the TF-IDF windows A of some items, in pieces of TERMS_PER_PART terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in blocks(batches):
            words = Words(batch.column("text"), lower=True, plain=True)
            terms = _terms(words.hashes)
            for a, b in words.spans():
                for s in _window_starts(b - a) if b > a else ():
                    t, n = np.unique(terms[a + s : min(b, a + s + WINDOW)], return_counts=True)
                    x = (n * idf[t]) / np.linalg.norm(n * idf[t])
                    total[place[t]] += np.outer(x, x @ basis[place[t]])
        parts = range(0, len(total), TERMS_PER_PART)
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array([total[k : k + TERMS_PER_PART].tobytes() for k in parts], pa.binary())], names=["part", "held"])

    return run


def _add(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, dtype=np.float64) for x in table.column("held").to_pylist())
    return pa.table({"part": table.column("part").slice(0, 1), "held": pa.array([total.tobytes()], pa.binary())})


def latent_vectors(items: DataFrame, idf: np.ndarray, place: np.ndarray, rank: int, passes: int = 3) -> np.ndarray:
    """The leading right singular vectors of the items' TF-IDF windows, one row a term."""
    n = int(place.max()) + 1
    basis = np.random.default_rng(1).standard_normal((n, min(n, rank + 16)))
    for _ in range(passes):
        basis = np.linalg.qr(basis)[0]
        parts = items.mapInArrow(_product(idf, place, basis), "part long, held binary").groupBy("part").applyInArrow(_add, "part long, held binary")
        image = np.concatenate([np.frombuffer(h, dtype=np.float64) for _, h in sorted(map(tuple, parts.collect()))]).reshape(basis.shape)
        small, turn = np.linalg.eigh(basis.T @ image)
        leading, basis = basis @ turn[:, ::-1][:, :rank], image
    return leading.astype(np.float32)


def _index(items: DataFrame, idf: np.ndarray, place: np.ndarray, vectors: np.ndarray) -> Index:
    rows = items.collect()
    texts = Words(pa.array([r.text for r in rows], pa.binary()), lower=True, plain=True)
    terms, found = _terms(texts.hashes), {}
    for k, (a, b) in enumerate(texts.spans()):
        for s in _window_starts(b - a) if b > a else ():
            t = terms[a + s : min(b, a + s + WINDOW)]
            x = idf[t] @ vectors[place[t]]
            width = next(w for w in WIDTHS if w >= len(t))
            found.setdefault(width, []).append((x / max(np.linalg.norm(x), 1e-9), k))
    windows = {w: (np.array([x for x, _ in held], dtype=np.float32), np.array([k for _, k in held])) for w, held in found.items()}
    return Index(idf, place, vectors, windows, [r.item_id for r in rows], [texts.hashes[a:b] for a, b in texts.spans()])


def places(item: np.ndarray) -> dict[int, int]:
    """Where each word of an item stands, one bit a place."""
    at: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        at[word] = at.get(word, 0) | 1 << k
    return at


def common_words(at: dict[int, int], n: int, text: list[int], least: float = 0) -> int:
    """Length of the longest common subsequence of a text and an item of ``n`` words, given their places.

    0 if it can't reach ``least``, because too few of the item's words occur in the text at all.
    """
    if sum(at[word].bit_count() for word in at.keys() & text) < least:
        return 0
    full = (1 << n) - 1
    row = full
    for hit in [at[word] for word in text if word in at]:
        both = row & hit
        row = ((row + both) | (row - both)) & full
    return n - row.bit_count()


def _all_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of windows over all texts of a block, a quarter of their width apart; the last one ends with the text."""
    a, b = starts[:-1][np.diff(starts) > 0], starts[1:][np.diff(starts) > 0]
    step = width // 4
    n = np.maximum(0, b - a - width + step - 1) // step
    before = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    first = np.sort(np.concatenate([np.repeat(a, n) + before * step, np.maximum(a, b - width)]))
    return first, np.minimum(first + width, b[np.searchsorted(b, first, side="right")])


def _running_sums(rows: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, 2, ... rows.  Blocks of rows are summed side by side, far faster than a plain running sum."""
    side = 64
    out = np.zeros((-(-(len(rows) + 1) // side) * side, rows.shape[1]), dtype=np.float32)
    out[1 : len(rows) + 1] = rows
    held = out.reshape(-1, side, rows.shape[1])
    for k in range(1, side):
        held[:, k] += held[:, k - 1]
    held[1:] += np.cumsum(held[:-1, -1], axis=0)[:, None]
    return out


def _near(index: Index, terms: np.ndarray, starts: np.ndarray, cosine: float, vocabulary: float) -> Iterator[tuple[int, int, int]]:
    """First word, width and item of the windows near an item; of those that begin within one width, the nearest."""
    weight = index.idf[terms]
    total = np.append(0, np.cumsum(weight, dtype=np.float64))
    known = np.append(0, np.cumsum(np.where(index.place[terms] >= 0, weight, 0), dtype=np.float64))
    held = {}
    for width in index.windows:
        first, end = _all_windows(starts, width)
        some = known[end] - known[first] >= np.maximum(1e-6, vocabulary * (total[end] - total[first]))
        held[width] = first[some], end[some]
    for at in range(0, len(terms), CHUNK):
        cuts = {w: slice(*np.searchsorted(first, [at, at + CHUNK])) for w, (first, _) in held.items()}
        if all(c.start == c.stop for c in cuts.values()):
            continue
        part = slice(at, at + CHUNK + WINDOW)
        sums = _running_sums(weight[part, None] * index.vectors[index.place[terms[part]]])
        for width, cut in cuts.items():
            first, end = held[width][0][cut], held[width][1][cut]
            x = sums[end - at] - sums[first - at]
            likeness = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)) @ index.windows[width][0].T
            row, column = np.nonzero(likeness >= cosine)
            item, place = index.windows[width][1][column], first[row]
            order = np.lexsort((-likeness[row, column], place // width, item))
            item, place = item[order], place[order]
            new = np.append(True, (np.diff(item) != 0) | (np.diff(place // width) != 0))[: len(item)]
            yield from zip(place[new].tolist(), [width] * int(new.sum()), item[new].tolist())


def _search(index: Index, cosine: float, vocabulary: float, overlap: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = [places(own) for own in index.words]
        for batch in blocks(batches):
            words = Words(batch.column("text"), lower=True, plain=True)
            best: dict[tuple[int, int], float] = {}
            for s, width, i in _near(index, _terms(words.hashes), words.starts, cosine, vocabulary):
                doc, own = int(np.searchsorted(words.starts, s, side="right")) - 1, index.words[i]
                n, reach = len(own), max(len(own), width)
                around = words.hashes[max(words.starts[doc], s - reach) : min(words.starts[doc + 1], s + width + reach)].tolist()
                least = max(overlap * n, min(n, LEAST_WORDS))
                common = common_words(whole[i], n, around, least)
                if common < least:
                    continue
                answer = own[-max(3, n // 5) :]
                if common_words(places(answer), len(answer), around) >= 0.5 * len(answer):
                    best[doc, i] = max(common / n, best.get((doc, i), 0))
            if best:
                doc, item = zip(*best)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), pa.array([index.ids[i] for i in item], pa.int64()), pa.array(best.values(), pa.float64())], names=["doc_id", "item_id", "overlap"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 128, cosine: float = 0.6, vocabulary: float = 0.35, overlap: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of it: doc_id, item_id and ``overlap``.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``overlap`` is the share of
    the item's words that occur in order in one place of the document; of an item's words at least
    LEAST_WORDS must, or all if it has fewer.  Null and empty texts on either side match nothing.
    The latent vectors are those of all items.  Items are searched BATCH_ITEMS at a time, which
    bounds what a worker holds and changes no result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    out = spark.createDataFrame([], "doc_id long, item_id long, overlap double")
    terms = np.flatnonzero(frequencies(items))
    if not len(terms):
        return out
    idf, place = inverse_frequencies(docs), np.full(1 << TERM_BITS, -1, dtype=np.int32)
    place[terms] = np.arange(len(terms))
    vectors = latent_vectors(items.select("text"), idf, place, rank)
    vectors = np.concatenate([vectors, np.zeros_like(vectors[:1])])
    batches = 1 + items.count() // BATCH_ITEMS
    for k in range(batches):
        index = _index(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == k), idf, place, vectors)
        if index.windows:
            out = out.union(docs.mapInArrow(_search(index, cosine, vocabulary, overlap), out.schema))
    return out
