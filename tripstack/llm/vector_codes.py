"""Short codes for vectors: each part of a vector becomes the number of the nearest codebook entry.

Codebooks are learned by k-means on integers, so every distance is exact.  Between rounds each
part keeps its closest entries with a lower bound on its distance to each, and one bound for all
other entries.  When the entries have moved, most parts are still certain of theirs from these
bounds.  The others look at the entries that the bounds leave open, and rarely at all of them.
The tables between rounds are written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.tables import saved

LARGEST = 1 << 23  # squared distances of larger components need not be exact
_STATE = "near binary, bound binary"


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each entry, or to its own entries if there is a set for each."""
    if entries.ndim == 2:
        return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def _below(squares: np.ndarray) -> np.ndarray:
    """A float32 just under the distance, so that rounding never makes a bound too high."""
    return (np.sqrt(squares) * (1 - 1e-6)).astype(np.float32)


def closest(points: np.ndarray, book: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Each point's ``b`` nearest entries, ties to the lower one, and bounds for these and for all others."""
    square = _distances(points, book)
    order = np.argsort(square, axis=1, kind="stable")[:, : b + 1]
    bound = np.full((len(points), b + 1), np.inf, dtype=np.float32)
    bound[:, : order.shape[1]] = _below(np.take_along_axis(square, order, axis=1))
    return order[:, :b].astype(np.uint8), bound


def reassign(points: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """``near`` and ``bound`` after the entries moved, and how many entries a point had to look at."""
    b = near.shape[1]
    bound = bound - np.append(moved[near], np.full((len(near), 1), moved.max()), axis=1).astype(np.float32) * np.float32(1 + 1e-6)
    own = _distances(points, book[near[:, :1]])[:, 0]
    bound[:, 0] = _below(own)
    # An entry is open if its bound doesn't put it beyond the point's own entry.
    unsure = bound[:, 1:] <= (np.sqrt(own) * (1 + 1e-6))[:, None]
    looked = np.where(unsure.any(axis=1), b + 1 - unsure[:, ::-1].argmax(axis=1), 1)
    some = np.flatnonzero((looked > 1) & (looked <= b))
    if len(some):
        held, old = near[some].astype(np.int64), bound[some]
        square = _distances(points[some], book[held]).astype(np.int64)
        seen = np.arange(b) < looked[some][:, None]
        order = np.lexsort((held, np.where(seen, square, np.iinfo(np.int64).max - b + np.arange(b))), axis=1)
        near[some] = np.take_along_axis(held, order, axis=1)
        bound[some[:, None], np.arange(b)] = np.take_along_axis(np.where(seen, _below(square), old[:, :b]), order, axis=1)
    every = np.flatnonzero(looked > b)
    if len(every):
        near[every], bound[every] = closest(points[every], book, b)
    return near, bound, int(looked[looked <= b].max(initial=1))


def _narrowed(near: np.ndarray, bound: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``b`` entries only; the last bound then covers those left out as well."""
    return near[..., :b], np.append(bound[..., :b], bound[..., b:].min(axis=-1, keepdims=True), axis=-1)


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """Components as an array of (row, part, position)."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) and np.abs(flat).max() >= LARGEST:
        raise ValueError(f"vectors must stay below {LARGEST} after scaling")
    return flat.reshape(batch.num_rows, parts, -1)


def _packed(x: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in x], pa.binary())


def _assigned(books: np.ndarray, moved: np.ndarray | None, last: bool) -> Callable:
    """Assigns every part anew; the last time it gives codes and errors, else the state for the next round."""
    parts, k = books.shape[:2]

    def groups(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        points = _points(batch, parts)
        if moved is None:
            b = max(1, k // 4)
            found = [closest(points[:, p], books[p], b) for p in range(parts)]
            yield np.arange(len(points)), points, np.stack([n for n, _ in found], axis=1), np.stack([d for _, d in found], axis=1)
            return
        near, bound = batch.column("near").to_pylist(), batch.column("bound").to_pylist()
        size = np.array([len(x) // parts for x in near])
        for b in np.unique(size):  # rows of other files may keep another number of entries
            rows = np.flatnonzero(size == b)
            held = np.frombuffer(b"".join(near[i] for i in rows), np.uint8).reshape(-1, parts, b).copy()
            low = np.frombuffer(b"".join(bound[i] for i in rows), np.float32).reshape(-1, parts, b + 1).copy()
            looked = 1
            for p in range(parts):
                held[:, p], low[:, p], most = reassign(points[rows, p], books[p], moved[p], held[:, p], low[:, p])
                looked = max(looked, most)
            yield rows, points[rows], *_narrowed(held, low, min(int(b), max(looked, k // 8, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for rows, points, near, bound in groups(batch):
                part = batch.take(pa.array(rows))
                if not last:
                    yield pa.RecordBatch.from_pydict({"row": part.column("row"), "vector": part.column("vector"), "near": _packed(near), "bound": _packed(bound)})
                    continue
                own = np.ascontiguousarray(near[..., 0])
                error = ((points - books[np.arange(parts), own]) ** 2).sum(axis=(1, 2)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"row": part.column("row"), "code": [x.tobytes().hex() for x in own], "error": error})

    return run


def _sums(parts: int, k: int) -> Callable:
    """For each entry, the number and the sum of the parts assigned to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                points = _points(batch, parts)
                own = np.array([list(x[:: len(x) // parts]) for x in batch.column("near").to_pylist()]) + np.arange(parts) * k
                points = np.append(np.ones((*points.shape[:2], 1)), points, axis=2).reshape(own.size, -1)
                total = total + np.stack([np.bincount(own.ravel(), x, parts * k) for x in points.T], axis=1)
        if np.ndim(total):
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_pydict({"entry": used, "sums": pa.array(total[used].astype(np.int64).tolist(), pa.list_(pa.int64()))})

    return run


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the floor of the mean of its parts; entries without parts stay."""
    parts, k, width = books.shape
    sums = state.select("vector", "near").mapInArrow(_sums(parts, k), "entry long, sums array<long>")
    total = sums.groupBy("entry").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
    out = books.reshape(-1, width).copy()
    for entry, n, *sums in total.collect():  # a row for each entry
        out[entry] = [s // n for s in sums]
    return out.reshape(books.shape)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of (part, entry, position).

    Components are multiplied by ``scale`` and rounded down.  Codebooks start as the vectors with
    the smallest keys and learn from all vectors for ``rounds`` rounds.  Returns the columns ``row``
    (all columns of ``vectors``), code (two hex digits for each part) and error (squared distance
    between a vector and what its code stands for).  Rows whose vector is null or holds a null, a NaN or
    an infinity are left out; repeated rows count each time.  All vectors have one length, a multiple of
    ``parts``.  With fewer vectors than ``entries``, codebooks have an entry for each.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so codebooks have 256 entries at most")
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")
    rows = vectors.where(value.isNotNull()).where(finite).select(F.struct(*vectors.columns).alias("row"), whole)
    first = [r.vector for r in rows.orderBy(F.col("row")[key].asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        return rows.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of length {len(first[0])} can't be cut into {parts} equal parts")
    books = np.array(first, dtype=np.float64).reshape(len(first), parts, -1).swapaxes(0, 1)
    row, moved = f"row {rows.schema['row'].dataType.simpleString()}", None
    for _ in range(rounds):
        rows = saved(rows.mapInArrow(_assigned(books, moved, False), f"{row}, vector array<int>, {_STATE}"), "vector-codes")
        before, books = books, _moved_books(rows, books)
        moved = np.sqrt(((books - before) ** 2).sum(axis=2))
    return rows.mapInArrow(_assigned(books, moved, True), f"{row}, code string, error long"), books.astype(np.int64)
