"""Exact Jaccard similarity join of whole texts, as a join in a metric space.

One minus the Jaccard coefficient of two shingle sets is a metric.  Texts that may be
near each other gather in regions around pivots:

1. Any two sets that reach the threshold share one of their first
   ``n - ceil(threshold * n) + 1`` shingles, if all sets are read in one common order.
   Of the texts that share such a shingle, the smallest one becomes the pivot and the
   others join its region.  The order puts shingles of widespread passages last, so that
   boilerplate gathers few regions.
   Sizes and sketches tell most texts of a region apart, however large it is.  The texts
   that they can't tell apart are the regions from here on.
2. Inside a region, distances to the pivot bound all others: by the triangle inequality
   only texts whose pivot distances differ by at most the radius are compared, and texts
   already joined through a common neighbour are not compared again.
3. A large region is split into cells that share some of its texts, which tie the cells
   together.  What stays outside the region's main group then is its boundary, and only
   that is joined with every other cell.

No step drops or caps anything: the links found connect exactly what all links connect.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.tables import components, saved
from tripstack.llm.text import Words, as_long, blocks, has_bit, hash_runs, mix, shared_bits

CELL = 1000  # texts compared in one task; a larger region is split, nothing is left out
SCREENED = 4  # times as many where only sizes and sketches are compared
SHARED = 0.05  # of a cell's size: how many texts all cells of a region hold
COMMON_BITS, NEEDED_BITS = 25, 26
SKETCH = 512  # bits at least; they travel with a text to each of its regions
WIDESPREAD = 3  # texts of one block that hold a shingle of a widespread passage


def shingles(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each text's set of shingle hashes in ascending order; a shorter text is one shingle, an empty one none."""
    runs = hash_runs(words.hashes, width)
    for a, b in words.spans():
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix(hash_runs(words.hashes[a:b], b - a) + np.uint64(b - a))
        else:
            yield runs[:0]


def _signature(held: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    return int(mix(mix(held).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(held)))[0].astype(np.int64))


def _sketch(held: np.ndarray) -> np.ndarray:
    """At least twice as many parities as there are shingles, by their hashes' low bits.

    Two sketches differ in no more places than the sets have shingles of their own.
    """
    size = max(SKETCH, 2 << max(1, len(held) - 1).bit_length())
    odd = np.bincount((held & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


class _Possible:
    """Tells which sets may reach the threshold with each other, by their sizes and sketches."""

    def __init__(self, n: np.ndarray, sketches: list[np.ndarray], threshold: float):
        self.n, self.threshold, self.long = n, threshold, np.array([len(x) for x in sketches])
        self.bits = {}
        for long in np.unique(self.long).tolist():
            # The two halves of a sketch, one upon the other, are the sketch of half the size.
            fold = lambda x: x if len(x) == long else x[:long] ^ x[long:] if len(x) == 2 * long else np.zeros(long, np.uint64)
            self.bits[long] = np.stack([fold(x) for x in sketches])

    def partners(self, i: int, among: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.n[among], self.n[i]), np.maximum(self.n[among], self.n[i])
        among = among[low >= self.threshold * high - 1e-9]
        most = (1 - self.threshold) / (1 + self.threshold) * (self.n[among] + self.n[i]) + 1e-9
        level, apart = np.minimum(self.long[among], self.long[i]), np.zeros(len(among))
        for long in np.unique(level).tolist():
            at = np.flatnonzero((level == long) & (np.maximum(self.long[among], self.long[i]) <= 2 * long))
            apart[at] = np.bitwise_count(self.bits[long][among[at]] ^ self.bits[long][i]).sum(axis=1)
        return among[apart <= most]


def _profile(width: int) -> Callable:
    """A row for each text.  The first of a block also lists the shingles that recur in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = list(shingles(Words(batch.column("text"), lower=True), width))
            held, times = np.unique(np.concatenate(sets), return_counts=True)
            often = [as_long(held[times >= WIDESPREAD]), *[None] * (len(sets) - 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([_signature(x) for x in sets], pa.int64()), pa.array([_sketch(x).tobytes() for x in sets], pa.binary()), pa.array(often, pa.list_(pa.int64()))],
                names=["doc_id", "n", "sig", "sketch", "often"],
            )

    return run


def _entries(width: int, threshold: float, common: np.ndarray, buckets: int) -> Callable:
    """Leading shingles and their texts, packed by bucket.

    A block sends each shingle once: texts of the block that share one gather around the
    smallest of them here, and only that one is sent on.  Half a hash tells the shingles of
    a bucket apart; where two have the same half, more texts gather, never fewer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            lead, sigs = [], []
            for held in shingles(Words(batch.column("text"), lower=True), width):
                if len(held):
                    late = has_bit(common, held, COMMON_BITS)
                    ordered = np.concatenate([held[~late], held[late]]) if late.any() else held
                    lead.append(ordered[: len(held) - math.ceil(threshold * len(held) - 1e-9) + 1])
                    sigs.append(_signature(held))
            if not lead:
                continue
            shingle, sig = np.concatenate(lead), np.repeat(np.array(sigs, dtype=np.int64), [len(x) for x in lead])
            order = np.lexsort((sig, shingle))
            shingle, sig = shingle[order], sig[order]
            first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            pivot = np.repeat(sig[first], np.diff(np.append(first, len(sig))))
            near = np.unique(np.stack([sig, pivot], 1)[sig != pivot], axis=0)
            shingle, sig = shingle[first], sig[first]
            bucket, half = (shingle % np.uint64(buckets)).astype(np.int64), (shingle >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(bucket, kind="stable")
            held, at = np.unique(bucket[order], return_index=True)
            cut = np.append(at, len(order))
            rows = [(order[a:b]) for a, b in zip(cut[:-1], cut[1:])]
            pairs = [near.tobytes(), *[b""] * (len(rows) - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held), pa.array([half[r].tobytes() for r in rows], pa.binary()), pa.array([sig[r].tobytes() for r in rows], pa.binary()), pa.array(pairs, pa.binary())],
                names=["bucket", "shingles", "sigs", "near"],
            )

    return run


def _pivots(table: pa.Table) -> pa.Table:
    """For the shingles of one bucket: who gathers around whom."""
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
    shingle, sig, near = join("shingles", np.uint32), join("sigs", np.int64), join("near", np.int64).reshape(-1, 2)
    order = np.lexsort((sig, shingle))
    shingle, sig = shingle[order], sig[order]
    first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    pivot = np.repeat(sig[first], np.diff(np.append(first, len(sig))))
    far = np.unique(np.stack([sig, pivot], 1)[sig != pivot], axis=0)
    both = np.concatenate([near, far])
    return pa.table({"sig": both[:, 0], "pivot": both[:, 1], "local": np.arange(len(both)) < len(near)})


def _regions(gathered: DataFrame) -> DataFrame:
    """All texts of each pivot's region: the pivot, those around it, and those around them in their own block."""
    rows = gathered.select(F.col("pivot").alias("region"), "sig")
    first = gathered.where("local").select("sig", F.col("pivot").alias("via"))
    then = gathered.where("not local").select(F.col("sig").alias("via"), F.col("pivot").alias("region"))
    return rows.union(first.join(then, "via").select("region", "sig")).union(rows.select("region", "region")).distinct()


def _pairs(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _each_region(table: pa.Table) -> Iterator[np.ndarray]:
    region = table.column("region").to_numpy()
    order = np.argsort(region, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(region[order])) + 1)


def _screen(threshold: float) -> Callable:
    """Connects the texts of each region that may be partners, with no more links than that takes.

    Where a region's texts come from two cells, only pairs across the two count.
    """

    def run(table: pa.Table) -> pa.Table:
        n, sig, cell, out = table.column("n").to_numpy(), table.column("sig").to_numpy(), table.column("cell").to_numpy(), []
        sketches = [np.frombuffer(x, dtype=np.uint64) for x in table.column("sketch").to_pylist()]
        for rows in _each_region(table):
            top, possible = np.arange(len(rows)), _Possible(n[rows], [sketches[k] for k in rows], threshold)
            own = cell[rows]
            across = own.min() != own.max()
            for i in range(1, len(rows)):
                others = top[:i] != top[i]
                if across:
                    others &= own[:i] != own[i]
                for k in np.unique(top[possible.partners(i, np.flatnonzero(others))]):
                    out.append((sig[rows[i]], sig[rows[k]]))
                    top[top == k] = top[i]
        return _pairs(out)

    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def link_sets(sets: list[np.ndarray], threshold: float, across: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect exactly what all pairs at the threshold connect.  The first set is the pivot.

    With ``across``, only pairs between a set where it is true and any other set count.
    """
    n = np.array([len(x) for x in sets], dtype=np.int64)
    possible = _Possible(n, [_sketch(x) for x in sets], threshold)
    common = np.array([_shared(x, sets[0]) for x in sets])
    apart = 1 - common / np.maximum(1, n + n[0] - common)
    top, links = np.arange(len(sets)), []
    near = common >= threshold * (n + n[0] - common) - 1e-9
    for i in np.flatnonzero(near[1:]) + 1 if across is None else ():
        links.append((int(i), 0))
        top[i] = 0
    for i in range(1, len(sets)):
        others = (top[:i] != top[i]) & (np.abs(apart[:i] - apart[i]) <= 1 - threshold + 1e-9)
        if across is not None:
            others &= across[:i] | across[i]
        for j in possible.partners(i, np.flatnonzero(others)):
            if top[i] != top[j]:
                both = _shared(sets[i], sets[j])
                if both >= threshold * (n[i] + n[j] - both) - 1e-9:
                    links.append((i, int(j)))
                    top[top == top[i]] = top[j]
    return links


def _unpack(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint64) for x in table.column("held").to_pylist()]


def _join_small(threshold: float) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        sig, sets, out = table.column("sig").to_numpy(), _unpack(table), []
        for rows in _each_region(table):
            out += [(sig[rows[i]], sig[rows[j]]) for i, j in link_sets([sets[k] for k in rows], threshold)]
        return _pairs(out)

    return run


def _join_edge(threshold: float) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        sig, edge = table.column("sig").to_numpy(), table.column("edge").to_numpy(zero_copy_only=False)
        out = [(sig[i], sig[j]) for i, j in link_sets(_unpack(table), threshold, edge)]
        return _pairs(out)

    return run


def _sets(width: int, needed: np.ndarray) -> Callable:
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(has_bit(needed, batch.column("key").to_numpy().view(np.uint64), NEEDED_BITS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(wanted(batches)):
            sets = [x for x in shingles(Words(batch.column("text"), lower=True), width) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array([_signature(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], names=["sig", "held"])

    return run


def _spread(regions: DataFrame) -> Column:
    """Deals whole regions out to groups of about 5,000 rows."""
    return F.pmod(F.xxhash64("region"), F.lit(1 + regions.count() // 5000)).alias("part")


def _possible_links(regions: DataFrame, one: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect the texts of each region which may be partners by their sizes and sketches.

    A large region is cut into cells, and each two of them are compared in a task of their own.
    """
    cells = F.expr(f"1 + count div {SCREENED * CELL}").cast("int")
    sized = regions.join(regions.groupBy("region").count(), "region").withColumn("cells", cells)
    small = sized.where("cells = 1").join(one, "sig").select(_spread(regions), "region", "sig", "n", "sketch", F.lit(0).alias("cell"))
    own = F.pmod(F.xxhash64("sig"), F.col("cells")).cast("int")
    large = sized.where("cells > 1").withColumn("cell", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    large = large.join(one, "sig").select("region", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"), "sig", "n", "sketch", "cell")
    return small.groupBy("part").applyInArrow(_screen(threshold), "a long, b long").union(
        large.groupBy("region", "low", "high").applyInArrow(_screen(threshold), "a long, b long")
    )


def _join_large(large: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) within regions of more than CELL texts."""
    large = large.select("region", "sig", F.expr(f"1 + count div {CELL}").cast("int").alias("cells"))
    every = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    own = F.pmod(F.xxhash64("sig"), F.col("cells")).cast("int")
    # About SHARED * CELL texts of each region, by a hash of their own, lie in all its cells.
    shared = F.pmod(F.xxhash64("sig", F.lit(3)), F.lit(1 << 20)) * F.col("cells") < SHARED * (1 << 20)
    cells = large.where(~shared).withColumn("cell", own).union(large.where(shared).withColumn("cell", every))
    tied = saved(cells.join(sets, "sig").groupBy("region", "cell").applyInArrow(_join_small(threshold), "a long, b long"), "cells")
    group = saved(components(tied), "tied").withColumnRenamed("node", "sig")
    grouped = large.join(group, "sig", "left").withColumn("group", F.coalesce("component", "sig"))
    main = grouped.groupBy("region", "group").count().groupBy("region").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    edge = grouped.join(main, "region").where("group <> main").select("region", "sig", "cells")
    parts = edge.groupBy("region").agg(F.expr(f"1 + count(1) div {CELL}").cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("sig", F.lit(2)), F.col("parts")).cast("int")
    each_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    inner = edge.join(parts, "region").withColumn("half", part).withColumn("cell", every).withColumn("edge", F.lit(True))
    outer = large.join(parts, "region").withColumn("half", each_part).withColumn("cell", own).withColumn("edge", F.lit(False))
    rest = inner.unionByName(outer).join(sets, "sig").groupBy("region", "half", "cell").applyInArrow(_join_edge(threshold), "a long, b long")
    return tied.union(rest)


def _links(docs: DataFrame, profile: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links (a, b) between signatures of different sets."""
    lead = profile.agg(F.sum(F.floor(F.col("n") * (1 - threshold)) + 1)).first()[0] or 0
    common = shared_bits(profile.select(F.explode("often").alias("h")), F.col("h"), COMMON_BITS)
    packed = docs.select("text").mapInArrow(_entries(width, threshold, common, 1 + lead // 500_000), "bucket long, shingles binary, sigs binary, near binary")
    gathered = saved(packed.groupBy("bucket").applyInArrow(_pivots, "sig long, pivot long, local boolean"), "gathered")
    regions = saved(_regions(gathered), "regions")
    one = profile.where("n > 0").groupBy("sig").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    # Regions that share texts are one from here on, so that each set travels once.
    regions = saved(components(_possible_links(regions, one, threshold)), "merged").select(F.col("node").alias("sig"), F.col("component").alias("region"))
    sized = regions.join(regions.groupBy("region").count(), "region")
    small, large = sized.where(F.col("count") <= CELL), sized.where(F.col("count") > CELL)

    needed = shared_bits(regions.join(one, "sig").select(F.xxhash64("doc_id").alias("key")), F.col("key"), NEEDED_BITS)
    sets = saved(docs.select(F.xxhash64("doc_id").alias("key"), "text").mapInArrow(_sets(width, needed), "sig long, held binary"), "sets")
    links = small.join(sets, "sig").select(_spread(regions), "region", "sig", "held").groupBy("part").applyInArrow(_join_small(threshold), "a long, b long")
    return links if large.isEmpty() else links.union(_join_large(large, sets, threshold))


def similar_groups(docs: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """Groups the texts that are connected by links of Jaccard similarity ``threshold`` or more.

    ``docs`` has doc_id (integer) and text.  Returns a row for each row of it: doc_id,
    n_shingles (distinct shingles of ``width`` words, A-Z lower-cased; a shorter text counts
    as one) and component_id (the smallest doc_id in its group).  Null texts and texts
    without words have no shingles and stay alone.  Rows may repeat; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    profile = saved(docs.mapInArrow(_profile(width), "doc_id long, n long, sig long, sketch binary, often array<long>"), "profile")
    own = F.col("doc_id").alias("component_id")
    if profile.where("n > 0").isEmpty():
        return profile.select("doc_id", F.col("n").alias("n_shingles"), own)
    group = saved(components(_links(docs, profile, width, threshold)), "groups").withColumnRenamed("node", "sig")
    # Equal sets share a signature; linked sets share their component's.
    classes = profile.where("n > 0").select("doc_id", "n", "sig").join(group, "sig", "left").withColumn("class", F.coalesce("component", "sig"))
    lowest = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    found = classes.join(lowest, "class").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return found.union(profile.where("n = 0").select("doc_id", "n", own))


def one_of_each(docs: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """The documents without their near copies: of each group, the one with the smallest doc_id stays.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    copies = saved(similar_groups(docs, width, threshold).where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    left = docs.join(copies, "doc_id", "left_anti")
    again = left.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if again.isEmpty():
        return left
    return left.join(again, "doc_id", "left_anti").union(left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)
