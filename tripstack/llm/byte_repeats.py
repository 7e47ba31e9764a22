"""Removal of byte strings that a corpus already holds earlier.

A string of ``width`` bytes is a repeat if it also starts at an earlier place: in a document with a
smaller id, or further up in the same document.

1. Every such string has an anchor, the lowest hash of GRAM consecutive bytes in it.  Strings that
   follow each other mostly share theirs, and together they form a stretch of text.  Equal strings
   have equal anchors, so only stretches whose anchor occurs twice can hold repeats.
2. Stretches are dealt out to shards by their anchors.  Of equal stretches only the earliest goes on.
3. In each shard the suffixes are sorted (``suffix_order``).  Equal strings become neighbours with
   ``width`` bytes in common, and all but the earliest are repeats.

Documents lie in blocks of a few MB, which learn what to remove and cut it out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstack.llm.suffix_order import Suffixes, on_disk, scratch_file
from tripstack.llm.text import mix

GRAM = 32
BLOCK_BYTES = 4_000_000
SHARD_BYTES = 8_000_000
BUCKET_BYTES = 60_000_000
LONGEST = 1024  # strings in a stretch
_PIECE = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_POWER = np.cumprod(np.full(LONGEST + 128, _ODD))
_PLACE = [("at", np.int64), ("count", np.int32)]
_STRETCH = [*_PLACE, ("doc", np.int64), ("start", np.int64), ("digest", np.uint64)]
_WORD_BYTES = 8
_TOGETHER = 1 << 14


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[: len(x) - (width - step)], x[width - step :]) if width > step else x


def _distinct(table: pa.Table) -> list[tuple[int, bytes]]:
    """Ids and texts in order; rows that are equal count as one."""
    return sorted(set(zip(table.column("doc").to_pylist(), (t or b"" for t in table.column("text").to_pylist()))))


class Block:
    """The texts of a block in the order of their ids, with their stretches.

    ``at``, ``count``, ``anchor`` and ``text``: for each stretch, where its first string starts in ``data``,
    how many strings it has, their anchor, and the text they lie in.  ``within``: anchors that a stretch
    may hold more than once, as periodic text does.
    """

    def __init__(self, table: pa.Table, width: int):
        held = _distinct(table)
        self.doc = np.array([doc for doc, _ in held], dtype=np.int64)
        self.first = np.append(0, np.cumsum([len(text) for _, text in held])).astype(np.int64)
        # Where a text starts in its document: texts with one id follow each other.
        top = np.flatnonzero(np.append(True, self.doc[1:] != self.doc[:-1])) if held else self.doc
        self.start = self.first[:-1] - np.repeat(self.first[top], np.diff(np.append(top, len(held))))
        self.data = np.frombuffer(b"".join(text for _, text in held), dtype=np.uint8)
        self._divide(width)

    def _divide(self, width: int) -> None:
        edges, anchors, within = [], [], []
        for a in range(0, len(self.data) - width + 1, _PIECE):
            piece = self.data[a : a + _PIECE + width - 1]
            x = np.ndarray(len(piece) - _WORD_BYTES + 1, "<u8", piece, strides=(1,)) * _ODD
            for step in (8, 16):
                x ^= x >> np.uint64(32)
                x = x[:-step] * _ODD + x[step:]
            x ^= x >> np.uint64(29)
            low = _lowest(x, width - GRAM + 1)
            same = low[1:] == low[:-1]
            begin = np.append(0, np.flatnonzero(~same) + 1)
            edges.append(begin + a)
            anchors.append(low[begin])
            # A string begins with its anchor, and the next string has it again.
            within.append(low[:-1][same & (x[: len(same)] == low[:-1])])
        edge = np.concatenate([np.empty(0, np.int64), *edges])
        anchor = np.concatenate([np.empty(0, np.uint64), *anchors])
        self.within = np.unique(np.concatenate([np.empty(0, np.uint64), *within]))
        # Strings must not leave their text, and stretches have a greatest length.
        last = np.maximum(self.first[1:] - width + 1, self.first[:-1])
        stop = max(len(self.data) - width + 1, 0)
        cuts = np.unique(np.concatenate([edge, self.first, last]))
        cuts = np.append(cuts[cuts < stop], stop)
        long = np.flatnonzero(np.diff(cuts) > LONGEST)
        cuts = np.unique(np.concatenate([cuts, *(np.arange(cuts[k], cuts[k + 1], LONGEST) for k in long)]))
        at, count = cuts[:-1], np.diff(cuts)
        self.text = np.searchsorted(self.first, at, side="right") - 1
        whole = at < last[self.text] if len(at) else np.zeros(0, bool)
        self.at, self.count, self.text = at[whole], count[whole], self.text[whole]
        self.anchor = anchor[np.searchsorted(edge, self.at, side="right") - 1]


def _bytes_of(at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of several pieces of a text, all in a row, and where each piece begins among them."""
    begin = np.cumsum(size) - size
    return np.repeat(at - begin, size) + np.arange(size.sum()), begin


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order of ``keys`` by part, and for each part that has any, where its keys begin and end."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    return order, [(int(part[a]), a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _runs(at: np.ndarray, count: np.ndarray) -> np.ndarray:
    out = np.empty(len(at), _PLACE)
    out["at"], out["count"] = at, count
    return out


def _table(rows: list[tuple], **kinds: pa.DataType) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.table({name: pa.array(x, kind) for x, (name, kind) in zip(columns, kinds.items())})


def _joined(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _offered(width: int, buckets: int) -> Callable:
    """The anchors that a block has, each once, with a mark on those it has twice."""

    def run(table: pa.Table) -> pa.Table:
        block = Block(table, width)
        held, times = np.unique(block.anchor, return_counts=True)
        order, parts = _dealt(held, buckets)
        held, again = held[order], ((times > 1) | np.isin(held, block.within))[order]
        name = table.column("block")[0].as_py()
        rows = [(part, name, held[a:b].tobytes(), again[a:b].tobytes()) for part, a, b in parts]
        return _table(rows, bucket=pa.int64(), block=pa.int64(), anchors=pa.binary(), again=pa.binary())

    return run


def _shared(table: pa.Table) -> pa.Table:
    """For each block, those of its anchors that occur twice anywhere."""
    held = [np.frombuffer(x, np.uint64) for x in table.column("anchors").to_pylist()]
    again = _joined(table.column("again"), np.bool_)
    _, back, times = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    keep = np.split((times[back] > 1) | again, np.cumsum([len(x) for x in held])[:-1])
    return pa.table({"block": table.column("block"), "anchors": pa.array([x[k].tobytes() for x, k in zip(held, keep)], pa.binary())})


def _stretches(width: int, shards: int) -> Callable:
    """A block's stretches by shard.  Of equal ones only the first goes with its text; the others are repeats."""

    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        kinds = {"shard": pa.int64(), "block": pa.int64(), "stretches": pa.binary(), "text": pa.binary(), "repeats": pa.binary()}
        if not table.num_rows:
            return _table([], **kinds)
        block = Block(table, width)
        some = np.flatnonzero(np.isin(block.anchor, _joined(shared.column("anchors"), np.uint64)))
        order, parts = _dealt(block.anchor[some], shards)
        some = some[order]
        held = np.zeros(len(some), _STRETCH)
        held["at"], held["count"] = block.at[some], block.count[some]
        held["doc"] = block.doc[block.text[some]]
        held["start"] = held["at"] - block.first[block.text[some]] + block.start[block.text[some]]
        size = block.count[some] + width - 1
        place, begin = _bytes_of(held["at"], size)
        text = block.data[place]
        held["digest"] = mix(np.add.reduceat(_VALUE[text] * _POWER[np.arange(len(text)) - np.repeat(begin, size)], begin)) if len(text) else 0
        first = np.zeros(len(held), dtype=bool)
        first[_earliest(held)] = True
        text, end = text[np.repeat(first, size)], np.append(0, np.cumsum(np.where(first, size, 0)))
        rows, name = [], table.column("block")[0].as_py()
        for part, a, b in parts:
            mine, new = held[a:b], first[a:b]
            rows.append((part, name, mine[new].tobytes(), text[end[a] : end[b]].tobytes(), _runs(mine["at"][~new], mine["count"][~new]).tobytes()))
        return _table(rows, **kinds)

    return run


def _earliest(held: np.ndarray) -> np.ndarray:
    """The first in each set of equal stretches."""
    order = np.lexsort((held["start"], held["doc"], held["digest"]))
    digest = held["digest"][order]
    return order[np.append(True, digest[1:] != digest[:-1])] if len(held) else order


def _repeats(text: np.ndarray, width: int) -> np.ndarray:
    """Marks the places of ``text`` at which a string of ``width`` bytes starts that also starts further up."""
    later, top = on_disk(len(text)), None
    for place, common in Suffixes(text, width):
        new = common < width
        if top is not None:  # the group may go on from the last chunk
            place, new = np.append(top, place), np.append(True, new)
        new[0] = True
        begin = np.flatnonzero(new)
        first = np.minimum.reduceat(place, begin)
        later[place] = 1
        later[first] = 0
        top = first[-1]
    return later


def _searched(width: int) -> Callable:
    """Sorts a shard's suffixes and tells each block which strings are repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, known, size = [], [], [], 0
        with scratch_file() as file:
            for batch in batches:
                for name, stretches, text, repeats in zip(*(batch.column(c).to_pylist() for c in ("block", "stretches", "text", "repeats"))):
                    held.append(np.frombuffer(stretches, _STRETCH))
                    block.append(np.full(len(held[-1]), name))
                    known.append((name, repeats))
                    size += file.write(text)
            file.flush()
            data = np.memmap(file, np.uint8, "r", shape=(size,)) if size else np.empty(0, np.uint8)
        held, block = np.concatenate(held), np.concatenate(block)
        size = held["count"].astype(np.int64) + width - 1
        begin = np.cumsum(size) - size
        later = np.ones(len(held), dtype=bool)
        first = _earliest(held)
        later[first] = False
        # In the order of documents, the earliest of equal strings is the one furthest up.
        first = first[np.lexsort((held["start"][first], held["doc"][first]))]
        to = np.cumsum(size[first] + 1) - size[first] - 1
        text = on_disk(int((size[first] + 1).sum()))
        pieces = [slice(k, k + _TOGETHER) for k in range(0, len(first), _TOGETHER)]
        for piece in pieces:
            source, _ = _bytes_of(begin[first[piece]], size[first[piece]])
            target, _ = _bytes_of(to[piece], size[first[piece]])
            text[target] = data[source] + 1  # UTF-8 has no byte 255, and a 0 ends each stretch
        marks = _repeats(text, width)
        found = [(block[later], _runs(held["at"][later], held["count"][later]))]
        for piece in pieces:
            mine = first[piece]
            place, start = _bytes_of(to[piece], held["count"][mine].astype(np.int64))
            mark, own = marks[place], np.repeat(np.arange(len(mine)), held["count"][mine])
            at = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (own[1:] != own[:-1])))
            count = np.diff(np.append(at, len(mark)))
            at, count = at[mark[at] > 0], count[mark[at] > 0]
            own = own[at]
            found.append((block[mine[own]], _runs(held["at"][mine[own]] + at - start[own], count)))
        for name, runs in found:
            order = np.argsort(name, kind="stable")
            each = [x for x in np.split(order, np.flatnonzero(np.diff(name[order])) + 1) if len(x)]
            known += [(int(name[x[0]]), runs[x].tobytes()) for x in each]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*known), (pa.int64(), pa.binary()))], names=["block", "repeats"])

    return run


def _cut(width: int) -> Callable:
    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        held = _distinct(table)
        first = np.append(0, np.cumsum([len(text) for _, text in held])).astype(np.int64)
        runs = _joined(found.column("repeats"), np.dtype(_PLACE))
        step = np.bincount(runs["at"], minlength=first[-1] + 1) - np.bincount(runs["at"] + runs["count"] + width - 1, minlength=first[-1] + 1)
        gone = np.cumsum(step[:-1]) > 0
        left = {}
        for (doc, text), a, b in zip(held, first, first[1:]):
            mine = gone[a:b]
            n = int(np.count_nonzero(mine))
            spans = int(mine[0]) + int(np.count_nonzero(mine[1:] > mine[:-1])) if n else 0
            left[doc, text] = len(text), n, spans, np.frombuffer(text, np.uint8)[~mine].tobytes() if n else text
        rows = [left[doc, text or b""] for doc, text in zip(table.column("doc").to_pylist(), table.column("text").to_pylist())]
        found = _table(rows, n_bytes=pa.int64(), n_removed=pa.int64(), n_spans=pa.int64(), kept=pa.binary())
        return found.add_column(0, "rest", table.column("rest"))

    return run


def remove_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """Removes each byte that lies in a string of ``width`` bytes which also starts earlier.

    ``docs`` has doc_id and text.  Returns a row for each row of it: n_bytes, n_removed, n_spans (pieces
    removed), kept (the bytes left, which may begin or end within a character) and, in the struct ``rest``,
    its other columns.  Strings are judged on the texts as given and don't cross documents.  Null
    texts have no bytes.  Repeated rows lose and keep the same; other texts with one id count as one
    document, in the order of their bytes.
    """
    if not GRAM < width < 127:
        raise ValueError(f"width must lie between {GRAM} and 127")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // BLOCK_BYTES)).alias("block")
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    # All uses of the blocks share one shuffle of the texts.
    texts = docs.select(block, doc.alias("doc"), F.col("text").cast("binary").alias("text"), rest)
    offered = texts.groupBy("block").applyInArrow(_offered(width, 1 + size // BUCKET_BYTES), "bucket long, block long, anchors binary, again binary")
    shared = offered.groupBy("bucket").applyInArrow(_shared, "block long, anchors binary")
    out = "shard long, block long, stretches binary, text binary, repeats binary"
    stretches = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_stretches(width, 1 + size // SHARD_BYTES), out)
    found = stretches.groupBy("shard").applyInArrow(_searched(width), "block long, repeats binary")
    # The field itself, since its type's text wouldn't say which columns are never null.
    out = StructType([texts.schema["rest"], *StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")])
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_cut(width), out)
