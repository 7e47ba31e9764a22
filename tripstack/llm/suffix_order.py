"""Induced sorting of the suffixes of a text, with the bytes that neighbours have in common.

A suffix is small (S) if it sorts before the one that begins a byte later, else large (L).  Only S
suffixes that follow an L suffix, about a third of all, are sorted by comparison.  Each of them then
gives the place of the suffix before it, and so on: one pass in ascending order places all L
suffixes, one in descending order all S suffixes.  The suffixes still to be served wait in a priority
queue together with their common prefixes.  What the queue can't hold in memory goes to disk, so that
a text may be much longer than memory.  Order and common prefixes count up to ``width`` bytes.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np

MOST_HELD = 1 << 23  # suffixes in a queue's memory
CHUNK = 1 << 20  # suffixes served at once
_STEPS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)
Chunk = tuple[np.ndarray, np.ndarray]


def scratch_file():
    """An unnamed file on the disk that Spark lets this task spill to; it vanishes with the task."""
    return tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)


def on_disk(n: int) -> np.ndarray:
    """A zeroed array of ``n`` bytes that the system keeps on disk where memory is short."""
    with scratch_file() as file:
        file.truncate(max(n, 1))
        return np.memmap(file, dtype=np.uint8, shape=(n,)) if n else np.empty(0, np.uint8)


class Queue:
    """Suffixes by first byte, first in first out, each with the length of its common prefix with the one before."""

    def __init__(self) -> None:
        self.parts: list[deque] = [deque() for _ in range(256)]
        self.count, self.held, self.file = [0] * 256, 0, None

    def push(self, keys: np.ndarray, place: np.ndarray, common: np.ndarray) -> None:
        """``keys`` in ascending order."""
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                self.parts[keys[a]].append((place[a:b], common[a:b]))
                self.count[keys[a]] += b - a
        self.held += len(keys)
        if self.held > MOST_HELD:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or scratch_file()
        for parts in self.parts:
            held = [parts.pop() for _ in range(len(parts)) if isinstance(parts[-1], tuple)][::-1]
            if held:
                place, common = (np.concatenate(x) for x in zip(*held))
                for a in range(0, len(place), CHUNK):
                    at = self.file.seek(0, os.SEEK_END)
                    self.file.write(place[a : a + CHUNK].tobytes() + common[a : a + CHUNK].tobytes())
                    parts.append([at, len(place[a : a + CHUNK])])
        self.held = 0

    def _load(self, part: Chunk | list[int]) -> Chunk:
        if isinstance(part, tuple):
            self.held -= len(part[0])
            return part
        self.file.seek(part[0])
        return np.frombuffer(self.file.read(8 * part[1]), np.int64), np.frombuffer(self.file.read(part[1]), np.int8)

    def pop(self, key: int, backward: bool = False) -> Iterator[Chunk]:
        """All suffixes of a key, those included that come while it is being served."""
        parts = self.parts[key]
        while parts:
            some, n = [], 0
            while parts and n < CHUNK:
                some.append(self._load(parts.pop() if backward else parts.popleft()))
                n += len(some[-1][0])
            self.count[key] -= n
            yield tuple(np.concatenate(x) for x in zip(*some[:: -1 if backward else 1]))


def _least(x: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of x from ``first`` to ``last``, for many ranges."""
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    table = np.empty((int(level.max()) + 1, len(x)), dtype=x.dtype)
    table[0] = x
    for k in range(1, len(table)):
        half = 1 << k - 1
        table[k] = table[k - 1]
        np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
    row = level * len(x)
    return np.minimum(table.ravel()[row + first], table.ravel()[row + last + 1 - (1 << level)])


class Suffixes:
    """The suffixes of ``text`` in descending order.  It ends with a 0 that has another byte before it."""

    def __init__(self, text: np.ndarray, width: int):
        if not 0 < width < 127:
            raise ValueError("common prefixes are counted up to 126 bytes")
        self.n, self.width = len(text), width
        self.text = on_disk(self.n + width + 8)
        self.text[: self.n] = text
        self.words = np.ndarray(self.n + width, ">u8", self.text, strides=(1,))
        self.small = on_disk(self.n)
        self.stars = Queue()
        self._classify()

    def _classify(self) -> None:
        after = True
        for b in range(self.n, 0, -CHUNK):
            a = max(0, b - CHUNK)
            here, following = self.text[a:b], self.text[a + 1 : b + 1]
            # Equal bytes take the class of the suffix a byte later.
            known = np.where(here != following, np.arange(b - a), b - a)
            if b == self.n:
                known[-1] = b - a
            nearest = np.minimum.accumulate(known[::-1])[::-1]
            self.small[a:b] = np.append(here < following, after)[nearest]
            after = bool(self.small[a])
        for a in range(0, self.n, CHUNK):
            part = self.small[max(a - 1, 0) : a + CHUNK]
            place = np.flatnonzero(part[1:] > part[:-1]) + max(a, 1)
            self._file_by(self.stars, self.text[place], place)

    @staticmethod
    def _file_by(queue: Queue, keys: np.ndarray, place: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        queue.push(keys[order], place[order], np.zeros(len(place), np.int8))

    def _common(self, a: int, b: int) -> int:
        other = np.flatnonzero(self.text[a : a + self.width] != self.text[b : b + self.width])
        return int(other[0]) if len(other) else self.width

    def _compared(self, parts: Iterable[Chunk], count: int, depth: int, first: int) -> Iterator[Chunk]:
        """Suffixes that agree in ``depth`` bytes, sorted by comparison; too many are first dealt out by their next byte."""
        if depth >= self.width:
            for place, _ in parts:
                common = np.full(len(place), self.width, np.int8)
                common[0], first = first, self.width
                yield place, common
        elif count > MOST_HELD:
            queue = Queue()
            for place, _ in parts:
                self._file_by(queue, self.text[place + depth], place)
            for key in range(256):
                if queue.count[key]:
                    yield from self._compared(queue.pop(key), queue.count[key], depth + 1, first)
                    first = depth
        elif count:
            yield self._sorted(np.concatenate([place for place, _ in parts]), depth, first)

    def _sorted(self, place: np.ndarray, depth: int, first: int) -> Chunk:
        common = np.full(len(place), self.width, np.int64)
        common[0] = first
        group, open_ = np.zeros(len(place), np.int64), np.arange(len(place))
        while len(open_) and depth < self.width:
            word = self.words[place[open_] + depth].astype(np.uint64)
            order = np.lexsort((word, group)) if group[-1] else np.argsort(word)
            word, place[open_] = word[order], place[open_[order]]
            change, same = word[1:] ^ word[:-1], group[1:] == group[:-1]
            split = same & (change > 0)
            common[open_[1:][split]] = depth + 7 - np.searchsorted(_STEPS, change[split], side="right")
            tied = same & (change == 0)
            left = np.append(tied, False) | np.append(False, tied)
            group = np.append(0, np.cumsum(~tied))[left]
            group, open_, depth = group - group[:1].sum(), open_[left], depth + 8
        return place, np.minimum(common, self.width).astype(np.int8)

    def _induce(self, queue: Queue, since: np.ndarray, place: np.ndarray, common: np.ndarray, small: int) -> None:
        """Queues the suffixes a byte before the given ones, if they are of the class asked for.

        Two of them with the same first byte have one byte more in common than the suffixes they come from.
        ``since``: for each first byte, the least common prefix since the last one queued, or -1.
        """
        source = np.flatnonzero((self.small[place - 1] == small) & (place > 0))
        least = int(common.min())
        if len(source):
            key = self.text[place[source] - 1]
            order = np.argsort(key, kind="stable")
            source, key = source[order], key[order]
            new = np.append(True, key[1:] != key[:-1])
            shared = _least(common, np.where(new, 0, np.append(0, source[:-1] + 1)), source)
            shared[new] = np.minimum(shared[new], since[key[new]])
            queue.push(key, place[source] - 1, np.minimum(shared + 1, self.width).astype(np.int8))
            last = np.append(new[1:], True)
            np.minimum(since, least, out=since)
            since[key[last]] = np.append(np.minimum.accumulate(common[::-1])[::-1], 127)[source[last] + 1]
        else:
            np.minimum(since, least, out=since)

    def _large(self) -> Queue:
        queue, done, since = Queue(), Queue(), np.full(256, -1, np.int8)
        for key in range(256):
            before = None
            for place, common in queue.pop(key):
                done.push(np.full(len(place), key, np.uint8), place, common)
                self._induce(queue, since, place, common, 0)
                before = place[-1]
            if self.stars.count[key]:
                star = self._compared(self.stars.pop(key), self.stars.count[key], 1, 0)
                for place, common in star:
                    if before is not None:
                        common[0], before = self._common(before, place[0]), None
                    self._induce(queue, since, place, common, 0)
        return done

    def __iter__(self) -> Iterator[Chunk]:
        """Places, and the common prefix of each suffix with the one given before it.  The last suffix is left out."""
        large, queue, since = self._large(), Queue(), np.full(256, -1, np.int8)
        for key in range(255, -1, -1):
            before = None
            for place, common in queue.pop(key):
                yield place, common
                self._induce(queue, since, place, common, 1)
                before = place[-1]
            following = None
            for place, common in large.pop(key, backward=True):
                if following is None:
                    following = 0 if before is None else self._common(before, place[-1])
                place, common, following = place[::-1], np.append(common[1:], np.int8(following))[::-1], common[0]
                yield place, common
                self._induce(queue, since, place, common, 1)
