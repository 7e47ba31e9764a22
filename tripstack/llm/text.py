"""Words and hashes of whole texts, computed for a block of documents at a time.

A word is a run of bytes other than the six ASCII white-space characters, which is
how ``bytes.split`` cuts.  Texts therefore travel as binary columns.  Hashes are 64
bits wide and the same on every machine.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about BLOCK_BYTES of text, whatever size the batches came in."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.binary_length(batch.column(text).fill_null(b"")).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1
        for a, b in itertools.pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # a worker process outlives its task


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = 0xD1342543DE82EF97
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_SPACE_OR_MARK = _SPACE.copy()
_SPACE_OR_MARK[list(string.punctuation.encode())] = True
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_VALUE_LOWER = _VALUE.copy()
_VALUE_LOWER[65:91] = _VALUE[97:123]
_tables: list[np.ndarray] = []


class Words:
    """The words of a column of texts.

    ``hashes``: a 64-bit hash of each word, all texts in a row.  ``starts``: where each
    text's words begin, with one entry more than there are texts.  ``first`` and
    ``last``: the bytes of ``data`` that a word covers.  ``plain`` takes ASCII punctuation
    for white space.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, plain: bool = False):
        texts = texts.fill_null(b"").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.empty(0, dtype=np.uint8)
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        inside = ~(_SPACE_OR_MARK if plain else _SPACE)[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.data, self.offsets = data, offsets
        self.first, self.last = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.starts = np.searchsorted(self.first, offsets)
        self.hashes = self._hash(_VALUE_LOWER if lower else _VALUE)

    def _hash(self, value: np.ndarray) -> np.ndarray:
        """Each word's polynomial in a fixed odd base, from differences of one running sum."""
        n = len(self.data)
        if not _tables or len(_tables[0]) < n:
            # They stay for later blocks, so they grow with need: few texts must not cost a whole block's memory.
            size = max(n, min(2 * n, BLOCK_BYTES + (BLOCK_BYTES >> 2)))
            _tables[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)]
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(value[self.data] * _tables[0][:n], out=total[1:])
        return mix((total[self.last] - total[self.first]) * _tables[1][self.first] if n else total[:0])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def spans(self) -> Iterator[tuple[int, int]]:
        """For each text, its words' places in ``hashes``."""
        return itertools.pairwise(self.starts.tolist())


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values: len(hashes) - width + 1 of them, or none."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * _ODD + hashes[k : k + n]
    return mix(out)


def as_long(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def shared_bits(df: DataFrame, hashed: Column, log2_bits: int) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each 64-bit hash in the column.

    It is built where the rows are, 4 KB pieces reach the driver, and its size never
    depends on the data: 2**log2_bits / 8 bytes.  More rows only make it let more through.
    """
    place = F.shiftrightunsigned(hashed, 64 - log2_bits)
    rows = (
        df.select(place.alias("p"))
        .groupBy(F.bitmap_bucket_number("p").alias("b"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(max(1 << (log2_bits - 3), 4096) + 4096, dtype=np.uint8)
    for b, bits in zip(rows["b"].to_pylist(), (x.as_buffer() for x in rows["bits"])):
        # Bucket b > 0 holds positions (b - 1) * 32768 + 1 to b * 32768; bucket 0 holds none but 0.
        at = b * 4096
        out[at : at + 4096] |= np.frombuffer(bits, dtype=np.uint8)
    return out


def has_bit(bits: np.ndarray, hashes: np.ndarray, log2_bits: int) -> np.ndarray:
    """Which hashes a bitmap of shared_bits may hold (never a false no)."""
    p = (hashes >> np.uint64(64 - log2_bits)).astype(np.int64)
    bucket, bit = np.where(p > 0, 1 + (p - 1) // 32768, 0), np.where(p > 0, (p - 1) % 32768, 0)
    return (bits[bucket * 4096 + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 > 0
