"""Moves the middle of a text to its end, so that a model learns to fill in what is missing.

A unit is a run of the letters A-Z and a-z, or any other single character.  Texts are cut
between units only.  An indexable skip list finds the character at which a unit begins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.text import blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = re.compile(f"{PREFIX}|{SUFFIX}|{MIDDLE}")
_UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
_STEP = 64
_PIECE = 1 << 20


class UnitIndex:
    """An indexable skip list over the units of a text.

    The ground lane is the text itself, walked unit by unit.  Each express lane skips _STEP links
    of the lane below, and each of its links knows its width in units and in characters.
    """

    def __init__(self, text: str):
        self.text, self.units = text, 0
        stops, letter_before = [np.zeros(1, np.int64)], False
        for begin in range(0, len(text), _PIECE):  # a long text takes memory for a piece at a time
            code = np.frombuffer(text[begin : begin + _PIECE].encode("utf-32-le", "surrogatepass"), dtype="<u4")
            letter = (code | 32) - 97 < 26
            starts = ~letter
            starts[1:] |= ~letter[:-1]
            starts[0] |= not letter_before
            letter_before = letter[-1]
            at = np.flatnonzero(starts)
            stops.append(begin + at[(-self.units) % _STEP :: _STEP])
            self.units += len(at)
        place = np.concatenate(stops)[1:]  # of each _STEP-th unit, the first one included
        characters = np.diff(place)
        units = np.full(len(characters), _STEP)
        self.lanes = []
        while len(units):
            self.lanes.append((units.tolist(), characters.tolist()))
            whole = len(units) // _STEP * _STEP
            units, characters = (x[:whole].reshape(-1, _STEP).sum(axis=1) for x in (units, characters))

    def character(self, rank: int) -> int:
        """The character at which unit ``rank`` begins; the text's length after the last unit."""
        at = link = 0
        for units, characters in reversed(self.lanes):
            link *= _STEP
            while link < len(units) and units[link] <= rank:
                rank -= units[link]
                at += characters[link]
                link += 1
        for unit in islice(_UNIT.finditer(self.text, at), rank):
            at = unit.end()
        return at


def _rearranged(text: str, draws: tuple[int, ...], rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    index = UnitIndex(text)
    n = index.units
    if not text or draws[2] % 100 >= rate or _MARK.search(text):
        return n, "plain", None, None, text
    a, b = (index.character(rank) for rank in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", a, b - a, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", a, b - a, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def _run(rate: int, suffix_first: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            draws = zip(*(batch.column(f"draw{k}").to_pylist() for k in range(4)))
            made = [
                _rearranged((text or b"").decode(errors="surrogateescape"), d, rate, suffix_first)
                for text, d in zip(batch.column("text").to_pylist(), draws)
            ]
            n, form, prefix, middle, output = zip(*made)
            yield pa.RecordBatch.from_pydict({
                "rest": batch.column("rest"), "n_units": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
                "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                "output": pa.array([x.encode(errors="surrogateescape") for x in output], pa.binary()),
            })

    return run


def fill_in_middle(docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Rearranges ``rate`` percent of the texts, ``suffix_first`` percent of these with the suffix in front.

    ``docs`` has doc_id and text.  Returns a row for each row of it: n_units, form, prefix_chars,
    middle_chars, output and, in the struct ``rest``, its other columns.  Forms: psm has prefix,
    suffix and middle, each behind its mark; spm has the suffix first; plain is the text as it was.
    Null texts count as empty.  Empty texts and those that hold a mark stay plain.  The two cuts, which
    may fall on one place, and the form depend on doc_id and ``seed`` only, so that repeated rows
    come out alike.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"), F.col("text").cast("binary").alias("text"), *draws)
    out = f"rest {rows.schema['rest'].dataType.simpleString()}, n_units long, form string, prefix_chars long, middle_chars long, output binary"
    return rows.mapInArrow(_run(rate, suffix_first), out).withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that fill_in_middle made ``output`` from."""
    part = F.split(output, _MARK.pattern, -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))
