"""Document fingerprints from spot signatures: short chains of content words behind common words.

Articles and forms of "to be" occur all over natural text but rarely in menus, tables or
link lists.  Each is an anchor, and with the two content words behind it makes a signature.
Where none has occurred for a while, as in tables and other languages, content words chosen by
their hash are anchors too, so that every part of a text adds signatures.
The set of a text's signatures is its fingerprint.  It survives edits elsewhere in the text,
so the Jaccard coefficient of two fingerprints tells how much two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.text import BLOCK_BYTES, Words, mix

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = "a an the is was are were be der die das ein eine ist war sind le la les un une est sont el los las una es son".split()
# Other function words of these languages, which make no content either.
FUNCTION_WORDS = (
    "and or of to in on at by for with from as that this it he she they not but have has had which who "
    "und oder von zu im in am auf mit für als dass es er sie nicht aber den dem des "
    "et ou de du des à au aux en dans sur par pour avec que qui ce ne pas il elle ils "
    "y o del al en por para con que se no lo su como"
).split()
GROUP_BYTES = 16_000_000
GAP = 12  # words without an anchor after which every other content word may serve as one


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(Words(pa.array([w.encode() for w in words], pa.binary()), lower=True, plain=True).hashes)


def _member(x: np.ndarray, held: np.ndarray) -> np.ndarray:
    return held[np.minimum(np.searchsorted(held, x), len(held) - 1)] == x


def signature_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's signatures, ascending.  The text's beginning is an anchor too, so only a text without words has none."""
    words = Words(pa.array(texts, pa.large_binary()), lower=True, plain=True)
    h, anchors = words.hashes, _hashes(ANCHORS)
    anchor = _member(h, anchors)
    content = np.flatnonzero(~anchor & ~_member(h, _hashes(FUNCTION_WORDS)))
    place = np.arange(len(h))
    last = np.maximum.accumulate(np.where(anchor, place, -1)) if len(h) else place
    bare = (last < np.repeat(words.starts[:-1], np.diff(words.starts))) | (place - last > GAP)
    chosen = np.zeros(len(h), dtype=bool)
    chosen[content] = bare[content] & (h[content] & np.uint64(1) == 0)
    at = np.flatnonzero(anchor | chosen)
    padded, chained = np.append(content, [len(h), len(h)]), np.append(h, np.uint64(0))
    out = []

    def chains(after: np.ndarray, name: np.ndarray, end: int) -> np.ndarray:
        k = np.searchsorted(content, after)
        one, two = padded[k], padded[k + 1]
        first = np.where(one < end, chained[one], np.uint64(1))
        return mix(name * np.uint64(3) + mix(first) * np.uint64(5) + mix(np.where(two < end, chained[two], np.uint64(2))) * np.uint64(7))

    ends = np.searchsorted(at, words.starts)
    for k, (a, b) in enumerate(words.spans()):
        own = at[ends[k] : ends[k + 1]]
        if b > a:
            name, after = np.append(h[own], np.uint64(0)), np.append(own + chosen[own], a)
            if not len(content) or padded[np.searchsorted(content, a)] >= b:
                name[-1] = h[a:b].sum(dtype=np.uint64)  # no content words at all: the function words themselves
            out.append(np.unique((chains(after, name, b) >> np.uint64(32)).astype(np.uint32)))
        else:
            out.append(np.empty(0, dtype=np.uint32))
    return out


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard coefficient of two fingerprints; 0 without comparing them if their lengths rule out ``least``."""
    low, high = sorted((len(a), len(b)))
    if not high:
        return 1.0
    if not low or low / high < least:
        return 0.0
    both = int(_member(a, b).sum())
    return both / (len(a) + len(b) - both)


def _compare(table: pa.Table) -> pa.Table:
    """Fingerprints of a range of documents, each with its edited text and its successor.

    Rows come from one range of ids; a borrowed row only serves as the last one's successor.
    """
    order = np.lexsort((-table.column("doc_id").to_numpy(), table.column("borrowed").to_numpy(zero_copy_only=False)))
    table = table.take(pa.array(order))
    texts = [t or "" for t in table.column("text").to_pylist()]
    own = len(texts) - int(np.sum(table.column("borrowed").to_numpy(zero_copy_only=False)))
    if own == len(texts):  # a single range: the first document follows the last
        texts.append(texts[0])
    sets: list[np.ndarray] = []
    edited_sets: list[np.ndarray] = []
    digests, start = [], 0
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts[:own], texts[1:])]
    for held, into in ((texts, sets), (edited, edited_sets)):
        raw, start, size = [t.encode() for t in held], 0, 0
        for k, t in enumerate(raw):
            size += len(t)
            if size > BLOCK_BYTES or k == len(raw) - 1:
                into += signature_sets(raw[start : k + 1])
                start, size = k + 1, 0
        digests = [hashlib.sha256(t).hexdigest() for t in raw]
    as_text = lambda s: s.astype(">u4").tobytes().hex()
    return pa.table({
        "doc_id": table.column("doc_id").slice(0, own),
        "n_chars": pa.array([len(t) for t in texts[:own]], pa.int64()),
        "edited_sha256": pa.array(digests, pa.string()),
        "fingerprint": pa.array([as_text(s) for s in sets[:own]], pa.string()),
        "edited_fingerprint": pa.array([as_text(s) for s in edited_sets], pa.string()),
        "near_edited": pa.array([likeness(a, b) for a, b in zip(sets, edited_sets)], pa.float64()),
        "near_next": pa.array([likeness(a, b) for a, b in zip(sets[:own], sets[1:])], pa.float64()),
    })


def _ranges(bounds: np.ndarray, lend: dict[int, int]) -> Callable:
    """The range of each id, and for the first id of a range also the range before it."""

    @F.pandas_udf("array<int>")
    def run(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids.to_numpy())
        return pd.Series([[k, lend[i]] if i in lend else [k] for i, k in zip(ids.tolist(), own.tolist())])

    return run


def fingerprint(docs: DataFrame) -> DataFrame:
    """Fingerprints each text, and the text after an edit that replaces its second half.

    ``docs`` has doc_id (rows without one are left out) and text (null: empty).  The last
    floor(n / 2) characters give way to the first as many of the next document by descending
    doc_id; the first follows the last.  ``near_edited`` and ``near_next`` are the likeness of
    a text's fingerprint to those of the edited text and of the next document.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // GROUP_BYTES
    bounds = np.unique(docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else [])
    # One id for each range: the first documents, by descending id, which the ranges above need as successors.
    place = _ranges(bounds, {})
    tops = sorted(docs.select("doc_id", place("doc_id")[0].alias("part")).groupBy("part").agg(F.max("doc_id")).collect())
    lend = {tops[k][1]: tops[(k + 1) % len(tops)][0] for k in range(len(tops))} if len(tops) > 1 else {}
    rows = docs.select("doc_id", "text", F.posexplode(_ranges(bounds, lend)("doc_id")).alias("k", "part"))
    rows = rows.select("part", "doc_id", "text", (F.col("k") > 0).alias("borrowed"))
    return rows.groupBy("part").applyInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
