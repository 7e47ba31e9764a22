"""URL filtering with a cascade of Bloom filters, exact for every URL of the corpus.

A Bloom filter of the listed keys also lets some others through.  As all keys that the
corpus can ask for are known, these false positives can be listed in a second filter, the
listed keys that the second one lets through in a third, and so on until nothing is left to
tell apart.  The first filter that rejects a key settles it.  Each level is much smaller than
the one before, so workers judge URLs with a few bytes a listed key and no join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.tables import saved
from tripstack.llm.text import as_long, has_bit, mix, shared_bits

HASHES, BITS_PER_KEY = 4, 8
Levels = list[tuple[int, np.ndarray]]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both are empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    end = min((k for k in map(rest.find, "/?#") if k >= 0), default=len(rest))
    host, rest = rest[:end], rest[end:]
    path = rest.partition("#")[0].partition("?")[0] if found else ""
    return host.encode().lower().decode(), path


def candidate_keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could fit: the host or a parent domain of it, with the path's beginning."""
    parts = host.split(".")
    ends = [path[:n] for n in lengths if 0 < n <= len(path)]
    return [".".join(parts[k:]) + end for k in range(len(parts)) for end in ends] if host else []


def _hash(keys: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(k) for k in keys], dtype=np.uint64)


def _places(h: np.ndarray, level: int) -> list[np.ndarray]:
    return [mix(h + np.uint64(0x9E3779B97F4A7C15 * (level * HASHES + k + 1) % (1 << 64))) for k in range(HASHES)]


def listed(h: np.ndarray, levels: Levels) -> np.ndarray:
    """Which keys are listed: those that the first filter to reject them, if any, holds false positives of."""
    answer, left = np.zeros(len(h), dtype=bool), np.arange(len(h))
    for k, (log2_bits, bits) in enumerate(levels):
        passed = np.logical_and.reduce([has_bit(bits, x, log2_bits) for x in _places(h[left], k)])
        answer[left[~passed]] = k % 2 == 1
        left = left[passed]
    answer[left] = len(levels) % 2 == 1
    return answer


def _on_hashes(column: str, change: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(as_long(change(batch.column(column).to_numpy().view(np.uint64))))], names=["h"])

    return run


def build_cascade(inside: DataFrame, outside: DataFrame) -> Levels:
    """Filters that tell the keys ``inside`` from those ``outside``; both have the hash column ``h`` and share no row."""
    levels: Levels = []
    while n := inside.count():
        log2_bits, k = max(15, math.ceil(math.log2(n * BITS_PER_KEY))), len(levels)
        places = inside.mapInArrow(_on_hashes("h", lambda h, k=k: np.concatenate(_places(h, k))), "h long")
        bits = shared_bits(places, F.col("h"), log2_bits)
        levels.append((log2_bits, bits))
        passes = lambda h, k=k, n=log2_bits, bits=bits: h[np.logical_and.reduce([has_bit(bits, x, n) for x in _places(h, k)])]
        inside, outside = saved(outside.mapInArrow(_on_hashes("h", passes), "h long"), "false-positives"), inside
    return levels


def _keys(lengths: list[int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {k for url in batch.column("url").to_pylist() for k in candidate_keys(*split_url(url), lengths)}
            yield pa.RecordBatch.from_arrays([pa.array(as_long(_hash(sorted(keys))))], names=["h"])

    return run


def _judge(lengths: list[int], rules: Levels, blocked: Levels, default: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [split_url(url) for url in batch.column("url").to_pylist()]
            keys = [candidate_keys(host, path, lengths) for host, path in split]
            h = _hash([k for own in keys for k in own])
            rule, block = iter(listed(h, rules).tolist()), iter(listed(h, blocked).tolist())
            found = [max(((len(k), k, b) for k, r, b in zip(own, rule, block) if r), default=None) if own else None for own in keys]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"), pa.array([x for x, _ in split], pa.string()), pa.array([x for _, x in split], pa.string()),
                    pa.array([f and f[1] for f in found], pa.string()),
                    pa.array([default if f is None else "block" if f[2] else "allow" for f in found], pa.string()),
                ],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    return run


def _hashed_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(as_long(_hash(batch.column("rule").to_pylist()))), batch.column("block")], names=["h", "block"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judges each page's URL by the longest rule that fits it.

    ``pages`` has page_id and url.  ``rules`` has rule, a host and the beginning of a path such
    as ``example.org/private/``, and verdict, allow or block; of equal rules that disagree, block
    holds.  A rule fits its host and all subdomains.  Returns page_id, host, path, rule (null if
    none fits) and verdict (``default`` if none fits).  Null URLs and those without a scheme
    have an empty host and path and get the default.
    """
    rules = rules.select("rule", (F.col("verdict") == "block").alias("block")).where("rule is not null").groupBy("rule").agg(F.max("block").alias("block"))
    at = F.expr("length(rule) - instr(rule, '/') + 1")
    lengths = sorted(n for (n,) in rules.select(at).distinct().collect())
    hashed = saved(rules.select("rule", "block").mapInArrow(_hashed_rules, "h long, block boolean"), "rules")
    asked = pages.select(F.col("url").cast("string").alias("url")).mapInArrow(_keys(lengths), "h long").distinct()
    # Every key that the corpus can ask for and that no rule names.
    others = saved(asked.join(hashed, "h", "left_anti"), "unlisted-keys")
    known = build_cascade(hashed.select("h"), others)
    # Among the keys of rules alone, a second cascade tells those that block.
    blocked = build_cascade(hashed.where("block").select("h"), hashed.where("not block").select("h"))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url")).mapInArrow(_judge(lengths, known, blocked, default), "page_id long, host string, path string, rule string, verdict string")
