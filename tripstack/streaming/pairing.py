"""Pairs the rows of two streams by key, whenever both have come."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_LEFT, _RIGHT = 0, 1
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
BUCKETS = 4093  # keys share a state by their remainder; a prime, so that evenly spaced keys spread too


def _pair(bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pairs the rows of one bucket.  Its state holds the rows that wait, and the keys of those already paired."""
    held, keys = state.get if state.exists else ("[]", b"")
    waiting = {key: (side, row) for key, side, row in json.loads(held)}
    paired = set(np.frombuffer(keys, dtype=np.int64).tolist())
    for batch in batches:
        found = []
        for key, side, row in zip(batch["key"].tolist(), batch["side"].tolist(), batch["row"].tolist()):
            if key in paired:
                continue
            other, partner = waiting.setdefault(key, (side, row))
            if other != side:
                found.append((key, row, partner) if side == _LEFT else (key, partner, row))
                del waiting[key]
                paired.add(key)
        if found:
            yield pd.DataFrame(found, columns=["key", "left", "right"])
    state.update((json.dumps([(key, *x) for key, x in waiting.items()]), np.fromiter(paired, np.int64, len(paired)).tobytes()))


def pair_once(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` that both streams have: the key and the other columns of both.

    ``key`` is an integer column.  A row waits for its partner however long that takes.  Once paired, only the key is kept, to
    tell later copies.  Of several rows with one key on a side, the first to come counts.  Rows with
    a null key have no partner.
    """
    rest = [[c for c in side.columns if c != key] for side in (left, right)]
    packed = [
        side.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.lit(name).alias("side"), F.to_json(F.struct(*columns), _TIMES).alias("row"))
        for side, name, columns in zip((left, right), (_LEFT, _RIGHT), rest)
    ]
    pairs = packed[0].union(packed[1]).withColumn("bucket", F.pmod("key", F.lit(BUCKETS))).groupBy("bucket").applyInPandasWithState(
        _pair, "key long, left string, right string", "waiting string, paired binary", "append", GroupStateTimeout.NoTimeout
    )
    for name, side, columns in zip(("left", "right"), (left, right), rest):
        pairs = pairs.withColumn(name, F.from_json(name, side.select(*columns).schema, _TIMES))
    return pairs.select(F.col("key").cast(left.schema[key].dataType).alias(key), "left.*", "right.*")
