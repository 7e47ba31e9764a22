"""A toxicity classifier: logistic regression over hashed word n-grams, learned by FTRL-proximal.

The features of a text are its distinct words, word pairs and pairs with one or two words
skipped, each hashed to one of 2**20 places.  FTRL-proximal gives every place a learning
rate of its own and, by its L1 term, leaves most weights at exactly zero.  The weights left
are small enough to send to every worker, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.text import Words, blocks, mix

PLACES_BITS = 20
SHARD_ROWS = 10_000


def _features(words: Words) -> Iterator[np.ndarray]:
    """The places of each text's distinct features; place 0 is the intercept."""
    h = words.hashes
    grams = [h] + [mix(h[: len(h) - gap] * np.uint64(2 * gap + 1) ^ (h[gap:] >> np.uint64(gap))) for gap in (1, 2, 3) if len(h) > gap]
    grams = [(x >> np.uint64(64 - PLACES_BITS)).astype(np.int64) for x in grams]
    for a, b in words.spans():
        yield np.unique(np.concatenate([[0], *[x[a : max(a, b - gap)] for gap, x in enumerate(grams)]]))


def _sigmoid(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def ftrl(rows: list[np.ndarray], labels: list[int], rate: float, l1: float, l2: float, epochs: int) -> np.ndarray:
    """Weights of a logistic regression over binary features, one FTRL-proximal step per row.

    Rows of label 1 count more the rarer they are, by the square root of the classes' ratio.
    """
    rare = np.sqrt(max(1.0, (len(labels) - sum(labels)) / max(1, sum(labels))))
    z, n = np.zeros(1 << PLACES_BITS), np.zeros(1 << PLACES_BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.abs(z[at]) - l1
        return np.where(over > 0, -np.sign(z[at]) * over / ((1 + np.sqrt(n[at])) / rate + l2), 0)

    for _ in range(epochs):
        for at, label in zip(rows, labels):
            w = weights(at)
            g = (_sigmoid(w.sum()) - label) * (rare if label else 1)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(slice(None))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's features in place of the text, so that learners never hold texts."""
    for batch in blocks(batches):
        places = [x.astype(np.int32).tobytes() for x in _features(Words(batch.column("text"), lower=True, plain=True))]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("shard", "order", "label")], pa.array(places, pa.binary())], names=["shard", "order", "label", "places"])


def _train(rate: float, l1: float, l2: float, epochs: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("order").to_numpy(), kind="stable").tolist()
        rows = [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in table.column("places")]
        labels = table.column("label").to_pylist()
        w = ftrl([rows[k] for k in order], [labels[k] for k in order], rate, l1, l2, epochs)
        at = np.flatnonzero(w)
        return pa.table({"place": at, "w": w[at]})

    return run


def fit(labelled: DataFrame, max_rows: int = 20_000, rate: float = 1.0, l1: float = 8.0, l2: float = 0.1, epochs: int = 5) -> np.ndarray:
    """Learns weights from ``labelled``: doc_id, text and label (0 or 1; rows without one are left out).

    At most about ``max_rows`` rows, drawn by a hash of doc_id, are learned from.  Shards of
    up to SHARD_ROWS of them learn side by side, and their weights are averaged.  Without any
    row all weights are zero.
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    count = labelled.select("label").count()
    order = F.xxhash64("doc_id", F.lit(7))
    share = min(1.0, max_rows / max(1, count))
    drawn = labelled.where(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000))
    shards = -(-min(count, max_rows) // SHARD_ROWS) or 1
    drawn = drawn.select(F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(shards)).alias("shard"), order.alias("order"), F.col("text").cast("binary").alias("text"), F.col("label").cast("int").alias("label"))
    drawn = drawn.mapInArrow(_placed, "shard long, order long, label int, places binary")
    found = drawn.groupBy("shard").applyInArrow(_train(rate, l1, l2, epochs), "place long, w double")
    out = np.zeros(1 << PLACES_BITS, dtype=np.float32)
    place, w = found.groupBy("place").agg(F.sum("w") / shards).toArrow().columns
    out[place.to_numpy()] = w.to_numpy()
    return out


def _score(weights: np.ndarray) -> Callable:
    at = np.flatnonzero(weights)
    held = weights[at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.zeros(1 << PLACES_BITS, dtype=np.float64)
        w[at] = held
        for batch in blocks(batches):
            total = [w[x].sum() for x in _features(Words(batch.column("text"), lower=True, plain=True))]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in batch.schema.names if c != "text"], pa.array(_sigmoid(np.array(total)))], names=[*[c for c in batch.schema.names if c != "text"], "score"])

    return run


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``score``: its text's toxicity from 0 to 1.

    Null and empty texts get the score of a text without words.
    """
    row = F.struct(*docs.columns).alias("row")
    rows = docs.select(row, F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_score(weights), f"row {rows.schema['row'].dataType.simpleString()}, score double")


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``: fixed folds that don't depend on the order of rows."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents outside the held-out fifth with their toxicity labels, for ``fit``."""
    marked = labels.where(id_remainder("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label")).where("label is not null")
    return docs.select("doc_id", "text").join(marked, "doc_id")
