"""Intermediate tables in the shared folder, and the connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the cluster's shared folder and read from there.

    A lost executor then costs the tasks it ran, and what reads the rows more than once
    doesn't compute them again.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each node of a batch to the smallest node that it reaches within the batch."""
    for batch in batches:
        ends = np.concatenate([batch.column("a").to_numpy(), batch.column("b").to_numpy()])
        nodes, at = np.unique(ends, return_inverse=True)
        a, b = at[: batch.num_rows], at[batch.num_rows :]
        top = np.arange(len(nodes))
        while (top[a] != top[b]).any():
            low, high = np.minimum(top[a], top[b]), np.maximum(top[a], top[b])
            np.minimum.at(top, high, low)
            while (top[top] != top).any():
                top = top[top]
        rest = np.flatnonzero(top != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[rest]), pa.array(nodes[top[rest]])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b; both long) reaches: columns node and component.

    Every batch of links first becomes stars by itself.  Rounds of large-star and small-star
    steps then turn every component into one star around its smallest node.  Each round is a
    few aggregations by node, in which map-side minima spare the node that a third of all
    links may touch.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        edges = saved(edges.mapInArrow(_stars, "a long, b long"), "stars")
        tops = edges.select(F.col("a").alias("node"), F.col("b").alias("top")).union(edges.select("b", "b"))
        tops = tops.groupBy("node").agg(F.min("top").alias("component"), F.max("top").alias("other"))
        if not tops.agg(F.count_if(F.col("component") != F.col("other"))).first()[0]:  # all stars
            return tops.select("node", "component")
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(low.where("m < a")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(low).distinct(), "round")
