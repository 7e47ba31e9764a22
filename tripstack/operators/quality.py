"""Trip checks and keyed merges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators.joins import small_side
from tripstack.schemas import TRIPS

SLICES = 16  # tasks that a merge may spread one bucket's new rows over


def check_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per trip_id with all trip columns, ``copies`` and ``problem``.

    problem is 'unknown_station' when either terminal is not a station id, else
    'end_before_start' when end_date precedes start_date, else null.
    """
    cols = [f.name for f in TRIPS.fields if f.name != "trip_id"]
    once = trips.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in cols]
    )
    ids = small_side(stations.select(F.col("station_id")).distinct())
    known_start = ids.select(F.col("station_id").alias("start_terminal"), F.lit(True).alias("start_known"))
    known_end = ids.select(F.col("station_id").alias("end_terminal"), F.lit(True).alias("end_known"))
    checked = once.join(known_start, "start_terminal", "left").join(known_end, "end_terminal", "left")
    problem = (
        F.when(F.col("start_known").isNull() | F.col("end_known").isNull(), F.lit("unknown_station"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
    )
    return checked.select("trip_id", *cols, "copies", problem.alias("problem"))


class KeyedParquetTable:
    """A Parquet table keyed by one column, updated by merges that rewrite only what
    they change.

    Rows are spread over ``buckets`` by a hash of the key and stored in folders
    ``bucket=B/write=W``; a bucket's rows are the union of its live folders.  Commit
    ``n`` is a small Parquet record ``_commits/version=n`` listing the live
    (bucket, write) folders, and readers read exactly those, so a merge that fails
    before its commit record is written changes nothing that readers see.

    A merge inserts new keys as fresh folders, without touching existing files.  Only
    buckets holding a key that the batch replaces are rewritten, as one new folder
    without the replaced rows; a bucket that has collected ``max_parts`` folders is
    rewritten the same way, as compaction.  Every write takes a new write id, so a
    retried merge never mixes with the files of a failed attempt.  Merging a batch
    again rewrites its buckets with the same rows, leaving the table unchanged.

    One writer per table at a time.  Choose ``buckets`` so that one bucket is a
    comfortable amount to rewrite (a few GB): the number is fixed by the first commit.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64, max_parts: int = 8):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.buckets, self.max_parts = buckets, max_parts

    def _commit_versions(self) -> list[int]:
        try:
            files = self.spark.read.parquet(f"{self.path}/_commits").inputFiles()
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return []
            raise
        return sorted({int(f.split("/version=")[1].split("/")[0]) for f in files})

    def current_version(self) -> int:
        versions = self._commit_versions()
        return versions[-1] if versions else 0

    def _live(self) -> tuple[int, list[tuple[int, str]]]:
        """The bucket count and live (bucket, write) folders of the current commit.

        The record has at most ``buckets * max_parts`` rows, so it is read on the driver.
        """
        v = self.current_version()
        if v == 0:
            return self.buckets, []
        rows = self.spark.read.parquet(f"{self.path}/_commits/version={v}").collect()
        return rows[0]["buckets"], [(r["bucket"], r["write"]) for r in rows]

    def _folders(self, live: list[tuple[int, str]]) -> DataFrame:
        paths = [f"{self.path}/bucket={b}/write={w}" for b, w in live]
        return self.spark.read.option("basePath", self.path).parquet(*paths)

    def read(self) -> DataFrame | None:
        _, live = self._live()
        if not live:
            return None
        return self._folders(live).drop("bucket", "write")

    def _write(self, rows: DataFrame, write: str) -> None:
        rows.withColumn("write", F.lit(write)).write.mode("append").partitionBy("bucket", "write").parquet(self.path)

    def _written(self, write: str) -> set[int]:
        """The buckets that have a folder of this write."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/bucket=*/write={write}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return {int(f.getPath().getParent().getName().split("=")[1]) for f in found or []}

    def merge(self, batch: DataFrame) -> int:
        """Merge ``batch`` (any number of copies per key; one of them is kept); returns the new version."""
        buckets, live = self._live()
        bucket = F.pmod(F.xxhash64(F.col(self.key)), F.lit(buckets)).cast("int")
        write = f"w{uuid.uuid4().hex}"
        # One shuffle finds the copies of a key and gathers each bucket's rows in SLICES tasks at most,
        # so that each folder gets a few files.  What is written here is read below.
        part = F.pmod(F.xxhash64(F.col(self.key), F.lit(1)), F.lit(SLICES))
        rows = batch.withColumns({"bucket": bucket, "slice": part}).repartition("bucket", "slice")
        self._write(rows.dropDuplicates(["bucket", "slice", self.key]).drop("slice"), write)
        batch_buckets = self._written(write)

        parts: dict[int, int] = {}
        for b, _ in live:
            parts[b] = parts.get(b, 0) + 1
        new = self._folders([(b, write) for b in batch_buckets]).select(self.key, "bucket") if batch_buckets else None
        # How many stored keys the batch replaces in each bucket it falls into: a join of keys alone.
        candidates = [(b, w) for b, w in live if b in batch_buckets]
        replaced: set[int] = set()
        gone: set[int] = set()  # buckets of which no stored row stays
        if candidates:
            stored = self._folders(candidates).select(self.key, "bucket")
            hits = stored.join(new.withColumn("hit", F.lit(1)), [self.key, "bucket"], "left").groupBy("bucket").agg(F.count("hit"), F.count(F.lit(1))).collect()
            replaced = {b for b, hit, _ in hits if hit}
            gone = {b for b, hit, n in hits if hit == n}
        rewrite = replaced | {b for b, n in parts.items() if n >= self.max_parts}
        staying = [(b, w) for b, w in live if b in rewrite - gone]
        if staying:
            kept = self._folders(staying).drop("write")
            if new is not None:
                kept = kept.join(new, [self.key, "bucket"], "left_anti")
            # Rebalanced on the bucket: adaptive execution splits large buckets over several tasks.
            self._write(kept.select(*batch.columns, "bucket").hint("rebalance", "bucket"), write)
        written = batch_buckets | rewrite
        new_live = [(b, w) for b, w in live if b not in rewrite] + [(b, write) for b in sorted(written)]
        version = self.current_version() + 1
        record = self.spark.createDataFrame(
            [(b, w, buckets) for b, w in new_live], "bucket int, write string, buckets int"
        )
        # One file per record, in a folder of its own: a record write that stopped
        # part way leaves no file there, and a retry never meets an existing path.
        record.coalesce(1).write.parquet(f"{self.path}/_commits/version={version}/attempt={write}")
        return version
