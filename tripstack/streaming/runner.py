"""Starting stream jobs that process what has arrived and stop."""

from __future__ import annotations

import threading
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import StructType


class LateRowsError(RuntimeError):
    """Rows came too late to be counted."""


class _LateRows(StreamingQueryListener):
    """Keeps a lasting record of a query's batches in ``folder``: ``counted=<batch>`` for the last one whose
    late rows were counted, and ``late=<rows>`` once there were any.

    A late row is gone from the stream when its batch ends, so a later run can't find it again.
    The record tells that run, and also whether a batch ended without its count.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self.path = lambda *parts: hadoop.Path("/".join([folder, *parts]))
        self.files = self.path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.name, self.run, self.own, self.ended = name, None, None, threading.Event()
        found = [f.getPath().getName().split("=") for f in self.files.listStatus(self.path())] if self.files.exists(self.path()) else []
        self.counted = max((int(n) for kind, n in found if kind == "counted"), default=None)
        self.late = sum(int(n) for kind, n in found if kind == "late")

    def check(self) -> None:
        if self.late:
            raise LateRowsError(f"{self.late} rows came later than the watermark allows; run the job anew with a larger max_delay")

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self.name:
            return
        late, batch = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators), progress.batchId
        if self.counted is not None and batch > self.counted + 1:
            late = max(late, 1)  # the batches between ended without a count, so they may have lost a row
        if late:
            self.late += late
            self.files.create(self.path(f"late={self.late}"), True).close()
        if batch != self.counted:
            self.files.create(self.path(f"counted={batch}"), True).close()
            if self.own is not None:
                self.files.delete(self.path(f"counted={self.own}"), False)
            self.counted = self.own = batch

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()


def read_event_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """A stream over the files arriving in folder ``path`` (oldest first).

    Without ``max_files_per_trigger`` a micro-batch takes all files that have arrived, so that
    the whole cluster works on them at once.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":  # UTC times; a field that doesn't parse fails the stream
        reader = reader.options(timeZone="UTC", timestampFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]", mode="FAILFAST")
    return reader.load(path)


def run_to_sink(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Process every available input file, appending results to ``sink``; then stop.

    Fails if rows came later than the stream's watermark allows, and then each time it is called
    with this ``checkpoint``.
    """
    spark, name = stream.sparkSession, f"run-{uuid.uuid4().hex}"
    late = _LateRows(spark, f"{checkpoint.rstrip('/')}-late-rows", name)
    late.check()
    writer = stream.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint).queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark.streams.addListener(late)
    try:
        writer.trigger(availableNow=True).start(sink).awaitTermination()
        if not late.ended.wait(300):
            raise LateRowsError("the stream's late rows could not be counted")
    finally:
        spark.streams.removeListener(late)
    late.check()
    return sink


def run_for_each_batch(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "update"
) -> None:
    """Process every available input file, handing each micro-batch to ``handle``; then stop.

    ``handle`` must be idempotent per batch id: after a failure the batch is replayed.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
