"""Raw text files read as numbered lines: the post dump (XML) and the language list (CSV).

Both jobs work on one row per line with its position, as in the ``post_lines`` and
``language_lines`` tables.  A text scan yields lines split by byte ranges, so the
position of a line in its file is rebuilt from the file path, the start of the byte
range it came from and its place within that range.  Numbering uses the
range-partitioned ``sequence_within``, so one very large file is still numbered by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators.joins import small_side
from tripstack.operators.ranking import sequence_within


def _read(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.format("text").load(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        # Increases along each byte range in read order; with _block it orders a file.
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )


def read_dump_rows(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Post dump files as lines in order, without numbers and so without a shuffle: file_name, line_id, line.

    ``line_id`` is the line's place (file, byte range, position in it), which compares as a number would.
    """
    return _read(spark, path).select("file_name", F.struct("file_name", "_block", "_pos").alias("line_id"), "line")


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the text files at ``path``: line_id, file_name, line_no, line.

    ``file_name`` is the file's full path; ``line_no`` counts from 0 within the file;
    ``line_id`` counts from 0 over all files taken in path order, so an earlier line
    id always means an earlier line of the dump.  Lines end at ``\\n``, ``\\r\\n``
    or ``\\r``; a UTF-8 byte-order mark at the start of a file is not part of line 0.
    """
    raw = _read(spark, path)
    numbered = sequence_within(raw.withColumn("_dump", F.lit(0)), "_dump", ["file_name", "_block", "_pos"], "_seq")
    firsts = numbered.groupBy("file_name").agg(F.min("_seq").alias("_first"))
    return numbered.join(small_side(firsts), "file_name").select(
        (F.col("_seq") - 1).alias("line_id"),
        "file_name",
        (F.col("_seq") - F.col("_first")).alias("line_no"),
        "line",
    )


def read_post_dump(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Post dump files as ``post_lines`` rows: line_id, file_name, line_no, line."""
    return read_text_lines(spark, path)


def read_language_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A language list file as ``language_lines`` rows: line_no (int, from 0), line.

    Several files are read as one list in path order.
    """
    return read_text_lines(spark, path).select(F.col("line_id").cast("int").alias("line_no"), "line")
