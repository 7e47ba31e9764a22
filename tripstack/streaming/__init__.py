"""Structured Streaming jobs over folders of arriving ride, fare and post-dump files.

Every job reads its source folders as file streams, keeps its state in a checkpoint
below its output folder and appends to a Parquet sink.  Running a job again with
the same output folder resumes from the checkpoint: files already processed are
skipped and the sink's commit log keeps every row exactly once.
"""
