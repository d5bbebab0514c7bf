"""Streaming ingestion of the commit log and of per-file change rows.

Both tables are read as file streams with their declared schemas.  Commits
are de-duplicated by hash with streaming state, so a commit exported twice,
or re-read after a restart, is stored once; rows whose time cannot be read go
to a quarantine sink.  Change events join the change-row stream to the
commit stream: each side waits in state for the other, so a change row may
arrive before or after its commit, and each (commit, position) is emitted
once.  No watermark is set because rows may arrive months late; the state
therefore holds every commit hash and every unmatched change row, spread
over the shuffle partitions of the stateful operators and kept in RocksDB on
executor disk, not on the heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changecast.config import CODE_EXTENSIONS
from changecast.operators import commits as commit_ops
from changecast.session import state_partitions
from changecast.sources.tables import read_table_stream


def _sink(df: DataFrame, out_dir: str, name: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", os.path.join(out_dir, name))
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
              .queryName(f"{name}_{os.path.basename(out_dir.rstrip('/'))}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_commit_ingest(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str = "10 seconds") -> list[StreamingQuery]:
    """Start the clean-commit and quarantine sinks under ``out_dir``."""
    raw = read_table_stream(spark, source_dir, "git_commits", max_files_per_trigger)
    commits, quarantine = commit_ops.ingest_commits(raw)
    with state_partitions(spark):
        return [_sink(commits, out_dir, "commits", available_now, processing_time),
                _sink(quarantine, out_dir, "commit_quarantine", available_now, processing_time)]


def start_change_events(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str = "10 seconds",
                        extensions: tuple[str, ...] = CODE_EXTENSIONS) -> StreamingQuery:
    """Start the change-event sink: change rows joined to commits as either side arrives."""
    commits, _ = commit_ops.ingest_commits(read_table_stream(spark, source_dir, "git_commits", max_files_per_trigger))
    changes = read_table_stream(spark, source_dir, "file_changes", max_files_per_trigger)
    events, _ = commit_ops.change_events(changes, commits, extensions)
    with state_partitions(spark):
        return _sink(events, out_dir, "change_events", available_now, processing_time)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_commit_ingest(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    await_all(start_commit_ingest(spark, source_dir, out_dir, max_files_per_trigger))
    return spark.read.parquet(os.path.join(out_dir, "commits"))


def run_change_events(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    await_all([start_change_events(spark, source_dir, out_dir, max_files_per_trigger)])
    return spark.read.parquet(os.path.join(out_dir, "change_events")).select(*commit_ops.EVENT_COLUMNS)


def stored_commits(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "commits")).where(F.col("commit_hash").isNotNull())
