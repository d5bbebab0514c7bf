"""Keep the current pull-request table up to date from a stream of fetched records.

Records are read as a file stream with the declared nested schema and
flattened; each micro-batch is merged by id into the versioned current table
(``foreachBatch``), writing version ``batch_id`` from the latest earlier one.
The query checkpoint records which batches committed, so after a stop the
next run resumes with the first uncommitted batch, and a batch replayed after
a failure rewrites its own version from the same inputs.  An older record
arriving late never replaces a newer one, because each merge keeps the
greatest ``updated_at`` per id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changecast.operators import pull_requests as pr_ops
from changecast.plans.pull_requests import merge_into_table, read_current
from changecast.sources.tables import read_table_stream


def start_upsert_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        processing_time: str = "10 seconds") -> StreamingQuery:
    records = pr_ops.flatten(read_table_stream(spark, source_dir, "pull_requests", max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(batch.sparkSession, table_dir, batch)

    writer = (records.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint or os.path.join(table_dir, "_checkpoint"))
              .queryName(f"pr_upsert_{os.path.basename(table_dir.rstrip('/'))}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_upsert_stream(spark: SparkSession, source_dir: str, table_dir: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Merge everything available now, wait, and return the current table."""
    query = start_upsert_stream(spark, source_dir, table_dir, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_current(spark, table_dir)
