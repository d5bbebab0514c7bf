"""Streaming scoring of requests as they arrive.

The request table is read as a file stream with its declared schema; each
micro-batch is parsed, aligned and scored with the model loaded once when the
query starts.  Results and the quarantine of invalid requests are appended to
Parquet by file sinks, whose checkpoints make a restarted query continue after
the last committed batch: nothing is lost and nothing is written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from changecast.operators import scoring as score_ops
from changecast.sources.models import load_model
from changecast.sources.tables import read_table_stream


def start_score_stream(spark: SparkSession, source_dir: str, model_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the result and quarantine queries; returns both handles.

    ``out_dir`` holds ``results``, ``quarantine`` and their checkpoints.  With
    ``available_now`` the queries stop once every file present at start is
    processed; otherwise they run on ``processing_time`` triggers.
    """
    model = load_model(spark, model_path)
    requests = read_table_stream(spark, source_dir, "score_requests", max_files_per_trigger)
    items, quarantine = score_ops.parse_requests(requests)
    results = score_ops.score_items(score_ops.align_features(items, model.features), model)

    def sink(df, name):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", os.path.join(out_dir, name))
                  .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
                  .queryName(f"score_{name}_{os.path.basename(out_dir.rstrip('/'))}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
        return writer.start()

    return sink(results, "results"), sink(quarantine, "quarantine")


def run_score_stream(spark: SparkSession, source_dir: str, model_path: str, out_dir: str,
                     max_files_per_trigger: int | None = None):
    """Score everything available now, wait for it, and return the stored results."""
    queries = start_score_stream(spark, source_dir, model_path, out_dir, max_files_per_trigger)
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return spark.read.parquet(os.path.join(out_dir, "results"))
