"""Streaming monitor of request arrivals: hourly windows per client, closed by a watermark.

Requests are read as a file stream and counted in one-hour tumbling windows of
``received_at`` per client (trimmed, lower case).  The watermark trails the
latest arrival by ``watermark`` (two hours by default); a window is written
once, in append mode, when the watermark passes its end, and its state is
then dropped, so the state holds only the open windows.  A row older than the
watermark when it arrives is late and left out.  The state lives in RocksDB.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changecast.session import state_partitions
from changecast.sources.tables import read_table_stream

DEFAULT_WATERMARK = "2 hours"
ARRIVAL_COLUMNS = ["client", "hour", "n_requests", "n_late", "mean_delay_s", "max_delay_s"]


def arrival_windows(requests: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Per client and hour of arrival: requests, requests a minute or more late, mean and largest delay in seconds."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000))
    rows = requests.withWatermark("received_at", watermark).select(
        F.lower(F.trim("client")).alias("client"), "received_at", delay.alias("delay_s"))
    return rows.groupBy("client", F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("delay_s") >= 60).alias("n_late"),
        F.avg("delay_s").alias("mean_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
    ).select("client", F.col("w.start").alias("hour"), "n_requests", "n_late", "mean_delay_s", "max_delay_s")


def start_arrival_stream(spark: SparkSession, source_dir: str, out_dir: str, watermark: str = DEFAULT_WATERMARK,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str = "10 seconds") -> StreamingQuery:
    """Start the closed-window sink ``out_dir/arrivals`` with its checkpoint beside it."""
    requests = read_table_stream(spark, source_dir, "score_requests", max_files_per_trigger)
    writer = (arrival_windows(requests, watermark).writeStream.format("parquet").outputMode("append")
              .option("path", os.path.join(out_dir, "arrivals"))
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "arrivals"))
              .queryName(f"arrivals_{os.path.basename(out_dir.rstrip('/'))}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_partitions(spark):
        return writer.start()


def run_arrival_stream(spark: SparkSession, source_dir: str, out_dir: str, watermark: str = DEFAULT_WATERMARK,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now, wait, and return the closed windows written so far."""
    query = start_arrival_stream(spark, source_dir, out_dir, watermark, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(os.path.join(out_dir, "arrivals")).select(*ARRIVAL_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the stream has written once every request has arrived in order of
# ``received_at``: the windows that end by the final watermark, the latest
# arrival less two hours (to the millisecond).
ARRIVAL_WINDOWS_SQL = r"""
WITH r AS (
  SELECT lower(trim(client)) AS client, date_trunc('hour', received_at) AS hour,
         floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000)::BIGINT AS delay_s
  FROM score_requests
),
wm AS (SELECT make_timestamp((epoch_us(max(received_at)) // 1000) * 1000) - INTERVAL 2 HOUR AS t FROM score_requests)
SELECT client, hour, count(*)::BIGINT AS n_requests, count(*) FILTER (delay_s >= 60)::BIGINT AS n_late,
       avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s
FROM r GROUP BY client, hour
HAVING hour + INTERVAL 1 HOUR <= (SELECT t FROM wm)
"""
