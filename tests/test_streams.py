"""Streaming commit ingestion and change events equal their batch jobs after a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from changecast.operators.commits import change_events, ingest_commits
from changecast.plans import dataset
from changecast.plans.incremental import refresh_panel
from changecast.streaming.commits import run_change_events, run_commit_ingest


def _split(spark, base, names):
    source = tempfile.mkdtemp(prefix="changecast-source-")
    for name, order in names:
        rows = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        rows.repartitionByRange(3, order).write.parquet(os.path.join(source, f"{name}.parquet"))
    return source


def test_commit_stream_equals_batch(spark, odd_dir):
    source = _split(spark, odd_dir, [("git_commits", "ingested_at")])
    out = tempfile.mkdtemp(prefix="changecast-commits-")
    run_commit_ingest(spark, source, out, max_files_per_trigger=1)
    streamed = run_commit_ingest(spark, source, out, max_files_per_trigger=1)
    batch = dataset.ingest_commits(spark, odd_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_change_event_stream_equals_batch(spark, odd_dir):
    source = _split(spark, odd_dir, [("git_commits", "ingested_at"), ("file_changes", "commit_hash")])
    out = tempfile.mkdtemp(prefix="changecast-events-")
    streamed = run_change_events(spark, source, out, max_files_per_trigger=1)
    batch = dataset.change_events(spark, odd_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def _state_partitions(spark, run, checkpoint):
    """Partitions of the first stateful step of a stream that starts with 200 shuffle partitions."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        run()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "state", "0")))


def test_commit_state_is_dealt_by_cores(spark):
    source, out = (tempfile.mkdtemp(prefix="changecast-state-") for _ in range(2))
    rows = spark.range(50).selectExpr("concat('c', id) commit_hash", "'r' repo", "'2024-01-01T00:00:00Z' committed_at_text", "'a' author_name",
                                      "'a@b.c' author_email", "1 parent_count", "'' message", "timestamp_seconds(id) ingested_at")
    rows.write.parquet(os.path.join(source, "git_commits.parquet"))
    n = _state_partitions(spark, lambda: run_commit_ingest(spark, source, out), os.path.join(out, "_checkpoints", "commits"))
    assert 0 < n <= 2 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(os.path.join(out, "commits")).count() == 50


def test_arrival_state_is_dealt_by_cores(spark):
    from changecast.streaming.arrivals import run_arrival_stream
    source, out = (tempfile.mkdtemp(prefix="changecast-state-") for _ in range(2))
    rows = spark.range(50).selectExpr("concat('q', id) request_id", "'web' client", "timestamp_seconds(id * 600) sent_at", "timestamp_seconds(id * 600) received_at", "'{}' body")
    rows.write.parquet(os.path.join(source, "score_requests.parquet"))
    n = _state_partitions(spark, lambda: run_arrival_stream(spark, source, out), os.path.join(out, "_checkpoints", "arrivals"))
    assert 0 < n <= 2 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(os.path.join(out, "arrivals")).agg(F.sum("n_requests")).first()[0] == 36


def test_incremental_refresh_equals_full_build(spark, sf_small):
    commits = spark.read.parquet(os.path.join(sf_small, "git_commits.parquet"))
    changes = spark.read.parquet(os.path.join(sf_small, "file_changes.parquet"))
    median = commits.select(F.percentile(F.unix_micros("ingested_at"), 0.5)).first()[0]
    early = commits.where(F.unix_micros("ingested_at") <= median)
    late = commits.where(F.unix_micros("ingested_at") > median)
    early_changes = changes.join(early.select("commit_hash").distinct(), "commit_hash", "left_semi")
    late_changes = changes.join(early.select("commit_hash").distinct(), "commit_hash", "left_anti")
    store = tempfile.mkdtemp(prefix="changecast-panel-")
    refresh_panel(spark, store, early, early_changes, 0)
    refresh_panel(spark, store, late, late_changes, 1)
    panel = refresh_panel(spark, store, late, late_changes, 1)
    assert refresh_panel(spark, store, late.limit(5), late_changes.limit(0), 2).exceptAll(panel).count() == 0
    full = dataset.build_change_panel(spark, sf_small)
    assert panel.count() == full.count()
    assert panel.exceptAll(full).count() == 0


def _log(spark, commits, changes):
    """Commits (hash, repo, day) and change rows (hash, repo, path) as raw tables."""
    raw = spark.createDataFrame(commits, "commit_hash string, repo string, day int").selectExpr(
        "commit_hash", "repo", "concat(date_add(date'2020-01-01', day), 'T00:00:00Z') committed_at_text", "concat('a', day % 3) author_name",
        "'a@b.c' author_email", "1 parent_count", "'' message", "timestamp_seconds(day) ingested_at")
    rows = spark.createDataFrame(changes, "commit_hash string, repo string, new_path string").selectExpr(
        "commit_hash", "0 mod_seq", "repo", "cast(null as string) old_path", "new_path", "'MODIFY' change_type", "3 added_lines", "1 deleted_lines", "2 complexity")
    return raw, rows


def test_arrival_windows_after_a_restart_equal_sql(spark, odd_dir):
    from changecast.streaming.arrivals import ARRIVAL_WINDOWS_SQL, run_arrival_stream
    from compare import assert_same
    source = os.path.join(tempfile.mkdtemp(prefix="changecast-arrivals-source-"), "score_requests.parquet")
    rows = spark.read.parquet(os.path.join(odd_dir, "score_requests.parquet"))
    bounds = rows.select(F.percentile(F.unix_micros("received_at"), [0.25, 0.5, 0.75])).first()[0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = rows
        if lo is not None:
            part = part.where(F.unix_micros("received_at") > lo)
        if hi is not None:
            part = part.where(F.unix_micros("received_at") <= hi)
        part.coalesce(1).write.mode("append").parquet(source)
    out = tempfile.mkdtemp(prefix="changecast-arrivals-")
    run_arrival_stream(spark, os.path.dirname(source), out, max_files_per_trigger=2)
    streamed = run_arrival_stream(spark, os.path.dirname(source), out, max_files_per_trigger=2)
    assert_same(streamed, odd_dir, ARRIVAL_WINDOWS_SQL)
