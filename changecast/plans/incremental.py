"""Incremental refresh of the stored file-window panel as commit batches arrive.

Each batch of raw commits and change rows is stored under its batch number,
then the repositories it touches are rebuilt from the first window on that it
can change.  Windows start at a repository's first commit, so a commit before
that one moves them all, and the whole repository is rebuilt.  The new panel
version is the previous version's rows of untouched repositories and earlier
windows plus the rebuilt rows; rows of vanished windows are left out with the
other old rows.

Batch ``k`` writes its input partition and panel version ``k`` from version
``k - 1`` and overwrites both when replayed, so rerunning a failed batch is
safe and gives the same panel.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changecast.config import PanelConfig
from changecast.operators import commits as commit_ops
from changecast.operators import panel as panel_ops
from changecast.plans.joins import join_bounded
from changecast.plans.pull_requests import latest_version, version_path
from changecast.sources.schemas import TABLES
from changecast.sources.tables import write_table


def _store_batch(df: DataFrame, path: str, batch_id: int) -> None:
    rows = df.withColumn("batch", F.lit(int(batch_id))).sortWithinPartitions("repo")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """All stored batches of a table; a batch may have no rows and so no folder."""
    return spark.read.schema(T.StructType([*TABLES[name].fields, T.StructField("batch", T.IntegerType())])).parquet(path)


def _received(spark: SparkSession, path: str, name: str, batch_id: int, repos: DataFrame) -> DataFrame:
    rows = _stored(spark, path, name)
    return join_bounded(rows.where(F.col("batch") <= batch_id).drop("batch"), repos, "repo", "left_semi")


def refresh_panel(spark: SparkSession, store_dir: str, commits: DataFrame, changes: DataFrame, batch_id: int,
                  cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Apply batch ``batch_id`` of raw ``commits`` and ``changes``; return the new stored panel."""
    commits_path = os.path.join(store_dir, "inputs", "git_commits")
    changes_path = os.path.join(store_dir, "inputs", "file_changes")
    panel_root = os.path.join(store_dir, "panel")
    _store_batch(commits, commits_path, batch_id)
    _store_batch(changes, changes_path, batch_id)
    prev = latest_version(spark, panel_root, below=batch_id)
    unseen = F.col("batch") <= batch_id if prev is None else F.col("batch").between(prev + 1, batch_id)
    arrived = [_stored(spark, path, name).where(unseen).select("repo", "commit_hash")
               for path, name in ((commits_path, "git_commits"), (changes_path, "file_changes"))]
    arrived = arrived[0].unionByName(arrived[1]).distinct().persist(StorageLevel.DISK_ONLY)
    touched_path = os.path.join(store_dir, "touched", f"batch={batch_id}")
    write_table(arrived.select("repo").distinct(), touched_path, mode="overwrite")
    touched = spark.read.parquet(touched_path)

    clean, _ = commit_ops.ingest_commits(_received(spark, commits_path, "git_commits", batch_id, touched))
    clean = clean.persist(StorageLevel.DISK_ONLY)
    starts = panel_ops.first_changed_windows(clean, arrived.select("commit_hash").distinct(), cfg)
    recent = join_bounded(clean, starts, "repo").where("committed_at >= changed_from")
    events, _ = commit_ops.change_events(_received(spark, changes_path, "file_changes", batch_id, touched), recent,
                                         cfg.code_extensions)
    built = panel_ops.build_panel(events, panel_ops.repo_spans(clean), cfg)
    # windows before the first changed one lack their older events here
    rebuilt = join_bounded(built, starts, "repo").where("window_start >= changed_from").select(*built.columns)

    if prev is not None:
        old = spark.read.parquet(version_path(panel_root, prev))
        redone = touched.withColumn("touched", F.lit(True)).join(starts, "repo", "left")
        kept = join_bounded(old, redone, "repo", "left").where("touched is null or window_start < changed_from")
        rebuilt = kept.select(*old.columns).unionByName(rebuilt)
    target = version_path(panel_root, batch_id)
    write_table(rebuilt, target, mode="overwrite")
    arrived.unpersist()
    clean.unpersist()
    return spark.read.parquet(target)


def current_panel(spark: SparkSession, store_dir: str) -> DataFrame | None:
    root = os.path.join(store_dir, "panel")
    version = latest_version(spark, root)
    return None if version is None else spark.read.parquet(version_path(root, version))
