"""Panel cleaning and training-set export jobs."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changecast.config import FEATURES, LABEL, RAW_METRICS, PanelConfig, TrimConfig
from changecast.operators import cleaning as clean_ops
from changecast.operators.scoring import is_number_text
from changecast.plans import dataset
from changecast.session import apply_session_conf, work_dir
from changecast.sources.tables import read_table, stored_in_full, write_table
from changecast.sources.text_rows import read_positioned

TRIM_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("limit", T.DoubleType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])


def prepared_panel(spark: SparkSession, base_dir: str, cfg: TrimConfig = TrimConfig()) -> DataFrame:
    """The panel after dedupe, coercion and the activity filter, stored for the trim rounds.

    Each round then reads its own columns only, in as many tasks as the rows need.
    """
    apply_session_conf(spark)
    return stored_in_full(clean_ops.prepare_panel(read_table(spark, base_dir, "change_panel"), cfg), work_dir(spark, "prepared_panel"))


def cleaned_panel(spark: SparkSession, base_dir: str, cfg: TrimConfig = TrimConfig(), approx: bool = False) -> DataFrame:
    """The cleaned panel, written to the shared folder so later jobs start from stored rows."""
    cleaned, _ = clean_ops.clean_panel(prepared_panel(spark, base_dir, cfg), cfg, approx)
    return stored_in_full(cleaned, work_dir(spark, "cleaned_panel"))


def clean_change_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       cfg: TrimConfig = TrimConfig()) -> DataFrame:
    """Write the transformed panel and return it, read back."""
    out = out_dir or work_dir(spark, "clean_change_panel")
    cleaned, _ = clean_ops.clean_panel(prepared_panel(spark, base_dir, cfg), cfg)
    built = stored_in_full(cleaned, work_dir(spark, "cleaned_panel"))
    return stored_in_full(built, os.path.join(out, "transformed_panel"))


def _rounds_frame(spark: SparkSession, rounds) -> DataFrame:
    rows = [(r.round, r.column_name, r.limit, r.rows_before, r.rows_after) for r in rounds]
    return spark.createDataFrame(rows, TRIM_SCHEMA)


def outlier_trim_limits(spark: SparkSession, base_dir: str, cfg: TrimConfig = TrimConfig()) -> DataFrame:
    """The exact trim limit and row counts of each round."""
    _, rounds = clean_ops.trim_sequential(prepared_panel(spark, base_dir, cfg), cfg)
    return _rounds_frame(spark, rounds)


def approx_trim_limits(spark: SparkSession, base_dir: str, cfg: TrimConfig = TrimConfig()) -> DataFrame:
    """The trim rounds with sketch-based limits (bounded rank error) and exact counts."""
    _, rounds = clean_ops.trim_sequential(prepared_panel(spark, base_dir, cfg), cfg, approx=True)
    return _rounds_frame(spark, rounds)


def training_frame(spark: SparkSession, base_dir: str, cfg: TrimConfig = TrimConfig()) -> DataFrame:
    """Row id, the twelve features and ``y`` of the cleaned panel (lazy, stored input)."""
    return clean_ops.select_features(cleaned_panel(spark, base_dir, cfg))


def export_training_set(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        cfg: TrimConfig = TrimConfig()) -> DataFrame:
    """Write features (X), labels (y) and the complete cleaned table; return X joined to y on row_id."""
    out = out_dir or work_dir(spark, "export_training_set")
    cleaned = cleaned_panel(spark, base_dir, cfg)
    xy = clean_ops.select_features(cleaned)
    write_table(cleaned, os.path.join(out, "complete"))
    write_table(xy.drop("y"), os.path.join(out, "features"))
    write_table(xy.select("row_id", "y"), os.path.join(out, "labels"))
    x = spark.read.parquet(os.path.join(out, "features"))
    y = spark.read.parquet(os.path.join(out, "labels"))
    return x.join(y, "row_id").select("row_id", *FEATURES, "y")


def load_training_files(spark: SparkSession, features_path: str, labels_path: str, out_dir: str | None = None,
                        features=RAW_METRICS, label: str = LABEL) -> DataFrame:
    """Features and labels from two CSV tables that are tied only by the position of their rows.

    Rows with a feature that is not a finite number are dropped.  Rows whose label is no number are written to
    ``unreadable_labels`` under ``out_dir``, not guessed; other labels are cut to integers.  Tables of different length
    raise ``ValueError``.
    """
    apply_session_conf(spark)
    x, y = (read_positioned(spark, path) for path in (features_path, labels_path))
    lengths = x.count(), y.count()
    if lengths[0] != lengths[1]:
        raise ValueError(f"{lengths[0]} rows of features and {lengths[1]} labels")
    number = lambda c: F.when(is_number_text(F.col(c)), F.col(c).try_cast("double"))
    rows = x.select("position", *[number(c).alias(c) for c in features]).join(
        y.select("position", F.col(label).alias("_text"), number(label).try_cast("int").alias("y")), "position")
    rows = rows.persist(StorageLevel.DISK_ONLY)  # both tables below read them, and filters would parse each line again
    complete = clean_ops.drop_non_finite(rows, features)
    out = out_dir or work_dir(spark, "load_training_files")
    write_table(complete.where("y is null").select("position", F.col("_text").alias("label")), os.path.join(out, "unreadable_labels"))
    write_table(complete.where("y is not null").drop("_text"), os.path.join(out, "training_rows"))
    rows.unpersist()
    return spark.read.parquet(os.path.join(out, "training_rows"))


def build_training_set_from_commits(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                    panel_cfg: PanelConfig = PanelConfig(), cfg: TrimConfig = TrimConfig()) -> DataFrame:
    """From the commit log to features and labels keyed by (repo, file, window_start).

    Writes the raw panel, the cleaned panel and the features joined to their
    labels by key.
    """
    out = out_dir or work_dir(spark, "training_set")
    raw = dataset.build_change_panel(spark, base_dir, os.path.join(out, "raw"), panel_cfg)
    typed = raw.select(
        "repo", "file", "window_start", "window_end",
        *[F.col(c).cast("double").alias(c) for c in FEATURES[:6]], F.col(LABEL).cast("int").alias(LABEL),
    )
    prepared = clean_ops.filter_active(typed, cfg.min_changes).persist(StorageLevel.MEMORY_AND_DISK)
    trimmed, _ = clean_ops.trim_sequential(prepared, cfg)
    cleaned = clean_ops.drop_non_finite(clean_ops.derive_features(trimmed))
    write_table(cleaned, os.path.join(out, "cleaned"))
    stored = spark.read.parquet(os.path.join(out, "cleaned"))
    keys = ["repo", "file", "window_start"]
    write_table(stored.select(*keys, *FEATURES), os.path.join(out, "features"))
    write_table(stored.select(*keys, F.col(LABEL).alias("y")), os.path.join(out, "labels"))
    x = spark.read.parquet(os.path.join(out, "features"))
    y = spark.read.parquet(os.path.join(out, "labels"))
    return x.join(y, keys).select(*keys, *FEATURES, "y")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the cleaning jobs return.  Tests compare the jobs with them.

PREPARED_PANEL_SQL = r"""
SELECT line_no, repo, file,
       try_cast(window_start AS TIMESTAMPTZ) AS window_start,
       try_cast(window_end AS TIMESTAMPTZ) AS window_end,
       coalesce(CASE WHEN changes_count::VARCHAR IN ('nan', '-nan') THEN 0 ELSE changes_count END, 0) AS changes_count,
       coalesce(CASE WHEN lines_added::VARCHAR IN ('nan', '-nan') THEN 0 ELSE lines_added END, 0) AS lines_added,
       coalesce(CASE WHEN lines_removed::VARCHAR IN ('nan', '-nan') THEN 0 ELSE lines_removed END, 0) AS lines_removed,
       coalesce(CASE WHEN churn::VARCHAR IN ('nan', '-nan') THEN 0 ELSE churn END, 0) AS churn,
       coalesce(CASE WHEN complexity_sum::VARCHAR IN ('nan', '-nan') THEN 0 ELSE complexity_sum END, 0) AS complexity_sum,
       coalesce(CASE WHEN n_authors::VARCHAR IN ('nan', '-nan') THEN 0 ELSE n_authors END, 0) AS n_authors,
       coalesce(CASE WHEN isfinite(try_cast(will_change AS DOUBLE)) THEN trunc(try_cast(will_change AS DOUBLE)) END, 0)::INT
         AS will_change
FROM change_panel
QUALIFY row_number() OVER (PARTITION BY repo, file, window_start, window_end ORDER BY line_no DESC) = 1
"""

_TRIM_ROUNDS_CTE = r"""
r0 AS (SELECT * FROM (""" + PREPARED_PANEL_SQL + r""") WHERE changes_count >= 1),
l1 AS (SELECT quantile_cont(changes_count, 0.995) AS q, count(*) AS n FROM r0),
r1 AS (SELECT r0.* FROM r0, l1 WHERE changes_count <= q),
l2 AS (SELECT quantile_cont(lines_added, 0.995) AS q, count(*) AS n FROM r1),
r2 AS (SELECT r1.* FROM r1, l2 WHERE lines_added <= q),
l3 AS (SELECT quantile_cont(lines_removed, 0.995) AS q, count(*) AS n FROM r2),
r3 AS (SELECT r2.* FROM r2, l3 WHERE lines_removed <= q),
l4 AS (SELECT quantile_cont(churn, 0.995) AS q, count(*) AS n FROM r3),
r4 AS (SELECT r3.* FROM r3, l4 WHERE churn <= q),
l5 AS (SELECT quantile_cont(complexity_sum, 0.995) AS q, count(*) AS n FROM r4),
r5 AS (SELECT r4.* FROM r4, l5 WHERE complexity_sum <= q)
"""

OUTLIER_TRIM_LIMITS_SQL = r"""
WITH """ + _TRIM_ROUNDS_CTE + r"""
SELECT 1::INT AS round, 'changes_count' AS column_name, q::DOUBLE AS "limit", n::BIGINT AS rows_before,
       (SELECT count(*) FROM r1)::BIGINT AS rows_after FROM l1
UNION ALL SELECT 2, 'lines_added', q, n, (SELECT count(*) FROM r2) FROM l2
UNION ALL SELECT 3, 'lines_removed', q, n, (SELECT count(*) FROM r3) FROM l3
UNION ALL SELECT 4, 'churn', q, n, (SELECT count(*) FROM r4) FROM l4
UNION ALL SELECT 5, 'complexity_sum', q, n, (SELECT count(*) FROM r5) FROM l5
"""

CLEAN_PANEL_SQL = r"""
WITH """ + _TRIM_ROUNDS_CTE + r""",
d AS (
  SELECT *,
         CASE WHEN changes_count > 0 THEN churn / changes_count ELSE 0 END AS churn_per_change,
         CASE WHEN lines_removed > 0 THEN lines_added / lines_removed ELSE lines_added END AS added_removed_ratio,
         ln(1 + greatest(changes_count, 0)) AS changes_count_log,
         ln(1 + greatest(churn, 0)) AS churn_log,
         ln(1 + greatest(complexity_sum, 0)) AS complexity_sum_log,
         ln(1 + greatest(n_authors, 0)) AS n_authors_log
  FROM r5
)
SELECT * FROM d
WHERE window_start IS NOT NULL AND window_end IS NOT NULL
  AND isfinite(changes_count) AND isfinite(lines_added) AND isfinite(lines_removed) AND isfinite(churn)
  AND isfinite(complexity_sum) AND isfinite(n_authors) AND isfinite(churn_per_change)
  AND isfinite(added_removed_ratio) AND isfinite(changes_count_log) AND isfinite(churn_log)
  AND isfinite(complexity_sum_log) AND isfinite(n_authors_log)
"""

TRAINING_SET_SQL = r"""
SELECT line_no AS row_id, changes_count, lines_added, lines_removed, churn, complexity_sum, n_authors,
       churn_per_change, added_removed_ratio, changes_count_log, churn_log, complexity_sum_log, n_authors_log,
       will_change AS y
FROM (""" + CLEAN_PANEL_SQL + r""")
"""
