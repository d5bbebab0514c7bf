"""Pull-request jobs: the current table, per-id features and the modelling table.

``upsert_pull_requests`` merges the fetched records into the current table
(one row per id, latest ``updated_at``) and stores it; every feature job
starts from that table.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.config import PullRequestConfig
from changecast.operators import pull_requests as pr_ops
from changecast.operators.training import fit_model, out_of_fold_scores
from changecast.session import apply_session_conf, work_dir
from changecast.sources.models import save_model
from changecast.sources.tables import read_table, stored_in_full, write_table


def current_pull_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current table as a lazy plan: flattened records, latest version per id."""
    apply_session_conf(spark)
    return pr_ops.latest_per_id(pr_ops.flatten(read_table(spark, base_dir, "pull_requests")))


def upsert_pull_requests(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the fetched records into the current table under ``table_dir`` and return it.

    The table is stored as numbered versions; a merge reads the latest
    version, writes the next one, and never changes a written version, so a
    failed merge leaves the previous table whole.
    """
    apply_session_conf(spark)
    root = table_dir or work_dir(spark, "pull_requests_current")
    updates = pr_ops.flatten(read_table(spark, base_dir, "pull_requests"))
    return merge_into_table(spark, root, updates)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Completely written versions under ``root`` (those with a success marker), ascending."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[2:]))
    return sorted(done)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The highest complete version under ``root`` (below ``below`` when given), or None."""
    done = [v for v in _versions(spark, root) if below is None or v < below]
    return done[-1] if done else None


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version:08d}")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    version = latest_version(spark, root)
    return None if version is None else spark.read.parquet(version_path(root, version))


def merge_into_table(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Write the merge of the latest version with ``updates`` as the next version and return it.

    Batch jobs and streams share one sequence of versions, so neither hides
    the other's updates.  A micro-batch that is replayed merges the same
    records again, which changes nothing: the latest version per id stays.
    """
    prev = latest_version(spark, root)
    version = 0 if prev is None else prev + 1
    current = None if prev is None else spark.read.parquet(version_path(root, prev))
    target = version_path(root, version)
    write_table(pr_ops.merge_current(current, updates), target, mode="overwrite")
    return spark.read.parquet(target)


def _as_of(current: DataFrame, cfg: PullRequestConfig):
    if cfg.as_of is not None:
        return F.lit(datetime.datetime.fromisoformat(cfg.as_of)).cast("timestamp")
    latest = current.agg(F.max("updated_at")).first()[0]
    return F.lit(latest).cast("timestamp")


def pr_time_features(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    current = current_pull_requests(spark, base_dir)
    return pr_ops.time_features(current, _as_of(current, cfg))


def pr_size_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr_ops.size_features(current_pull_requests(spark, base_dir))


def pr_discussion_features(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    return pr_ops.discussion_features(current_pull_requests(spark, base_dir), cfg.intense_at)


def pr_text_features(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    return pr_ops.text_features(current_pull_requests(spark, base_dir), cfg)


def pr_file_features(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    return pr_ops.file_features(current_pull_requests(spark, base_dir), read_table(spark, base_dir, "pr_files"), cfg)


def pr_rule_scores(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    current = current_pull_requests(spark, base_dir)
    files = pr_ops.file_features(current, read_table(spark, base_dir, "pr_files"), cfg)
    return pr_ops.rule_scores(current, files, pr_ops.discussion_features(current, cfg.intense_at), cfg)


def pr_risk_by_repo(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    """Per repository and month: how many pull requests the rules call risky, and their mean scores."""
    current = current_pull_requests(spark, base_dir)
    files = pr_ops.file_features(current, read_table(spark, base_dir, "pr_files"), cfg)
    scores = pr_ops.rule_scores(current, files, pr_ops.discussion_features(current, cfg.intense_at), cfg)
    return pr_ops.risk_by_repo_month(current, scores)


def train_pr_risk_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Learn from reported trouble which merged pull requests are risky, and score each by a model that never saw it.

    A final model of all rows is saved with its feature order at ``model_path``, to score pull requests to come.
    """
    tables = (read_table(spark, base_dir, name) for name in ("pr_files", "pr_outcomes"))
    rows = stored_in_full(pr_ops.risk_training_rows(current_pull_requests(spark, base_dir), *tables), work_dir(spark, "pr_risk_rows"))
    kind, params, features = "logistic", {"C": 0.01}, pr_ops.RISK_FEATURES
    if rows.select("y").distinct().count() == 2:
        save_model(spark, fit_model(rows, kind, params, features).model, model_path or os.path.join(work_dir(spark, "models"), "pr_risk"))
    scored = out_of_fold_scores(rows, kind, params, features)
    return scored.select(F.col("row_id").alias("id"), "fold", F.col("y").alias("is_risky"), "score", (F.col("score") >= 0.5).cast("int").alias("prediction"))


def pr_merge_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository and month: merged, closed and open pull requests and hours to merge and to close."""
    return pr_ops.merge_turnaround(current_pull_requests(spark, base_dir))


def repo_vocabulary(current: DataFrame, cfg: PullRequestConfig) -> list[str]:
    return list(cfg.repo_vocab) if cfg.repo_vocab is not None else pr_ops.top_values(current, "repo", cfg.top_repos)


def pr_one_hot(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    current = current_pull_requests(spark, base_dir)
    return pr_ops.one_hot_long(current, repo_vocabulary(current, cfg))


def encode_pr_authors(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    encoded, _ = pr_ops.encode_authors(current_pull_requests(spark, base_dir), cfg.top_authors)
    return encoded


def feature_table(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    """Current pull requests with every derived feature, one row per id (lazy)."""
    current = current_pull_requests(spark, base_dir)
    files = pr_ops.file_features(current, read_table(spark, base_dir, "pr_files"), cfg)
    discussion = pr_ops.discussion_features(current, cfg.intense_at)
    encoded, authors = pr_ops.encode_authors(current, cfg.top_authors)
    parts = [
        pr_ops.time_features(current, _as_of(current, cfg)),
        pr_ops.size_features(current),
        discussion,
        pr_ops.text_features(current, cfg),
        files,
        pr_ops.rule_scores(current, files, discussion, cfg),
        encoded,
        pr_ops.one_hot_wide(current, repo_vocabulary(current, cfg), authors),
    ]
    base = current.select("id", "repo", "number", "state", "created_at", "merged", "draft")
    for part in parts:
        base = base.join(part, "id", "left")
    return base


def pr_feature_table(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    """Write the modelling table and return it, read back."""
    out = out_dir or work_dir(spark, "pr_features")
    write_table(feature_table(spark, base_dir, cfg), os.path.join(out, "features"))
    return spark.read.parquet(os.path.join(out, "features"))


def pr_dataset_metadata(spark: SparkSession, base_dir: str, cfg: PullRequestConfig = PullRequestConfig()) -> DataFrame:
    """One row: rows, columns, positives (risky) and their percentage, repositories, date range and new columns."""
    current = current_pull_requests(spark, base_dir)
    table = feature_table(spark, base_dir, cfg)
    new_columns = [c for c in table.columns if c not in current.columns]
    stats = table.agg(
        F.count("*").alias("n_rows"), F.sum("is_risky").cast("long").alias("n_positive"),
        F.count_distinct("repo").alias("n_repos"), F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return stats.select(
        "n_rows", F.lit(len(table.columns)).alias("n_columns"), "n_positive",
        (F.col("n_positive") * 100.0 / F.col("n_rows")).alias("positive_pct"), "n_repos",
        F.to_date("first_created").alias("first_date"), F.to_date("last_created").alias("last_date"),
        F.array(*[F.lit(c) for c in new_columns]).alias("new_columns"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the pull-request jobs return.  Tests compare the jobs with them.

CURRENT_PULL_REQUESTS_SQL = r"""
SELECT id, base.repo.full_name AS repo, number, state, title, body, draft, merged, author_association,
       "user".login AS author_login, list_transform(coalesce(labels, []), lambda l: l.name) AS label_names,
       created_at, updated_at, closed_at, merged_at, comments, review_comments, commits, additions, deletions,
       changed_files
FROM pull_requests
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""

PR_SIZE_FEATURES_SQL = r"""
WITH c AS (""" + CURRENT_PULL_REQUESTS_SQL + r"""),
s AS (SELECT *, additions + deletions AS t, avg(additions + deletions) OVER (PARTITION BY repo) AS m FROM c)
SELECT id, t::BIGINT AS total_lines_changed,
       CASE WHEN changed_files <> 0 THEN t / changed_files ELSE 0 END AS lines_per_file,
       (additions - deletions)::BIGINT AS net_lines,
       CASE WHEN deletions > 0 THEN additions / deletions ELSE additions::DOUBLE END AS add_delete_ratio,
       CASE WHEN m <> 0 THEN t / m ELSE 0 END AS relative_pr_size
FROM s
"""

PR_DISCUSSION_FEATURES_SQL = r"""
WITH c AS (""" + CURRENT_PULL_REQUESTS_SQL + r""")
SELECT id, (comments + review_comments)::BIGINT AS total_comments,
       CASE WHEN additions + deletions <> 0 THEN (comments + review_comments) / (additions + deletions) ELSE 0 END
         AS comments_per_line,
       CASE WHEN changed_files <> 0 THEN (comments + review_comments) / changed_files ELSE 0 END AS comments_per_file,
       CASE WHEN commits <> 0 THEN (comments + review_comments) / commits ELSE 0 END AS comments_per_commit,
       ((comments + review_comments) > 10)::INT AS has_intense_discussion
FROM c
"""

PR_TIME_FEATURES_SQL = r"""
WITH c AS (""" + CURRENT_PULL_REQUESTS_SQL + r""")
SELECT id, year(created_at)::INT AS created_year, month(created_at)::INT AS created_month,
       isodow(created_at)::INT - 1 AS created_weekday, hour(created_at)::INT AS created_hour,
       (isodow(created_at) >= 6)::INT AS is_weekend, (hour(created_at) BETWEEN 9 AND 17)::INT AS is_business_hours,
       (epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9 AS time_to_close_hours,
       (epoch_us((SELECT max(updated_at) FROM c)) - epoch_us(created_at)) / 8.64e10 AS pr_age_days
FROM c
"""

ENCODE_PR_AUTHORS_SQL = r"""
WITH c AS (""" + CURRENT_PULL_REQUESTS_SQL + r"""),
top AS (SELECT author_login FROM c WHERE author_login IS NOT NULL GROUP BY author_login
        ORDER BY count(*) DESC, author_login LIMIT 20)
SELECT id, CASE WHEN author_login IN (SELECT author_login FROM top) THEN author_login ELSE 'other' END
       AS author_category
FROM c
"""

MERGE_TURNAROUND_SQL = r"""
WITH c AS (""" + CURRENT_PULL_REQUESTS_SQL + r"""),
r AS (
  SELECT repo, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, draft,
         merged_at IS NOT NULL AS merged_, closed_at IS NULL AS open_,
         floor((epoch_us(merged_at) - epoch_us(created_at)) / 3600000000) AS to_merge,
         floor((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000) AS to_close
  FROM c
)
SELECT repo, month, count(*)::BIGINT AS n_pull_requests, count(*) FILTER (merged_)::BIGINT AS n_merged,
       count(*) FILTER (NOT merged_ AND NOT open_)::BIGINT AS n_closed_unmerged,
       count(*) FILTER (open_)::BIGINT AS n_open, count(*) FILTER (draft)::BIGINT AS n_draft,
       count(*) FILTER (merged_) / count(*) AS merge_rate,
       quantile_cont(to_merge, 0.5) AS median_hours_to_merge, quantile_cont(to_merge, 0.9) AS p90_hours_to_merge,
       quantile_cont(to_close, 0.5) AS median_hours_to_close
FROM r GROUP BY repo, month
"""
