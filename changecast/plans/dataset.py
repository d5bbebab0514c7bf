"""Dataset jobs: commit log → change events → windows → file-window panel.

Each job takes a session and the folder holding the input tables and returns
a DataFrame.  Jobs that store tables write them under ``out_dir`` (a new
folder under the shared checkpoint folder when not given) and return the
stored table, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.config import PanelConfig
from changecast.operators import commits as commit_ops
from changecast.operators import panel as panel_ops
from changecast.session import apply_session_conf, work_dir
from changecast.sources.tables import read_table, stored_in_full, write_table


class EmptyPanelError(RuntimeError):
    """Raised when the built panel has no rows, so nothing is written."""


def load_commits(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean commits and the quarantine of commits with unreadable times."""
    apply_session_conf(spark)
    return commit_ops.ingest_commits(read_table(spark, base_dir, "git_commits"))


def load_events(spark: SparkSession, base_dir: str, cfg: PanelConfig = PanelConfig()) -> tuple[DataFrame, DataFrame]:
    """Change events (all files, ``is_code`` flagged) and the commits they join."""
    commits, _ = load_commits(spark, base_dir)
    events, _ = commit_ops.change_events(read_table(spark, base_dir, "file_changes"), commits, cfg.code_extensions)
    return events, commits


def ingest_commits(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean commit table and its quarantine; return the clean table."""
    out = out_dir or work_dir(spark, "ingest_commits")
    commits, quarantine = load_commits(spark, base_dir)
    write_table(commits, os.path.join(out, "commits"))
    write_table(quarantine, os.path.join(out, "commit_quarantine"))
    return spark.read.parquet(os.path.join(out, "commits"))


def change_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write resolved change events and the quarantine of unknown commits; return the events."""
    out = out_dir or work_dir(spark, "change_events")
    commits, _ = load_commits(spark, base_dir)
    events, quarantine = commit_ops.change_events(read_table(spark, base_dir, "file_changes"), commits)
    write_table(events, os.path.join(out, "change_events"))
    write_table(quarantine, os.path.join(out, "change_quarantine"))
    return spark.read.parquet(os.path.join(out, "change_events"))


def repo_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    commits, _ = load_commits(spark, base_dir)
    return panel_ops.repo_spans(commits)


def repo_windows(spark: SparkSession, base_dir: str, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    return panel_ops.repo_windows(repo_spans(spark, base_dir), cfg)


def build_change_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Build the raw panel, write it, and return the written table.

    The panel is built in a working folder first.  An empty one ends the run
    with ``EmptyPanelError`` and leaves the previous table as it was.
    """
    apply_session_conf(spark)
    events, commits = load_events(spark, base_dir, cfg)
    panel = panel_ops.build_panel(events, panel_ops.repo_spans(commits), cfg)
    out = out_dir or work_dir(spark, "build_change_panel")
    built = stored_in_full(panel, work_dir(spark, "built_panel"))
    if built.isEmpty():
        raise EmptyPanelError("the panel has no rows")
    return stored_in_full(built, os.path.join(out, "raw_panel"))


def panel_frame(spark: SparkSession, base_dir: str, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """The raw panel as a lazy plan (nothing written)."""
    events, commits = load_events(spark, base_dir, cfg)
    return panel_ops.build_panel(events, panel_ops.repo_spans(commits), cfg)


def window_summary(spark: SparkSession, base_dir: str, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    events, commits = load_events(spark, base_dir, cfg)
    spans = panel_ops.repo_spans(commits)
    panel = panel_ops.build_panel(events, spans, cfg)
    return panel_ops.window_summary(panel_ops.repo_windows(spans, cfg), panel)


def top_files_per_window(spark: SparkSession, base_dir: str, n: int = 10, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    events, commits = load_events(spark, base_dir, cfg)
    return panel_ops.top_files_per_window(events, panel_ops.repo_spans(commits), n, cfg)


def approx_window_authors(spark: SparkSession, base_dir: str, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    events, commits = load_events(spark, base_dir, cfg)
    return panel_ops.approx_window_authors(events, panel_ops.repo_spans(commits), cfg)


def repo_author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository and month: commits, merges, active and new authors, lines changed and files touched."""
    events, _ = load_events(spark, base_dir)
    return commit_ops.author_activity(read_table(spark, base_dir, "git_commits"), events)


def file_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository and code file: how concentrated its changes are among its authors."""
    events, _ = load_events(spark, base_dir)
    return commit_ops.file_ownership(events)


def co_changed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository: code files that change together, to tell which others a change will probably touch."""
    events, _ = load_events(spark, base_dir)
    return commit_ops.co_changed_files(events)


def rename_lineages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository and path: the lineage of names that the file has had, with the changes under all of them."""
    events = stored_in_full(load_events(spark, base_dir)[0], work_dir(spark, "change_events"))
    return commit_ops.rename_lineages(read_table(spark, base_dir, "file_changes"), events)


def panel_label_drift(spark: SparkSession, base_dir: str, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Per repository and window: how far the built panel's label rate moves from the repository's and from the last window."""
    return panel_ops.label_drift(panel_frame(spark, base_dir, cfg))


def repo_change_hotspots(spark: SparkSession, base_dir: str, top: int = 10, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Per repository, the files that keep changing window after window in the built panel."""
    return panel_ops.change_hotspots(panel_frame(spark, base_dir, cfg), top, cfg)


def read_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """History read failures found in the inputs, as (repo, failed_at).

    Single change rows of an unknown commit are quarantined by
    ``change_events`` and fail nothing.  A repository fails as a whole
    (undated failure) only if it has change rows and none of them belongs to a
    known commit.  A commit whose time text is unreadable but that did arrive
    fails the windows open when it arrived (dated by ``ingested_at``).
    """
    raw = read_table(spark, base_dir, "git_commits")
    known = raw.select("commit_hash", F.lit(True).alias("_known")).distinct()
    changes = read_table(spark, base_dir, "file_changes").select("repo", "commit_hash").distinct()
    orphan = changes.join(known, "commit_hash", "left").groupBy("repo").agg(F.count("_known").alias("_n_known")).where(
        "_n_known = 0").select("repo", F.lit(None).cast("timestamp").alias("failed_at"))
    parsed = commit_ops.parse_commits(raw).where(F.col("committed_at").isNull()).select("commit_hash")
    unreadable = raw.join(parsed, "commit_hash", "left_semi").select("repo", F.col("ingested_at").alias("failed_at"))
    return orphan.unionByName(unreadable).distinct()


def exclude_failed_windows(spark: SparkSession, base_dir: str, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Window status after removing windows and repositories with read failures.

    One row per window: its bounds, ``failed``, and the panel rows and
    positives left for it (0 for failed windows).
    """
    events, commits = load_events(spark, base_dir, cfg)
    spans = panel_ops.repo_spans(commits)
    windows = panel_ops.repo_windows(spans, cfg)
    panel = panel_ops.build_panel(events, spans, cfg)
    kept, status = panel_ops.exclude_failed_windows(panel, windows, spans, read_failures(spark, base_dir), cfg)
    counts = panel_ops.window_summary(windows, kept).select("repo", "window_start", "n_files", "n_positive")
    return status.join(counts, ["repo", "window_start"], "left").select(
        "repo", "window_index", "window_start", "window_end", "failed",
        F.coalesce("n_files", F.lit(0)).alias("n_files"), F.coalesce("n_positive", F.lit(0)).alias("n_positive"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the dataset jobs return.  Tests compare the jobs with them.

CLEAN_COMMITS_SQL = r"""
SELECT commit_hash, repo,
       try_cast(committed_at_text AS TIMESTAMPTZ) AS committed_at,
       coalesce(author_name, 'unknown') AS author,
       coalesce(parent_count, 0) >= 2 AS is_merge
FROM (SELECT DISTINCT commit_hash, repo, committed_at_text, author_name, parent_count FROM git_commits)
WHERE regexp_matches(committed_at_text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$')
  AND try_cast(committed_at_text AS TIMESTAMPTZ) IS NOT NULL
"""

CHANGE_EVENTS_SQL = r"""
WITH c AS (""" + CLEAN_COMMITS_SQL + r"""),
r AS (
  SELECT *, regexp_replace(replace(coalesce(nullif(new_path, ''), old_path), '\', '/'), '^\s+|\s+$', '', 'g') AS file
  FROM (SELECT DISTINCT * FROM file_changes)
)
SELECT c.repo, r.commit_hash, r.mod_seq, r.file, c.committed_at, c.author,
       coalesce(r.added_lines, 0)::BIGINT AS added_lines,
       coalesce(r.deleted_lines, 0)::BIGINT AS deleted_lines,
       coalesce(r.complexity, 0)::BIGINT AS complexity,
       regexp_matches(lower(r.file), '\.(py|java|js|ts|go|rb|php|cs|cpp|c)$') AS is_code
FROM r JOIN c USING (commit_hash)
WHERE r.file IS NOT NULL AND r.file <> ''
"""

REPO_SPANS_SQL = r"""
SELECT repo, min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at,
       count(DISTINCT commit_hash)::BIGINT AS n_commits
FROM (""" + CLEAN_COMMITS_SQL + r""") GROUP BY repo
"""

REPO_WINDOWS_SQL = r"""
SELECT repo, k::INT AS window_index, t0 + to_days((30 * k)::INT) AS window_start,
       t0 + to_days((30 * k + 90)::INT) AS window_end, t0 + to_days((30 * k + 120)::INT) AS future_end
FROM (SELECT repo, first_commit_at AS t0, last_commit_at AS t1 FROM (""" + REPO_SPANS_SQL + r""")), range(40) r(k)
WHERE t0 + to_days((30 * k + 120)::INT) <= t1
"""

WINDOW_FILE_STATS_SQL = r"""
WITH e AS (SELECT * FROM (""" + CHANGE_EVENTS_SQL + r""") WHERE is_code),
w AS (""" + REPO_WINDOWS_SQL + r"""),
hits AS (
  SELECT e.*, w.window_index, w.window_start, w.window_end, e.committed_at < w.window_end AS past
  FROM e JOIN w ON e.repo = w.repo AND e.committed_at >= w.window_start AND e.committed_at < w.future_end
),
agg AS (
  SELECT repo, file, window_index, any_value(window_start) AS window_start, any_value(window_end) AS window_end,
         count(*) FILTER (past) AS changes_count,
         coalesce(sum(added_lines) FILTER (past), 0)::BIGINT AS lines_added,
         coalesce(sum(deleted_lines) FILTER (past), 0)::BIGINT AS lines_removed,
         coalesce(sum(complexity) FILTER (past), 0)::BIGINT AS complexity_sum,
         count(DISTINCT author) FILTER (past) AS n_authors,
         max((NOT past)::INT) AS will_change,
         min(committed_at) FILTER (past) AS first_at
  FROM hits GROUP BY repo, file, window_index HAVING bool_or(past)
),
first_ev AS (
  SELECT repo, file, window_index, min(commit_hash || ':' || lpad(mod_seq::VARCHAR, 10, '0')) AS first_key
  FROM hits JOIN agg USING (repo, file, window_index)
  WHERE past AND hits.committed_at = agg.first_at GROUP BY repo, file, window_index
)
SELECT agg.*, row_number() OVER (PARTITION BY repo, window_index
                                 ORDER BY changes_count DESC, first_at, first_key) AS rnk
FROM agg JOIN first_ev USING (repo, file, window_index)
"""

CHANGE_PANEL_SQL = r"""
SELECT repo, file, window_start, window_end, changes_count::BIGINT AS changes_count, lines_added, lines_removed,
       (lines_added + lines_removed)::BIGINT AS churn, complexity_sum, n_authors::BIGINT AS n_authors,
       will_change::INT AS will_change
FROM (""" + WINDOW_FILE_STATS_SQL + r""") WHERE rnk <= 5000
"""

TOP_FILES_SQL = r"""
SELECT repo, window_start, rnk::INT AS rank, file, changes_count::BIGINT AS changes_count
FROM (""" + WINDOW_FILE_STATS_SQL + r""") WHERE rnk <= 10
"""

WINDOW_SUMMARY_SQL = r"""
SELECT w.repo, w.window_start, w.window_end,
       count(p.file)::BIGINT AS n_files, coalesce(sum(p.will_change), 0)::BIGINT AS n_positive
FROM (""" + REPO_WINDOWS_SQL + r""") w LEFT JOIN (""" + CHANGE_PANEL_SQL + r""") p
  ON w.repo = p.repo AND w.window_start = p.window_start
GROUP BY w.repo, w.window_start, w.window_end
"""

HOTSPOTS_SQL = r"""
WITH p AS (SELECT *, epoch_us(window_start) // 2592000000000 AS idx FROM (""" + CHANGE_PANEL_SQL + r""")),
runs AS (
  SELECT repo, file, idx - row_number() OVER (PARTITION BY repo, file ORDER BY idx) AS run,
         changes_count, will_change
  FROM p
),
by_run AS (
  SELECT repo, file, run, count(*) AS len, sum(changes_count) AS changes, sum(will_change) AS positive
  FROM runs GROUP BY repo, file, run
),
files AS (
  SELECT repo, file, sum(len)::BIGINT AS n_windows, max(len)::BIGINT AS longest_run,
         sum(changes)::BIGINT AS total_changes, sum(positive) / sum(len) AS change_rate
  FROM by_run GROUP BY repo, file
)
SELECT repo, rnk::INT AS rank, file, n_windows, longest_run, total_changes, change_rate
FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY longest_run DESC, change_rate DESC,
                                   total_changes DESC, file) AS rnk FROM files)
WHERE rnk <= 10
"""

AUTHOR_ACTIVITY_SQL = r"""
WITH c AS (
  SELECT repo, lower(trim(author_email)) AS author_id, coalesce(parent_count, 0) >= 2 AS is_merge,
         date_trunc('month', try_cast(committed_at_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS month
  FROM (SELECT DISTINCT commit_hash, repo, committed_at_text, author_email, parent_count FROM git_commits)
  WHERE regexp_matches(committed_at_text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$')
    AND try_cast(committed_at_text AS TIMESTAMPTZ) IS NOT NULL
),
monthly AS (
  SELECT repo, month, count(*)::BIGINT AS n_commits, count(*) FILTER (is_merge)::BIGINT AS n_merges,
         count(DISTINCT author_id)::BIGINT AS n_authors
  FROM c GROUP BY repo, month
),
new AS (
  SELECT repo, month, count(*)::BIGINT AS n_new_authors
  FROM (SELECT repo, author_id, min(month) AS month FROM c WHERE author_id IS NOT NULL GROUP BY repo, author_id)
  GROUP BY repo, month
),
lines AS (
  SELECT repo, date_trunc('month', committed_at AT TIME ZONE 'UTC')::DATE AS month,
         sum(added_lines)::BIGINT AS lines_added, sum(deleted_lines)::BIGINT AS lines_removed,
         count(DISTINCT file)::BIGINT AS n_files
  FROM (""" + CHANGE_EVENTS_SQL + r""") GROUP BY 1, 2
)
SELECT m.repo, m.month, m.n_commits, m.n_merges, m.n_authors, coalesce(n.n_new_authors, 0)::BIGINT AS n_new_authors,
       coalesce(l.lines_added, 0)::BIGINT AS lines_added, coalesce(l.lines_removed, 0)::BIGINT AS lines_removed,
       coalesce(l.n_files, 0)::BIGINT AS n_files
FROM monthly m LEFT JOIN new n USING (repo, month) LEFT JOIN lines l USING (repo, month)
"""

FILE_OWNERSHIP_SQL = r"""
WITH a AS (
  SELECT repo, file, author, count(*) AS n
  FROM (""" + CHANGE_EVENTS_SQL + r""") WHERE is_code GROUP BY repo, file, author
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY repo, file ORDER BY n DESC, author) AS rnk,
         sum(n) OVER (PARTITION BY repo, file ORDER BY n DESC, author ROWS UNBOUNDED PRECEDING) AS cum,
         sum(n) OVER (PARTITION BY repo, file) AS total
  FROM a
)
SELECT repo, file, any_value(total)::BIGINT AS n_changes, count(*)::BIGINT AS n_authors,
       max(n) / any_value(total) AS top_author_share,
       min(rnk) FILTER (cum * 2 >= total)::BIGINT AS authors_for_half
FROM r GROUP BY repo, file
"""

LABEL_DRIFT_SQL = r"""
WITH w AS (
  SELECT repo, window_start, count(*)::BIGINT AS n_files, count(*) FILTER (will_change = 1)::BIGINT AS n_positive
  FROM (""" + CHANGE_PANEL_SQL + r""") GROUP BY repo, window_start
),
r AS (
  SELECT *, n_positive / n_files AS label_rate,
         sum(n_positive) OVER (PARTITION BY repo) / sum(n_files) OVER (PARTITION BY repo) AS repo_label_rate
  FROM w
)
SELECT repo, window_start, n_files, n_positive, label_rate, repo_label_rate, label_rate - repo_label_rate AS rate_vs_repo,
       label_rate - lag(label_rate) OVER (PARTITION BY repo ORDER BY window_start) AS rate_change
FROM r
"""

CO_CHANGED_FILES_SQL = r"""
WITH f AS (SELECT DISTINCT repo, commit_hash, file FROM (""" + CHANGE_EVENTS_SQL + r""") WHERE is_code),
n AS (SELECT repo, file, count(*) AS n FROM f GROUP BY repo, file),
p AS (SELECT a.repo, a.file AS file_a, b.file AS file_b, count(*) AS n_both
      FROM f a JOIN f b ON a.repo = b.repo AND a.commit_hash = b.commit_hash AND a.file < b.file GROUP BY ALL)
SELECT p.repo, file_a, file_b, n_both, a.n AS n_a, b.n AS n_b, n_both / a.n AS a_to_b, n_both / b.n AS b_to_a
FROM p JOIN n a ON p.repo = a.repo AND p.file_a = a.file JOIN n b ON p.repo = b.repo AND p.file_b = b.file
"""
