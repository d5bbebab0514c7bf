"""Declared schemas of the raw inputs.

Every source is read with its schema declared, so a scan never infers types
and column pruning reaches nested fields.
"""

from __future__ import annotations

from pyspark.sql import types as T

REPO_LIST = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("main_language", T.StringType()),
    T.StructField("default_branch", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("is_fork", T.BooleanType()),
    T.StructField("archived", T.BooleanType()),
])

GIT_COMMITS = T.StructType([
    T.StructField("commit_hash", T.StringType()),
    T.StructField("repo", T.StringType()),
    T.StructField("committed_at_text", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("author_email", T.StringType()),
    T.StructField("parent_count", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FILE_CHANGES = T.StructType([
    T.StructField("commit_hash", T.StringType()),
    T.StructField("repo", T.StringType()),
    T.StructField("mod_seq", T.IntegerType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("old_path", T.StringType()),
    T.StructField("new_path", T.StringType()),
    T.StructField("added_lines", T.LongType()),
    T.StructField("deleted_lines", T.LongType()),
    T.StructField("complexity", T.LongType()),
])

COMMIT_CACHE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("cached_at", T.TimestampType()),
])

# One element of a stored commit list.
CACHED_COMMIT = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("author", T.StringType()),
])

PULL_REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("draft", T.BooleanType()),
    T.StructField("merged", T.BooleanType()),
    T.StructField("author_association", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("merged_at", T.TimestampType()),
    T.StructField("comments", T.LongType()),
    T.StructField("review_comments", T.LongType()),
    T.StructField("commits", T.LongType()),
    T.StructField("additions", T.LongType()),
    T.StructField("deletions", T.LongType()),
    T.StructField("changed_files", T.LongType()),
    T.StructField("user", T.StructType([T.StructField("login", T.StringType())])),
    T.StructField("labels", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("base", T.StructType([
        T.StructField("repo", T.StructType([T.StructField("full_name", T.StringType())])),
    ])),
])

PR_FILES = T.StructType([
    T.StructField("pr_id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("additions", T.LongType()),
    T.StructField("deletions", T.LongType()),
    T.StructField("changes", T.LongType()),
    T.StructField("previous_filename", T.StringType()),
])

CHANGE_PANEL = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("changes_count", T.DoubleType()),
    T.StructField("lines_added", T.DoubleType()),
    T.StructField("lines_removed", T.DoubleType()),
    T.StructField("churn", T.DoubleType()),
    T.StructField("complexity_sum", T.DoubleType()),
    T.StructField("n_authors", T.DoubleType()),
    T.StructField("will_change", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCORE_OUTCOMES = T.StructType([
    T.StructField("outcome_id", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("changed", T.BooleanType()),
    T.StructField("observed_at", T.TimestampType()),
])

PR_OUTCOMES = T.StructType([
    T.StructField("outcome_id", T.LongType()),
    T.StructField("pr_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
])

TABLES = {
    "repo_list": REPO_LIST,
    "git_commits": GIT_COMMITS,
    "file_changes": FILE_CHANGES,
    "commit_cache": COMMIT_CACHE,
    "pull_requests": PULL_REQUESTS,
    "pr_files": PR_FILES,
    "change_panel": CHANGE_PANEL,
    "score_requests": SCORE_REQUESTS,
    "score_outcomes": SCORE_OUTCOMES,
    "pr_outcomes": PR_OUTCOMES,
}
