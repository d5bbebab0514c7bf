"""Pull-request table and features against reference SQL and plain-Python readings of built rows."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from changecast.config import PullRequestConfig
from changecast.operators import pull_requests as pr_ops
from changecast.plans import pull_requests as pr
from changecast.streaming.pull_requests import run_upsert_stream
from compare import assert_same

CASES = [
    ("upsert_pull_requests", pr.upsert_pull_requests, pr.CURRENT_PULL_REQUESTS_SQL),
    ("pr_time_features", pr.pr_time_features, pr.PR_TIME_FEATURES_SQL),
    ("pr_size_features", pr.pr_size_features, pr.PR_SIZE_FEATURES_SQL),
    ("pr_discussion_features", pr.pr_discussion_features, pr.PR_DISCUSSION_FEATURES_SQL),
    ("encode_pr_authors", pr.encode_pr_authors, pr.ENCODE_PR_AUTHORS_SQL),
    ("pr_merge_turnaround", pr.pr_merge_turnaround, pr.MERGE_TURNAROUND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


def test_merge_never_replaces_with_an_older_record(spark, sf_small):
    flat = pr_ops.flatten(spark.read.parquet(os.path.join(sf_small, "pull_requests.parquet")))
    root = os.path.join(tempfile.mkdtemp(prefix="changecast-prs-"), "current")
    newest = pr.merge_into_table(spark, root, flat)
    older = flat.withColumn("updated_at", flat.updated_at - datetime.timedelta(days=1)).withColumn("comments", flat.comments + 1000)
    after = pr.merge_into_table(spark, root, older)
    again = pr.merge_into_table(spark, root, flat)
    assert after.exceptAll(newest).count() == 0 and again.exceptAll(newest).count() == 0
    assert newest.count() == flat.select("id").distinct().count()


def test_stream_updates_follow_batch_merges(spark, sf_small):
    source = tempfile.mkdtemp(prefix="changecast-pr-source-")
    root = os.path.join(tempfile.mkdtemp(prefix="changecast-prs-"), "current")
    records = spark.read.parquet(os.path.join(sf_small, "pull_requests.parquet"))
    for _ in range(2):
        pr.merge_into_table(spark, root, pr_ops.flatten(records))
    newer = records.limit(3).withColumn("updated_at", records.updated_at + datetime.timedelta(days=4000)).withColumn("comments", records.comments + 7000)
    newer.write.parquet(os.path.join(source, "pull_requests.parquet"))
    current = run_upsert_stream(spark, source, root)
    assert current.where("comments >= 7000").count() == newer.select("id").distinct().count()


def _made_up_prs(spark):
    # Made-up pull requests for the test: titles, bodies and file lists of each kind.
    body_code = "intro\n```\ncode here\n```\nmore ```tail"
    rows = [
        (1, "r/a", "Fix payment rounding", body_code, datetime.datetime(2024, 3, 2, 10), 3),
        (2, "r/a", "  feat: add   Security  check ", "", datetime.datetime(2024, 3, 4, 20), 0),
        (3, "r/b", "Refactor", None, datetime.datetime(2024, 3, 5, 9), 1),
    ]
    current = spark.createDataFrame(rows, "id bigint, repo string, title string, body string, created_at timestamp, changed_files bigint")
    files = spark.createDataFrame([
        (1, "src/pay/Billing.PY"), (1, "src/pay/Billing.PY"), (1, "tests/test_pay.py"), (1, "README.md"),
        (1, "conf/app.YAML"), (2, "auth/token.java"), (2, ".gitignore"), (2, "Makefile"),
    ], "pr_id bigint, filename string")
    return current, files


def test_text_features_of_built_rows(spark):
    current, _ = _made_up_prs(spark)
    got = {r.id: r for r in pr_ops.text_features(current, PullRequestConfig()).collect()}
    body = "intro\n```\ncode here\n```\nmore ```tail"
    assert got[1].title_length == len("Fix payment rounding") and got[1].title_word_count == 3
    assert got[1].title_has_fix == 1 and got[1].title_has_feature == 0
    assert abs(got[1].body_code_ratio - (len("\ncode here\n") + len("tail")) / len(body)) < 1e-12
    assert got[2].title_word_count == len("  feat: add   Security  check ".split())
    assert got[2].title_has_feature == 1 and got[2].body_size_category == "empty" and got[2].body_code_ratio == 0.0
    assert got[3].title_has_refactor == 1 and got[3].body_size_category == "empty"
    assert got[1].body_size_category == "small"


def test_file_features_of_built_rows(spark):
    current, files = _made_up_prs(spark)
    got = {r.id: r for r in pr_ops.file_features(current, files, PullRequestConfig()).collect()}
    one = got[1]
    assert one.py_files_ratio == 0.5 and one.md_files_ratio == 0.25 and one.config_file_ratio == 0.25
    assert one.test_file_ratio == 0.25 and one.file_type_diversity == 3 and one.has_financial_files == 1
    assert one.is_focused_pr == 0 and one.has_security_files == 0
    two = got[2]
    assert two.file_type_diversity == 2 and two.java_files_ratio == pytest.approx(1 / 3) and two.has_security_files == 1
    three = got[3]
    assert three.py_files_ratio == 0.0 and three.file_type_diversity == 0 and three.is_focused_pr == 1


def test_one_hot_sets_one_month_and_at_most_one_repo(spark, sf_small):
    hot = pr.pr_one_hot(spark, sf_small).collect()
    by_id = {}
    for r in hot:
        by_id.setdefault(r.id, []).append(r)
    for rows in by_id.values():
        assert sum(r.value for r in rows if r.indicator.startswith("month_")) == 1
        assert sum(r.value for r in rows if r.indicator.startswith("repo_")) <= 1


def test_feature_table_has_one_row_per_current_pull_request(spark, odd_dir):
    table = pr.feature_table(spark, odd_dir)
    current = pr.current_pull_requests(spark, odd_dir)
    assert table.count() == current.count() == table.select("id").distinct().count()
    meta = pr.pr_dataset_metadata(spark, odd_dir).first()
    assert meta.n_rows == current.count() and "risk_score_norm" in meta.new_columns


def test_upsert_stream_equals_batch(spark, sf_small):
    from changecast.streaming.pull_requests import run_upsert_stream
    source = tempfile.mkdtemp(prefix="changecast-pr-source-")
    records = spark.read.parquet(os.path.join(sf_small, "pull_requests.parquet"))
    records.repartition(3).write.parquet(os.path.join(source, "pull_requests.parquet"))
    table = os.path.join(tempfile.mkdtemp(prefix="changecast-pr-table-"), "current")
    run_upsert_stream(spark, source, table, max_files_per_trigger=1)
    streamed = run_upsert_stream(spark, source, table, max_files_per_trigger=1)
    batch = pr.current_pull_requests(spark, sf_small)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_risk_by_repo_month_equals_a_plain_reading(spark, odd_dir):
    got = {(r.repo, r.month): r for r in pr.pr_risk_by_repo(spark, odd_dir).collect()}
    current = {r.id: r for r in pr.current_pull_requests(spark, odd_dir).select("id", "repo", "created_at").collect()}
    groups = {}
    for s in pr.pr_rule_scores(spark, odd_dir).collect():
        c = current[s.id]
        key = (c.repo, c.created_at.date().replace(day=1))
        groups.setdefault(key, []).append(s)
    assert set(got) == set(groups)
    for key, rows in groups.items():
        r = got[key]
        assert r.n_pull_requests == len(rows) and r.n_risky == sum(s.is_risky for s in rows)
        assert r.risky_share == pytest.approx(sum(s.is_risky for s in rows) / len(rows))
        assert r.mean_risk_score == pytest.approx(sum(s.risk_score_norm for s in rows) / len(rows))
        assert r.mean_reason_count == pytest.approx(sum(s.risk_reason_count for s in rows) / len(rows))
