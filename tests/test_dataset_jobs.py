"""Dataset, cleaning, profiling and cache jobs against reference SQL over the same tables."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from changecast.plans import cleaning, dataset, profiling
from changecast.sources.schemas import TABLES
from compare import assert_same

PANEL_CASES = [
    ("outlier_trim_limits", cleaning.outlier_trim_limits, cleaning.OUTLIER_TRIM_LIMITS_SQL),
    ("clean_change_panel", cleaning.clean_change_panel, cleaning.CLEAN_PANEL_SQL),
    ("export_training_set", cleaning.export_training_set, cleaning.TRAINING_SET_SQL),
    ("panel_overview", profiling.panel_overview, profiling.PANEL_OVERVIEW_SQL),
    ("period_covered", profiling.period_covered, profiling.PERIOD_COVERED_SQL),
    ("label_distribution", profiling.label_distribution, profiling.LABEL_DISTRIBUTION_SQL),
    ("repo_change_rates", profiling.repo_change_rates, profiling.REPO_CHANGE_RATES_SQL),
    ("describe_metrics", profiling.describe_metrics, profiling.DESCRIBE_METRICS_SQL),
    ("label_correlations", profiling.label_correlations, profiling.LABEL_CORRELATIONS_SQL),
    ("correlation_matrix", profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    ("most_correlated_metric", profiling.most_correlated_metric, profiling.MOST_CORRELATED_SQL),
    ("metric_histograms", profiling.metric_histograms, profiling.METRIC_HISTOGRAMS_SQL),
    ("metric_density", profiling.metric_density, profiling.METRIC_DENSITY_SQL),
    ("class_comparison", profiling.class_comparison, profiling.CLASS_COMPARISON_SQL),
    ("box_stats", profiling.box_stats, profiling.BOX_STATS_SQL),
    ("monthly_trend", profiling.monthly_trend, profiling.MONTHLY_TREND_SQL),
    ("iqr_outliers", profiling.iqr_outliers, profiling.IQR_OUTLIERS_SQL),
    ("feature_auc", profiling.feature_auc, profiling.FEATURE_AUC_SQL),
]


@pytest.mark.parametrize("name,job,sql", PANEL_CASES, ids=[c[0] for c in PANEL_CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_panel_job_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


def test_approximate_trim_limits_close_to_exact(spark, sf_mid):
    exact = {r.round: r for r in cleaning.outlier_trim_limits(spark, sf_mid).collect()}
    approx = {r.round: r for r in cleaning.approx_trim_limits(spark, sf_mid).collect()}
    assert sorted(exact) == sorted(approx) == [1, 2, 3, 4, 5]
    for k in exact:
        assert approx[k].column_name == exact[k].column_name
        assert abs(approx[k].rows_after - exact[k].rows_after) <= max(5, 0.01 * exact[k].rows_before)


def test_approximate_medians_close_to_exact(spark, sf_mid):
    exact = {r.metric: r for r in profiling.describe_metrics(spark, sf_mid).collect()}
    approx = {r.metric: r for r in profiling.approx_metric_medians(spark, sf_mid).collect()}
    for metric, row in exact.items():
        assert round(approx[metric].mean, 2) == row.mean
        assert approx[metric].min == row.min and approx[metric].max == row.max


def test_approximate_feature_auc_close_to_exact(spark, sf_mid):
    exact = {r.feature: r.auc for r in profiling.feature_auc(spark, sf_mid).collect()}
    approx = {r.feature: r.auc_est for r in profiling.approx_feature_auc(spark, sf_mid).collect()}
    assert set(exact) == set(approx)
    for f, auc in exact.items():
        assert abs(approx[f] - auc) < 0.01


def test_profile_report_writes_every_table(spark, sf_small):
    index = {r.table: r.n_rows for r in profiling.dataset_profile_report(spark, sf_small).collect()}
    assert len(index) == 14 and index["overview"] == 1 and index["metric_histograms"] == 300


def _changes_dir(spark, commits, changes) -> str:
    base = tempfile.mkdtemp(prefix="changecast-changes-")
    spark.createDataFrame(commits, TABLES["git_commits"]).write.parquet(os.path.join(base, "git_commits.parquet"))
    spark.createDataFrame(changes, TABLES["file_changes"]).write.parquet(os.path.join(base, "file_changes.parquet"))
    return base


def _made_up_history(repo: str, known: bool) -> tuple[list, list]:
    """Ten monthly commits with a change each, and one change of a commit that is not in the log."""
    months = [f"2022-{month:02d}-03T10:00:00Z" for month in range(1, 11)]
    when = datetime.datetime(2023, 1, 1)
    commits = [(f"{repo}{i}", repo, text, "a", "a@x", 1, "m", when) for i, text in enumerate(months)]
    changes = [(f"{repo}{i}" if known else f"gone{i}", repo, 0, "MODIFY", "a.py", "a.py", 1, 1, 1) for i in range(10)]
    return commits, [*changes, ("missing", repo, 0, "MODIFY", "a.py", "a.py", 1, 1, 1)]


def test_one_unknown_commit_fails_no_repository(spark):
    parts = [_made_up_history("r/good", True), _made_up_history("r/lost", False)]
    base = _changes_dir(spark, parts[0][0] + parts[1][0], parts[0][1] + parts[1][1])
    failed = {(r.repo, r.failed) for r in dataset.exclude_failed_windows(spark, base).collect()}
    assert failed == {("r/good", False), ("r/lost", True)}


def test_panel_replaces_the_previous_one_only_when_not_empty(spark):
    full, out = _changes_dir(spark, *_made_up_history("r/a", True)), tempfile.mkdtemp(prefix="changecast-panel-")
    rows = dataset.build_change_panel(spark, full, out).count()
    assert rows > 0 and dataset.build_change_panel(spark, full, out).count() == rows
    with pytest.raises(dataset.EmptyPanelError):
        dataset.build_change_panel(spark, _changes_dir(spark, [], []), out)
    assert spark.read.parquet(os.path.join(out, "raw_panel")).count() == rows


def test_failed_windows_use_budget(spark, odd_dir):
    status = dataset.exclude_failed_windows(spark, odd_dir)
    windows = dataset.repo_windows(spark, odd_dir)
    assert status.count() == windows.count()
    failed = status.where("failed").collect()
    assert all(r.n_files == 0 and r.n_positive == 0 for r in failed)


def test_a_small_cleaned_panel_has_few_partitions(spark, tmp_path):
    rows = [(i, "r", f"f{i}.py", "2024-01-01T00:00:00+00:00", "2024-03-31T00:00:00+00:00", 1.0, 2.0, 1.0, 3.0, 1.0, 1.0, str(i % 2)) for i in range(40)]
    spark.createDataFrame(rows, TABLES["change_panel"]).write.parquet(str(tmp_path / "change_panel.parquet"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        panel = cleaning.cleaned_panel(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert panel.count() == 40 and panel.rdd.getNumPartitions() <= 8
