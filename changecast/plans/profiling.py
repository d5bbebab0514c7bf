"""Exploration jobs over the cleaned panel, and the whole profile report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.config import FEATURES, PANEL_KEYS, RAW_METRICS, LABEL
from changecast.operators import evaluation as eval_ops
from changecast.operators import profiling as prof
from changecast.plans.cleaning import CLEAN_PANEL_SQL, TRAINING_SET_SQL, cleaned_panel, training_frame
from changecast.session import apply_session_conf, work_dir
from changecast.sources.tables import write_table

# Data columns of the cleaned panel, in output order.
PANEL_DATA_COLUMNS = [*PANEL_KEYS, *RAW_METRICS, LABEL, *FEATURES[6:]]


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return cleaned_panel(spark, base_dir)


def panel_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.overview(_panel(spark, base_dir), PANEL_DATA_COLUMNS)


def period_covered(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.period_covered(_panel(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.label_distribution(_panel(spark, base_dir))


def repo_change_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.repo_change_rates(_panel(spark, base_dir))


def describe_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.describe_metrics(_panel(spark, base_dir))


def approx_metric_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.describe_metrics(_panel(spark, base_dir), digits=None, approx_median=True)


def label_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.label_correlations(_panel(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.correlation_matrix(_panel(spark, base_dir))


def most_correlated_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.most_correlated(prof.label_correlations(_panel(spark, base_dir)))


def metric_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.histograms(_panel(spark, base_dir))


def metric_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.density(_panel(spark, base_dir))


def class_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.class_comparison(_panel(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.box_stats(_panel(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.monthly_trend(_panel(spark, base_dir))


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.iqr_outliers(_panel(spark, base_dir))


def feature_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return eval_ops.feature_auc(training_frame(spark, base_dir), FEATURES)


def approx_feature_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return eval_ops.approx_feature_auc(training_frame(spark, base_dir), FEATURES)


def dataset_profile_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every exploration table over one cleaned panel and write each under ``out_dir``.

    Returns an index of the written tables: (table, path, n_rows).
    """
    panel = _panel(spark, base_dir)
    out = out_dir or work_dir(spark, "profile_report")
    correlations = prof.label_correlations(panel)
    tables = {
        "overview": prof.overview(panel, PANEL_DATA_COLUMNS),
        "period_covered": prof.period_covered(panel),
        "label_distribution": prof.label_distribution(panel),
        "repo_change_rates": prof.repo_change_rates(panel),
        "describe_metrics": prof.describe_metrics(panel),
        "label_correlations": correlations,
        "correlation_matrix": prof.correlation_matrix(panel),
        "most_correlated_metric": prof.most_correlated(correlations),
        "metric_histograms": prof.histograms(panel),
        "metric_density": prof.density(panel),
        "class_comparison": prof.class_comparison(panel),
        "box_stats": prof.box_stats(panel),
        "monthly_trend": prof.monthly_trend(panel),
        "iqr_outliers": prof.iqr_outliers(panel),
    }
    index = []
    for name, table in tables.items():
        path = os.path.join(out, name)
        write_table(table.repartition(1), path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "table string, path string, n_rows bigint")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the exploration jobs return.  Tests compare the jobs with them.

_P = "(" + CLEAN_PANEL_SQL + ")"

PANEL_OVERVIEW_SQL = r"""
SELECT count(*)::BIGINT AS n_rows, 17::INT AS n_columns,
       ['repo', 'file', 'window_start', 'window_end', 'changes_count', 'lines_added', 'lines_removed', 'churn',
        'complexity_sum', 'n_authors', 'will_change', 'churn_per_change', 'added_removed_ratio',
        'changes_count_log', 'churn_log', 'complexity_sum_log', 'n_authors_log'] AS column_names,
       count(DISTINCT repo)::BIGINT AS n_repos, 100 * avg(will_change) AS positive_pct
FROM """ + _P

PERIOD_COVERED_SQL = r"""
SELECT min(window_start)::DATE AS first_date, max(window_end)::DATE AS last_date FROM """ + _P

LABEL_DISTRIBUTION_SQL = r"""
SELECT will_change, count(*)::BIGINT AS n_rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM """ + _P + r""" GROUP BY will_change
"""

REPO_CHANGE_RATES_SQL = r"""
SELECT repo, count(*)::BIGINT AS total_files, avg(will_change) AS change_rate FROM """ + _P + r""" GROUP BY repo
"""


def _per_metric(template: str, cols=RAW_METRICS) -> str:
    return "\nUNION ALL\n".join(template.format(m=m) for m in cols)


DESCRIBE_METRICS_SQL = "WITH p AS " + _P + "\n" + _per_metric(
    "SELECT '{m}' AS metric, round_even(avg({m}), 2) AS mean, round_even(stddev_samp({m}), 2) AS std, "
    "round_even(min({m}), 2) AS min, round_even(quantile_cont({m}, 0.5), 2) AS median, "
    "round_even(max({m}), 2) AS max FROM p")

LABEL_CORRELATIONS_SQL = "WITH p AS " + _P + "\n" + _per_metric(
    "SELECT '{m}' AS metric, CASE WHEN stddev_samp({m}) > 0 AND stddev_samp(will_change) > 0 "
    "THEN covar_samp({m}, will_change) / (stddev_samp({m}) * stddev_samp(will_change)) END AS r FROM p")

CORRELATION_MATRIX_SQL = "WITH p AS " + _P + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS row_var, '{b}' AS col_var, CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
    f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS r FROM p"
    for a in (*RAW_METRICS, LABEL) for b in (*RAW_METRICS, LABEL))

MOST_CORRELATED_SQL = r"""
SELECT metric, r FROM (""" + LABEL_CORRELATIONS_SQL + r""") c
WHERE r IS NOT NULL
ORDER BY abs(r) DESC, list_position(['changes_count', 'lines_added', 'lines_removed', 'churn', 'complexity_sum',
                                     'n_authors'], metric)
LIMIT 1
"""

CLASS_COMPARISON_SQL = "WITH p AS " + _P + "\n" + _per_metric(
    "SELECT '{m}' AS metric, avg({m}) FILTER (will_change = 0) AS mean_0, avg({m}) FILTER (will_change = 1) AS mean_1, "
    "CASE WHEN avg({m}) FILTER (will_change = 0) > 0 THEN (avg({m}) FILTER (will_change = 1) - "
    "avg({m}) FILTER (will_change = 0)) / avg({m}) FILTER (will_change = 0) * 100 ELSE 0 END AS diff_pct FROM p")

MONTHLY_TREND_SQL = r"""
SELECT strftime(window_start, '%Y-%m') AS month, count(*)::BIGINT AS n_files, avg(will_change) AS change_rate
FROM """ + _P + r""" GROUP BY month
"""

BOX_STATS_SQL = "WITH p AS " + _P + ",\n" + ",\n".join(
    f"q_{m} AS (SELECT will_change, quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS med, "
    f"quantile_cont({m}, 0.75) AS q3 FROM p GROUP BY will_change)" for m in RAW_METRICS) + "\n" + _per_metric(
    "SELECT '{m}' AS metric, p.will_change, any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3, "
    "min({m}) FILTER ({m} >= q1 - 1.5 * (q3 - q1)) AS whisker_lo, max({m}) FILTER ({m} <= q3 + 1.5 * (q3 - q1)) "
    "AS whisker_hi, count(*) FILTER ({m} < q1 - 1.5 * (q3 - q1) OR {m} > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outside "
    "FROM p JOIN q_{m} USING (will_change) GROUP BY p.will_change")

IQR_OUTLIERS_SQL = "WITH p AS " + _P + ",\n" + ",\n".join(
    f"q_{m} AS (SELECT quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.75) AS q3, count(*) AS n FROM p)"
    for m in RAW_METRICS) + "\nSELECT * FROM (\n" + _per_metric(
    "SELECT '{m}' AS metric, any_value(q1 - 1.5 * (q3 - q1)) AS lower_fence, any_value(q3 + 1.5 * (q3 - q1)) AS upper_fence, "
    "count(*) FILTER ({m} < q1 - 1.5 * (q3 - q1) OR {m} > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers, "
    "100.0 * count(*) FILTER ({m} < q1 - 1.5 * (q3 - q1) OR {m} > q3 + 1.5 * (q3 - q1)) / any_value(n) AS pct, "
    "any_value(q3 - q1) AS iqr FROM p, q_{m}") + "\n) WHERE iqr <> 0 AND n_outliers > 0"
IQR_OUTLIERS_SQL = "SELECT metric, lower_fence, upper_fence, n_outliers, pct FROM (" + IQR_OUTLIERS_SQL + ")"

METRIC_HISTOGRAMS_SQL = "WITH p AS " + _P + ",\n" + ",\n".join(
    f"b_{m} AS (SELECT CASE WHEN min({m}) = max({m}) THEN min({m}) - 0.5 ELSE min({m}) END AS lo, "
    f"CASE WHEN min({m}) = max({m}) THEN max({m}) + 0.5 ELSE max({m}) END AS hi FROM p)" for m in RAW_METRICS) + "\n" + \
    _per_metric(
        "SELECT '{m}' AS metric, g.bin::INT AS bin, lo + (g.bin - 1) * (hi - lo) / 50 AS bin_lo, "
        "lo + g.bin * (hi - lo) / 50 AS bin_hi, (SELECT count(*) FROM p WHERE {m} >= lo + (g.bin - 1) * (hi - lo) / 50 "
        "AND ({m} < lo + g.bin * (hi - lo) / 50 OR (g.bin = 50 AND {m} <= hi)))::BIGINT AS n "
        "FROM b_{m}, range(1, 51) g(bin)")

METRIC_DENSITY_SQL = "WITH p AS " + _P + ",\n" + ",\n".join(
    f"s_{m} AS (SELECT min({m}) AS lo, max({m}) AS hi, stddev_samp({m}) * pow(count({m}), -0.2) AS h FROM p "
    f"HAVING stddev_samp({m}) > 0)" for m in RAW_METRICS) + "\n" + _per_metric(
    "SELECT '{m}' AS metric, g.point::INT AS point, lo + g.point * (hi - lo) / 199 AS x, "
    "(SELECT sum(exp(-0.5 * pow((lo + g.point * (hi - lo) / 199 - {m}) / h, 2))) FROM p) / (h * sqrt(2 * pi())) "
    "AS density FROM s_{m}, range(0, 200) g(point)")

FEATURE_AUC_SQL = "WITH t AS (" + TRAINING_SET_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, (SELECT CASE WHEN count(*) FILTER (y = 1) > 0 AND count(*) FILTER (y <> 1) > 0 THEN "
    f"(sum(r) FILTER (y = 1) - count(*) FILTER (y = 1) * (count(*) FILTER (y = 1) + 1) / 2.0) / "
    f"(count(*) FILTER (y = 1) * count(*) FILTER (y <> 1)) END FROM "
    f"(SELECT y, rank() OVER (ORDER BY {f}) + (count(*) OVER (PARTITION BY {f}) - 1) / 2.0 AS r FROM t)) AS auc, "
    f"(SELECT count(*) FILTER (y = 1) FROM t)::BIGINT AS n_pos, (SELECT count(*) FILTER (y <> 1) FROM t)::BIGINT AS n_neg"
    for f in FEATURES)
