"""Scoring jobs: parse request bodies, align them to the model's features, score.

The jobs take the folder holding ``score_requests`` and the folder of a saved
model.  The model is loaded once per path on the driver; a linear model's
parameters become literals of one projection, so scoring a table is a single
scan-and-project stage with no shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.config import FEATURES
from changecast.operators import scoring as score_ops
from changecast.operators.evaluation import distribution_distance, evaluate_predictions
from changecast.plans.cleaning import training_frame
from changecast.session import apply_session_conf, work_dir
from changecast.sources.models import load_model
from changecast.sources.tables import read_table, stored_in_full, write_table


def parsed_requests(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    apply_session_conf(spark)
    return score_ops.parse_requests(read_table(spark, base_dir, "score_requests"))


def parse_score_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per item of every valid request row; invalid rows are written to ``request_quarantine``."""
    items, quarantine = parsed_requests(spark, base_dir)
    write_table(quarantine, os.path.join(out_dir or work_dir(spark, "parse_score_requests"), "request_quarantine"))
    return items


def request_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid request rows with their raw body and a reason."""
    _, quarantine = parsed_requests(spark, base_dir)
    return quarantine


def align_request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed items laid onto the twelve model features in order."""
    items, _ = parsed_requests(spark, base_dir)
    return score_ops.align_features(items)


def score_requests_batch(spark: SparkSession, base_dir: str, model_path: str, out_dir: str | None = None) -> DataFrame:
    """Score every valid request item with the saved model at ``model_path``.

    Writes the results, the per-request counts and the quarantine of invalid
    requests under ``out_dir`` and returns the results, read back.  A missing
    model fails the job before anything is read.
    """
    model = load_model(spark, model_path)
    items, quarantine = parsed_requests(spark, base_dir)
    results = score_ops.score_items(score_ops.align_features(items, model.features), model)
    out = out_dir or work_dir(spark, "score_requests")
    write_table(results, os.path.join(out, "results"))
    stored = spark.read.parquet(os.path.join(out, "results"))
    write_table(score_ops.request_counts(stored), os.path.join(out, "request_counts"))
    write_table(quarantine, os.path.join(out, "quarantine"))
    return stored


class BadRequestError(ValueError):
    """Raised when requests that must all be good hold one that cannot be scored."""


def score_requests_by_item(spark: SparkSession, base_dir: str, model_path: str, on_error: str = "report",
                           out_dir: str | None = None) -> DataFrame:
    """Score the good items of every request and say of each bad one why it has no score.

    Writes the results and the quarantine of bodies without items under ``out_dir`` and returns the results, read back.
    With ``on_error='fail'`` a bad item or body ends the run with ``BadRequestError`` before anything is written.
    """
    if on_error not in ("report", "fail"):
        raise ValueError(f"on_error is 'report' or 'fail', not {on_error!r}")
    apply_session_conf(spark)
    model = load_model(spark, model_path)
    items, quarantine = score_ops.judge_items(read_table(spark, base_dir, "score_requests"))
    if on_error == "fail":
        bad = items.where("error is not null").select("request_id", "error")
        first = bad.union(quarantine.select("request_id", "reason")).first()
        if first is not None:
            raise BadRequestError(f"request {first.request_id}: {first.error}")
    out = out_dir or work_dir(spark, "score_requests_by_item")
    write_table(quarantine, os.path.join(out, "quarantine"))
    write_table(score_ops.score_judged_items(items, model), os.path.join(out, "results"))
    return spark.read.parquet(os.path.join(out, "results"))


def score_named_requests(spark: SparkSession, requests: DataFrame, model_path: str) -> DataFrame:
    """Score requests (``request_id`` and a map ``features``) with a saved model that brings its own feature columns."""
    apply_session_conf(spark)
    return score_ops.score_named_features(requests, load_model(spark, model_path))


def score_with_champion(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Score request items with a saved model of any kind (lazy; nothing written).

    The score is the class-1 probability, the signed margin or the label,
    as the model's manifest says.
    """
    model = load_model(spark, model_path)
    items, _ = parsed_requests(spark, base_dir)
    scored = score_ops.score_items(score_ops.align_features(items, model.features), model)
    return scored.selectExpr("*", f"'{model.kind}' AS model_kind", f"'{model.score_kind}' AS score_kind")


def request_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client and hour: how many requests arrived, how many were resent and how late they came.

    Reads every row of ``score_requests``, valid bodies or not: a resend or
    a late arrival is a property of the transport, not of the body.
    """
    return score_ops.arrival_delays(read_table(spark, base_dir, "score_requests"))


def request_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week of arrival and model feature: how far the values sent are from those that the models were trained on.

    Only finite values given under the feature's name count; ``n_items`` are all parsed items of the week.
    """
    items = stored_in_full(parsed_requests(spark, base_dir)[0].select(F.date_trunc("week", "received_at").alias("week_start"), "features"),
                           work_dir(spark, "parsed_items"))
    finite = F.abs("value") < float("inf")
    given = items.select("week_start", F.explode("features").alias("feature", "value")).where(F.col("feature").isin(*FEATURES) & finite)
    trained = training_frame(spark, base_dir).select(F.explode(F.create_map(*[part for f in FEATURES for part in (F.lit(f), F.col(f))])).alias("feature", "value"))
    distances = distribution_distance(given, trained, ["week_start"])
    weeks = items.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_items")).withColumn("feature", F.explode(F.array(*map(F.lit, FEATURES))))
    return weeks.join(distances, ["week_start", "feature"], "left").select(
        "week_start", "feature", "n_items", F.coalesce("n_given", F.lit(0)).cast("long").alias("n_given"), "distance")


def score_quality_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and week of arrival: how well the served scores matched what happened later."""
    aligned = align_request_features(spark, base_dir)
    observed = stored_in_full(score_ops.observed_scores(read_table(spark, base_dir, "score_outcomes"), aligned),
                              work_dir(spark, "observed_scores"))
    groups = ["model_path", "week_start"]
    means = observed.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("y").alias("n_changed"), F.avg("score").alias("mean_score"),
        F.avg((F.col("score") - F.col("y")) * (F.col("score") - F.col("y"))).alias("brier"),
    )
    return means.join(evaluate_predictions(observed, by=groups), groups).select(
        *groups, "n_items", "n_changed", "mean_score", "brier", "precision", "recall", "roc_auc")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the arrival report returns.  Tests compare the job with it.
REQUEST_ARRIVAL_DELAY_SQL = r"""
WITH r AS (
  SELECT lower(trim(client)) AS client, date_trunc('hour', received_at) AS hour,
         floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000)::BIGINT AS delay_s,
         row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at) > 1 AS resent
  FROM score_requests
)
SELECT client, hour, count(*)::BIGINT AS n_requests, count(*) FILTER (resent)::BIGINT AS n_resent,
       avg(delay_s) AS mean_delay_s, quantile_cont(delay_s, 0.5) AS median_delay_s,
       quantile_cont(delay_s, 0.95) AS p95_delay_s, max(delay_s) AS max_delay_s,
       count(*) FILTER (delay_s >= 60)::BIGINT AS n_late
FROM r GROUP BY client, hour
"""
