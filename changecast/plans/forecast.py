"""Forecast which files change next, and judge such forecasts as they would have run in the past."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.config import FEATURES, LABEL, RAW_METRICS, PanelConfig
from changecast.operators import panel as panel_ops
from changecast.operators.cleaning import derive_features
from changecast.operators.evaluation import roc_auc
from changecast.operators.scoring import score_column
from changecast.operators.training import fit_model
from changecast.plans import dataset
from changecast.plans.cleaning import build_training_set_from_commits
from changecast.session import apply_session_conf, work_dir
from changecast.sources.models import load_model, save_model
from changecast.sources.tables import stored_in_full, write_table

MODEL = ("logistic", {"C": 1.0})


def model_features(stats: DataFrame) -> DataFrame:
    """Panel metrics as numbers, with the features derived from them; no row is trimmed or dropped."""
    others = [c for c in stats.columns if c not in RAW_METRICS]
    return derive_features(stats.select(*others, *[F.col(c).cast("double").alias(c) for c in RAW_METRICS]))


def forecast_next_changes(spark: SparkSession, base_dir: str, model_path: str | None = None, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Score every code file changed lately for a change in the days after its repository's last commit.

    Trains on all windows of the commit log and saves the model with its feature order at ``model_path``.
    """
    apply_session_conf(spark)
    fitted = fit_model(build_training_set_from_commits(spark, base_dir, panel_cfg=cfg), *MODEL)
    model = load_model(spark, save_model(spark, fitted.model, model_path or os.path.join(work_dir(spark, "models"), "change_forecast")))
    events, commits = dataset.load_events(spark, base_dir, cfg)
    scored = score_column(model_features(panel_ops.latest_file_stats(events, panel_ops.repo_spans(commits), cfg)), model)
    return scored.select("repo", "file", "as_of", *[F.col(c).cast("long").alias(c) for c in RAW_METRICS], "score",
                         (F.col("score") >= model.threshold).cast("int").alias("prediction"))


def known_by(panel: DataFrame, time, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Panel rows whose label was known at a time: the span that it looks ahead to had ended."""
    return panel.where(F.col("window_end") + F.make_dt_interval(F.lit(cfg.future_days)) <= F.lit(time))


def backtest(panel: DataFrame, cfg: PanelConfig = PanelConfig(), parallelism: int = 8) -> DataFrame:
    """Per calendar quarter of ``window_end``: a model trained on what was known at its start against the change count alone.

    ``panel`` is a stored table of panel rows with their features.  Quarters are few, so they are fitted from a loop.
    """
    spark = panel.sparkSession
    tests = stored_in_full(panel.withColumn("quarter_start", F.date_trunc("quarter", "window_end")).withColumn("y", F.col(LABEL)), work_dir(spark, "backtest_rows"))
    # times as text, so that neither Python's nor the machine's time zone matters
    quarters = [row[0] for row in tests.select(F.col("quarter_start").cast("string")).distinct().collect()]

    def judge(quarter: str) -> DataFrame:
        start = F.lit(quarter).cast("timestamp")
        train = known_by(tests, start, cfg).select(*FEATURES, "y")
        test = tests.where(F.col("quarter_start") == start).select("quarter_start", "y", "changes_count", *[c for c in FEATURES if c != "changes_count"])
        sizes = {row.y: row["count"] for row in train.groupBy("y").count().collect()}
        n_train = F.lit(sum(sizes.values())).cast("long").alias("n_train")
        scored = score_column(test, fit_model(train, *MODEL).model) if len(sizes) == 2 else test.withColumn("score", F.lit(None).cast("double"))
        return scored.select("quarter_start", n_train, "y", "changes_count", "score")

    with ThreadPoolExecutor(parallelism) as pool:
        parts = list(pool.map(judge, quarters))
    out = work_dir(spark, "backtest_scores")
    for part in parts:
        write_table(part, out, mode="append")
    if not parts:
        return spark.createDataFrame([], "quarter_start timestamp, n_train long, n_test long, n_positive long, baseline_auc double, model_auc double")
    scored = spark.read.parquet(out)
    counts = scored.groupBy("quarter_start", "n_train").agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("y") == 1).alias("n_positive"))
    auc = lambda score, name: roc_auc(scored, "y", score, ["quarter_start"]).select("quarter_start", F.col("auc").alias(name))
    return counts.join(auc("changes_count", "baseline_auc"), "quarter_start", "left").join(auc("score", "model_auc"), "quarter_start", "left").select(
        "quarter_start", "n_train", "n_test", "n_positive", "baseline_auc", "model_auc")


def backtest_change_forecast(spark: SparkSession, base_dir: str, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """The forecast's record by quarter, trained each time only on labels known by then."""
    apply_session_conf(spark)
    return backtest(model_features(dataset.build_change_panel(spark, base_dir, cfg=cfg)), cfg)
