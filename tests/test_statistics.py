"""Statistics that Spark spreads over many tasks equal a plain reading of small rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from changecast.operators.commits import co_changed_files
from changecast.operators.evaluation import quantiles
from changecast.operators.profiling import describe_metrics
from changecast.plans import dataset


def test_quantiles_by_rank(spark):
    draw = random.Random(4)
    rows = [(draw.choice("ab"), float(draw.randint(0, 40)), draw.choice([None, draw.gauss(0, 1e6)]), None) for _ in range(500)]
    rows.append(("c", 1.5, None, None))
    table = spark.createDataFrame(rows, "g string, x double, y double, z double")
    found = {(row.g, row.metric): row for row in quantiles(table, ["x", "y", "z"], [0, 0.25, 0.995, 1], ["g"]).collect()}
    assert len(found) == 9
    for (group, metric), row in found.items():
        column = [r["xyz".index(metric) + 1] for r in rows if r[0] == group]
        values = [value for value in column if value is not None]
        assert row.n_rows == len(column)
        assert row.q is None if not values else np.allclose(row.q, np.quantile(values, [0, 0.25, 0.995, 1]), rtol=1e-12)
    assert quantiles(table.limit(0), ["x"], [0.5]).count() == 0
    assert [row.median for row in describe_metrics(table.limit(0), ["x"]).collect()] == [None]


def test_large_commits_are_joined_in_blocks(spark):
    draw = random.Random(5)
    rows = [("r", f"c{i % 7}", f"f{draw.randint(0, 30)}", i % 11 > 0) for i in range(150)]
    events = spark.createDataFrame(rows, "repo string, commit_hash string, file string, is_code boolean")
    whole = sorted(co_changed_files(events).collect())
    assert len(whole) > 100 and sorted(co_changed_files(events, block_files=3).collect()) == whole


def test_events_are_worked_out_once(spark, sf_small):
    events, _ = dataset.load_events(spark, sf_small)
    plan = events.where("is_code")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
    read = co_changed_files(events).inputFiles()
    assert read and not [path for path in read if path.startswith(f"file://{sf_small}")]


def test_estimated_authors_are_within_five_percent(spark, sf_small):
    panel = dataset.panel_frame(spark, sf_small).select("repo", "window_start", "file", "n_authors")
    both = dataset.approx_window_authors(spark, sf_small).join(panel, ["repo", "window_start", "file"])
    assert both.count() == panel.count()
    assert both.where(F.abs(F.col("n_authors_est") - F.col("n_authors")) > 0.05 * F.col("n_authors")).count() == 0
