"""Forecasts, their backtest, rename lineages, drift and out-of-fold scores on small built rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from changecast.config import FEATURES, RAW_METRICS
from changecast.operators import commits as commit_ops
from changecast.operators import evaluation as eval_ops
from changecast.operators import training as train_ops
from changecast.plans import forecast, pull_requests

EVENTS = "repo string, commit_hash string, mod_seq int, file string, committed_at timestamp, author string, added_lines long, deleted_lines long, complexity long, is_code boolean"
CHANGES = "commit_hash string, mod_seq int, change_type string, old_path string"


@pytest.fixture(scope="module")
def panel(spark):
    """Two quarters of windows; those that end in March look ahead into April."""
    draw, rows = random.Random(3), []
    for day in (datetime(2024, 1, 5), datetime(2024, 2, 5), datetime(2024, 3, 20), datetime(2024, 4, 10)):
        for i in range(40):
            changes = draw.randint(1, 9)
            later = day >= datetime(2024, 3, 1)
            label = int(changes + draw.random() * 3 > 6) if not later else int(changes + draw.random() * 3 <= 6)
            rows.append(("r", f"f{i}", day, changes, changes * 9, changes * 2, changes * 11, changes, 1, label))
    schema = "repo string, file string, window_end timestamp, " + ", ".join(f"{c} long" for c in RAW_METRICS) + ", will_change int"
    return forecast.model_features(spark.createDataFrame(rows, schema))


def test_backtest_uses_no_label_that_was_still_open(panel):
    """Labels turn around from March on, so a model that saw one of them would rank the test rows the other way."""
    first, second = sorted(forecast.backtest(panel).collect())
    assert (first.n_train, first.n_test, first.model_auc) == (0, 120, None) and first.baseline_auc is not None
    assert (second.n_train, second.n_test) == (80, 40)
    assert second.baseline_auc < 0.2 and second.model_auc < 0.3
    assert forecast.backtest(panel.limit(0)).count() == 0


def test_lineages_of_chains_cycles_and_forks(spark):
    now = datetime(2024, 1, 1)
    files = ["b", "c", "a", "x", "y", "alone", *[f"n{i}" for i in range(30)], "b"]
    olds = ["a", "b", None, "y", " x\\", "", *["common"] * 30, "ignored"]
    kinds = ["RENAME"] * (len(files) - 1) + ["MODIFY"]
    events = spark.createDataFrame([("r", f"h{i}", 0, name, now, "ann", 1, 1, 1, True) for i, name in enumerate(files)]
                                   + [("other", "o", 0, "b", now, "ann", 1, 1, 1, True)], EVENTS)
    changes = spark.createDataFrame([(f"h{i}", 0, kind, old) for i, (kind, old) in enumerate(zip(kinds, olds))], CHANGES)
    found = {(row.repo, row.path): tuple(row)[2:] for row in commit_ops.rename_lineages(changes, events).collect()}
    want = {("r", name): ("a", 3, 4) for name in "abc"} | {("r", name): ("x", 3, 2) for name in ("x", "y", "x/")}
    want |= {("r", name): ("common", 31, 30) for name in ("common", *files[6:36])}
    assert found == want | {("r", "alone"): ("alone", 1, 1), ("other", "b"): ("b", 1, 1)}
    assert commit_ops.rename_lineages(changes, events.limit(0)).count() == 0


def test_distribution_distance_equals_a_plain_reading(spark):
    draw = np.random.default_rng(1)
    reference = {"f": draw.integers(0, 20, 300), "g": draw.normal(size=200)}
    given = {(1, "f"): draw.integers(5, 25, 90), (2, "f"): reference["f"], (1, "g"): np.array([100.0]), (1, "new"): np.array([1.0])}
    rows = lambda values: [(*(key if isinstance(key, tuple) else (key,)), float(v)) for key, part in values.items() for v in part]
    found = eval_ops.distribution_distance(spark.createDataFrame(rows(given), "week int, feature string, value double"),
                                           spark.createDataFrame(rows(reference), "feature string, value double"), ["week"]).collect()
    assert len(found) == len(given)
    for row in found:
        own, other = np.sort(given[row.week, row.feature]), np.sort(reference.get(row.feature, []))
        assert row.n_given == len(own)
        if not len(other):
            assert row.distance is None
            continue
        places = np.concatenate([own, other])
        share = lambda values: np.searchsorted(values, places, "right") / len(values)
        assert abs(row.distance - np.abs(share(own) - share(other)).max()) < 1e-12


def test_out_of_fold_scores_never_see_their_own_row(spark):
    """One feature names each row, so a model could only be right about a label by having seen it."""
    draw = random.Random(2)
    rows = [(i, *[draw.random() for _ in FEATURES], int(draw.random() < 0.3)) for i in range(150)]
    frame = spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", y int")
    found = train_ops.out_of_fold_scores(frame, "forest", {"trees": 10, "depth": 10}, FEATURES, k=5).collect()
    assert len(found) == 150
    for label in (0, 1):
        sizes = [sum(row.y == label and row.fold == fold for row in found) for fold in range(5)]
        assert max(sizes) - min(sizes) <= 1
    right = sum(a.score > b.score for a in found for b in found if a.y > b.y) / sum(a.y > b.y for a in found for b in found)
    assert 0.3 < right < 0.7


def test_pr_risk_beats_size_alone(spark, sf_mid):
    found = pull_requests.train_pr_risk_model(spark, sf_mid)
    merged = pull_requests.current_pull_requests(spark, sf_mid).where("merged")
    rows = found.join(merged.selectExpr("id", "double(additions + deletions) as size"), "id").withColumnRenamed("is_risky", "y")
    assert rows.count() == merged.count() == found.count()
    assert eval_ops.roc_auc(rows).first().auc >= eval_ops.roc_auc(rows, score="size").first().auc - 0.05
