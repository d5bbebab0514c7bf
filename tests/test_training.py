"""Folds, scaling, oversampling, exact AUC and model fitting on small built rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from changecast.config import FEATURES
from changecast.operators import evaluation as eval_ops
from changecast.operators import linear
from changecast.operators import training as train_ops
from changecast.operators.smote import smote
from changecast.plans import modeling


def _rows(n, seed=1, repeat=0):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < 0.3 else 0
        feats = [round(rng.gauss(y * 0.8 + j * 0.1, 1.0), 3) for j in range(12)]
        rows.append((i, *feats, y))
    for k in range(repeat):
        rows.append((n + k, *rows[0][1:-1], 1))
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    schema = "row_id bigint, " + ", ".join(f"{f} double" for f in FEATURES) + ", y int"
    return spark.createDataFrame(_rows(300, repeat=40), schema)


def test_folds_keep_class_counts_within_one(frame):
    folds = train_ops.stratified_folds(frame, 10, seed=7).collect()
    for cls in (0, 1):
        sizes = [sum(1 for r in folds if r.y == cls and r.fold == f) for f in range(10)]
        assert max(sizes) - min(sizes) <= 1
    again = {r.row_id: r.fold for r in train_ops.stratified_folds(frame, 10, seed=7).collect()}
    assert again == {r.row_id: r.fold for r in folds}
    first = [r.fold for r in sorted(folds, key=lambda r: r.row_id)][:30]
    assert first != sorted(first)


def test_standardize_uses_population_deviation(frame):
    params = {r.feature: r for r in train_ops.standardize_params(frame).collect()}
    data = np.array([[r[f] for f in FEATURES] for r in frame.collect()])
    for j, f in enumerate(FEATURES):
        assert math.isclose(params[f].mean, data[:, j].mean(), rel_tol=1e-9)
        assert math.isclose(params[f].scale, data[:, j].std(ddof=0), rel_tol=1e-9)


def test_smote_rows_lie_between_a_row_and_a_near_neighbour(frame):
    out = smote(frame, FEATURES, k=5, seed=3).collect()
    original = [r for r in out if not r.is_synthetic]
    synthetic = [r for r in out if r.is_synthetic]
    assert len(original) == frame.count()
    n1 = sum(1 for r in original if r.y == 1)
    n0 = len(original) - n1
    assert len(synthetic) == abs(n0 - n1) and all(r.y == (1 if n1 < n0 else 0) and r.row_id is None for r in synthetic)
    minority = np.array([[r[f] for f in FEATURES] for r in original if r.y == (1 if n1 < n0 else 0)])
    dist = np.sqrt(((minority[:, None, :] - minority[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(dist, np.inf)
    for s in synthetic[:200]:
        v = np.array([s[f] for f in FEATURES])
        ok = False
        for i, x in enumerate(minority):
            kth = np.sort(dist[i])[4]
            for j in np.where(dist[i] <= kth + 1e-12)[0]:
                d = minority[j] - x
                u = np.dot(v - x, d) / np.dot(d, d) if np.dot(d, d) > 0 else 0.0
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * d, v, atol=1e-7):
                    ok = True
                    break
            if ok:
                break
        assert ok
    again = smote(frame, FEATURES, k=5, seed=3).where("is_synthetic").collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in synthetic)


def test_exact_auc_counts_ties_half(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.7), (0, None)]
    df = spark.createDataFrame(rows, "y int, score double")
    got = eval_ops.roc_auc(df).first().auc
    pos = [s for y, s in rows if y == 1 and s is not None]
    neg = [s for y, s in rows if y == 0 and s is not None]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert math.isclose(got, want)


def test_metrics_of_predictions(spark):
    rows = [(1, 1, 0.9), (0, 1, 0.8), (1, 0, 0.4), (0, 0, 0.1), (0, 0, 0.2)]
    df = spark.createDataFrame(rows, "y int, prediction int, score double")
    r = eval_ops.evaluate_predictions(df).first()
    assert r.n == 5 and math.isclose(r.accuracy, 0.6) and math.isclose(r.precision, 0.5)
    assert math.isclose(r.recall, 0.5) and math.isclose(r.f1, 0.5) and math.isclose(r.roc_auc, 5 / 6)


@pytest.mark.parametrize("kind,params", [
    ("logistic", {"C": 1.0}), ("svm", {"C": 1.0}), ("forest", {"trees": 10, "depth": 4}),
    ("boosting", {"rounds": 5, "rate": 0.1}), ("balanced_forest", {"trees": 8, "depth": 4}),
    ("histogram_boosting", {"rounds": 5, "rate": 0.1}), ("deep_boosting", {"rounds": 5, "rate": 0.1, "depth": 3}),
])
def test_every_kind_fits_and_beats_chance(frame, kind, params):
    train, held = train_ops.holdout_split(frame)
    fitted = train_ops.fit_model(train, kind, params)
    preds = train_ops.predict_holdout(fitted, held).join(held.select("row_id", "y"), "row_id")
    assert preds.count() == held.count()
    assert eval_ops.roc_auc(preds, "y", "score").first().auc > 0.6
    if kind == "svm":
        assert preds.where("(score > 0) != (raw_prediction = 1)").count() == 0


def test_grid_search_picks_best_mean_auc(frame):
    grid = [{"C": 0.01}, {"C": 1.0}]
    result = train_ops.grid_search(frame, "logistic", grid, k=3, seed=1, parallelism=2)
    best = max(result.scores, key=lambda s: s[2])
    assert result.best_params == best[1] and result.best is not None


def test_linear_search_shares_its_passes(spark, frame):
    jobs = lambda: spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
    before = jobs()
    result = train_ops.grid_search(frame, "logistic", k=5, seed=1)
    assert len(result.scores) == 5 and jobs() - before < 120


def test_svm_search_and_refit_share_few_passes(spark, frame):
    jobs = lambda: spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
    before = jobs()
    result = train_ops.grid_search(frame, "svm", k=5, seed=1)
    assert jobs() - before < 120
    alone = train_ops.fit_model(frame, "svm", result.best_params).model
    assert np.allclose(result.best.model.coef, alone.coef, atol=1e-3) and np.allclose(result.best.model.scale, alone.scale)


@pytest.mark.parametrize("per_range", [30, 1_000])
def test_held_out_aucs_are_exact(spark, frame, monkeypatch, per_range):
    monkeypatch.setattr(linear, "SCORES_PER_RANGE", per_range)
    folded = train_ops.stratified_folds(frame, 2, 1).withColumn("changes_count", F.round("changes_count"))
    blocks = linear.packed(folded.repartition(3), FEATURES, folded.count())
    tasks = [linear.LinearTask(0.1, (0.0,) * 12, (1.0,) * 12, fold) for fold in range(2)]
    found = linear.held_out_aucs(blocks, tasks, [([1.0] + [0.0] * 11, 0.5)] * 2, "svm", folded.count())
    for fold in range(2):
        want = eval_ops.roc_auc(folded.where(F.col("fold") == fold), "y", "changes_count").first().auc
        assert math.isclose(found[fold], want, rel_tol=1e-12)


@pytest.mark.parametrize("kind", ["logistic", "svm"])
def test_linear_fit_is_the_least_loss(frame, kind):
    model = train_ops.fit_model(frame, kind, {"C": 0.1}).model
    rows = frame.collect()
    x = (np.array([[r[f] for f in FEATURES] for r in rows]) - model.mean) / model.scale
    sign = np.array([1.0 if r.y == 1 else -1.0 for r in rows])

    def loss(point):
        margin = sign * (x @ point[:-1] + point[-1])
        each = np.logaddexp(0, -margin) if kind == "logistic" else np.maximum(0, 1 - margin)
        return each.mean() + (point[:-1] ** 2).sum() / (2 * 0.1 * len(rows))

    found, rng = np.array([*model.coef, model.intercept]), np.random.default_rng(1)
    nearby = [loss(found + rng.normal(0, size, 13)) for size in (0.001, 0.01, 0.1) for _ in range(200)]
    assert loss(found) <= min(nearby) + (1e-12 if kind == "logistic" else 1e-4)


def test_linear_fit_of_one_class_gives_its_label(frame):
    one = frame.where("y = 1")
    assert {r.prediction for r in train_ops.predict_holdout(train_ops.fit_model(one, "logistic", {"C": 1.0}), one).collect()} == {1}


@pytest.mark.parametrize("kind,params,size", [("boosting", {"rate": 0.1}, "rounds"), ("forest", {"depth": 4}, "trees")])
def test_first_trees_are_the_smaller_model(frame, kind, params, size):
    large, small = (train_ops.fit_model(frame, kind, {**params, size: n}) for n in (6, 3))
    scores = lambda fitted: [row.score for row in fitted.score(frame).orderBy("row_id").collect()]
    cut = train_ops.first_trees(large, 3)
    assert len(cut.model.pipeline.stages[0].trees) == 3 and train_ops.first_trees(large, 9) is large
    if kind == "boosting":
        assert np.allclose(scores(cut), scores(small))
    else:
        assert eval_ops.roc_auc(cut.score(frame)).first().auc > 0.7


def test_grid_search_shares_fits_between_tree_counts(frame, monkeypatch):
    fits, plain = [], train_ops.fit_model
    monkeypatch.setattr(train_ops, "fit_model", lambda train, kind, params, *rest: fits.append(params["rounds"]) or plain(train, kind, params, *rest))
    result = train_ops.grid_search(frame, "boosting", [{"rounds": n, "rate": 0.1} for n in (2, 5)], k=2, refit=False)
    assert fits == [5, 5] and all(auc > 0.5 for _, _, auc in result.scores) and len(result.scores) == 2


def test_balanced_trees_draw_both_classes_alike(frame):
    balanced, share = train_ops._repeat_minority(frame, 1)
    counts = {row.y: row["count"] for row in frame.groupBy("y").count().collect()}
    weighed = {row.y: row["count"] for row in balanced.groupBy("y").count().collect()}
    least, most = sorted(counts, key=counts.get)
    assert weighed[most] == counts[most] and abs(weighed[least] / weighed[most] - 1) < 0.1
    assert abs(share * weighed[most] - counts[least]) < 1e-6


def _brute_slots(vecs, counts, k):
    """Sorted neighbour distances of each distinct point by brute force, repeated rows counted."""
    pts = np.array(vecs)
    out = []
    for i, x in enumerate(pts):
        d = [0.0] * min(counts[i] - 1, k)
        others = sorted((float(np.sqrt(((pts[j] - x) ** 2).sum())), j) for j in range(len(pts)) if j != i)
        for dist, j in others:
            d.extend([dist] * counts[j])
        out.append(d[:k])
    return out


@pytest.mark.parametrize("n,repeat", [(400, 30), (7, 2), (1, 3)])
def test_nearest_slots_match_brute_force(spark, n, repeat):
    from changecast.operators.smote import nearest_slots
    rng = random.Random(n)
    # Heavy-tailed, tied and repeated points, like change metrics.
    vecs = [[float(int(rng.paretovariate(1.2))) for _ in range(4)] + [round(rng.gauss(0, 1), 2)] for _ in range(n)]
    vecs += [vecs[0]] * repeat
    distinct, counts = [], []
    for v in vecs:
        if v in distinct:
            counts[distinct.index(v)] += 1
        else:
            distinct.append(v)
            counts.append(1)
    rows = [(i, counts[i], v) for i, v in enumerate(distinct)]
    points = spark.createDataFrame(rows, "pid bigint, n bigint, vec array<double>")
    got = {r.pid: r.slots for r in nearest_slots(points, 5).collect()}
    want = _brute_slots(distinct, counts, 5)
    for i, v in enumerate(distinct):
        dists = sorted(float(np.sqrt(((np.array(s) - np.array(v)) ** 2).sum())) for s in got[i])
        assert np.allclose(dists, want[i], atol=1e-9), (i, dists, want[i])


def test_evaluation_builds_the_training_set_once(spark, frame, monkeypatch):
    built = []
    monkeypatch.setattr(modeling, "training_frame", lambda *args: built.append(args) or frame)
    found = modeling.evaluate_holdout_predictions(spark, "made-up").first()
    assert len(built) == 1 and found.n == frame.where("row_id % 5 = 0").count() and found.roc_auc > 0.5
