"""Model training on distributed DataFrames with MLlib.

Everything here works on a training frame of ``row_id``, the feature columns
and ``y``.  Folds, ranks and samples are derived from seeded hashes of
``row_id`` with bucketed prefix sums, so no step orders a whole class in one
task.  Linear models of a grid search are fitted side by side in shared passes
over the rows.  Tree fits are MLlib estimators that run concurrently from
driver threads.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
from pyspark import SparkContext, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changecast.config import FEATURES
from changecast.operators import evaluation as eval_ops
from changecast.operators import linear
from changecast.operators.scoring import score_column
from changecast.session import work_dir
from changecast.sources.models import LINEAR_KINDS, SCORE_KINDS, SavedModel
from changecast.sources.tables import stored_in_full

# Hyperparameter grids per model kind, in the order candidates are tried
# (the first candidate wins ties).  ``depth=None`` means unlimited.
MODEL_GRIDS = {
    "logistic": [{"C": c} for c in (0.01, 0.1, 1.0, 5.0, 10.0)],
    "svm": [{"C": c} for c in (0.01, 0.1, 1.0, 5.0)],
    "forest": [{"trees": t, "depth": d} for d in (None, 6, 10) for t in (100, 300)],
    "boosting": [{"rounds": r, "rate": lr} for lr in (0.05, 0.1) for r in (100, 200)],
    "balanced_forest": [{"trees": t, "depth": d} for d in (None, 6, 10) for t in (200, 400)],
    "histogram_boosting": [{"rounds": r, "rate": lr} for lr in (0.05, 0.1) for r in (200, 400)],
    "deep_boosting": [{"rounds": r, "rate": lr, "depth": d} for lr in (0.05, 0.1) for d in (3, 5, 7) for r in (300, 600)],
}
MODEL_KINDS = tuple(MODEL_GRIDS)
BALANCE_MODES = ("none", "smote")

# Deepest tree MLlib grows; stands for "unlimited".
MAX_TREE_DEPTH = 30
# Histogram boosting: bins, depth (at most 16 leaves), leaf size, and the row
# count above which a tenth of the rows stops rounds early.
HIST_BINS = 255
HIST_DEPTH = 4
HIST_MIN_LEAF = 20
EARLY_STOP_ROWS = 10_000
RANK_BUCKETS = 256
ROWS_PER_TASK = 20_000


def seeded_hash(seed: int, key: str = "row_id") -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def uniform(seed: int, *cols: Column) -> Column:
    """A uniform value in [0, 1) from a seeded hash of ``cols``."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def class_rank(df: DataFrame, seed: int, label: str = "y", key: str = "row_id", n_buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``_rank``: a 0-based seeded shuffle rank of each row within its class.

    Rows are spread over ``n_buckets`` hash buckets per class; bucket sizes
    are summed in order on a table of (classes × buckets) rows, and each
    bucket numbers its own rows, so a task holds one bucket, never a class.
    """
    keyed = df.withColumn("_h", seeded_hash(seed, key)).withColumn("_b", F.pmod("_h", F.lit(n_buckets)))
    counts = keyed.groupBy(label, "_b").count()
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = keyed.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_rank", F.col("_off") + F.row_number().over(within) - 1)
    return ranked.drop("_h", "_b", "_off")


def stratified_folds(df: DataFrame, k: int = 10, seed: int = 0, label: str = "y", key: str = "row_id") -> DataFrame:
    """Add ``fold`` in 0..k-1; per class, fold sizes differ by at most one."""
    ranked = class_rank(df, seed, label, key)
    return ranked.withColumn("fold", F.pmod("_rank", F.lit(k)).cast("int")).drop("_rank")


def holdout_split(df: DataFrame, modulus: int = 5, key: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """(train, held-out): rows whose ``key`` is a multiple of ``modulus`` are held out."""
    held = F.pmod(F.col(key), F.lit(modulus)) == 0
    return df.where(~held), df.where(held)


def standardize_params(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, mean, scale): mean and population deviation (1 when 0) per feature."""
    row = df.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                 *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"s{i}") > 0, F.col(f"s{i}")).otherwise(F.lit(1.0)).alias("scale"))
        for i, f in enumerate(features)
    ]))
    return row.select(stacked.alias("p")).select("p.feature", "p.mean", "p.scale")


def scaler_of(df: DataFrame, features: Sequence[str] = FEATURES) -> tuple[list[float], list[float]]:
    rows = {r.feature: r for r in standardize_params(df, features).collect()}
    return [float(rows[f].mean) for f in features], [float(rows[f].scale) for f in features]


def apply_scaler(df: DataFrame, mean: Sequence[float], scale: Sequence[float], features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace each feature by ``(x - mean) / scale``."""
    scaled = {f: ((F.col(f) - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in zip(features, mean, scale)}
    return df.select(*[scaled.get(c, F.col(c)) for c in df.columns])


def with_vector(df: DataFrame, features: Sequence[str] = FEATURES, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.array(*[F.col(f).cast("double") for f in features])))


@dataclass
class Fitted:
    """A fitted model and what scoring it needs."""

    model: SavedModel
    n_train: int = 0
    extra: dict = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``raw_prediction`` to rows holding the feature columns."""
        return score_column(df, self.model)


def _linear(train: DataFrame, kind: str, params: dict, features: Sequence[str], balance: str, seed: int) -> Fitted:
    mean, scale = scaler_of(train, features)
    scaled = apply_scaler(train, mean, scale, features)
    if balance == "smote":
        from changecast.operators.smote import smote
        scaled = smote(scaled, features, seed=seed).drop("is_synthetic")
    rows = scaled.select(*features, "y").persist(StorageLevel.MEMORY_AND_DISK)
    counts = {(0, row.y): row["count"] for row in rows.groupBy("y").count().collect()}
    n = sum(counts.values())
    blocks = linear.persisted(rows, features, n)
    same = linear.LinearTask(_regularisation(params, n), (0.0,) * len(features), (1.0,) * len(features))
    (coef, intercept), = linear.fit_linear(blocks, [same], kind, counts)
    blocks.unpersist()
    rows.unpersist()
    return Fitted(_linear_model(kind, params, features, balance, mean, scale, coef, intercept), n)


def _regularisation(params: dict, n: int) -> float:
    return 1.0 / (float(params["C"]) * max(n, 1))


def _linear_model(kind: str, params: dict, features: Sequence[str], balance: str, mean, scale, coef, intercept) -> SavedModel:
    return SavedModel(path="", kind=kind, features=list(features), score_kind=SCORE_KINDS[kind], mean=list(mean), scale=list(scale),
                      coef=coef, intercept=intercept, params=dict(params), balance=balance)


def _scalers(folded: DataFrame, k: int, features: Sequence[str]) -> tuple[dict[tuple[int, int], int], list[tuple[list[float], list[float]]]]:
    """Rows per fold and label, and the scaler of all rows but each fold's, then of all rows, from one pass.

    Spread that is no more than rounding counts as none.
    """
    moments = [f(c).alias(f"{name}_{i}") for i, c in enumerate(features) for name, f in (("mean", F.avg), ("var", F.var_pop))]
    rows = folded.groupBy("fold", "y").agg(F.count(F.lit(1)).alias("n"), *moments).collect()
    scalers = []
    for left_out in (*range(k), -1):
        seen = [row for row in rows if row.fold != left_out]
        n = np.array([row.n for row in seen], dtype=float)[:, None]
        means, variances = (np.array([[row[f"{name}_{i}"] for i in range(len(features))] for row in seen]).reshape(-1, len(features)) for name in ("mean", "var"))
        mean = (n * means).sum(0) / max(n.sum(), 1)
        scale = np.sqrt((n * (variances + (means - mean) ** 2)).sum(0) / max(n.sum(), 1))
        scalers.append((mean.tolist(), np.where(scale > 1e-12 * np.abs(mean), scale, 1.0).tolist()))
    return {(row.fold, row.y): row.n for row in rows}, scalers


def _linear_search(folded: DataFrame, kind: str, grid: Sequence[dict], k: int, features: Sequence[str],
                   refit: bool) -> tuple[list[tuple[int, float | None]], list[Fitted]]:
    """(candidate, AUC on the fold left out) of every candidate and fold, and with ``refit`` each candidate's model of all rows.

    All of them are fitted side by side.
    """
    counts, scalers = _scalers(folded, k, features)
    tasks, candidates = [], []
    for fold, (mean, scale) in zip((*range(k), *([-1] if refit else [])), scalers):
        n = sum(size for (other, _), size in counts.items() if other != fold)
        for ci, params in enumerate(grid):
            tasks.append(linear.LinearTask(_regularisation(params, n), tuple(mean), tuple(scale), fold))
            candidates.append(ci)
    n = sum(counts.values())
    blocks = linear.persisted(folded, features, n)
    fits = linear.fit_linear(blocks, tasks, kind, counts)
    judged = k * len(grid)
    found = linear.held_out_aucs(blocks, tasks[:judged], fits[:judged], kind, n)
    blocks.unpersist()
    whole = [Fitted(_linear_model(kind, grid[ci], features, "none", task.mean, task.scale, *fit), n)
             for ci, task, fit in zip(candidates[judged:], tasks[judged:], fits[judged:])]
    return [(ci, found.get(i)) for i, ci in enumerate(candidates[:judged])], whole


def _repeat_minority(data: DataFrame, seed: int) -> tuple[DataFrame, float]:
    """Repeat the rows of the smaller class until both classes weigh the same, and the share each tree should draw.

    A tree that draws this share of the rows, with replacement, gets about as many rows of each class as the smaller one
    has.  Every tree draws anew from all rows.
    """
    counts = {row.y: row["count"] for row in data.groupBy("y").count().collect()}
    if len(counts) < 2:
        return data, 1.0
    least, most = sorted(counts, key=lambda y: (counts[y], y))
    copies = counts[most] / counts[least]
    extra = (uniform(seed, F.col("row_id")) < copies % 1).cast("int")
    times = F.when(F.col("y") == least, F.lit(int(copies)) + extra).otherwise(F.lit(1))
    return data.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_copy"), 1 / copies


def _trees(train: DataFrame, kind: str, params: dict, features: Sequence[str], balance: str, seed: int) -> Fitted:
    key = "row_id" if "row_id" in train.columns else F.xxhash64(*features, "y").alias("row_id")
    data = train.select(key, *features, "y")
    if balance == "smote":
        from changecast.operators.smote import smote
        data = smote(data, features, seed=seed).drop("is_synthetic")  # new rows have no id
        data = data.withColumn("row_id", F.coalesce("row_id", F.xxhash64(*features)))
    data = with_vector(data, features).persist(StorageLevel.MEMORY_AND_DISK)
    n = data.count()
    # a fit runs a job per tree level or round, so small tables should not be spread over many tasks
    data = data.coalesce(max(1, n // ROWS_PER_TASK))
    depth = params.get("depth")
    stages = []
    if kind == "forest":
        est = RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=int(params["trees"]),
                                     maxDepth=MAX_TREE_DEPTH if depth is None else int(depth),
                                     featureSubsetStrategy="sqrt", cacheNodeIds=True, seed=seed)
        stages.append(est.fit(data))
    elif kind == "balanced_forest":
        balanced, share = _repeat_minority(data, seed)
        est = RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=int(params["trees"]),
                                     maxDepth=MAX_TREE_DEPTH if depth is None else int(depth),
                                     featureSubsetStrategy="sqrt", subsamplingRate=share, cacheNodeIds=True, seed=seed)
        stages.append(est.fit(balanced))
    elif kind == "boosting":
        est = GBTClassifier(featuresCol="features", labelCol="y", maxIter=int(params["rounds"]),
                            stepSize=float(params["rate"]), maxDepth=3, seed=seed)
        stages.append(est.fit(data))
    elif kind == "histogram_boosting":
        est = GBTClassifier(featuresCol="features", labelCol="y", maxIter=int(params["rounds"]),
                            stepSize=float(params["rate"]), maxDepth=HIST_DEPTH, maxBins=HIST_BINS,
                            minInstancesPerNode=HIST_MIN_LEAF, seed=seed)
        fit_on = data
        if n > EARLY_STOP_ROWS:
            fit_on = data.withColumn("_validation", uniform(seed, F.col("row_id")) < 0.1)
            est = est.setValidationIndicatorCol("_validation")
        stages.append(est.fit(fit_on))
    elif kind == "deep_boosting":
        est = GBTClassifier(featuresCol="features", labelCol="y", maxIter=int(params["rounds"]),
                            stepSize=float(params["rate"]), maxDepth=int(params["depth"]), maxBins=256, seed=seed)
        stages.append(est.fit(data))
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    data.unpersist()
    model = SavedModel(path="", kind=kind, features=list(features), score_kind=SCORE_KINDS[kind],
                       params=dict(params), balance=balance, pipeline=PipelineModel(stages))
    return Fitted(model, n)


def first_trees(fitted: Fitted, count: int) -> Fitted:
    """The ensemble of the first ``count`` trees: a smaller forest, or the model that so many boosting rounds give."""
    java, context = fitted.model.pipeline.stages[0]._java_obj, SparkContext._active_spark_context
    every, ml = java.trees(), context._jvm.org.apache.spark.ml
    if count >= len(every):
        return fitted
    boosted = fitted.model.kind not in ("forest", "balanced_forest")
    trees = context._gateway.new_array(ml.regression.DecisionTreeRegressionModel if boosted else ml.classification.DecisionTreeClassificationModel, count)
    for i in range(count):
        trees[i] = every[i]
    if boosted:
        weights = context._gateway.new_array(context._jvm.double, count)
        for i, weight in enumerate(list(java.treeWeights())[:count]):
            weights[i] = weight
        stage = GBTClassificationModel(ml.classification.GBTClassificationModel(java.uid(), trees, weights, java.numFeatures(), 2))
    else:
        stage = RandomForestClassificationModel(ml.classification.RandomForestClassificationModel(java.uid(), trees, java.numFeatures(), java.numClasses()))
    return replace(fitted, model=replace(fitted.model, pipeline=PipelineModel([stage])))


def fit_model(train: DataFrame, kind: str, params: dict, features: Sequence[str] = FEATURES, balance: str = "none",
              seed: int = 0) -> Fitted:
    """Fit one model kind with ``params`` on ``train`` (features and ``y``).

    Linear kinds are z-scored with the training statistics first; with
    ``balance='smote'`` the minority class is oversampled after scaling and
    before the fit.
    """
    if balance not in BALANCE_MODES:
        raise ValueError(f"unknown balance mode {balance!r}")
    if kind in ("logistic", "svm"):
        return _linear(train, kind, params, features, balance, seed)
    return _trees(train, kind, params, features, balance, seed)


@dataclass
class SearchResult:
    best: Fitted
    best_params: dict
    scores: list[tuple[int, dict, float]]


def grid_search(train: DataFrame, kind: str, grid: Sequence[dict] | None = None, k: int = 5, seed: int = 0,
                features: Sequence[str] = FEATURES, balance: str = "none", parallelism: int = 8,
                refit: bool = True) -> SearchResult:
    """Pick ``kind``'s parameters by mean AUC over ``k`` stratified folds of ``train``, then refit on all of it."""
    grid = list(grid if grid is not None else MODEL_GRIDS[kind])
    folded = stored_in_full(stratified_folds(train.select("row_id", *features, "y"), k, seed), work_dir(train.sparkSession, "folds"))
    # candidates that differ in the number of trees alone share one fit of the largest
    size = next((name for name in ("trees", "rounds") if name in grid[0]), None)
    shared: dict[str, list[int]] = {}
    for ci, params in enumerate(grid):
        shared.setdefault(str({name: value for name, value in params.items() if name != size}), []).append(ci)
    tasks = [(cis, fold) for cis in shared.values() for fold in range(k)]

    def run(task) -> list[tuple[int, float | None]]:
        cis, fold = task
        largest = max(cis, key=lambda ci: grid[ci].get(size, 0))
        fitted = fit_model(folded.where(F.col("fold") != fold), kind, grid[largest], features, balance, seed)
        aucs = []
        for ci in cis:
            model = fitted if ci == largest else first_trees(fitted, int(grid[ci][size]))
            held = model.score(folded.where(F.col("fold") == fold)).select(F.lit(fold).alias("fold"), "y", "score")
            row = eval_ops.roc_auc(held, "y", "score", ["fold"]).first()
            aucs.append((ci, row.auc if row else None))
        return aucs

    # each model is scored right after its fit and then dropped, so only the AUC values are kept
    whole = []
    if kind in LINEAR_KINDS and balance == "none":
        aucs, whole = _linear_search(folded, kind, grid, k, features, refit)
    else:
        with ThreadPoolExecutor(max(1, parallelism)) as pool:
            aucs = [found for part in pool.map(run, tasks) for found in part]
    means = {}
    for ci in range(len(grid)):
        known = [auc for candidate, auc in aucs if candidate == ci and auc is not None]
        means[ci] = sum(known) / len(known) if known else None
    scores = [(ci, grid[ci], means.get(ci)) for ci in range(len(grid))]
    best_ci = max(range(len(grid)), key=lambda ci: (means.get(ci) if means.get(ci) is not None else float("-inf"), -ci))
    best = (whole[best_ci] if whole else fit_model(train, kind, grid[best_ci], features, balance, seed)) if refit else None
    return SearchResult(best, grid[best_ci], scores)


def predict_holdout(fitted: Fitted, held: DataFrame) -> DataFrame:
    """(row_id, score, raw_prediction, prediction) of held-out rows; prediction is score >= 0.5."""
    scored = fitted.score(held)
    return scored.select("row_id", "score", "raw_prediction", (F.col("score") >= 0.5).cast("int").alias("prediction"))


def out_of_fold_scores(rows: DataFrame, kind: str, params: dict, features: Sequence[str], k: int = 10, seed: int = 0,
                       parallelism: int = 8) -> DataFrame:
    """Score every row by a model that was fitted to the other folds only: (row_id, y, fold, score).

    A fold whose other folds hold a single class has that class's label as score.
    """
    store = lambda frame, name: stored_in_full(frame, work_dir(rows.sparkSession, name))
    folded = store(stratified_folds(rows.select("row_id", *features, "y"), k, seed), "folds")

    def score(fold: int) -> DataFrame:
        train, held = folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold)
        classes = [row.y for row in train.select("y").distinct().collect()]
        if len(classes) == 2:
            return fit_model(train.drop("fold"), kind, params, features, seed=seed).score(held)
        return held.withColumn("score", F.lit(float(classes[0]) if classes else None).cast("double"))

    with ThreadPoolExecutor(parallelism) as pool:
        parts = [part.select("row_id", "y", "fold", "score") for part in pool.map(score, range(k))]
    return reduce(DataFrame.unionByName, parts)


def nested_comparison(train: DataFrame, kinds: Sequence[str] = MODEL_KINDS, balances: Sequence[str] = BALANCE_MODES,
                      outer: int = 10, inner: int = 5, seed: int = 0, features: Sequence[str] = FEATURES,
                      parallelism: int = 8) -> DataFrame:
    """Nested cross-validation: per kind, balance and outer fold, an inner grid search, refit, and outer-fold metrics.

    Returns one row per (model, balance) with the unweighted means over the
    outer folds of AUC, F1, precision, recall and accuracy, using each
    model's own labels.
    """
    spark = train.sparkSession
    folded = stratified_folds(train.select("row_id", *features, "y"), outer, seed).persist(StorageLevel.MEMORY_AND_DISK)
    folded.count()
    parts = []
    for kind in kinds:
        for balance in balances:
            for fold in range(outer):
                search = grid_search(folded.where(F.col("fold") != fold).drop("fold"), kind, k=inner, seed=seed,
                                     features=features, balance=balance, parallelism=parallelism)
                held = folded.where(F.col("fold") == fold)
                scored = search.best.score(held).select(
                    F.lit(kind).alias("model"), F.lit(balance).alias("balance"), F.lit(fold).alias("fold"),
                    "y", "score", F.col("raw_prediction").alias("prediction"))
                parts.append(scored)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_fold = eval_ops.evaluate_predictions(union, "y", "prediction", "score", ["model", "balance", "fold"])
    out = per_fold.groupBy("model", "balance").agg(
        F.avg("roc_auc").alias("roc_auc"), F.avg("f1").alias("f1"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("accuracy").alias("accuracy"),
    )
    result = spark.createDataFrame(out.collect(), out.schema)
    folded.unpersist()
    return result
