"""Model selection and training jobs over the exported training set.

The training set (row id, twelve features, ``y``) comes from the cleaned
panel.  Hold-out jobs keep the rows whose row id is a multiple of five out of
training, tune a model kind by mean AUC over five stratified folds of the
rest, refit on all of it and score the held-out rows.  The comparison job is
a nested cross-validation of every kind with and without oversampling; the
champion job refits the best pair on all rows and saves it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.config import FEATURES
from changecast.operators import evaluation as eval_ops
from changecast.operators import training as train_ops
from changecast.operators.smote import smote
from changecast.plans.cleaning import training_frame
from changecast.session import apply_session_conf, work_dir
from changecast.sources.models import save_model

DEFAULT_SEED = 0


def _training(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return training_frame(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)


def stratified_folds(spark: SparkSession, base_dir: str, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    return train_ops.stratified_folds(_training(spark, base_dir).select("row_id", "y"), k, seed).select("row_id", "y", "fold")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_ops.standardize_params(_training(spark, base_dir))


def smote_oversample(spark: SparkSession, base_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    return smote(_training(spark, base_dir), FEATURES, "y", k, seed)


def train_holdout(spark: SparkSession, base_dir: str, kind: str, seed: int = DEFAULT_SEED,
                  parallelism: int = 8, rows: DataFrame | None = None) -> tuple[DataFrame, train_ops.SearchResult]:
    """Tune and refit ``kind`` on the training rows; return held-out predictions and the search.

    ``rows`` is the training set of ``base_dir`` if the caller has it already.
    """
    train, held = train_ops.holdout_split(_training(spark, base_dir) if rows is None else rows)
    search = train_ops.grid_search(train, kind, seed=seed, parallelism=parallelism)
    return train_ops.predict_holdout(search.best, held), search


def train_logistic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    preds, _ = train_holdout(spark, base_dir, "logistic")
    return preds.select("row_id", "score", "prediction")


def train_linear_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    preds, _ = train_holdout(spark, base_dir, "svm")
    return preds.select("row_id", "score", "raw_prediction")


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    preds, _ = train_holdout(spark, base_dir, "forest")
    return preds.select("row_id", "score", "prediction")


def train_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    preds, _ = train_holdout(spark, base_dir, "boosting")
    return preds.select("row_id", "score", "prediction")


def train_balanced_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    preds, _ = train_holdout(spark, base_dir, "balanced_forest")
    return preds.select("row_id", "score", "prediction")


def train_histogram_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    preds, _ = train_holdout(spark, base_dir, "histogram_boosting")
    return preds.select("row_id", "score", "prediction")


def train_deep_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    preds, _ = train_holdout(spark, base_dir, "deep_boosting")
    return preds.select("row_id", "score", "prediction")


def evaluate_holdout_predictions(spark: SparkSession, base_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Metrics of held-out predictions (the tuned logistic model's unless given), joined to the labels."""
    rows = _training(spark, base_dir)
    preds = predictions if predictions is not None else train_holdout(spark, base_dir, "logistic", rows=rows)[0].select("row_id", "score", "prediction")
    return eval_ops.evaluate_predictions(preds.join(rows.select("row_id", "y"), "row_id"), "y", "prediction", "score")


def grid_search_model(spark: SparkSession, base_dir: str, kind: str = "logistic", balance: str = "none",
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean fold AUC of every candidate of ``kind``'s grid, flagging the one refit on all rows."""
    search = train_ops.grid_search(_training(spark, base_dir), kind, seed=seed, balance=balance)
    rows = [(kind, balance, ci, str(sorted(p.items())), auc, p == search.best_params) for ci, p, auc in search.scores]
    return spark.createDataFrame(rows, "model string, balance string, candidate int, params string, mean_auc double, chosen boolean")


def model_comparison(spark: SparkSession, base_dir: str, kinds=train_ops.MODEL_KINDS, balances=train_ops.BALANCE_MODES,
                     outer: int = 10, inner: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Nested cross-validation of every model kind and balance mode: mean outer-fold metrics per pair."""
    return train_ops.nested_comparison(_training(spark, base_dir), kinds, balances, outer, inner, seed)


def select_champion(comparison: DataFrame, metric: str = "roc_auc") -> tuple[str, str]:
    """(model, balance) of the comparison row with the best ``metric``."""
    best = comparison.orderBy(F.desc_nulls_last(metric), "balance", "model").first()
    return best.model, best.balance


def train_champion(spark: SparkSession, base_dir: str, model_path: str | None = None,
                   comparison: DataFrame | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pick the best pair of ``comparison`` (run when not given), refit it on all rows and save it.

    Returns one row: model, balance, chosen parameters, mean fold AUC, feature
    order, default threshold and the saved path.
    """
    comparison = comparison if comparison is not None else model_comparison(spark, base_dir, seed=seed)
    kind, balance = select_champion(comparison)
    search = train_ops.grid_search(_training(spark, base_dir), kind, seed=seed, balance=balance)
    path = model_path or os.path.join(work_dir(spark, "models"), f"model_{kind}_{balance}")
    save_model(spark, search.best.model, path)
    auc = next(a for _, p, a in search.scores if p == search.best_params)
    row = (kind, balance, str(sorted(search.best_params.items())), auc, list(FEATURES), search.best.model.threshold, path)
    return spark.createDataFrame([row], "model string, balance string, params string, mean_auc double, "
                                        "features array<string>, threshold double, model_path string")


def save_trained_model(spark: SparkSession, base_dir: str, kind: str, params: dict, path: str,
                       balance: str = "none", seed: int = DEFAULT_SEED, features: Sequence[str] = FEATURES) -> str:
    """Fit ``kind`` with fixed ``params`` on all training rows and save it with its ``features`` at ``path``."""
    fitted = train_ops.fit_model(_training(spark, base_dir), kind, params, features, balance, seed)
    return save_model(spark, fitted.model, path)


def save_tuned_model(spark: SparkSession, base_dir: str, kind: str, path: str, seed: int = DEFAULT_SEED) -> str:
    """Tune ``kind`` as the hold-out jobs do, without the held-out rows, and save the refitted model at ``path``."""
    _, search = train_holdout(spark, base_dir, kind, seed)
    return save_model(spark, search.best.model, path)
