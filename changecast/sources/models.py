"""Saved models: a manifest plus, for tree models, an MLlib pipeline.

A model folder holds ``manifest`` (one JSON row: kind, feature order, default
threshold, what the score is, and for linear models the scaler and
coefficients) and, for every other kind, ``pipeline`` (a saved
``PipelineModel`` taking a ``features`` vector).  Both are written and read
through Spark, so a model folder can live on any storage the cluster reads.

Linear models are scored as plain column arithmetic from the manifest, which
keeps scoring inside whole-stage code generation with no vector columns.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field, fields

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

# What the score column of a kind means: class-1 probability, signed margin or label.
SCORE_KINDS = {
    "logistic": "probability",
    "svm": "margin",
    "forest": "probability",
    "balanced_forest": "probability",
    "boosting": "probability",
    "histogram_boosting": "probability",
    "deep_boosting": "probability",
}
LINEAR_KINDS = ("logistic", "svm")


@dataclass
class SavedModel:
    """A loaded model: its manifest fields and, for tree kinds, the pipeline."""

    path: str
    kind: str
    features: list[str]
    threshold: float = 0.5
    score_kind: str = "probability"
    mean: list[float] | None = None
    scale: list[float] | None = None
    coef: list[float] | None = None
    intercept: float | None = None
    params: dict = field(default_factory=dict)
    balance: str = "none"
    pipeline: PipelineModel | None = None

    def manifest(self) -> dict:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name not in ("path", "pipeline")}


_LOADED: dict[str, SavedModel] = {}


def save_model(spark: SparkSession, model: SavedModel, path: str) -> str:
    """Write ``model`` under ``path`` (which must not exist) and return the path."""
    if model.kind not in SCORE_KINDS:
        raise ValueError(f"unknown model kind {model.kind!r}")
    if model.kind in LINEAR_KINDS:
        n = len(model.features)
        if not (model.mean and model.scale and model.coef) or not (len(model.mean) == len(model.scale) == len(model.coef) == n):
            raise ValueError("a linear model needs a mean, scale and coefficient per feature")
        if any(s <= 0 for s in model.scale):
            raise ValueError("scales must be positive")
    elif model.pipeline is None:
        raise ValueError(f"a {model.kind} model needs a fitted pipeline")
    manifest = json.dumps(model.manifest())
    spark.createDataFrame([(manifest,)], "manifest string").coalesce(1).write.mode("errorifexists").text(
        os.path.join(path, "manifest"))
    if model.pipeline is not None:
        model.pipeline.write().save(os.path.join(path, "pipeline"))
    _LOADED.pop(path, None)
    return path


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load the model at ``path`` once per path; a missing model raises ``FileNotFoundError``."""
    if path in _LOADED:
        return _LOADED[path]
    try:
        rows = spark.read.text(os.path.join(path, "manifest")).collect()
    except AnalysisException as exc:
        raise FileNotFoundError(f"no saved model at {path}") from exc
    if len(rows) != 1:
        raise FileNotFoundError(f"no readable model manifest at {path}")
    model = SavedModel(path=path, **json.loads(rows[0].value))
    if model.kind not in LINEAR_KINDS:
        model.pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
    _LOADED[path] = model
    return model


def forget_models() -> None:
    """Drop every loaded model so the next load reads storage again."""
    _LOADED.clear()
