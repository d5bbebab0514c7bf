"""Request parsing, feature alignment and scoring as column expressions.

A request body is JSON: ``{"features": {...}, "threshold": t}`` for one item
or ``{"items": [{...}, ...]}`` for a batch.  Bodies are parsed with
``from_json`` into maps of text (a JSON number or numeric text both read as
text), checked, and exploded to one row per item.  Every step is per row, so
the same code serves batch tables and streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changecast.config import FEATURES
from changecast.functions.columns import with_value
from changecast.sources.models import SavedModel

# Body schema: every feature value and the threshold are read as text first.
REQUEST_SCHEMA = (
    "features map<string,string>, threshold string, "
    "items array<struct<features: map<string,string>, threshold: string>>"
)
ITEM_SCHEMA = "features map<string,string>, threshold string"
DEFAULT_THRESHOLD = 0.5


NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_number_text(text: Column) -> Column:
    """Text that reads as a number; a cast alone would also take type suffixes such as ``1d``."""
    return text.isNotNull() & text.rlike(NUMBER_TEXT) & text.try_cast("double").isNotNull()


def _features_ok(features: Column) -> Column:
    """A features object whose every value is a number or numeric text."""
    return features.isNotNull() & F.forall(F.map_values(features), is_number_text)


def _threshold_ok(threshold: Column) -> Column:
    return threshold.isNull() | is_number_text(threshold)


def _is_whole(body: Column) -> Column:
    """Whether a body is one JSON value with nothing behind it.

    Text behind the value would come before, or cut off, a marker that follows the body in an array.  The marker is
    the body's own digest, so that no body can hold it.
    """
    marker = F.md5(body.cast("binary"))
    array = F.concat(F.lit("["), body, F.lit(',"'), marker, F.lit('"]'))
    return F.coalesce(F.get_json_object(array, "$[1]") == marker, F.lit(False))


def parse_requests(requests: DataFrame, body: str = "body", keep: Sequence[str] = ("request_id", "received_at")
                   ) -> tuple[DataFrame, DataFrame]:
    """Parse request rows into (items, quarantine).

    ``items`` has ``keep`` columns, ``item_index``, ``is_batch``,
    ``features map<string,double>`` and ``threshold``; a request with any
    invalid item gives no items.  ``quarantine`` holds the invalid request
    rows with their raw body and a reason.
    """
    parsed = with_value(requests, "_j", F.when(_is_whole(F.col(body)), F.from_json(F.col(body), REQUEST_SCHEMA)))
    single = F.col("_j.features").isNotNull()
    items = F.when(single, F.array(F.struct(F.col("_j.features").alias("features"),
                                            F.col("_j.threshold").alias("threshold")))).otherwise(F.col("_j.items"))
    checked = with_value(
        parsed.select(*requests.columns, single.alias("_single"), items.alias("_items")),
        "_valid",
        F.col("_items").isNotNull() & F.forall("_items", lambda i: _features_ok(i["features"]) & _threshold_ok(i["threshold"])),
    )
    reason = (
        F.when(F.col("_items").isNull(), F.lit("not a features object or items array"))
        .otherwise(F.lit("a feature value or threshold is not a number"))
    )
    quarantine = checked.where(~F.col("_valid")).select(*requests.columns, reason.alias("reason"))
    exploded = checked.where("_valid").select(*keep, "_single", F.posexplode("_items").alias("item_index", "_item"))
    out = exploded.select(
        *keep,
        F.col("item_index").cast("int").alias("item_index"),
        (~F.col("_single")).alias("is_batch"),
        F.transform_values(F.col("_item.features"), lambda k, v: v.try_cast("double")).alias("features"),
        F.col("_item.threshold").try_cast("double").alias("threshold"),
    )
    return out, quarantine


def judge_items(requests: DataFrame, body: str = "body", keep: Sequence[str] = ("request_id", "received_at")
                ) -> tuple[DataFrame, DataFrame]:
    """Parse request rows into (items, quarantine), judging each item by itself.

    ``items`` has ``keep`` columns, ``item_index``, ``features``, ``threshold`` and ``error``, which says why an item cannot
    be scored and is null if it can.  ``quarantine`` holds the rows whose body has no items, with a reason.
    """
    parsed = F.from_json(F.col(body), f"{ITEM_SCHEMA}, items array<string>")
    single, named = F.col("_j.features").isNotNull(), F.array_contains(F.json_object_keys(F.col(body)), "features")
    texts = F.when(single, F.array(body)).when(F.col("_j.items").isNotNull(), F.col("_j.items")).when(named, F.array(body))
    found = with_value(requests, "_j", F.when(_is_whole(F.col(body)), parsed))
    found = with_value(found, "_items", F.when(F.col("_j").isNotNull(), texts))
    quarantine = found.where("_items is null").select(*requests.columns, F.lit("not a features object or items array").alias("reason"))
    items = with_value(found.select(*keep, F.posexplode("_items").alias("item_index", "_text")), "_item", F.from_json("_text", ITEM_SCHEMA))
    features, threshold = F.col("_item.features"), F.col("_item.threshold")
    error = (
        F.when(features.isNull(), "not an object with a features object")
        .when(~_features_ok(features), "a feature value is not a number")
        .when(~_threshold_ok(threshold), "the threshold is not a number")
    )
    return items.select(
        *keep, "item_index", F.transform_values(features, lambda k, v: v.try_cast("double")).alias("features"),
        threshold.try_cast("double").alias("threshold"), error.alias("error"),
    ), quarantine


def align_features(items: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("request_id", "received_at"),
                   default_threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One column per model feature in order (absent → 0.0), the threshold (null → default) and ``n_features``."""
    cols = [F.coalesce(F.try_element_at("features", F.lit(name)), F.lit(0.0)).alias(name) for name in features]
    return items.select(
        *keep, "item_index", *cols,
        F.coalesce(F.col("threshold"), F.lit(float(default_threshold))).alias("threshold"),
        F.lit(len(features)).cast("int").alias("n_features"),
    )


def linear_margin(model: SavedModel) -> Column:
    """``b + sum w_i (x_i - m_i) / s_i`` over the model's features, with the parameters as literals."""
    z = F.lit(float(model.intercept or 0.0))
    for name, m, s, w in zip(model.features, model.mean, model.scale, model.coef):
        z = z + F.lit(float(w)) * ((F.col(name) - F.lit(float(m))) / F.lit(float(s)))
    return z


def score_column(df: DataFrame, model: SavedModel) -> DataFrame:
    """Add ``score`` and ``raw_prediction`` (the model's own label) from aligned feature columns.

    Linear kinds are column arithmetic; other kinds run the saved pipeline on
    an assembled vector and take the class-1 probability.
    """
    if model.kind == "logistic":
        score = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_margin(model)))
        return df.withColumn("score", score).withColumn("raw_prediction", (F.col("score") > 0.5).cast("int"))
    if model.kind == "svm":
        return df.withColumn("score", linear_margin(model)).withColumn("raw_prediction", (F.col("score") > 0).cast("int"))
    vec = df.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in model.features])))
    scored = model.pipeline.transform(vec)
    if model.score_kind == "probability":
        score = vector_to_array("probability")[1]
    elif model.score_kind == "margin":
        score = vector_to_array("rawPrediction")[1]
    else:
        score = F.col("prediction")
    out = scored.withColumn("score", score.cast("double")).withColumn("raw_prediction", F.col("prediction").cast("int"))
    return out.drop("features", "rawPrediction", "probability", "prediction")


def apply_threshold(df: DataFrame, threshold: str = "threshold") -> DataFrame:
    """``prediction = score >= threshold`` per row (a threshold of 0 labels everything 1)."""
    return df.withColumn("prediction", (F.col("score") >= F.col(threshold)).cast("int"))


def score_items(aligned: DataFrame, model: SavedModel, keep: Sequence[str] = ("request_id", "received_at")) -> DataFrame:
    """Scored items: keys, prediction, raw_prediction, score, threshold, n_features and model_path."""
    scored = apply_threshold(score_column(aligned, model))
    return scored.select(
        *keep, "item_index", "prediction", "raw_prediction", "score", "threshold", "n_features",
        F.lit(model.path).alias("model_path"),
    )


def score_judged_items(items: DataFrame, model: SavedModel, keep: Sequence[str] = ("request_id", "received_at")) -> DataFrame:
    """Items of ``judge_items`` with their scores; the score columns of an item with an ``error`` are null."""
    aligned = align_features(items, model.features, (*keep, "error"))
    scored = score_items(aligned, model, (*keep, "error"))
    ok = F.col("error").isNull()
    values = [F.when(ok, F.col(c)).alias(c) for c in ("prediction", "raw_prediction", "score", "threshold", "n_features")]
    return scored.select(*keep, "item_index", ok.alias("ok"), "error", *values)


def score_named_features(requests: DataFrame, model: SavedModel, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Score rows whose map ``features`` names exactly the columns that the saved model expects, in any order.

    ``ok`` is false, and the score null, if a name is missing or extra or a value is null or infinite.  NaN counts as 0.
    """
    features = F.col("features")
    names = F.array_sort(F.map_keys(features)) == F.array(*map(F.lit, sorted(model.features)))
    finite = F.forall(F.map_values(features), lambda v: v.isNotNull() & (F.isnan(v) | (F.abs(v) < float("inf"))))
    value = lambda name: F.coalesce(F.nanvl(F.try_element_at(features, F.lit(name)), F.lit(0.0)), F.lit(0.0))
    laid = requests.select(
        *keep, F.coalesce(F.array_size(F.map_keys(features)), F.lit(0)).alias("n_features"),
        F.coalesce(names & finite, F.lit(False)).alias("ok"), *[value(name).alias(name) for name in model.features])
    scored = score_column(laid, model)
    return scored.select(*keep, "n_features", "ok", F.when(F.col("ok"), F.col("score")).alias("score"),
                         F.when(F.col("ok"), (F.col("score") >= model.threshold).cast("int")).alias("prediction"))


def request_counts(results: DataFrame, keep: Sequence[str] = ("request_id", "received_at")) -> DataFrame:
    """Items scored and predicted positive per request row."""
    return results.groupBy(*keep).agg(
        F.count("*").alias("n_items"), F.sum("prediction").cast("long").alias("n_positive"),
    )


def arrival_delays(requests: DataFrame) -> DataFrame:
    """Per client and hour of arrival: request rows, resent rows and arrival delay in whole seconds.

    A row is resent when an earlier row (by ``received_at``) carries the same
    ``request_id``; the rows of one id are few, so numbering them is a small
    window per id.  The client name is trimmed and lower-cased.  Delay
    quantiles are exact over whole seconds, so each group's buffer holds one
    entry per distinct second, not per row.
    """
    per_id = Window.partitionBy("request_id").orderBy("received_at", "sent_at")
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000))
    rows = requests.select(
        F.lower(F.trim("client")).alias("client"),
        F.date_trunc("hour", "received_at").alias("hour"),
        delay.alias("delay_s"),
        (F.row_number().over(per_id) > 1).alias("resent"),
    )
    return rows.groupBy("client", "hour").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("resent").alias("n_resent"),
        F.avg("delay_s").alias("mean_delay_s"),
        F.percentile("delay_s", 0.5).alias("median_delay_s"),
        F.percentile("delay_s", 0.95).alias("p95_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") >= 60).alias("n_late"),
    )


def observed_scores(outcomes: DataFrame, aligned: DataFrame) -> DataFrame:
    """Served scores with what happened later: (model_path, week_start, score, prediction, y).

    The latest report of an item counts, and the first arrival of a resent
    request.  Items without a known outcome or score are left out.
    """
    item = ["request_id", "item_index"]
    report = F.struct("observed_at", "outcome_id", "model_path", "score", "changed")
    latest = outcomes.groupBy(*item).agg(F.max(report).alias("_r")).select(*item, "_r.model_path", "_r.score", "_r.changed")
    known = latest.where(F.col("changed").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))
    arrived = aligned.groupBy(*item).agg(F.min(F.struct("received_at", "threshold")).alias("_a"))
    return known.join(arrived, item).select(
        "model_path", F.date_trunc("week", "_a.received_at").alias("week_start"), "score",
        (F.col("score") >= F.col("_a.threshold")).cast("int").alias("prediction"), F.col("changed").cast("int").alias("y"),
    )
