"""Ranking and classification metrics computed on distributed DataFrames.

The exact AUC is the Mann-Whitney statistic: for every score value, the
positives at that value are credited with the negatives strictly below it
plus half of those tied with it.  Scores are first collapsed to one row per
distinct value, then the running count of negatives is a distributed prefix
sum: values are cut into ordered buckets at approximate quantiles, bucket
totals are summed in order (a handful of rows per group), and each bucket
adds its offset to a running sum over its own values only.  No task ever
holds more than one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_of(value: str, bounds: str) -> F.Column:
    """Index of the ordered bucket holding ``value``: the number of bounds below it."""
    return F.size(F.filter(F.col(bounds), lambda b: b < F.col(value)))


def value_counts(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    """(group..., value, pos, neg): class counts per distinct score value."""
    return df.where(F.col(score).isNotNull() & ~F.isnan(score)).groupBy(*group_cols, F.col(score).alias("value")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )


def running_totals(counts: DataFrame, groups: Sequence[str], n: str, value: str = "value", n_buckets: int = 64) -> DataFrame:
    """Add ``below``: the sum of ``n`` over the smaller values of the group.  ``counts`` has one row per group and value.

    Values are cut into ordered buckets, so that no task sums more than one bucket of a group.
    """
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    bounds = counts.groupBy(*groups).agg(F.percentile_approx(value, fractions, 10_000).alias("_bounds"))
    keyed = counts.join(bounds, list(groups)).withColumn("_bucket", _bucket_of(value, "_bounds")).drop("_bounds")
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = keyed.groupBy(*groups, "_bucket").agg(F.sum(n).alias("_n"))
    offsets = totals.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    summed = keyed.join(offsets, [*groups, "_bucket"]).withColumn("below", F.col("_offset") + F.coalesce(F.sum(n).over(within), F.lit(0)))
    return summed.drop("_bucket", "_offset")


def quantiles(df: DataFrame, cols: Sequence[str], fractions: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of each column and group: ``by``, ``metric``, ``n_rows`` and the array ``q``.

    They are interpolated linearly between order statistics, leave out nulls, and are null without values.  Rows are
    counted per distinct value and values found by their rank, so no task holds all distinct values of a column.
    """
    groups = [*by, "metric"]
    items = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])
    counts = df.select(*by, F.inline(items)).groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*groups).agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_values"))
    placed = running_totals(counts.where(F.col("value").isNotNull()), groups, "n").join(totals, groups)
    at_rank = lambda rank: F.max(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("n")), F.col("value")))
    places = [(F.col("n_values") - 1) * F.lit(float(q)) for q in fractions]
    found = placed.groupBy(*groups, "n_values").agg(
        *[at_rank(F.floor(place)).alias(f"_low{i}") for i, place in enumerate(places)],
        *[at_rank(F.ceil(place)).alias(f"_high{i}") for i, place in enumerate(places)])
    between = [F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
        (F.ceil(place) - place) * F.col(f"_low{i}") + (place - F.floor(place)) * F.col(f"_high{i}")) for i, place in enumerate(places)]
    return totals.drop("n_values").join(found.select(*groups, F.array(*between).alias("q")), groups, "left")


def distribution_distance(given: DataFrame, reference: DataFrame, by: Sequence[str]) -> DataFrame:
    """Largest distance between the distribution functions of each group's values and of the reference's.

    ``given`` has the ``by`` columns, ``feature`` and ``value``, ``reference`` has ``feature`` and ``value``.  A group's function
    is flat between its own values while the reference's only rises, so the largest distance lies at one of the group's
    values or right before it.  The reference is therefore ranked once, not once per group.  Returns ``by``, ``feature``,
    ``n_given`` and ``distance``, which is null without reference values.
    """
    groups = [*by, "feature"]
    own = given.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("n"))
    merged = reference.select("feature", "value", F.lit(1).cast("long").alias("m")).union(own.select("feature", "value", F.lit(0).cast("long")))
    ranked = running_totals(merged.groupBy("feature", "value").agg(F.sum("m").alias("m")), ["feature"], "m").withColumnRenamed("below", "m_below")
    whole = reference.groupBy("feature").agg(F.count(F.lit(1)).alias("n_reference"))
    totals = own.groupBy(*groups).agg(F.sum("n").alias("n_given"))
    placed = running_totals(own, groups, "n").join(ranked, ["feature", "value"]).join(totals, groups).join(whole, "feature", "left")
    apart = lambda n, m: F.abs(n / F.col("n_given") - m / F.col("n_reference"))
    farthest = F.greatest(apart(F.col("below"), F.col("m_below")), apart(F.col("below") + F.col("n"), F.col("m_below") + F.col("m")))
    return placed.groupBy(*groups).agg(F.first("n_given").alias("n_given"), F.max(farthest).alias("distance"))


def auc_from_value_counts(vc: DataFrame, group_cols: Sequence[str], n_buckets: int = 64) -> DataFrame:
    """Exact AUC per group from ``value_counts`` output, with the class counts.

    Returns (group..., auc, n_pos, n_neg); ``auc`` is NULL when a class is empty.
    """
    groups = list(group_cols)
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    bounds = vc.groupBy(*groups).agg(F.percentile_approx("value", fractions, 10_000).alias("_bounds"))
    keyed = vc.join(F.broadcast(bounds), groups, "left")
    keyed = keyed.withColumn("_bucket", _bucket_of("value", "_bounds")).drop("_bounds")
    totals = keyed.groupBy(*groups, "_bucket").agg(F.sum("neg").alias("_bucket_neg"))
    by_bucket = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_neg").over(by_bucket), F.lit(0))).drop("_bucket_neg")
    within = Window.partitionBy(*groups, "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = keyed.join(F.broadcast(offsets), [*groups, "_bucket"]).withColumn(
        "_below", F.col("_offset") + F.coalesce(F.sum("neg").over(within), F.lit(0)),
    )
    credit = F.col("pos").cast("double") * (F.col("_below").cast("double") + F.col("neg").cast("double") / 2.0)
    agg = ranked.groupBy(*groups).agg(
        F.sum(credit).alias("_credit"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_credit") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(*groups, auc.alias("auc"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))


def roc_auc(df: DataFrame, label: str = "y", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC of ``score`` against ``label`` (1 positive), ties counting half, per group ``by``."""
    if by:
        return auc_from_value_counts(value_counts(df, by, score, label), by)
    whole = df.withColumn("_all", F.lit(0))
    return auc_from_value_counts(value_counts(whole, ["_all"], score, label), ["_all"]).drop("_all")


def feature_auc(df: DataFrame, features: Sequence[str], label: str = "y") -> DataFrame:
    """Exact AUC of each feature used alone as a score: (feature, auc, n_pos, n_neg)."""
    long = df.select(
        F.col(label).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features]))
        .alias("_fv"),
    ).select("_y", "_fv.feature", "_fv.v")
    return roc_auc(long, "_y", "v", ["feature"])


def approx_feature_auc(df: DataFrame, features: Sequence[str], label: str = "y", n_bins: int = 1000) -> DataFrame:
    """AUC of each feature from binned values: (feature, auc_est, n_pos, n_neg).

    Each feature is cut at ``n_bins`` approximate quantiles (one aggregate),
    values are binned by binary search, and the AUC is computed over the
    bins, values in one bin counting as ties.  The error is at most half the
    largest share of pairs that fall within one bin between distinct values.
    """
    fractions = [i / n_bins for i in range(1, n_bins)]
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), fractions, 10_000).alias(f) for f in features]).first()
    splits = []
    for f in features:
        inner = sorted({float(v) for v in (row[f] or []) if v == v and abs(v) != float("inf")})
        splits.append([float("-inf"), *inner, float("inf")])
    out_cols = [f"_bin_{i}" for i in range(len(features))]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=out_cols, handleInvalid="keep")
    binned = bucketizer.transform(df.select(*[F.col(f).cast("double").alias(f) for f in features], label))
    long = binned.select(
        F.col(label).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(c).alias("v")) for f, c in zip(features, out_cols)]))
        .alias("_fv"),
    ).select("_y", "_fv.feature", "_fv.v")
    out = roc_auc(long, "_y", "v", ["feature"])
    return out.select("feature", F.col("auc").alias("auc_est"), "n_pos", "n_neg")


def classification_metrics(df: DataFrame, label: str = "y", prediction: str = "prediction",
                           by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 per group, with the row count.

    Precision is 0 when nothing is predicted positive, recall 0 without
    positives, F1 0 when both are 0.
    """
    y, p = F.col(label), F.col(prediction)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y != 1)).alias("fp"),
        F.count_if((p != 1) & (y == 1)).alias("fn"),
        F.count_if(p == y).alias("correct"),
    )
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")), F.lit(0.0))
    out = agg.select(
        *by, F.col("n").cast("long").alias("n"),
        (F.col("correct") / F.col("n")).alias("accuracy"), precision.alias("precision"), recall.alias("recall"),
    )
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1)


def evaluate_predictions(df: DataFrame, label: str = "y", prediction: str = "prediction", score: str = "score",
                         by: Sequence[str] = ()) -> DataFrame:
    """Classification metrics and the exact AUC of ``score`` per group."""
    metrics = classification_metrics(df, label, prediction, by)
    auc = roc_auc(df, label, score, by).select(*by, F.col("auc").alias("roc_auc"))
    if by:
        joined = metrics.join(auc, list(by), "left")
    else:
        joined = metrics.withColumn("_all", F.lit(0)).join(auc.withColumn("_all", F.lit(0)), "_all", "left")
    return joined.select(*by, "n", "accuracy", "precision", "recall", "f1", "roc_auc")
