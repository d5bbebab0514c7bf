"""Exploratory statistics of the cleaned panel, each returned as a table.

Statistics over all rows are single global aggregates (partial aggregation
per task, one small merge), so the panel is never shuffled by metric.  Where a
second pass needs values of the first (fences, histogram bounds, the density
grid), those few scalars are collected and passed back as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changecast.config import LABEL, RAW_METRICS
from changecast.operators.evaluation import quantiles


def _stack(df: DataFrame, names: Sequence[str], fields: dict[str, str], key: str = "metric") -> DataFrame:
    """Turn one wide row of ``<name>__<field>`` columns into one row per name."""
    items = [F.struct(F.lit(n).alias(key), *[F.col(f"{n}__{f}").alias(out) for f, out in fields.items()])
             for n in names]
    return df.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def overview(df: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Rows, columns and their names, distinct repositories, percentage of positives."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("repo").alias("n_repos"),
        (F.avg(F.col(label).cast("double")) * 100.0).alias("positive_pct"),
    ).select(
        F.col("n_rows").cast("long"), F.lit(len(columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in columns]).alias("column_names"),
        F.col("n_repos").cast("long"), "positive_pct",
    )


def period_covered(df: DataFrame) -> DataFrame:
    """UTC dates of the earliest window start and the latest window end."""
    return df.agg(F.min("window_start").alias("a"), F.max("window_end").alias("b")).select(
        F.to_date(F.col("a")).alias("first_date"), F.to_date(F.col("b")).alias("last_date"),
    )


def label_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and percentage per label value (the grouped result has one row per value)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        F.col(label).cast("int").alias(label), F.col("n_rows").cast("long"),
        (F.col("n_rows") * 100.0 / total).alias("pct"),
    )


def repo_change_rates(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and mean label per repository, largest first."""
    return df.groupBy("repo").agg(
        F.count(F.lit(1)).cast("long").alias("total_files"),
        F.avg(F.col(label).cast("double")).alias("change_rate"),
    ).orderBy(F.col("total_files").desc(), "repo")


def describe_metrics(df: DataFrame, cols: Sequence[str] = RAW_METRICS, digits: int = 2,
                     approx_median: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Mean, sample deviation, min, median and max per metric.

    Rounded half-to-even to ``digits`` (None keeps full precision).  With
    ``approx_median`` the median is a sketch value within ``1/accuracy`` of
    rank and the column is named ``median_est``.
    """
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        med = F.percentile_approx(x, 0.5, accuracy) if approx_median else F.lit(None)
        exprs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                  med.cast("double").alias(f"{c}__median"), F.max(x).alias(f"{c}__max")]
    median_name = "median_est" if approx_median else "median"
    long = _stack(df.agg(*exprs), cols, {"mean": "mean", "std": "std", "min": "min", "median": median_name, "max": "max"})
    if not approx_median:
        medians = quantiles(df, cols, [0.5]).select("metric", F.col("q")[0].alias("median"))
        long = long.drop("median").join(medians, "metric", "left").select(*long.columns)
    if digits is None:
        return long
    return long.select("metric", *[F.bround(c, digits).alias(c) for c in ["mean", "std", "min", median_name, "max"]])


def _pearson(a: F.Column, b: F.Column) -> F.Column:
    """Pearson r over rows where both are present; NULL when either has zero variance."""
    both = a.isNotNull() & b.isNotNull()
    am, bm = F.when(both, a), F.when(both, b)
    r = F.try_divide(F.covar_samp(am, bm), F.stddev_samp(am) * F.stddev_samp(bm))
    return F.when(F.stddev_samp(am) > 0, F.when(F.stddev_samp(bm) > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))


def label_correlations(df: DataFrame, cols: Sequence[str] = RAW_METRICS, label: str = LABEL) -> DataFrame:
    """Pearson r of each metric with the label."""
    y = F.col(label).cast("double")
    wide = df.agg(*[_pearson(F.col(c).cast("double"), y).alias(f"{c}__r") for c in cols])
    return _stack(wide, cols, {"r": "r"})


def correlation_matrix(df: DataFrame, cols: Sequence[str] = (*RAW_METRICS, LABEL)) -> DataFrame:
    """All ordered pairs of Pearson r in long form, from one aggregate over the pairs."""
    cols = list(cols)
    exprs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            exprs.append(_pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}"))
    wide = df.agg(*exprs)
    items = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"{a}|{b}" if i <= j else f"{b}|{a}"
            items.append(F.struct(F.lit(a).alias("row_var"), F.lit(b).alias("col_var"), F.col(f"`{name}`").alias("r")))
    return wide.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def most_correlated(correlations: DataFrame, cols: Sequence[str] = RAW_METRICS) -> DataFrame:
    """The metric with the largest |r|; ties to the earlier metric of ``cols``; none if all r are NULL."""
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("metric"))
    return (correlations.where(F.col("r").isNotNull())
            .orderBy(F.abs("r").desc(), order.asc()).limit(1).select("metric", "r"))


def class_comparison(df: DataFrame, cols: Sequence[str] = RAW_METRICS, label: str = LABEL) -> DataFrame:
    """Mean per class and the relative difference in percent: 0 unless the class-0 mean is positive, null without class-1 rows."""
    y = F.col(label)
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        exprs += [F.avg(F.when(y == 0, x)).alias(f"{c}__m0"), F.avg(F.when(y == 1, x)).alias(f"{c}__m1")]
    long = _stack(df.agg(*exprs), cols, {"m0": "mean_0", "m1": "mean_1"})
    diff = F.when(F.col("mean_0") > 0, (F.col("mean_1") - F.col("mean_0")) / F.col("mean_0") * 100.0).otherwise(F.lit(0.0))
    return long.withColumn("diff_pct", diff)


def _quartiles(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    of = lambda c, i: F.max(F.when(F.col("metric") == c, F.col("q")[i]))
    exprs = [of(c, i).alias(f"{c}__{name}") for c in cols for i, name in enumerate(["q1", "median", "q3"])]
    return quantiles(df, cols, [0.25, 0.5, 0.75], by).groupBy(*by).agg(*exprs)


def box_stats(df: DataFrame, cols: Sequence[str] = RAW_METRICS, label: str = LABEL, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within k·IQR of the box) and points outside, per metric and class.

    The quartiles of each class (one small row per class) are broadcast back
    to the rows for the whisker pass.
    """
    quart = _quartiles(df, cols, [label])
    joined = df.join(F.broadcast(quart), label)
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        iqr = F.col(f"{c}__q3") - F.col(f"{c}__q1")
        lo, hi = F.col(f"{c}__q1") - k * iqr, F.col(f"{c}__q3") + k * iqr
        exprs += [F.min(F.when(x >= lo, x)).alias(f"{c}__wlo"), F.max(F.when(x <= hi, x)).alias(f"{c}__whi"),
                  F.count_if((x < lo) | (x > hi)).alias(f"{c}__out"),
                  F.first(f"{c}__q1").alias(f"{c}__q1"), F.first(f"{c}__median").alias(f"{c}__median"),
                  F.first(f"{c}__q3").alias(f"{c}__q3")]
    wide = joined.groupBy(label).agg(*exprs)
    items = [F.struct(F.lit(c).alias("metric"), F.col(label).cast("int").alias(label),
                      F.col(f"{c}__q1").alias("q1"), F.col(f"{c}__median").alias("median"), F.col(f"{c}__q3").alias("q3"),
                      F.col(f"{c}__wlo").alias("whisker_lo"), F.col(f"{c}__whi").alias("whisker_hi"),
                      F.col(f"{c}__out").cast("long").alias("n_outside")) for c in cols]
    return wide.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def monthly_trend(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and mean label per 'yyyy-MM' month of window start (session time zone UTC)."""
    return df.groupBy(F.date_format("window_start", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_files"), F.avg(F.col(label).cast("double")).alias("change_rate"),
    )


def iqr_outliers(df: DataFrame, cols: Sequence[str] = RAW_METRICS, k: float = 1.5) -> DataFrame:
    """Values strictly outside the k·IQR fences per metric; metrics with IQR 0 or no outliers are left out."""
    quart = _quartiles(df.withColumn("_all", F.lit(0)), cols, ["_all"])
    joined = df.withColumn("_all", F.lit(0)).join(F.broadcast(quart), "_all")
    exprs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        x = F.col(c).cast("double")
        iqr = F.col(f"{c}__q3") - F.col(f"{c}__q1")
        lo, hi = F.col(f"{c}__q1") - k * iqr, F.col(f"{c}__q3") + k * iqr
        exprs += [F.first(lo).alias(f"{c}__lo"), F.first(hi).alias(f"{c}__hi"), F.first(iqr).alias(f"{c}__iqr"),
                  F.count_if((x < lo) | (x > hi)).alias(f"{c}__out")]
    wide = joined.groupBy("_all").agg(*exprs)
    items = [F.struct(F.lit(c).alias("metric"), F.col(f"{c}__lo").alias("lower_fence"), F.col(f"{c}__hi").alias("upper_fence"),
                      F.col(f"{c}__out").cast("long").alias("n_outliers"),
                      (F.col(f"{c}__out") * 100.0 / F.col("_n")).alias("pct"), F.col(f"{c}__iqr").alias("_iqr"))
             for c in cols]
    long = wide.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")
    return long.where((F.col("_iqr") != 0) & (F.col("n_outliers") > 0)).drop("_iqr")


def _bounds_row(df: DataFrame, cols: Sequence[str]) -> dict:
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        exprs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.stddev_samp(x).alias(f"{c}__std"),
                  F.count(x).alias(f"{c}__n")]
    return df.agg(*exprs).first().asDict()


def histograms(df: DataFrame, cols: Sequence[str] = RAW_METRICS, bins: int = 50) -> DataFrame:
    """Equal-width bin counts from min to max per metric, the last bin closed, empty bins kept.

    A value goes to bin ``b`` when ``bin_lo <= value < bin_hi``; the bin found
    by division is corrected against those two bounds so floating-point
    rounding cannot move a value across a bin edge.
    """
    spark = df.sparkSession
    stats = _bounds_row(df, cols)
    grid_rows, parts = [], []
    for c in cols:
        lo, hi = stats[f"{c}__min"], stats[f"{c}__max"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        grid_rows += [(c, b, lo + (b - 1) * width, lo + b * width) for b in range(1, bins + 1)]
        x = F.col(c).cast("double")
        guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
        b_lo = F.lit(lo) + (guess - 1).cast("double") * F.lit(width)
        b_hi = F.lit(lo) + guess.cast("double") * F.lit(width)
        fixed = F.when(x < b_lo, guess - 1).when(x >= b_hi, guess + 1).otherwise(guess)
        parts.append(F.struct(F.lit(c).alias("metric"), F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin"))
                     .alias(c))
    schema = T.StructType([T.StructField("metric", T.StringType()), T.StructField("bin", T.IntegerType()),
                           T.StructField("bin_lo", T.DoubleType()), T.StructField("bin_hi", T.DoubleType())])
    grid = spark.createDataFrame(grid_rows, schema)
    if not parts:
        return grid.withColumn("n", F.lit(0).cast("long"))
    counts = (df.select(F.explode(F.array(*parts)).alias("_b")).select("_b.*")
              .where(F.col("bin").isNotNull()).groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("n")))
    return grid.join(counts, ["metric", "bin"], "left").select(
        "metric", "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def density(df: DataFrame, cols: Sequence[str] = RAW_METRICS, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points, Scott bandwidth, scaled to counts.

    Rows are first collapsed to (metric, value, count); each distinct value
    then adds its weighted kernel to every grid point of its metric, the grid
    being a fixed ``points`` rows per metric.  Metrics with zero or undefined
    deviation give no rows.
    """
    spark: SparkSession = df.sparkSession
    stats = _bounds_row(df, cols)
    grid_rows = []
    for c in cols:
        s, n = stats[f"{c}__std"], stats[f"{c}__n"]
        if s is None or not s > 0 or not n:
            continue
        lo, hi = stats[f"{c}__min"], stats[f"{c}__max"]
        h = s * n ** (-1.0 / 5.0)
        step = (hi - lo) / (points - 1)
        grid_rows += [(c, p, lo + p * step, h) for p in range(points)]
    schema = T.StructType([T.StructField("metric", T.StringType()), T.StructField("point", T.IntegerType()),
                           T.StructField("x", T.DoubleType()), T.StructField("h", T.DoubleType())])
    grid = spark.createDataFrame(grid_rows, schema)
    kept = sorted({r[0] for r in grid_rows}, key=list(cols).index)
    if not kept:
        return grid.select("metric", "point", "x", F.lit(0.0).alias("density"))
    values = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v"))
                                            for c in kept])).alias("_v")).select("_v.*")
              .where(F.col("v").isNotNull()).groupBy("metric", "v").agg(F.count(F.lit(1)).alias("w")))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("w") * F.exp(-z * z / 2.0) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return (values.join(F.broadcast(grid), "metric").groupBy("metric", "point", "x")
            .agg(F.sum(kernel).alias("density")).select("metric", "point", "x", "density"))
