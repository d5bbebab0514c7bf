"""Cleaning of the raw file-window panel and export of the training set.

The steps run in this order: keep the last row per key, coerce types, drop
inactive rows, trim outliers round by round, derive ratios and logs, and drop
rows with a non-finite value.  The order matters: rows with an unreadable
date still take part in the trim quantiles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changecast.config import FEATURES, LABEL, LOG_COLUMNS, PANEL_KEYS, RAW_METRICS, TrimConfig
from changecast.functions.columns import (
    added_removed_ratio,
    churn_per_change,
    is_finite,
    log_positive,
    parse_iso_utc,
)

CLEAN_COLUMNS = ["line_no", *PANEL_KEYS, *RAW_METRICS, LABEL, *FEATURES[6:]]


def dedupe_last(df: DataFrame, keys=PANEL_KEYS, order_by: str = "line_no") -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` value.

    Written as a hash aggregate of ``max(struct(order_by, ...))``, so it gets
    partial aggregation before the shuffle instead of a sort per key.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    latest = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_last")
    return df.groupBy(*keys).agg(latest).select(
        *[F.col(k) for k in keys], *[F.col(f"_last.{c}").alias(c) for c in [order_by, *others]],
    ).select(*df.columns)


def coerce_types(df: DataFrame, metrics=RAW_METRICS, label: str = LABEL,
                 time_cols=("window_start", "window_end")) -> DataFrame:
    """Times to UTC timestamps (unreadable → NULL); NULL or NaN metrics and label → 0.

    The label is read as a number and truncated to an integer.
    """
    out = df
    for c in time_cols:
        out = out.withColumn(c, parse_iso_utc(c, assume_utc=True))
    for m in metrics:
        x = F.col(m).cast("double")
        out = out.withColumn(m, F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0)))
    y = F.col(label).try_cast("double")
    y = F.when(is_finite(y), y).otherwise(F.lit(0.0))
    return out.withColumn(label, F.coalesce(y.try_cast("int"), F.lit(0)))


def filter_active(df: DataFrame, min_changes: int = 1) -> DataFrame:
    return df.where(F.col("changes_count") >= min_changes)


def prepare_panel(raw_panel: DataFrame, cfg: TrimConfig = TrimConfig()) -> DataFrame:
    """Steps before the trim: last row per key, coerced types, active rows only."""
    return filter_active(coerce_types(dedupe_last(raw_panel)), cfg.min_changes)


@dataclass(frozen=True)
class TrimRound:
    round: int
    column_name: str
    limit: float | None
    rows_before: int
    rows_after: int


def quantile_limit(df: DataFrame, column: str, q: float, approx: bool = False,
                   accuracy: int = 100_000) -> tuple[float | None, int]:
    """The ``q`` quantile of ``column`` and the row count, in one aggregate.

    Exact mode interpolates linearly between order statistics; its buffer
    holds one entry per distinct value, which suits the integer counts of the
    panel.  Approximate mode uses a Greenwald-Khanna sketch whose rank error
    is at most ``n / accuracy``.
    """
    quant = (F.percentile_approx(column, q, accuracy) if approx else F.percentile(column, q))
    row = df.agg(quant.cast("double").alias("limit"), F.count(F.lit(1)).alias("n")).first()
    return row["limit"], int(row["n"])


def trim_sequential(df: DataFrame, cfg: TrimConfig = TrimConfig(), approx: bool = False) -> tuple[DataFrame, list[TrimRound]]:
    """Trim each column of ``cfg.columns`` in turn at its quantile over the survivors.

    Each limit is collected as a scalar (one small aggregate per round), so
    the plan grows by one filter per round instead of nesting self-joins.
    The input should be persisted by the caller.  Returns the trimmed frame
    and one ``TrimRound`` per column.
    """
    kept = df
    rounds: list[TrimRound] = []
    pending: tuple[int, str, float | None, int] | None = None
    for i, column in enumerate(cfg.columns, start=1):
        limit, n = quantile_limit(kept, column, cfg.quantile, approx)
        if pending is not None:
            rounds.append(TrimRound(*pending, n))
        kept = kept.where(F.col(column) <= F.lit(limit)) if limit is not None else kept.limit(0)
        pending = (i, column, limit, n)
    if pending is not None:
        rounds.append(TrimRound(*pending, kept.count()))
    return kept, rounds


def derive_features(df: DataFrame) -> DataFrame:
    """Add churn per change, the added/removed ratio and the log columns."""
    out = df.withColumn("churn_per_change", churn_per_change("churn", "changes_count"))
    out = out.withColumn("added_removed_ratio", added_removed_ratio("lines_added", "lines_removed"))
    for c in LOG_COLUMNS:
        out = out.withColumn(f"{c}_log", log_positive(c))
    return out


def drop_non_finite(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows with NULL in any column, or NaN or infinity in a numeric one."""
    cols = list(cols or df.columns)
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    cond = None
    for c in cols:
        ok = is_finite(c) if c in numeric else F.col(c).isNotNull()
        cond = ok if cond is None else (cond & ok)
    return df.where(cond) if cond is not None else df


def clean_panel(prepared: DataFrame, cfg: TrimConfig = TrimConfig(), approx: bool = False) -> tuple[DataFrame, list[TrimRound]]:
    """Trim, derive and drop non-finite rows of a prepared panel."""
    trimmed, rounds = trim_sequential(prepared, cfg, approx)
    cleaned = drop_non_finite(derive_features(trimmed).select(*CLEAN_COLUMNS))
    return cleaned, rounds


def select_features(df: DataFrame, features=FEATURES, label: str = LABEL, row_id: str = "line_no") -> DataFrame:
    """Row id, the features as doubles in training order, and ``y``."""
    out = df.select(
        F.col(row_id).cast("long").alias("row_id"),
        *[F.col(c).cast("double").alias(c) for c in features],
        F.col(label).cast("int").alias("y"),
    )
    return drop_non_finite(out, ["row_id", *features])
