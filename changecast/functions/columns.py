"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changecast.config import CODE_EXTENSIONS

# ISO-8601 instant with an offset (Z, +05:30, -07:00) and up to six fraction digits.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# The same with a space between date and time.
SPACED_WITH_OFFSET = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_value(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column that is worked out once per row.

    Filters on a plain column are pushed below it with a copy of its expression each, so that a parsed body or a
    resolved path would be worked out again for every condition that reads it.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def parse_iso_utc(c: str | Column, assume_utc: bool = False) -> Column:
    """Parse ISO-8601 text with an offset to a timestamp; unreadable text is NULL.

    With ``assume_utc`` text without an offset, with a ``T`` or a space between
    date and time, is read as UTC.  The result does not depend on the session
    time zone.
    """
    s = col(c)
    parts = [F.try_to_timestamp(s, F.lit(ISO_WITH_OFFSET))]
    if assume_utc:
        zoned = F.concat(s, F.lit("Z"))
        parts += [
            F.try_to_timestamp(zoned, F.lit(ISO_WITH_OFFSET)),
            F.try_to_timestamp(zoned, F.lit(SPACED_WITH_OFFSET)),
        ]
    return F.coalesce(*parts)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def resolve_path(new_path: str | Column, old_path: str | Column) -> Column:
    """The changed file: the new path unless NULL or empty, else the old one.

    Backslashes become ``/`` and outer white space is removed.  A deletion is
    therefore a change of its old path; renames are not followed.
    """
    chosen = F.coalesce(F.nullif(col(new_path), F.lit("")), col(old_path))
    return strip_space(F.translate(chosen, "\\", "/"))


def is_code_file(path: str | Column, extensions: Iterable[str] = CODE_EXTENSIONS) -> Column:
    """True when the path ends, ignoring case, in one of ``extensions``."""
    lowered = F.lower(col(path))
    test = None
    for ext in extensions:
        hit = lowered.endswith(ext.lower())
        test = hit if test is None else (test | hit)
    return F.coalesce(test, F.lit(False)) & (F.length(col(path)) > 0)


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a long column by a positive integer (also below 0)."""
    rem = F.pmod(a, F.lit(int(b)).cast("long"))
    return ((a - rem) / F.lit(int(b))).cast("long")


def churn(added: str | Column, removed: str | Column) -> Column:
    """Lines added plus lines removed."""
    return col(added) + col(removed)


def churn_per_change(churn_col: str | Column, count: str | Column) -> Column:
    """Churn per change; 0 when there are no changes."""
    return F.when(col(count) > 0, col(churn_col) / col(count)).otherwise(F.lit(0.0))


def added_removed_ratio(added: str | Column, removed: str | Column) -> Column:
    """Added over removed lines; the added lines themselves when none were removed."""
    return F.when(col(removed) > 0, col(added) / col(removed)).otherwise(col(added).cast("double"))


def log_positive(c: str | Column) -> Column:
    """ln(1 + max(x, 0))."""
    return F.log1p(F.greatest(col(c).cast("double"), F.lit(0.0)))


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def clean_double(c: str | Column) -> Column:
    """A double with NaN and infinities turned into NULL."""
    x = col(c).cast("double")
    return F.when(is_finite(x), x)


def safe_ratio(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    """num / den as a double, ``default`` when the divisor is 0 or NULL."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(default))
