"""Join helpers whose broadcast side has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a small side that is broadcast (a few tens of MB for
# the narrow per-repository frames this is used with).
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is proven small.

    ``small`` is cached and counted first; above ``max_rows`` rows the join
    is left to a shuffle join (which adaptive execution may still turn into a
    broadcast from measured sizes).
    """
    small = small.persist()
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
