"""Minority oversampling with synthetic rows between near minority neighbours.

Exact k-nearest neighbours without an all-pairs join:

1. Identical minority rows are collapsed into distinct points with a count,
   so a heavily repeated row costs one point, not a quadratic block.
2. Points are projected onto their first few principal axes and split into
   balanced cells, one axis per level: each cell of a level is cut at the
   approximate quantiles of its own points along the next axis (a k-d grid),
   so every final cell holds about ``POINTS_PER_CELL`` points.
3. Exact distances to the other points of its own cell give each point an
   upper bound ``d`` on its k-th neighbour distance.
4. A projection onto orthonormal axes never lengthens a distance, so every
   true neighbour lies within ``d`` of the point along every axis: the cells
   whose slab meets ``[q - d, q + d]`` at every level hold all candidates,
   and exact distances pick the k nearest (counting repeated rows, and other
   copies of the point itself at distance 0).

A point whose cell holds fewer than k other rows has no bound and searches
every cell; balanced cells make that rare.

Synthetic rows are then spread evenly over the minority rows (seeded), each
taking a seeded neighbour slot and a seeded ``u`` in [0, 1].
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changecast.config import FEATURES

# Target points per grid cell, and the most principal axes the grid uses.
POINTS_PER_CELL = 48
GRID_AXES = 3
# Largest split table (one row per cell of a level) that is broadcast.
BROADCAST_SPLIT_ROWS = 200_000


def _uniform(seed: int, *cols) -> F.Column:
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def _distance(a: str, b: str, dims: int) -> F.Column:
    """Euclidean distance of two feature arrays, unrolled per index so that it compiles to plain arithmetic."""
    total = F.lit(0.0)
    for i in range(dims):
        diff = F.col(a)[i] - F.col(b)[i]
        total = total + diff * diff
    return F.sqrt(total)


def _axes(points: DataFrame, dims: int, m: int) -> list[list[float]]:
    """The first ``m`` principal axes of the points (orthonormal); coordinate axes when degenerate."""
    from pyspark.ml.functions import array_to_vector
    vec = points.select(array_to_vector("vec").alias("v"))
    try:
        pc = PCA(k=m, inputCol="v", outputCol="p").fit(vec).pc.toArray()
        axes = [[float(x) for x in pc[:, j]] for j in range(m)]
        if all(x == x for a in axes for x in a) and all(sum(x * x for x in a) > 0.5 for a in axes):
            return axes
    except Exception:
        pass
    return [[1.0 if i == j else 0.0 for i in range(dims)] for j in range(m)]


def _bucket(splits: str, x: F.Column) -> F.Column:
    """Index of the slab of ``x`` among sorted ``splits``: the number of splits at or below it."""
    return F.size(F.filter(F.col(splits), lambda s: s <= x))


def _join_small(big: DataFrame, small: DataFrame, on: str, rows: int) -> DataFrame:
    return big.join(F.broadcast(small) if rows <= BROADCAST_SPLIT_ROWS else small, on)


def nearest_slots(points: DataFrame, k: int = 5) -> DataFrame:
    """(pid, slots): for each distinct point, its k nearest neighbour rows as feature arrays.

    ``points`` has ``pid``, ``n`` (rows at that point) and ``vec``
    (array<double>).  Other copies of the point come first (distance 0), then
    other points by distance and ``pid``, each repeated for its row count, up
    to ``k`` slots in all (fewer only when the class has fewer other rows).
    """
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    n_points = points.count()
    dims = len(points.first()["vec"]) if n_points else 1
    m = max(1, min(GRID_AXES, dims))
    axes = _axes(points, dims, m) if n_points > 1 else [[1.0] + [0.0] * (dims - 1)]
    m = len(axes)
    per_axis = max(1, math.ceil((n_points / POINTS_PER_CELL) ** (1.0 / m)))
    grid = points
    for j, axis in enumerate(axes):
        proj = F.lit(0.0)
        for i, a in enumerate(axis):
            proj = proj + F.col("vec")[i] * F.lit(a)
        grid = grid.withColumn(f"_q{j}", proj)

    # Balanced cells, one axis per level; keep each level's split table.
    grid = grid.withColumn("cell", F.lit(0).cast("long"))
    levels = []
    cells = 1
    fractions = [i / per_axis for i in range(1, per_axis)]
    for j in range(m):
        if fractions:
            splits = grid.groupBy("cell").agg(
                F.array_sort(F.array_distinct(F.percentile_approx(f"_q{j}", fractions, 10_000))).alias("_s"))
        else:
            splits = grid.select("cell").distinct().withColumn("_s", F.array().cast("array<double>"))
        splits = splits.withColumnRenamed("cell", "_pre").persist(StorageLevel.MEMORY_AND_DISK)
        levels.append((splits, cells))
        grid = (_join_small(grid.withColumnRenamed("cell", "_pre"), splits, "_pre", cells)
                .withColumn("cell", F.col("_pre") * per_axis + _bucket("_s", F.col(f"_q{j}")))
                .drop("_pre", "_s"))
        cells *= per_axis
    grid = grid.persist(StorageLevel.MEMORY_AND_DISK)
    members = grid.select("cell", F.col("pid").alias("zid"), F.col("n").alias("zn"), F.col("vec").alias("zvec"))

    # Upper bound of each point's k-th neighbour distance from its own cell.
    by_dist = Window.partitionBy("pid").orderBy("dist", "zid").rowsBetween(Window.unboundedPreceding, 0)
    self_slots = F.least(F.col("n") - 1, F.lit(k))
    bound = (
        grid.select("cell", "pid", "n", "vec").join(members, "cell").where(F.col("zid") != F.col("pid"))
        .withColumn("dist", _distance("vec", "zvec", dims))
        .withColumn("_cum", F.sum("zn").over(by_dist) + self_slots)
        .groupBy("pid").agg(F.min(F.when(F.col("_cum") >= k, F.col("dist"))).alias("bound"))
    )
    # Enough copies of the point itself need no search; a missing bound searches every cell.
    bounded = grid.join(bound, "pid", "left").withColumn(
        "bound", F.when(self_slots >= k, F.lit(0.0)).otherwise(F.coalesce("bound", F.lit(float("inf")))))

    # Walk down the levels to every cell whose slabs meet the bound, then exact distances.
    cand = bounded.select("pid", "n", "vec", "bound", *[f"_q{j}" for j in range(m)], F.lit(0).cast("long").alias("_pre"))
    for j, (splits, rows) in enumerate(levels):
        q = F.col(f"_q{j}")
        lo = _bucket("_s", q - F.col("bound"))
        hi = _bucket("_s", q + F.col("bound"))
        cand = (_join_small(cand, splits, "_pre", rows)
                .withColumn("_b", F.explode(F.sequence(lo, hi)))
                .withColumn("_pre", F.col("_pre") * per_axis + F.col("_b"))
                .drop("_s", "_b"))
    cand = (
        cand.withColumnRenamed("_pre", "cell").join(members, "cell")
        .where(F.col("zid") != F.col("pid"))
        .withColumn("dist", _distance("vec", "zvec", dims))
        .where(F.col("dist") <= F.col("bound"))
    )
    need = F.lit(k) - self_slots
    cum = F.sum("zn").over(by_dist)
    used = (
        cand.withColumn("_before", cum - F.col("zn"))
        .where(F.col("_before") < need)
        .withColumn("_used", F.least(F.col("zn"), need - F.col("_before")).cast("int"))
    )
    picked = used.groupBy("pid").agg(
        F.array_sort(F.collect_list(F.struct("dist", "zid", "_used", "zvec"))).alias("_nb"))
    slots = grid.select("pid", "n", "vec").join(picked, "pid", "left").select(
        "pid",
        F.concat(
            F.array_repeat("vec", self_slots.cast("int")),
            F.flatten(F.transform(F.coalesce("_nb", F.array().cast("array<struct<dist:double,zid:bigint,_used:int,zvec:array<double>>>")),
                                  lambda s: F.array_repeat(s["zvec"], s["_used"]))),
        ).alias("slots"),
    )
    return slots


def smote(df: DataFrame, features: Sequence[str] = FEATURES, label: str = "y", k: int = 5, seed: int = 0,
          key: str = "row_id") -> DataFrame:
    """Every input row (``is_synthetic`` false) plus synthetic minority rows up to the majority count.

    Synthetic rows have a null ``key``.  With equal classes nothing is added.
    """
    feats = list(features)
    base = df.select(key, *feats, label).withColumn("is_synthetic", F.lit(False))
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return base.select(key, "is_synthetic", *feats, label)
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    n_min, n_new = counts[minority], counts[majority] - counts[minority]
    rows = df.where(F.col(label) == minority).select(key, F.array(*[F.col(f).cast("double") for f in feats]).alias("vec"))
    points = rows.groupBy("vec").agg(F.count("*").alias("n"), F.min(key).alias("pid"))
    slots = nearest_slots(points, k)
    from changecast.operators.training import class_rank
    ranked = class_rank(rows.withColumn("_cls", F.lit(0)), seed, "_cls", key).drop("_cls")
    per, extra = divmod(n_new, n_min)
    with_pid = ranked.join(points.select("vec", "pid"), "vec").join(slots, "pid")
    reps = F.lit(per) + (F.col("_rank") < extra).cast("int")
    grown = with_pid.where(reps > 0).withColumn("_s", F.explode(F.sequence(F.lit(1), reps)))
    slot = F.floor(_uniform(seed, F.col(key), F.col("_s"), F.lit(1)) * F.size("slots")).cast("int")
    u = _uniform(seed, F.col(key), F.col("_s"), F.lit(2))
    synth = grown.where(F.size("slots") > 0).withColumn("_z", F.element_at("slots", slot + 1)).withColumn("_u", u).withColumn(
        "_v", F.zip_with("vec", "_z", lambda a, b: a + F.col("_u") * (b - a)))
    synthetic = synth.select(
        F.lit(None).cast("long").alias(key), F.lit(True).alias("is_synthetic"),
        *[F.col("_v")[i].alias(f) for i, f in enumerate(feats)], F.lit(minority).cast("int").alias(label),
    )
    return base.select(key, "is_synthetic", *feats, label).unionByName(synthetic)
