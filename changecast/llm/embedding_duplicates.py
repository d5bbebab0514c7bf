"""Near duplicates among embeddings by spherical k-means cells and blocked cosine products.

Cells are fitted to a bounded sample; every vector has a home in the cell of its nearest centre and visits the next
nearest ones.  A pair is compared where one of the two is at home and the other at home or on a visit, so neighbours
across a border are found as well.  With at most ``VISITS`` cells every pair is compared.  Centres are kept apart, so
that a dense group is not torn into many cells.  Equal vectors are compared once, and cells are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.llm.storage import stored
from changecast.llm.vectors import as_matrix, is_finite
from changecast.operators.components import connected_components

SIMILARITY = 0.9
VISITS = 12  # cells that a vector is compared in
CELL_VECTORS = 128  # on average, as long as there are fewer than MOST_CELLS cells
MOST_CELLS = 2048
SAMPLE_PER_CELL = 16
CENTRE_SIMILARITY = 0.7  # of two centres more alike than this, that of the smaller cell goes
BLOCK_VECTORS = 2048
ROUNDS = 8


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    matrix = matrix.astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: unit vectors go to the centre of greatest cosine, centres to the direction of their sum."""
    centres = sample[np.random.default_rng(11).permutation(len(sample))[:cells]]
    for _ in range(ROUNDS):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    sizes = np.bincount((sample @ centres.T).argmax(axis=1), minlength=len(centres))
    apart: list[int] = []
    for cell in np.argsort(-sizes, kind="stable"):
        if not apart or (centres[apart] @ centres[cell]).max() < CENTRE_SIMILARITY:
            apart.append(cell)
    return centres[apart]


def _link_blocks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Links between one block of a cell's own vectors and another block, or inside the first."""
    cell, first, second = (part.as_py() for part in key)
    nodes, copies, blocks = (table.column(name).to_numpy() for name in ("node", "copies", "block"))
    visits = np.array(table.column("cells").to_pylist(), dtype=np.int64).reshape(len(nodes), -1)
    vectors = unit(as_matrix(table.column("vector"), max(table.column("vector").combine_chunks().value_lengths().to_pylist())))
    own, other = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
    links, roots, pairs = np.zeros(len(nodes), dtype=np.int64), nodes.copy(), []
    for offset in range(0, len(own), 256):
        part = own[offset:offset + 256]
        a, b = np.nonzero(vectors[part] @ vectors[other].T >= SIMILARITY)
        a, b = part[a], other[b]
        if first == second:
            a, b = a[a < b], b[a < b]
        elif second < 0:  # both may visit each other's home; the pair counts in the smaller cell
            once = ~((visits[a] == visits[b, :1]).any(axis=1) & (visits[b, 0] < cell))
            a, b = a[once], b[once]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        pairs.append((a, b))
    a, b = (np.concatenate(ends) for ends in zip(*pairs, strict=True))
    before = None
    while before is None or (roots != before).any():
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
    found = links > 0
    return pa.table({"node": nodes[found], "root": roots[found], "links": links[found]})


def _cells(distinct: DataFrame, count: int, width: int) -> DataFrame:
    """``distinct`` with each vector's ``cells``, its home first."""
    cells = min(MOST_CELLS, -(-count // CELL_VECTORS))
    sample = distinct.orderBy(F.xxhash64("vector"), "node").limit(cells * SAMPLE_PER_CELL).select("vector").toArrow()
    centres = distinct.sparkSession.sparkContext.broadcast(fit_centres(unit(as_matrix(sample.column(0), width)), cells))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 4096):
                part = batch.slice(offset, 4096)
                near = np.argsort(-(unit(as_matrix(part.column(2), width)) @ centres.value.T), axis=1, kind="stable")[:, :VISITS]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1, dtype=np.int32) * np.int32(near.shape[1])), pa.array(near.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["node", "copies", "vector", "cells"])

    kind = distinct.schema["vector"].dataType.simpleString()
    return distinct.select("node", "copies", "vector").mapInArrow(assign, f"node long, copies long, vector {kind}, cells array<int>")


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Every vector once for each pair of blocks it belongs to; blocks of visitors have negative numbers.

    Blocks of a cell's own vectors meet each other and the visitors'; visitors don't meet, as both are at home elsewhere.
    """
    members = placed.select("node", "copies", "vector", "cells", F.posexplode("cells").alias("rank", "cell"))
    sizes = placed.select(F.posexplode("cells").alias("rank", "cell")).groupBy("cell").agg(
        *(F.ceil(F.count_if(test) / BLOCK_VECTORS).cast("int").alias(name) for name, test in (("own", F.col("rank") == 0), ("guests", F.col("rank") > 0))))
    sizes = F.broadcast(stored(sizes.where("own > 0"), "cell-blocks"))  # at most MOST_CELLS rows
    numbers = lambda count: F.slice(F.sequence(F.lit(0), count), 1, count)
    pair = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    block = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    own = members.where("rank = 0").join(sizes, "cell").withColumn("block", block(F.col("own"))).withColumn("pairs", F.concat(
        F.transform(numbers(F.col("own")), lambda other: pair(F.least("block", other), F.greatest("block", other))),
        F.transform(numbers(F.col("guests")), lambda guest: pair(F.col("block"), -1 - guest))))
    guests = members.where("rank > 0").join(sizes, "cell").withColumn("block", -1 - block(F.col("guests"))).withColumn(
        "pairs", F.transform(numbers(F.col("own")), lambda i: pair(i, F.col("block"))))
    return own.union(guests).select("cell", "block", "node", "copies", "vector", "cells", F.explode("pairs").alias("pair")).select("*", "pair.*").drop("pair")


def linked_vectors(embeddings: DataFrame) -> DataFrame:
    """For every row ``vec_id``, its number of links, the smallest id it hangs together with, and ``kept``.

    Two rows are linked if the cosine of their ``embedding`` vectors is at least ``SIMILARITY``.  Null and zero vectors and
    those with null or non-finite numbers are alone.  Shorter vectors are compared as if they ended in zeros.  Repeated
    rows and ids count as rows of their own; null ids are never a component's name unless it has no other.
    """
    kind = embeddings.schema["embedding"].dataType.simpleString()
    vector = F.col("embedding").cast("array<float>" if kind == "array<float>" else "array<double>")
    usable = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    rows = stored(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, vector).alias("vector")), "vectors")
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
                      .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone

    placed = stored(_cells(distinct, count, width), "vector-cells")
    links = stored(_block_pairs(placed).groupBy("cell", "i", "j").applyInArrow(_link_blocks, "node long, root long, links long"), "vector-links")
    groups = connected_components(links.select("node", "root")).toDF("node", "root")
    groups = stored(distinct.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "vector-groups")
    names = stored(groups.groupBy("root").agg(F.min("least_id").alias("component_id")), "vector-group-names")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = groups.join(names, "root").join(counts, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where("vector is not null").join(stored(named, "named-vectors"), "vector")
    return linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")).union(alone)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
