"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changecast.session import work_dir
from changecast.sources.tables import stored_in_full


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest number of its component for every node that has a link: columns ``row`` and ``root``.

    ``links`` has two columns of numbers.  Rounds of large-star and small-star steps turn every component into a star
    around its smallest node; each round is stored.  Steps are joins against a stored table of one row per node, so
    that Spark can split a node with very many links like any skewed join key.
    """
    store = lambda frame, name: stored_in_full(frame, work_dir(links.sparkSession, name))
    first, second = links.columns
    edges = store(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = store(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least_neighbours")
        large = store(both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct(), "large_star")
        least = store(large.groupBy("a").agg(F.min("b").alias("m")), "least_neighbours")
        edges = store(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                      .union(least.select("a", "m")).distinct(), "small_star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("row"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = now
