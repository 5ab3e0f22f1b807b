"""Connected components by alternating large-star and small-star steps.

Each step relinks a node's neighbours to the smallest node it knows (Kiveris and others,
"Connected Components in MapReduce and Beyond", 2014). The edges end as one star per
component, centred on its smallest node, after a number of rounds that grows with the
logarithm of the component's size. Minima are combined before they are shuffled, and written before they are
joined: so both sides of a join are read from tables, and adaptive execution can split a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, root) for every node of ``links`` (columns src, dst) that is linked to another;
    root is the smallest node of its component. Links to null or to itself are ignored."""
    edges = written(links.where(F.col("src") != F.col("dst"))
                  .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct(), "links")
    before = _digest(edges)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")) \
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        nearest = written(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "nearest")
        large = both.where(F.col("v") > F.col("u")).join(nearest, "u") \
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        large = written(large, "large-star")
        smallest = written(large.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        small = large.join(smallest, "a").where(F.col("b") != F.col("m")) \
            .select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
        edges = written(small, "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
