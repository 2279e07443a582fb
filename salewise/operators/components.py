"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewise.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with the smallest node it can reach.

    Returns ``node, component`` with one row per node that has an edge to another node; loops
    and rows with a null end are ignored. Alternates "large-star" steps (a node ties its larger
    neighbours to its smallest one) and "small-star" steps (it ties its smaller neighbours and
    itself to the smallest), which end in one star per component after a number of steps that
    grows with the logarithm of the component's diameter. Every step is written to the
    checkpoint folder, and a node with very many neighbours is a join key, never one task's group.
    """
    stars = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "edges")
    while not _all_stars(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = stage(both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .distinct(), "edges")
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        below = large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stage(below.unionByName(smallest.withColumnRenamed("m", "v")).distinct(), "edges")
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _all_stars(stars: DataFrame) -> bool:
    """Whether every node points to one node at most, and no node that is pointed to points on."""
    ends = stars.select(F.col("u").alias("x"), F.lit(1).alias("out")).unionByName(
        stars.select(F.col("v").alias("x"), F.lit(0).alias("out")))
    return ends.groupBy("x").agg(F.sum("out").alias("n"), F.min("out").alias("target")).where(
        "n > 1 or (n = 1 and target = 0)").isEmpty()
