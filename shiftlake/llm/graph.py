"""Connected components of a graph held in tables, however large one component is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Alternates two rewrites until nothing changes: each node's larger neighbours, then its
    smaller ones, are linked to the smallest node known nearby. Every component ends as a star
    around its smallest node, after a number of rounds that grows with the logarithm of its
    size. Each round is written to the shared checkpoint folder and read back, so a lost
    executor costs one round at most. Links from a node to itself and repeated links are fine;
    a link with a null end is ignored.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.filter("a <> b").filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    state, before, step = None, (), 0
    while state != before:
        path = f"{folder}/{step}"
        (links if step == 0 else _link_smaller(_link_larger(links))).write.parquet(path)
        links = spark.read.parquet(path)
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        before, state, step = state, tuple(sums), step + 1
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _link_larger(links: DataFrame) -> DataFrame:
    # Links (a, b) with a > b: each node's larger neighbours go to its smallest neighbour.
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("other"))
    return larger.join(smallest, "a").select(F.col("other").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    # Each node and its smaller neighbours go to the smallest of them.
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest).distinct()
