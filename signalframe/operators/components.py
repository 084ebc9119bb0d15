"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.session import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Every node of ``edges`` with the smallest node of its component: ``(node, component)``.

    Alternates two rewrites until the edges stop changing.  The first hangs a
    node's larger neighbours on the smallest node it knows, the second does the
    same for its smaller ones.  Both keep the components and never add edges;
    what remains is one star per component.  The number of rounds grows with
    the logarithm of the longest path.  Each join has one row per node on one
    side, so a node with very many neighbours can be split between tasks.
    Edges with a null end, and loops on otherwise unseen nodes, add no node.
    """
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = materialize(ends.where(edges[a].isNotNull() & edges[b].isNotNull() & (F.col("u") != F.col("v"))).distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = materialize(_hang_smaller(_hang_larger(links)))
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(smallest, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("m", "v")).distinct()
