"""Connected components of a graph given as a table of links.

The nodes are long numbers. Each round points nodes at smaller ones (first the
larger neighbours of a node, then the smaller ones) until every node points at
the smallest of its component. Links stay in tables in the shared work folder,
so a lost executor costs no more than a part of one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_work_dir


def aggregate_for_join(rows: DataFrame, key: str, *values: Column) -> DataFrame:
    """Aggregate by ``key`` so that a later join on it can split a key with many rows.

    Grouping by a second column that follows from the key changes no group, but
    the join then deals out both of its sides, which adaptive execution needs
    for splitting.
    """
    half = F.pmod(F.xxhash64(key), F.lit(2)).alias("_half")
    return rows.groupBy(key, half).agg(*values).drop("_half")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for the nodes of ``links`` (columns ``a`` and ``b``).

    ``root`` is the smallest node that links lead to. A node that is its own root
    has no row; links with a null end are ignored.
    """
    spark = links.sparkSession
    path = new_work_dir(spark, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.distinct().write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    turn = 0
    while not _settled(edges):
        turn += 1
        # Every larger neighbour of a node points at the smallest one (or at the node itself).
        around = edges.union(edges.select("b", "a"))
        least = aggregate_for_join(around, "a", F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        far = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        far = far.distinct()
        # Then a node and its smaller neighbours point at the smallest of these.
        least = aggregate_for_join(far, "a", F.min("b").alias("low"))
        near = far.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(near.union(least.select("a", "low")), str(turn))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node points at one other at most, and none that is pointed at points further."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return not nodes.agg(F.max(F.expr("out > 0 AND out + into > 1"))).first()[0]


def add_links(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components that ``links`` make of those in ``roots``, in the form of :func:`connected_components`.

    Only the roots that the new links join are looked at again, not the links that led to them.
    """
    ends = links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("x")), "a", "left").join(
        roots.select(F.col("node").alias("b"), F.col("root").alias("y")), "b", "left"
    )
    joined = connected_components(ends.select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b")))
    moved = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
    path = new_work_dir(roots.sparkSession, "components-joined")
    moved.select("node", F.coalesce("top", "root").alias("root")).union(joined).write.parquet(path)
    return roots.sparkSession.read.parquet(path)
