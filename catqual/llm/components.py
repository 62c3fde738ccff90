"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catqual.llm.frames import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` holds pairs of numbers; direction, repeats, self links and rows with
    a null do not matter. Returns (node, component) for every node that is not the
    smallest of its component; all other nodes are their own component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Both are a
    pre-aggregated minimum and an equality join, so a node with very many links
    stays spread over tasks, and chains shorten by half or more each time. The joins are
    merge joins, since a broadcast in every step would fill the driver's memory.
    """
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = stored(links.where(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = stored(_toward_smaller(_toward_larger(edges)), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _digest(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def _toward_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of it and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    larger = both.where("v > u").join(least.hint("merge"), "u", "left")
    return larger.select(F.col("v").alias("u"), F.coalesce("m", "u").alias("v")).distinct()


def _toward_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least.hint("merge"), "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
