"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from pricewright.operators.keyed import join_lookup
from pricewright.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node of a ``node``-``root`` edge list to the minimum node in its component.

    The minimum node itself has no output row. Each iteration hooks every node to its minimum
    neighbor, shortcuts it to that neighbor's parent, and rewires all other edges to their
    endpoints' parents (Liu and Tarjan, 2019), so a chain converges in a logarithmic number of
    iterations. A node's neighbors are only aggregated, never collected into a list.
    """
    edges = scratch.keep(
        _canonicalize_edges(edges, col("node"), col("root"), lit(True))
    )
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        grandparents = parents.selectExpr("node AS root", "parent AS grandparent")
        with_ancestors = join_lookup(
            join_lookup(edges, parents, ["node"]), grandparents, ["root"]
        )
        is_parent_edge = col("root") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        dst = coalesce("grandparent", "root")
        changed = ~is_parent_edge | col("grandparent").isNotNull()
        edges = scratch.keep(_canonicalize_edges(with_ancestors, src, dst, changed))
    return edges.drop("moved")


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    return (
        edges.filter(src != dst)
        .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .agg(bool_or(changed).alias("moved"))
    )
