"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.sources.scratch import Materializer


def connected_components(
    input_edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each node takes its smallest neighbour as its parent. Each iteration redirects the parent edge
    to the grandparent (pointer jumping) and moves every other edge to its endpoints' parents. The
    edge count never grows, and path lengths halve until every component is a star. Each iteration
    is materialized, so both sides of each join are plain tables and adaptive query execution can
    split the skewed partitions of high-degree nodes across tasks.

    Args:
        input_edges_df: Two columns of node ids, in any order. Duplicates are allowed.
        materialize: Materializes each iteration and the result.
    """
    node = F.col("node")
    other = F.col("other")
    parent = F.col("parent")
    edges_df = materialize(
        _orient_edges(
            input_edges_df, *map(F.col, input_edges_df.columns), moved=F.lit(True)
        )
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min(other).alias("parent"))
        )
        new_dst = F.coalesce("others_parent", other)
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("other", "others_parent"), "other", "left"
        )
        new_src = F.when(other == parent, node).otherwise(parent)
        edges_df = materialize(
            _orient_edges(
                joined_df, new_src, new_dst, (other != parent) | (other != new_dst)
            )
        )
    return edges_df.select("node", other.alias("root"))


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `other`; drop self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    return (
        df.filter(src != dst)
        .select(*endpoints, moved.alias("moved"))
        .groupBy("node", "other")
        .agg(F.max("moved").alias("moved"))
    )
