"""Distributed connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a
per-node min aggregation and a join, so no task collects a node's neighbours. The number of steps
grows logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from duecast.sources.scratch import materialize_as_parquet


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent.

    The minima are materialized first because Spark only splits skewed parent keys when both sides
    of the join are plain tables.
    """
    joined_df = edges.join(
        materialize_as_parquet(_min_parents(edges, "parent")), "parent", "left"
    )
    return joined_df.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined_df = edges.join(_min_parents(edges, "child"), "child")
    new_edges = joined_df.selectExpr(
        "explode(array(child, parent)) AS child", "lowest AS parent"
    )
    return new_edges.filter("child != parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no child is also a parent."""
    node_roles = edges.selectExpr(
        "stack(2, child, 1, 0, parent, 0, 1) AS (node, parents, is_parent)"
    )
    role_counts = node_roles.groupBy("node").agg(
        (F.sum("parents") + F.max("is_parent")).alias("ties")
    )
    return role_counts.filter("ties > 1").count() == 0


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for a two-column edge list.

    ``component_id`` is the smallest id in the component, and that node is omitted from the output.
    Duplicate edges, self-loops and edges with null endpoints are ignored.
    """
    directed_edges = id_pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    edges = materialize_as_parquet(directed_edges.filter("child != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")
