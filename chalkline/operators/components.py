"""Connected components of an undirected graph.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, and a path of length n converges in about
log n iterations. Each step is an aggregation and a join, so the neighbours of a high-degree node are
never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from chalkline.checkpoints import checkpoint_df
from chalkline.operators.frames import join_skew_safe


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row."""
    graph = checkpoint_df(
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .filter("node > root")
        .distinct()
    )
    while not _is_star_forest(graph):
        graph = checkpoint_df(_small_star(_large_star(graph)))
    return graph


def _find_min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_min_neighbours = _find_min_neighbours(graph).withColumnRenamed("node", "root")
    return join_skew_safe(graph, root_min_neighbours, "root").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        join_skew_safe(graph, _find_min_neighbours(graph), "node")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    return (
        graph.selectExpr("stack(2, node, true, root, false) AS (node, has_root)")
        .groupBy("node")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
