"""Connected components using alternating large-star and small-star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and even long chains converge in a polylogarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from reachline.operators.relational import lookup_join
from reachline.session import checkpoint


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, ``root``.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edges_df.columns
    directed_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_df = _deduplicate_edges(directed_df)
    while not _is_star_forest(directed_df):
        directed_df = _small_star(_large_star(directed_df))
    return directed_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return checkpoint(edges_df.where("node != root").distinct())


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = lookup_join(
        edges_df,
        _get_min_neighbours(edges_df).withColumnRenamed("node", "root"),
        ["root"],
    )
    return _deduplicate_edges(
        joined_df.select("node", coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _get_min_neighbours(edges_df), ["node"], "inner")
    endpoints = explode(array("node", "root")).alias("node")
    return _deduplicate_edges(joined_df.select(endpoints, col("lowest").alias("root")))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, pointing to a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_upper)"
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("links"), F.max("is_upper").alias("upper")
    )
    return degrees_df.where("upper AND links > 1").isEmpty()
