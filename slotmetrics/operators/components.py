"""Connected components of a graph given as a DataFrame of edges.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). It never increases the number of edges, and converges in few iterations even for very long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from slotmetrics.operators.joins import join_lookup
from slotmetrics.sources.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``: the minimum of each edge's ``endpoint`` node and that node's neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest")
    return join_lookup(edges, min_neighbours, [endpoint], "left").withColumn(
        "lowest", coalesce("lowest", endpoint)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select("high", col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has an edge to a smaller node has degree one."""
    endpoints = edges.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("node", "links_down")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or("links_down").alias("links_down")
    )
    return degrees.filter(col("links_down") & (col("links") > 1)).isEmpty()
