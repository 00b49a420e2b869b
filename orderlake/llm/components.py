"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are never collected: the
minimum neighbour is aggregated and joined back, so a node with millions of edges is split like any skewed join key.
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

from orderlake.llm.frames import stored
from orderlake.operators.joins import join_groups


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``other``, return each ``node`` with its component's minimum as ``other``.

    The minimum node has no row of its own. The result is itself an edge list, so more edges can be added later.
    Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges = stored(_orient_edges(input_edges))
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    )
    return edges.where(col("node") != col("other")).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return join_groups(edges, min_neighbours, ["other"], "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    joined = join_groups(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "other", lit(False)).alias("end", "points")
    )
    return (
        endpoints.groupBy("end")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )
