"""Join-based connected components of an edge list (based on Liu and Tarjan 2019: connect, shortcut, alter)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.runtime import materialize


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each node's connected component.

    ``nodes`` has a unique numeric ``node`` and an ``id``; ``component_id`` is null only if all the component's ids are.
    ``edges`` has two columns of node numbers, in either direction, and may contain duplicates.
    """
    with_roots = nodes.join(_contract_to_stars(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = with_roots.groupBy("root").agg(
        F.min("id").alias("component_id"), F.count("*").alias("members")
    )
    # Materialize, because adaptive query execution does not split a skewed key that is joined directly to an aggregate.
    component_ids = materialize(
        components.where("members > 1").drop("members"), "component-names"
    )
    return (
        with_roots.join(component_ids, "root", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .drop("root")
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node of its component. Roots have no row of their own.

    Each iteration shortcuts a node past its minimum neighbour and moves its other edges to that neighbour. Path lengths
    halve, and the edge count never grows.
    """
    edges = materialize(_orient_edges(edges, edges[0], edges[1]), "links")
    while True:
        min_neighbours = materialize(_find_min_neighbours(edges), "lowest-neighbours")
        if min_neighbours.where("unsettled").isEmpty():
            return edges
        min_neighbours = min_neighbours.select("node", "lowest")
        joined = edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "beyond"), "root", "left"
        )
        new_src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("lowest")
        )
        edges = materialize(
            _orient_edges(joined, new_src, F.coalesce("beyond", "root")), "links"
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges.where(src != dst).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour, return its minimum neighbour and whether it is not yet a leaf."""
    adjacency = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, neighbour)"
    )
    node_stats = adjacency.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), (F.count("*") > 1).alias("unsettled")
    )
    return node_stats.where("lowest < node")
