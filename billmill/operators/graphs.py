"""Chain traversal and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a
lost executor to one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from billmill.operators.joins import join_lookup
from billmill.workspace import materialize, materialize_with_metrics


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``node -> target`` edges, at most one per node, to each node's terminal node.

    Returns ``node``, ``end`` and ``steps``; the last two are null if the path reaches a cycle.
    Uses pointer jumping: each iteration extends every unfinished path with the path of its current
    target, doubling its length. If an iteration finishes no path, all remaining paths reach a cycle,
    because a longer finite path would contain a shorter one that had to finish.
    """
    paths = edges.select(
        "node", "target", lit(1).cast("bigint").alias("steps"), lit(False).alias("done")
    )
    finished_paths: list[DataFrame] = []
    while True:
        successors = reduce(DataFrame.unionByName, finished_paths, paths).toDF(
            "target", "next", "more", "next_done"
        )
        extended_paths = join_lookup(paths, successors, ["target"], "left").select(
            "node",
            coalesce("next", "target").alias("target"),
            (col("steps") + coalesce("more", lit(0))).alias("steps"),
            coalesce("next_done", lit(True)).alias("done"),
        )
        extended_paths, metrics = materialize_with_metrics(
            extended_paths, "walks", done=count_if("done"), walks=count("*")
        )
        if metrics["done"] in (0, metrics["walks"]):
            break
        finished_paths.append(extended_paths.filter("done"))
        paths = extended_paths.filter("NOT done")
    return reduce(DataFrame.unionByName, finished_paths, extended_paths).select(
        "node",
        when(col("done"), col("target")).alias("end"),
        when(col("done"), col("steps")).alias("steps"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """For undirected ``node``-``other`` edges, return ``node`` and ``leader``, the smallest node in its component.

    Leaders themselves are omitted. This is the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), with neighbourhoods reduced by aggregation so that
    the neighbours of a high-degree node are never collected in a single task.
    """
    oriented_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(oriented_edges.filter("node != other").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("other", "leader")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with the minimum of that endpoint and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "other")
    joined = join_lookup(edges, min_neighbours, ["other"], "left")
    return joined.select("node", coalesce("lowest", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    joined = join_lookup(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("other", "node")).alias("upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("upper").alias("upper")
    )
    return degrees.filter("upper = 1 AND degree > 1").isEmpty()
