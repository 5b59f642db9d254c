"""Jobs over the weighted item-similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import graph as G
from storepulse.sources.tables import read_table


def _edges(spark, root) -> DataFrame:
    return read_table(spark, root, "item_edges").select("src", "dst", "weight")


def item_neighbour_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each item's sorted neighbours over both edge directions, duplicates kept."""
    return G.neighbour_lists(_edges(spark, root))


def item_graph_components(spark: SparkSession, root: str, min_size: int = 1) -> DataFrame:
    """Connected components of the item graph (label = smallest item id) with sizes."""
    return G.connected_components(_edges(spark, root), min_size)


def item_minimum_spanning_forest(spark: SparkSession, root: str) -> DataFrame:
    """The minimum spanning forest of the item graph under (weight, a, b) order."""
    return G.minimum_spanning_forest(_edges(spark, root))


def bounded_item_clusters(spark: SparkSession, root: str, bound: int = 8) -> DataFrame:
    """Item clusters grown by lightest-edge proposals, each at most 2 x (bound - 1) items."""
    return G.bounded_clusters(_edges(spark, root), bound)


def affinity_item_clusters(spark: SparkSession, root: str, rounds: int = 3, stop_size: int = 10) -> DataFrame:
    """Affinity clusters of the item graph after up to ``rounds`` nearest-cluster rounds."""
    return G.affinity_clusters(_edges(spark, root), rounds, stop_size)
