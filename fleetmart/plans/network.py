"""The route network: airports as nodes, flown legs as edges.

Legs are first reduced to distinct airport pairs with their leg counts, so
the iterative algorithms work on the network (bounded by the number of
airport pairs), not on the flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.graph import connected_components, pagerank, shortest_hops

DEP, ARR = "departureairport", "arrivalairport"


def route_edges(flights: DataFrame, exclude_cancelled: bool = False, distinct_ends: bool = False) -> DataFrame:
    """Distinct (src, dst) airport pairs with ``weight``, the number of legs."""
    legs = flights.where(F.col(DEP).isNotNull() & F.col(ARR).isNotNull())
    if exclude_cancelled:
        legs = legs.where(~F.coalesce(F.col("cancelled"), F.lit(False)))
    if distinct_ends:
        legs = legs.where(F.col(DEP) != F.col(ARR))
    return legs.groupBy(F.col(DEP).alias("src"), F.col(ARR).alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def route_network_components(flights: DataFrame) -> DataFrame:
    """Each airport with ``component``, the smallest airport of its connected part."""
    return connected_components(route_edges(flights)).select(F.col("node").alias("airport"), "component")


def airport_rank(flights: DataFrame) -> DataFrame:
    """PageRank of airports over legs weighted by their count (damping 0.85)."""
    return pagerank(route_edges(flights, distinct_ends=True)).select(F.col("node").alias("airport"), "rank")


def min_hops_between_airports(flights: DataFrame) -> DataFrame:
    """Fewest legs between every ordered pair of connected airports."""
    return shortest_hops(route_edges(flights, exclude_cancelled=True, distinct_ends=True))
