"""The station flow graph: which stations matter and which hang together.

An edge is a trip row with a start station and an end station id naming a
station (ASCII digits); weights count rows, repeats included, self-loops kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import station_number
from ridelake.operators.graph import connected_components, pagerank


def station_edges(trips: DataFrame) -> DataFrame:
    """Weighted directed edges ``(src, dst, weight)`` between stations, aggregated map-side."""
    pairs = trips.select(F.col("start_station_id").alias("src"), station_number("end_station_id").alias("dst"))
    return (
        pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def station_pagerank(trips: DataFrame) -> DataFrame:
    """Weighted PageRank (damping 0.85) of every station at either end of an edge; ranks sum to 1."""
    ranks = pagerank(station_edges(trips), damping=0.85, tolerance=1e-10)
    return ranks.select(F.col("node").alias("station_id"), "rank")


def route_graph_components(trips: DataFrame) -> DataFrame:
    """Each station with the smallest station id reachable from it over trips in either direction."""
    comps = connected_components(station_edges(trips))
    return comps.select(F.col("node").alias("station_id"), F.col("component").alias("component_id"))


# DuckDB statement of the components: the smallest id reachable over undirected station edges.
ROUTE_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT start_station_id AS a, TRY_CAST(end_station_id AS BIGINT) AS b FROM trips
  WHERE start_station_id IS NOT NULL AND regexp_full_match(end_station_id, '[0-9]+')
    AND TRY_CAST(end_station_id AS BIGINT) IS NOT NULL),
u AS (SELECT DISTINCT a, b FROM (SELECT a, b FROM e UNION ALL SELECT b, a FROM e)),
reach(node, seen) AS (
  SELECT DISTINCT a, a FROM u
  UNION
  SELECT u.b, reach.seen FROM reach JOIN u ON u.a = reach.node)
SELECT node AS station_id, min(seen) AS component_id FROM reach GROUP BY 1
"""
