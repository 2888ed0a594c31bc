"""The route network between estimated airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.dedup import distinct_flights
from tarmac.operators.graph import connected_components, pagerank
from tarmac.sources.tables import read_raw


def _known(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def airport_network_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of airports over distinct departures between
    two different estimated airports, weighted by flight count."""
    flights = distinct_flights(
        read_raw(spark, source_dir, "bronze_departures"), columns=["estDepartureAirport", "estArrivalAirport"]
    )
    edges = flights.where(
        _known("estDepartureAirport") & _known("estArrivalAirport")
        & (F.col("estDepartureAirport") != F.col("estArrivalAirport"))
    ).groupBy(F.col("estDepartureAirport").alias("src"), F.col("estArrivalAirport").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    return pagerank(edges).select(F.col("node").alias("icao"), "rank")


def airport_connected_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected parts of the undirected route network over every raw flight
    row with two known airports; each airport is labelled with the least
    code of its part and the part's size."""
    rows = [
        read_raw(spark, source_dir, t).where(_known("estDepartureAirport") & _known("estArrivalAirport"))
        .select(F.col("estDepartureAirport").alias("u"), F.col("estArrivalAirport").alias("v"))
        for t in ("bronze_departures", "bronze_arrivals")
    ]
    edges = rows[0].union(rows[1]).distinct()
    nodes = edges.select(F.col("u").alias("node")).union(edges.select(F.col("v").alias("node"))).distinct()
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("icao"), F.col("label").alias("component"), "component_size"
    )
