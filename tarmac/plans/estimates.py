"""Approximate traffic figures: distinct aircraft, duration quantiles, heavy
routes and sample-based totals. Each states its error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.time import utc_date
from tarmac.operators.dedup import distinct_flights
from tarmac.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, frequent_items
from tarmac.sources.tables import read_raw


def approx_distinct_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct aircraft (non-NULL ``icao24``) arriving per airport
    and UTC day, from an HLL sketch per group: about 1% relative error,
    exact for small counts."""
    raw = read_raw(spark, source_dir, "bronze_arrivals")
    return raw.groupBy("location", utc_date(F.col("lastSeen")).alias("date")).agg(
        approx_distinct("icao24").cast("bigint").alias("aircraft_estimate")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile duration
    of distinct arrivals per airport (rank error about 0.01% of n)."""
    flights = distinct_flights(read_raw(spark, source_dir, "bronze_arrivals"), columns=())
    agg = flights.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        approx_quantiles(F.col("lastSeen") - F.col("firstSeen"), QUANTILES).alias("_q"),
    )
    return agg.select("location", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# At most 133 routes can hold 0.75% of all rows each.
HEAVY_SHARE = 0.0075
HEAVY_ROUTES = 200


def approx_heavy_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes holding at least 1% of raw departure rows with known airports,
    from a one-pass frequent-items sketch. Estimates are off by far less than
    0.25% of the N rows; routes are reported when the estimate reaches 0.75%
    of N, so every route of 1% or more is in and none under 0.5% is."""
    raw = read_raw(spark, source_dir, "bronze_departures")
    known = (
        F.col("estDepartureAirport").isNotNull() & (F.col("estDepartureAirport") != "")
        & F.col("estArrivalAirport").isNotNull() & (F.col("estArrivalAirport") != "")
    )
    route = F.struct(F.col("estDepartureAirport").alias("origin"), F.col("estArrivalAirport").alias("destination"))
    found = frequent_items(raw.where(known).select(F.to_json(route).alias("route")), "route", HEAVY_ROUTES)
    found = found.withColumn("route", F.from_json("item", "origin string, destination string"))
    return found.where(F.col("count") >= F.col("n") * HEAVY_SHARE).select(
        "route.origin", "route.destination", F.col("count").alias("est_count"), (F.col("count") / F.col("n")).alias("share")
    )


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7


def sampled_traffic_estimate(
    spark: SparkSession, source_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Per-airport raw arrival totals estimated from a Bernoulli sample:
    kept rows divided by the fraction. The standard error is
    sqrt(T (1 - f) / f) for an airport with T rows."""
    sample = bernoulli_sample(read_raw(spark, source_dir, "bronze_arrivals"), fraction, seed)
    return sample.groupBy("location").agg(F.count(F.lit(1)).alias("sample_rows")).withColumn(
        "estimate", F.col("sample_rows") / F.lit(float(fraction))
    )
