"""Declared-schema readers for the raw inputs.

A source folder holds one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of files). Every read applies
the declared schema and returns columns in declared order, so Parquet's
habit of putting partition columns last never leaks into a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas as S
from tarmac.session import prepare

RAW_SCHEMAS: dict[str, T.StructType] = {
    "locations": S.LOCATIONS,
    "airports": S.AIRPORTS,
    "metadata_table": S.CONTROL,
    "landed_payloads": S.LANDED_PAYLOADS,
    "bronze_weather_hourly": S.BRONZE_WEATHER_HOURLY,
    "bronze_weather_daily": S.BRONZE_WEATHER_DAILY,
    "bronze_departures": S.BRONZE_FLIGHTS,
    "bronze_arrivals": S.BRONZE_FLIGHTS,
}


def read_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset against a declared schema, in declared order.

    Every job reads through here, so this is also where the session is
    pinned to the settings the jobs rely on (UTC above all: every date in
    the feeds is a UTC date)."""
    prepare(spark)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from source folder ``root``."""
    return read_path(spark, f"{root.rstrip('/')}/{name}.parquet", RAW_SCHEMAS[name])


def read_config_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a site config kept as one multi-line JSON array of objects."""
    return (
        spark.read.schema(schema).option("multiLine", True).json(path)
        .select(*schema.fieldNames())
    )


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Weather sites: ``name, latitude, longitude``. JSON or Parquet."""
    if path.endswith(".json"):
        return read_config_json(spark, path, S.LOCATIONS)
    return read_path(spark, path, S.LOCATIONS)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Airports: ``name, icao``. JSON or Parquet."""
    if path.endswith(".json"):
        return read_config_json(spark, path, S.AIRPORTS)
    return read_path(spark, path, S.AIRPORTS)


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension only when it is proven small.

    Counts the rows (cheap for a config or control table) and returns the
    frame with a broadcast hint when the count is within ``max_rows``;
    otherwise the frame is returned as is and the join shuffles."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
