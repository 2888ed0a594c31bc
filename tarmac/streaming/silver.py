"""Raw feeds to latest-row silver tables, as streams.

The newest row per key is kept in Spark's state store as the maximum of a
struct ordered like the batch jobs (newest fetch first, then the tie-breaks);
``update`` mode emits only keys whose best row changed, and each
micro-batch replaces those keys in the result table. An older row arriving
late never wins, and a stop and restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions.numeric import decimal_or_zero, double_in_decimal_range_or_zero
from tarmac.functions.time import FLIGHT_TIME_FORMAT, one_hour
from tarmac.plans.lake import Lake
from tarmac.streaming.tables import BatchVersions, raw_stream, replace_keys, run_available, use_disk_state

FLIGHT_KEY = ["direction", "callsign", "location"]
FLIGHT_OUT = S.struct(
    ("direction", S.STR), ("callsign", S.STR), ("location", S.STR), ("icao24", S.STR),
    ("estDepartureAirport", S.STR), ("estArrivalAirport", S.STR), ("date_fs", S.TS), ("date_ls", S.TS),
    ("duration", S.LONG), ("_ingested_at", S.TS),
)


def _best_row(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the greatest struct of (order columns, then every column in
    table order): newest first, NULL lowest."""
    cols = order + [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(cols)])).alias("_best")
    names = dict(enumerate(cols))
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best._{i}").alias(names[i]) for i in range(len(order), len(cols))]
    )


def _clean_flights(rows: DataFrame) -> DataFrame:
    return rows.select(
        "direction", "callsign", "location", "icao24",
        F.coalesce("estDepartureAirport", F.lit("unknown")).alias("estDepartureAirport"),
        F.coalesce("estArrivalAirport", F.lit("unknown")).alias("estArrivalAirport"),
        F.try_to_timestamp("date_fs", F.lit(FLIGHT_TIME_FORMAT)).alias("date_fs"),
        F.try_to_timestamp("date_ls", F.lit(FLIGHT_TIME_FORMAT)).alias("date_ls"),
        (F.col("lastSeen") - F.col("firstSeen")).alias("duration"),
        "_ingested_at",
    )


def stream_flights_to_silver(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Both raw flight tables read as streams into a cleaned latest-row
    table per (direction, callsign, location). Returns the table."""
    lake = lake or Lake.fresh(spark, "stream-flights")
    use_disk_state(spark)
    dep = raw_stream(spark, source_dir, "bronze_departures", S.BRONZE_FLIGHTS).withColumn("direction", F.lit("departure"))
    arr = raw_stream(spark, source_dir, "bronze_arrivals", S.BRONZE_FLIGHTS).withColumn("direction", F.lit("arrival"))
    rows = dep.unionByName(arr)
    best = _best_row(rows, FLIGHT_KEY, ["_ingested_at", "firstSeen", "lastSeen"])
    table = BatchVersions(spark, lake.path("silver", "stream_flights"), FLIGHT_OUT)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, replace_keys(table.base_for(batch_id), _clean_flights(updates), FLIGHT_KEY))

    run_available(best.writeStream.outputMode("update").foreachBatch(upsert_batch), lake.checkpoint("flights_to_silver"))
    return table.current()


WEATHER_KEY = ["location", "date"]
WEATHER_OUT = S.struct(
    ("location", S.STR), ("interval_start", S.TS), ("interval_end", S.TS), ("temperature_2m", S.DEC),
    ("relative_humidity_2m", S.DBL), ("rain", S.DEC), ("cloud_cover", S.DBL), ("wind_speed_10m", S.DEC),
    ("_ingested_at", S.TS),
)


def _clean_weather(rows: DataFrame) -> DataFrame:
    return rows.select(
        "location",
        F.col("date").alias("interval_start"),
        (F.col("date") + one_hour()).alias("interval_end"),
        decimal_or_zero(F.col("temperature_2m")).alias("temperature_2m"),
        double_in_decimal_range_or_zero(F.col("relative_humidity_2m")).alias("relative_humidity_2m"),
        decimal_or_zero(F.col("rain")).alias("rain"),
        double_in_decimal_range_or_zero(F.col("cloud_cover")).alias("cloud_cover"),
        decimal_or_zero(F.col("wind_speed_10m")).alias("wind_speed_10m"),
        "_ingested_at",
    )


def stream_weather_to_silver(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Raw hourly weather read as a stream into a cleaned table holding the
    newest fetch per (location, hour). Returns the table."""
    lake = lake or Lake.fresh(spark, "stream-weather")
    use_disk_state(spark)
    rows = raw_stream(spark, source_dir, "bronze_weather_hourly", S.BRONZE_WEATHER_HOURLY)
    best = _best_row(rows, WEATHER_KEY, ["_ingested_at"])
    table = BatchVersions(spark, lake.path("silver", "stream_weather_hourly"), WEATHER_OUT)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        cleaned = _clean_weather(updates)
        table.commit(batch_id, replace_keys(table.base_for(batch_id), cleaned, ["location", "interval_start"]))

    run_available(best.writeStream.outputMode("update").foreachBatch(upsert_batch), lake.checkpoint("weather_to_silver"))
    return table.current()


DAILY_OUT = S.struct(
    ("location", S.STR), ("date", S.TS), ("temperature_2m_max", S.DEC), ("temperature_2m_min", S.DEC),
    ("sunrise", S.DBL), ("sunset", S.DBL), ("rain_sum", S.DEC), ("showers_sum", S.DEC), ("snowfall_sum", S.DEC),
    ("wind_speed_10m_max", S.DEC), ("_ingested_at", S.TS),
)
_DAILY_DECIMALS = ["temperature_2m_max", "temperature_2m_min", "rain_sum", "showers_sum", "snowfall_sum", "wind_speed_10m_max"]


def stream_weather_daily_to_silver(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Raw daily weather read as a stream into a cleaned table holding the
    newest fetch per (location, day): six measures as DECIMAL(10,2) with
    NULL, NaN and out-of-range values as 0, sunrise and sunset unchanged.
    Returns the table."""
    lake = lake or Lake.fresh(spark, "stream-weather-daily")
    use_disk_state(spark)
    rows = raw_stream(spark, source_dir, "bronze_weather_daily", S.BRONZE_WEATHER_DAILY)
    best = _best_row(rows, WEATHER_KEY, ["_ingested_at"])
    table = BatchVersions(spark, lake.path("silver", "stream_weather_daily"), DAILY_OUT)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        cleaned = updates.select(
            "location", "date", *[decimal_or_zero(F.col(c)).alias(c) for c in _DAILY_DECIMALS[:2]],
            "sunrise", "sunset", *[decimal_or_zero(F.col(c)).alias(c) for c in _DAILY_DECIMALS[2:]], "_ingested_at",
        )
        table.commit(batch_id, replace_keys(table.base_for(batch_id), cleaned, WEATHER_KEY))

    run_available(best.writeStream.outputMode("update").foreachBatch(upsert_batch), lake.checkpoint("weather_daily_to_silver"))
    return table.current()
