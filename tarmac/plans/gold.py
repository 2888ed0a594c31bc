"""Silver to gold: staging, conforming and upserting the four gold tables.

Gold tables hold one row per business key with an audit stamp
``LastModifiedDate`` that moves only when a tracked value really changes.
A load reads the current table, merges a cleaned batch into it and writes
the result as a new version (the previous version stays until then).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas as S
from tarmac.functions.numeric import duration_seconds, epoch_duration_seconds, round_distance, slant_distance
from tarmac.operators.dedup import newest_row
from tarmac.operators.upsert import assert_unique_keys, upsert
from tarmac.plans.silver import clean_flights_rows
from tarmac.sources.catalog import create_namespace, create_table_if_missing, point_table, replace_table, write_version


def stage_flights(df: DataFrame, direction: str) -> DataFrame:
    """Staged flight rows: seven cleaned columns, the duration in seconds
    (``DepartureTime`` or ``ArrivalTime``) and ``estDistance``, the slant
    distance from the *arrival* airport for both directions.

    The duration comes from the epoch fields when the frame has them, else
    from the parsed first-seen and last-seen times."""
    word = "Departure" if direction == "departure" else "Arrival"
    if "firstSeen" in df.columns:
        duration = epoch_duration_seconds(F.col("firstSeen"), F.col("lastSeen"))
    else:
        duration = duration_seconds(F.col("date_fs"), F.col("date_ls"))
    return df.select(
        "callsign", "location", "estArrivalAirport", "estDepartureAirport", "icao24", "date_fs", "date_ls",
        duration.alias(f"{word}Time"),
        slant_distance(F.col("estArrivalAirportHorizDistance"), F.col("estArrivalAirportVertDistance")).alias("estDistance"),
    )


def stage_raw_flights(raw: DataFrame, direction: str) -> DataFrame:
    """One staged row per raw flight row, repeats included."""
    return stage_flights(clean_flights_rows(raw), direction)


def conform_flights(silver: DataFrame, direction: str, keep: Sequence[str] = ()) -> DataFrame:
    """Silver flights under gold names and types (no stamp)."""
    word = "Departure" if direction == "departure" else "Arrival"
    return silver.select(
        F.col("callsign").alias("Callsign"),
        F.col("location").alias("Location"),
        F.col("estDepartureAirport").alias("DepartureAirport"),
        F.col("estArrivalAirport").alias("DestinationAirport"),
        F.col("date_fs").alias(f"{word}Start"),
        F.col("date_ls").alias(f"{word}End"),
        duration_seconds(F.col("date_fs"), F.col("date_ls")).alias(f"{word}Time"),
        round_distance(
            slant_distance(F.col("estArrivalAirportHorizDistance"), F.col("estArrivalAirportVertDistance"))
        ).alias("EstimatedDistance"),
        *keep,
    )


# Silver hourly column -> gold column, for the measures.
HOURLY_MEASURES = {
    "TemperatureCelcius": "temperature_2m",
    "RelativeHumidity": "relative_humidity_2m",
    "Rain": "rain",
    "Showers": "showers",
    "Snowfall": "snowfall",
    "CloudCover": "cloud_cover",
    "Visibility": "visibility",
    "WindSpeed": "wind_speed_10m",
}
DAILY_MEASURES = {
    "MaxTemperatureCelcius": "temperature_2m_max",
    "MinTemperatureCelcius": "temperature_2m_min",
    "RainSum": "rain_sum",
    "ShowersSum": "showers_sum",
    "SnowfallSum": "snowfall_sum",
    "MaxWindSpeed": "wind_speed_10m_max",
}


def _gold_cast(schema: T.StructType, name: str, c: Column) -> Column:
    return c.try_cast(schema[name].dataType).alias(name)


def conform_weather_hourly(silver: DataFrame, keep_raw: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Silver hourly weather under gold names and types (no stamp). Casting
    a double to INT truncates toward zero. With ``keep_raw`` the silver value
    of each measure is kept as ``_raw_<GoldName>`` for the literal change
    test."""
    g = S.GOLD_WEATHER_HOURLY
    cols = [
        F.col("location").alias("Location"),
        F.col("interval_start").alias("IntervalStart"),
        F.col("interval_end").alias("IntervalEnd"),
        *[_gold_cast(g, gold, F.col(src)) for gold, src in HOURLY_MEASURES.items()],
        _gold_cast(g, "WindDirection", F.col("wind_direction_10m")),
    ]
    if keep_raw:
        cols += [F.col(src).alias(f"_raw_{gold}") for gold, src in HOURLY_MEASURES.items()]
    return silver.select(*cols, *keep)


def conform_weather_daily(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver daily weather under gold names; the key is the UTC date."""
    g = S.GOLD_WEATHER_DAILY
    return silver.select(
        F.col("location").alias("Location"),
        F.to_date("date").alias("Date"),
        *[_gold_cast(g, gold, F.col(src)) for gold, src in DAILY_MEASURES.items()],
        *keep,
    )


@dataclass(frozen=True)
class GoldSpec:
    """How one gold table is keyed and merged."""

    table: str
    schema: T.StructType
    keys: list[str]
    update_cols: list[str]
    insert_only: list[str] = field(default_factory=list)


def _flight_spec(direction: str) -> GoldSpec:
    word = "Departure" if direction == "departure" else "Arrival"
    return GoldSpec(
        table="departures" if direction == "departure" else "arrivals",
        schema=S.gold_flights(direction),
        keys=["Callsign", "Location"],
        update_cols=["DestinationAirport", f"{word}Start", f"{word}End", f"{word}Time", "EstimatedDistance"],
        insert_only=["DepartureAirport"],
    )


GOLD_SPECS = {
    "weather_hourly": GoldSpec(
        "weather_hourly", S.GOLD_WEATHER_HOURLY, ["Location", "IntervalStart"],
        list(HOURLY_MEASURES), ["IntervalEnd", "WindDirection"],
    ),
    "weather_daily": GoldSpec(
        "weather_daily", S.GOLD_WEATHER_DAILY, ["Location", "Date"], list(DAILY_MEASURES),
    ),
    "departures": _flight_spec("departure"),
    "arrivals": _flight_spec("arrival"),
}


def conform_for(feed: str, silver: DataFrame, keep_raw: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Silver rows under gold names and types, and the columns ``keep``."""
    if feed == "weather_hourly":
        return conform_weather_hourly(silver, keep_raw, keep)
    if feed == "weather_daily":
        return conform_weather_daily(silver, keep)
    return conform_flights(silver, "departure" if feed == "departures" else "arrival", keep)


def create_gold_tables(lake, feeds: Iterable[str] = tuple(GOLD_SPECS)) -> None:
    """Create the gold namespace and the typed, empty tables of ``feeds`` if
    they are missing."""
    create_namespace(lake.spark, lake.database)
    for name in feeds:
        spec = GOLD_SPECS[name]
        create_table_if_missing(lake.spark, lake.gold_table(name), spec.schema, lake.gold_root(name))


def gold_source(feed: str, silver_batch: DataFrame, keep_raw: bool = False, per: Sequence[str] = ()) -> DataFrame:
    """A silver batch as a merge source for gold table ``feed``: one row per
    gold key, or per gold key and values of the columns ``per``. Only daily weather needs a further dedup, because its gold key
    is the UTC date of the silver timestamp."""
    if feed == "weather_daily":
        with_day = silver_batch.withColumn("_day", F.to_date("date"))
        silver_batch = newest_row(with_day, [*per, "location", "_day"]).drop("_day")
    return conform_for(feed, silver_batch, keep_raw, per)


def load_gold(
    lake,
    feed: str,
    silver_batch: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
    source_unique: bool = False,
) -> DataFrame:
    """Upsert one cleaned batch into gold table ``feed`` and return the new
    table.

    A merge source with repeated keys is rejected, unless the caller states
    that it was deduplicated on the gold key (``source_unique``). Into an
    empty table every row is inserted, stamped ``now``, without a join.

    ``strict`` restores the literal change test: a value counts as changed
    only when old and new are both non-NULL and differ, comparing the new
    value before it is cast to the gold type."""
    spec = GOLD_SPECS[feed]
    name = lake.gold_table(feed)
    create_gold_tables(lake, [feed])
    source = gold_source(feed, silver_batch, keep_raw=strict)
    target = lake.spark.table(name)
    if target.isEmpty():
        if not source_unique:
            assert_unique_keys(source, spec.keys)
        stamp = F.current_timestamp() if now is None else F.lit(now)
        merged = source.withColumn(spec.schema.fieldNames()[-1], stamp)
    else:
        raw = {c: f"_raw_{c}" for c in spec.update_cols} if strict else None
        merged = upsert(
            target, source, spec.keys, spec.update_cols, spec.insert_only, now=now, raw_compare=raw,
            check_unique=not source_unique,
        )
    return replace_table(lake.spark, name, merged, spec.schema, lake.gold_root(feed))


def rebuild_gold(lake, feed: str, silver: DataFrame, now: datetime | None = None) -> DataFrame:
    """Replace gold table ``feed`` with one load of a whole cleaned table:
    every key inserted and stamped ``now`` (what an upsert into an empty
    table gives), written as a single new version."""
    spec = GOLD_SPECS[feed]
    create_namespace(lake.spark, lake.database)
    stamp = F.current_timestamp() if now is None else F.lit(now)
    rows = gold_source(feed, silver).withColumn(spec.schema.fieldNames()[-1], stamp)
    return replace_table(lake.spark, lake.gold_table(feed), rows, spec.schema, lake.gold_root(feed))


def start_empty(lake, feeds=None) -> None:
    """Point gold tables (all four, or ``feeds``) at new empty versions
    inside ``lake``.

    For a run that must start from empty gold (a rebuild, a test). Other
    lakes' files are not touched; only the catalog entries move."""
    create_namespace(lake.spark, lake.database)
    for name, spec in GOLD_SPECS.items():
        if feeds is not None and name not in feeds:
            continue
        path = write_version(lake.spark.createDataFrame([], spec.schema), lake.gold_root(name))
        point_table(lake.spark, lake.gold_table(name), spec.schema, path)
