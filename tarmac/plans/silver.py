"""Raw ("bronze") to cleaned ("silver") for the four feeds.

Each cleaner keeps the newest row per dedup key (the fetch with the greatest
``_ingested_at``, then a total order for ties), casts and fills measures, and
returns the silver schema. With ``per`` it does so for each value of these
further columns and returns them too. ``run_silver_family`` reads only rows newer than
the family's high-water mark, appends both feeds and then advances the mark.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions.numeric import double_in_decimal_range_or_zero
from tarmac.functions.time import interval_end
from tarmac.operators.cleaning import cast_decimals, fill_unknown, fill_zero, parse_timestamps
from tarmac.operators.dedup import newest_row
from tarmac.operators.sketches import frequent_items
from tarmac.session import EPOCH
from tarmac.sources.catalog import path_exists
from tarmac.sources.sinks import append_partitioned, append_run, appended_before, read_appended

HOURLY_DECIMALS = ["temperature_2m", "rain", "showers", "snowfall", "wind_speed_10m", "wind_direction_10m"]
HOURLY_DOUBLES = ["relative_humidity_2m", "cloud_cover", "visibility"]
DAILY_DECIMALS = [
    "temperature_2m_max", "temperature_2m_min", "rain_sum", "showers_sum", "snowfall_sum", "wind_speed_10m_max",
]
FLIGHT_TEXT = ["estArrivalAirport", "estDepartureAirport", "icao24"]
FLIGHT_NUMBERS = [
    "arrivalAirportCandidatesCount",
    "departureAirportCandidatesCount",
    "estArrivalAirportHorizDistance",
    "estArrivalAirportVertDistance",
    "estDepartureAirportHorizDistance",
    "estDepartureAirportVertDistance",
]
FLIGHT_TIMES = ["date_fs", "date_ls"]
FLIGHT_KEY = ["callsign", "location"]
WEATHER_KEY = ["location", "date"]


def since_mark(raw: DataFrame, mark: datetime) -> DataFrame:
    """Rows landed after a high-water mark. The bound is a literal, so it
    reaches the Parquet scan as a pushed filter."""
    return raw.where(F.col("_ingested_at") > F.lit(mark))


def clean_weather_hourly(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Newest row per site and hour; six measures to DECIMAL(10,2); in all
    nine, NULL, NaN and values outside DECIMAL(10,2) become 0 (the other
    three stay DOUBLE); ``date`` becomes ``interval_start`` and a one-hour
    ``interval_end`` is added."""
    return (
        newest_row(raw, [*per, *WEATHER_KEY])
        .transform(cast_decimals, HOURLY_DECIMALS)
        .transform(fill_zero, HOURLY_DECIMALS)
        .withColumns({c: double_in_decimal_range_or_zero(F.col(c)) for c in HOURLY_DOUBLES})
        .withColumnRenamed("date", "interval_start")
        .withColumn("interval_end", interval_end(F.col("interval_start")))
        .select(*S.SILVER_WEATHER_HOURLY.fieldNames(), *per)
    )


def clean_weather_daily(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Newest row per site and day; six measures to DECIMAL(10,2) and
    zero-filled; sunrise and sunset pass through unfilled."""
    return (
        newest_row(raw, [*per, *WEATHER_KEY])
        .transform(cast_decimals, DAILY_DECIMALS)
        .transform(fill_zero, DAILY_DECIMALS)
        .select(*S.SILVER_WEATHER_DAILY.fieldNames(), *per)
    )


def clean_flights_rows(raw: DataFrame) -> DataFrame:
    """Row-wise flight cleaning without dedup: parse the two time strings,
    fill unknown airports and aircraft, zero-fill distances and counts."""
    return (
        raw.transform(parse_timestamps, FLIGHT_TIMES)
        .transform(fill_unknown, FLIGHT_TEXT)
        .transform(fill_zero, FLIGHT_NUMBERS)
    )


def clean_flights(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Newest row per exact (callsign, location), NULL callsigns of a site
    forming one group: greatest ``_ingested_at``, then ``firstSeen``, then
    ``lastSeen``, then the whole row. Then row-wise cleaning."""
    return clean_flights_rows(_newest_flights(raw, per)).select(*S.SILVER_FLIGHTS.fieldNames(), *per)


def _newest_flights(raw: DataFrame, per: Sequence[str]) -> DataFrame:
    """The rows come out with those of a key side by side, ordered by the last of
    ``per``."""
    return newest_row(raw, [*per[:-1], *FLIGHT_KEY, *per[-1:]], then=["firstSeen", "lastSeen"])


def gather_flights(raw: DataFrame, per: Sequence[str], most_rows: int = 100_000) -> DataFrame:
    """The rows that :func:`clean_flights` picks from, with all rows of a
    (callsign, location) in one partition. Cleaning them per ``per`` and then
    comparing the picks of a key takes no further shuffle.

    Keys with more than ``most_rows`` rows, such as the missing callsigns of a
    hub, bring only their picks. The thousand most frequent keys are looked at,
    so any other key has at most a thousandth of all rows."""
    key = F.xxhash64(*FLIGHT_KEY)
    frequent = frequent_items(raw.select(key.alias("key")), "key", 1000).where(F.col("count") > most_rows)
    busy = [r["item"] for r in frequent.collect()]
    if busy:
        raw = raw.where(~key.isin(busy)).unionByName(_newest_flights(raw.where(key.isin(busy)), per))
    return raw.repartition(*FLIGHT_KEY)


def newest_flight_fetches(raw: DataFrame, most_keys: int = 1_000_000) -> DataFrame:
    """Only the rows of each (callsign, location)'s newest fetch, from which
    :func:`clean_flights` takes its pick. Of a whole feed it then sorts few rows.

    The newest fetches go to every task; with more than ``most_keys`` of them all
    rows are returned."""
    newest = raw.groupBy(*FLIGHT_KEY).agg(F.max("_ingested_at").alias("_ingested_at"))
    if newest.count() > most_keys:
        return raw
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"newest.{c}")) for c in [*FLIGHT_KEY, "_ingested_at"]]
    return raw.alias("rows").join(F.broadcast(newest.alias("newest")), reduce(lambda a, b: a & b, same), "left_semi")


def clean_whole_feed(feed: str, raw: DataFrame) -> DataFrame:
    """The cleaned rows of a feed's whole history."""
    return CLEANERS[feed][0](newest_flight_fetches(raw) if feed in FAMILIES["flights"] else raw)


CLEANERS = {
    "weather_hourly": (clean_weather_hourly, S.SILVER_WEATHER_HOURLY),
    "weather_daily": (clean_weather_daily, S.SILVER_WEATHER_DAILY),
    "departures": (clean_flights, S.SILVER_FLIGHTS),
    "arrivals": (clean_flights, S.SILVER_FLIGHTS),
}
FAMILIES = {
    "weather": ["weather_hourly", "weather_daily"],
    "flights": ["departures", "arrivals"],
}


def run_silver_family(lake, family: str, raw: dict[str, DataFrame], mark: datetime) -> datetime | None:
    """Clean and append both feeds of a source family from rows newer than
    ``mark``. Returns the newest ``_ingested_at`` read (the next mark), or
    None for an empty batch. Writes data first; the caller moves the mark
    last, so a crash in between only re-appends a batch that the next
    dedup absorbs."""
    newest = None
    for feed in FAMILIES[family]:
        batch = since_mark(raw[feed], mark)
        top = batch.agg(F.max("_ingested_at")).first()[0]
        if top is None:
            continue
        cleaner, schema = CLEANERS[feed]
        append_partitioned(cleaner(batch), lake.silver(feed), schema)
        newest = top if newest is None else max(newest, top)
    return newest


SILVER_DAY = {"weather_hourly": "interval_start", "weather_daily": "date", "departures": "date_fs", "arrivals": "date_fs"}
REPLACED = S.struct(("run", S.TS), ("first_day", S.DATE), ("last_day", S.DATE))


def replace_silver_range(lake, feed: str, rows: DataFrame, first_day: date, last_day: date, at: datetime) -> None:
    """Append ``rows`` as the silver of a range of event days. What earlier runs
    appended for these days no longer counts: the range is noted, and
    ``read_silver`` leaves such rows out, so no file is rewritten."""
    append_run(rows, lake.silver(feed), CLEANERS[feed][1], at)
    lake.spark.createDataFrame([(at, first_day, last_day)], REPLACED).write.mode("append").parquet(lake.path("control", "silver_replaced", feed))


def read_silver(lake, feed: str, after: datetime = EPOCH) -> DataFrame:
    """The silver rows that runs after a point in time appended and no later run
    replaced."""
    noted = lake.path("control", "silver_replaced", feed)
    ranges = lake.spark.read.schema(REPLACED).parquet(noted).collect() if path_exists(lake.spark, noted) else []
    day = F.to_date(SILVER_DAY[feed])
    replaced = F.lit(False)
    for r in ranges:
        replaced = replaced | appended_before(r.run) & F.coalesce(day.between(F.lit(r.first_day), F.lit(r.last_day)), F.lit(False))
    return read_appended(lake.spark, lake.silver(feed), CLEANERS[feed][1], after, ~replaced)
