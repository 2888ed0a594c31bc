"""Gold loads from a folder of raw tables, and the reports over them.

``build_gold_once`` rebuilds gold from whole raw tables in one load, the way
a first run fills empty tables. ``gold_in_two_loads`` replays history as two
loads split at the family's high-water mark, which exercises the upsert:
keys seen again are updated and re-stamped only when a value changed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.control import read_mark
from tarmac.plans.gold import load_gold, rebuild_gold, stage_raw_flights, start_empty
from tarmac.plans.lake import Lake
from tarmac.plans.reports import publish_reports
from tarmac.plans.silver import CLEANERS, clean_whole_feed
from tarmac.sources.tables import read_raw

# Default load times for replays: fixed so that reruns give equal stamps.
FIRST_LOAD_AT = datetime(2026, 1, 1, tzinfo=timezone.utc)
SECOND_LOAD_AT = datetime(2026, 1, 2, tzinfo=timezone.utc)

RAW_TABLE = {
    "weather_hourly": "bronze_weather_hourly",
    "weather_daily": "bronze_weather_daily",
    "departures": "bronze_departures",
    "arrivals": "bronze_arrivals",
}
FAMILY_OF = {"weather_hourly": "weather", "weather_daily": "weather", "departures": "flights", "arrivals": "flights"}


def build_gold_once(
    spark: SparkSession, source_dir: str, feeds=tuple(RAW_TABLE), now: datetime | None = None, lake: Lake | None = None
) -> Lake:
    """Fill the gold tables of ``feeds`` in a fresh lake from whole raw
    tables, one load each (one write per table).

    The tables are independent, so their jobs are submitted together from
    a few threads and share the cluster instead of running one by one."""
    lake = lake or Lake.fresh(spark, "gold")

    def load(feed: str) -> None:
        rebuild_gold(lake, feed, clean_whole_feed(feed, read_raw(spark, source_dir, RAW_TABLE[feed])), now=now)

    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        for done in [pool.submit(load, feed) for feed in feeds]:
            done.result()
    return lake


def _report(spark: SparkSession, source_dir: str, view: str, feeds) -> DataFrame:
    lake = build_gold_once(spark, source_dir, feeds)
    publish_reports(spark, lake.database, [view])
    return spark.table(f"{lake.database}.{view}")


def airport_traffic_by_hour_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gold weather hour beside that hour's arrival and departure
    counts and mean durations at the same site (a published view)."""
    return _report(spark, source_dir, "airport_traffic_by_hour", ["weather_hourly", "arrivals", "departures"])


def airport_traffic_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gold weather day beside counts, mean durations and mean
    estimated distances of arrivals and departures (a published view)."""
    return _report(spark, source_dir, "airport_traffic_daily", ["weather_daily", "arrivals", "departures"])


def arrivals_by_hour_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold arrivals per site and hour of first-seen time."""
    return _report(spark, source_dir, "arrivals_by_hour", ["arrivals"])


def departures_by_hour_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold departures per site and hour of first-seen time."""
    return _report(spark, source_dir, "departures_by_hour", ["departures"])


def arrivals_by_day_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold arrivals per site and UTC date of last-seen time."""
    return _report(spark, source_dir, "arrivals_by_day", ["arrivals"])


def departures_by_day_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold departures per site and UTC date of last-seen time."""
    return _report(spark, source_dir, "departures_by_day", ["departures"])


def gold_arrivals_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of gold arrivals after one load of all raw arrivals."""
    lake = build_gold_once(spark, source_dir, ["arrivals"])
    return spark.table(lake.gold_table("arrivals")).agg(F.count(F.lit(1)).alias("n_rows"))


def staged_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw departure row, staged with duration and distance."""
    return stage_raw_flights(read_raw(spark, source_dir, "bronze_departures"), "departure")


def staged_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw arrival row, staged with duration and distance."""
    return stage_raw_flights(read_raw(spark, source_dir, "bronze_arrivals"), "arrival")


def gold_in_two_loads(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    now1: datetime = FIRST_LOAD_AT,
    now2: datetime = SECOND_LOAD_AT,
    strict: bool = False,
) -> DataFrame:
    """Load ``feed`` into empty gold as two batches: raw rows landed up to
    the family's mark at ``now1``, the rest at ``now2``. Each batch is
    cleaned as silver on its own. Returns the table after both loads."""
    lake = Lake.fresh(spark, "gold2")
    start_empty(lake, [feed])
    raw = read_raw(spark, source_dir, RAW_TABLE[feed])
    mark = read_mark(read_raw(spark, source_dir, "metadata_table"), FAMILY_OF[feed])
    cleaner, _ = CLEANERS[feed]
    # Each batch is deduplicated on the gold key by its cleaner.
    first = cleaner(raw.where(F.col("_ingested_at") <= F.lit(mark)))
    second = cleaner(raw.where(F.col("_ingested_at") > F.lit(mark)))
    load_gold(lake, feed, first, now=now1, strict=strict, source_unique=True)
    return load_gold(lake, feed, second, now=now2, strict=strict, source_unique=True)


def gold_weather_hourly_two_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly weather upserted in two loads, null-safe change test."""
    return gold_in_two_loads(spark, source_dir, "weather_hourly")


def gold_weather_hourly_two_loads_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly weather upserted in two loads with the literal change test."""
    return gold_in_two_loads(spark, source_dir, "weather_hourly", strict=True)


def gold_weather_daily_two_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather upserted in two loads, keyed by site and UTC date."""
    return gold_in_two_loads(spark, source_dir, "weather_daily")


def gold_departures_two_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures upserted in two loads, keyed by callsign and airport."""
    return gold_in_two_loads(spark, source_dir, "departures")


def gold_arrivals_two_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals upserted in two loads, keyed by callsign and airport."""
    return gold_in_two_loads(spark, source_dir, "arrivals")
