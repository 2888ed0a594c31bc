"""Gold history and event-date backfills.

``gold_arrivals_history`` keeps one gold row per flight (callsign, airport
and start time) instead of one per callsign and airport, so a daily flight
keeps its history. ``backfill_event_window`` rebuilds silver and gold for a
range of event dates after a fix, leaving marks and other rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions.numeric import epoch_duration_seconds, round_distance, slant_distance
from tarmac.functions.time import FLIGHT_TIME_FORMAT, utc_date
from tarmac.operators.dedup import latest_per_key, whole_row_desc
from tarmac.operators.upsert import upsert
from tarmac.plans.gold import GOLD_SPECS, gold_source
from tarmac.plans.lake import Lake
from tarmac.plans.loads import FIRST_LOAD_AT, RAW_TABLE, build_gold_once
from tarmac.plans.payload_audit import GOLD_KEY
from tarmac.plans.silver import CLEANERS, clean_whole_feed, replace_silver_range
from tarmac.schemas import ddl
from tarmac.sources.catalog import create_namespace, replace_table, write_version
from tarmac.sources.sinks import read_appended
from tarmac.sources.tables import read_raw

# Stamp of the default backfill: after both default loads, for reruns.
BACKFILL_AT = datetime(2026, 1, 3)

def history_schema(direction: str):
    """Gold flight history: one row per (callsign, airport, start time)."""
    word = "Departure" if direction == "departure" else "Arrival"
    return S.struct(
        ("Callsign", S.STR), ("Location", S.STR), (f"{word}Start", S.TS), ("DepartureAirport", S.STR),
        ("DestinationAirport", S.STR), (f"{word}End", S.TS), (f"{word}Time", S.INT), ("EstimatedDistance", S.DEC),
        ("LastModifiedDate", S.TS),
    )


GOLD_ARRIVALS_HISTORY = history_schema("arrival")
GOLD_DEPARTURES_HISTORY = history_schema("departure")
HISTORY_PARTITIONS = ["year", "month"]


def _word(direction: str) -> str:
    return "Departure" if direction == "departure" else "Arrival"


def history_batch(raw: DataFrame, direction: str) -> DataFrame:
    """One row per (callsign, airport, parsed start time) of raw flights:
    the newest fetch, then the greatest ``lastSeen``, then the whole row."""
    word = _word(direction)
    rows = raw.withColumn("_start", F.try_to_timestamp("date_fs", F.lit(FLIGHT_TIME_FORMAT)))
    order = [F.col("_ingested_at").desc_nulls_last(), F.col("lastSeen").desc_nulls_last()] + whole_row_desc(
        raw, skip=["_ingested_at", "lastSeen"]
    )
    best = latest_per_key(rows, ["callsign", "location", "_start"], order)
    return best.select(
        F.col("callsign").alias("Callsign"),
        F.col("location").alias("Location"),
        F.col("_start").alias(f"{word}Start"),
        F.coalesce("estDepartureAirport", F.lit("unknown")).alias("DepartureAirport"),
        F.coalesce("estArrivalAirport", F.lit("unknown")).alias("DestinationAirport"),
        F.try_to_timestamp("date_ls", F.lit(FLIGHT_TIME_FORMAT)).alias(f"{word}End"),
        epoch_duration_seconds(F.col("firstSeen"), F.col("lastSeen")).alias(f"{word}Time"),
        round_distance(slant_distance(F.col("estArrivalAirportHorizDistance"), F.col("estArrivalAirportVertDistance")))
        .alias("EstimatedDistance"),
    )


def _history_table(direction: str) -> str:
    return "departures_history" if direction == "departure" else "arrivals_history"


def _history_location(lake: Lake, direction: str) -> str:
    return lake.path("gold", _history_table(direction), "data")


def create_history_table(lake: Lake, direction: str = "arrival") -> None:
    """Declare a gold history table, partitioned by year and month of the
    start time, if it is missing."""
    spark = lake.spark
    name = lake.gold_table(_history_table(direction))
    create_namespace(spark, lake.database)
    if spark.catalog.tableExists(name):
        return
    cols = ddl(history_schema(direction)) + ", `year` INT, `month` INT"
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (year, month) "
        f"LOCATION '{_history_location(lake, direction)}'"
    )


def load_history(lake: Lake, raw: DataFrame, direction: str, now: datetime | None = None) -> DataFrame:
    """Upsert raw flights of one direction into its gold history table
    (never deleting).

    The table holds one row per flight, so it grows with the raw feed. A key
    includes the start time, so each key lives in one (year, month)
    partition: only the partitions the batch touches are read, merged,
    staged, and then swapped in with a dynamic partition overwrite. The
    staged copy stays until the swap has committed."""
    spark = lake.spark
    word = _word(direction)
    schema = history_schema(direction)
    table = _history_table(direction)
    name = lake.gold_table(table)
    create_history_table(lake, direction)
    batch = history_batch(raw, direction)
    batch = batch.withColumns({"year": F.year(f"{word}Start"), "month": F.month(f"{word}Start")})
    # One row for each month of the batch: as literals they prune the scan.
    touched = F.lit(False)
    for month in batch.select(*HISTORY_PARTITIONS).distinct().collect():
        touched = touched | (F.col("year").eqNullSafe(F.lit(month.year)) & F.col("month").eqNullSafe(F.lit(month.month)))
    in_touched = spark.table(name).where(touched)
    keys = ["Callsign", "Location", f"{word}Start"]
    updates = ["DepartureAirport", "DestinationAirport", f"{word}End", f"{word}Time", "EstimatedDistance"]
    merged = upsert(in_touched, batch, keys, updates, insert_only_cols=HISTORY_PARTITIONS, now=now)
    staged = write_version(merged, lake.path("gold", table, "staging"))
    (
        spark.read.parquet(staged)
        .select(*schema.fieldNames(), *HISTORY_PARTITIONS)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*HISTORY_PARTITIONS).parquet(_history_location(lake, direction))
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).select(*schema.fieldNames())


def load_arrivals_history(lake: Lake, raw: DataFrame, now: datetime | None = None) -> DataFrame:
    """:func:`load_history` for arrivals."""
    return load_history(lake, raw, "arrival", now)


def _history_from_source(spark: SparkSession, source_dir: str, direction: str) -> DataFrame:
    lake = Lake.fresh(spark, "history")
    create_namespace(spark, lake.database)
    # A fresh lake starts from an empty table of its own.
    spark.sql(f"DROP TABLE IF EXISTS {lake.gold_table(_history_table(direction))}")
    table = "bronze_departures" if direction == "departure" else "bronze_arrivals"
    return load_history(lake, read_raw(spark, source_dir, table), direction, now=FIRST_LOAD_AT)


def gold_arrivals_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold arrivals with one row per flight, from one load of all raw
    arrivals into an empty history table."""
    return _history_from_source(spark, source_dir, "arrival")


def gold_departures_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold departures with one row per flight (callsign, airport and start
    time), from one load of all raw departures into an empty history table."""
    return _history_from_source(spark, source_dir, "departure")


def _event_date(feed: str):
    if feed.startswith("weather"):
        return F.to_date("date")
    return utc_date(F.col("firstSeen"))


def _gold_event_date(feed: str):
    return {
        "weather_hourly": F.to_date("IntervalStart"),
        "weather_daily": F.col("Date"),
        "departures": F.to_date("DepartureStart"),
        "arrivals": F.to_date("ArrivalStart"),
    }[feed]


def _matches(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def rows_of_keys(rows: DataFrame, keys: DataFrame, names: Sequence[str], how: str = "left_semi") -> DataFrame:
    """The rows whose key is in ``keys`` (or, with ``left_anti``, is not); NULL
    equals NULL."""
    return rows.alias("rows").join(keys.alias("keys"), _matches("rows", "keys", names), how)


def _raw_of_keys(raw: DataFrame, feed: str, keys: DataFrame) -> DataFrame:
    """Raw rows of gold keys."""
    raw_names, names = GOLD_KEY[feed], GOLD_SPECS[feed].keys
    keyed = raw.withColumn("_day", F.to_date("date")) if feed == "weather_daily" else raw
    return rows_of_keys(keyed, keys.select(*[F.col(n).alias(r) for n, r in zip(names, raw_names)]), raw_names).select(*raw.columns)


def _rebuilt(lake: Lake, feed: str, raw: DataFrame) -> DataFrame:
    """Gold rows made from raw rows, kept as a table: they are read several times,
    but the raw rows are sorted once."""
    rows = gold_source(feed, clean_whole_feed(feed, raw))
    return lake.spark.read.schema(rows.schema).parquet(write_version(rows, lake.path("control", "rebuilt", feed)))


def replace_gold_rows(lake: Lake, feed: str, keys: DataFrame, rows: DataFrame, now: datetime | None = None) -> None:
    """Give gold ``rows`` for ``keys``, insert-only columns included, and remove
    keys without one. Other rows stay as they are, and so does the stamp of a
    row that comes out the same."""
    spec = GOLD_SPECS[feed]
    current = lake.spark.table(lake.gold_table(feed))
    others = rows_of_keys(current, keys, spec.keys, "left_anti")
    still_there = rows_of_keys(rows_of_keys(current, keys, spec.keys), rows, spec.keys)
    merged = upsert(still_there, rows, spec.keys, [*spec.update_cols, *spec.insert_only], now=now, check_unique=False)
    replace_table(lake.spark, lake.gold_table(feed), others.unionByName(merged), spec.schema, lake.gold_root(feed))


def backfill(lake: Lake, raw: dict[str, DataFrame], start: date, end: date, now: datetime | None = None) -> DataFrame:
    """Rebuild silver and gold for event dates ``[start, end]`` after a fix of
    the raw rows.

    Silver gets the range anew, in place of the rows it had there. A gold row is
    rebuilt, insert-only columns included, if it lies in the range or a row from
    the range is now the newest of its key; rows outside stay as they are. Marks
    are not read or moved. Returns per feed the raw rows in the range, the silver
    rows written and the gold keys rebuilt."""
    spark, at = lake.spark, datetime.now(timezone.utc)
    within = lambda day: F.coalesce(day.between(F.lit(start), F.lit(end)), F.lit(False))
    out = []
    for feed, frame in raw.items():
        cleaner, schema = CLEANERS[feed]
        names = GOLD_SPECS[feed].keys
        in_range = frame.where(within(_event_date(feed)))
        replace_silver_range(lake, feed, cleaner(in_range), start, end, at)
        stored = spark.table(lake.gold_table(feed)).where(within(_gold_event_date(feed))).select(*names)
        named = in_range.withColumn("_day", F.to_date("date")) if feed == "weather_daily" else in_range
        seen = named.select(*[F.col(r).alias(n) for r, n in zip(GOLD_KEY[feed], names)])
        fresh = _rebuilt(lake, feed, _raw_of_keys(frame, feed, stored.union(seen).distinct()))
        keys = stored.union(fresh.where(within(_gold_event_date(feed))).select(*names)).distinct().persist()
        try:
            replace_gold_rows(lake, feed, keys, rows_of_keys(fresh, keys, names), now)
            out.append((feed, in_range.count(), read_appended(spark, lake.silver(feed), schema, at - timedelta(microseconds=1)).count(), keys.count()))
        finally:
            keys.unpersist()
    return spark.createDataFrame(out, "feed string, raw_rows bigint, silver_rows bigint, gold_keys bigint")


def backfill_event_window(spark: SparkSession, source_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Build gold from the raw tables, then rebuild the first two event days
    (or ``[start, end]``) as a backfill would after a fix."""
    raw = {feed: read_raw(spark, source_dir, table) for feed, table in RAW_TABLE.items()}
    lake = build_gold_once(spark, source_dir, now=FIRST_LOAD_AT)
    if start is None:
        start = raw["weather_hourly"].agg(F.min(F.to_date("date"))).first()[0]
        end = start if start is None else date.fromordinal(start.toordinal() + 1)
    if start is None:
        return spark.createDataFrame([], "feed string, raw_rows bigint, silver_rows bigint, gold_keys bigint")
    return backfill(lake, raw, start, end, now=BACKFILL_AT)


WITHDRAWN = S.struct(("gold_table", S.STR), ("location", S.STR), ("callsign", S.STR), ("event_time", S.TS), ("action", S.STR), ("restored_from", S.TS))


def withdraw_landings(lake: Lake, raw: dict[str, DataFrame], day: date, now: datetime | None = None) -> DataFrame:
    """Take back everything that landed on a day.

    Its raw rows are set aside. A gold row that came from that day becomes what
    it would be had the day never landed, or goes if nothing else is known of its
    key; the other rows and the marks stay. Lists the rows that were touched."""
    listed = []
    for feed, rows in raw.items():
        on_day = F.to_date("_ingested_at") == F.lit(day)
        rows.where(on_day).write.parquet(lake.quarantine(f"withdrawn/{day}/feed={feed}"))
        rest = rows.where(~on_day)
        named = rows.withColumn("_day", F.to_date("date")) if feed == "weather_daily" else rows
        keys = named.groupBy(*[F.col(r).alias(n) for r, n in zip(GOLD_KEY[feed], GOLD_SPECS[feed].keys)]).agg(
            F.max("_ingested_at").alias("newest"), F.max(F.when(~on_day, F.col("_ingested_at"))).alias("restored_from")
        ).where(F.to_date("newest") == F.lit(day))
        path = write_version(keys, lake.path("control", "withdrawn", feed))
        keys = lake.spark.read.schema(keys.schema).parquet(path)
        names = GOLD_SPECS[feed].keys
        replace_gold_rows(lake, feed, keys.select(*names), _rebuilt(lake, feed, _raw_of_keys(rest, feed, keys)), now)
        weather = feed.startswith("weather")
        listed.append(keys.select(
            F.lit(feed).alias("gold_table"), F.col("Location").alias("location"),
            (F.lit(None) if weather else F.col("Callsign")).cast("string").alias("callsign"),
            (F.col(names[1]) if weather else F.lit(None)).cast("timestamp").alias("event_time"),
            F.when(F.col("restored_from").isNull(), "removed").otherwise("restored").alias("action"), "restored_from",
        ))
    return reduce(DataFrame.unionByName, listed)


def withdraw_fetch_day(spark: SparkSession, source_dir: str, bad_day: date | None = None) -> DataFrame:
    """Build gold from the whole raw tables, then withdraw a day of fetches: by
    default the latest on which every feed landed something."""
    raw = {feed: read_raw(spark, source_dir, table) for feed, table in RAW_TABLE.items()}
    if bad_day is None:
        days = [{r.day for r in rows.select(F.to_date("_ingested_at").alias("day")).distinct().collect()} for rows in raw.values()]
        bad_day = max(set.intersection(*days) - {None}, default=None)
    if bad_day is None:
        return spark.createDataFrame([], WITHDRAWN)
    return withdraw_landings(build_gold_once(spark, source_dir, now=FIRST_LOAD_AT), raw, bad_day, now=BACKFILL_AT)
