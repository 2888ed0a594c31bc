"""Incremental refresh: raw -> silver -> gold.

Every append belongs to a run, and each feed has a mark per step: the last run
whose rows it has taken (``silver_<feed>``, ``gold_<feed>``). So rows count as
new when they were appended, however old the fetch they come from, and a payload
that is taken in late still reaches gold. Which row of a key is the newest is
then decided by the rows themselves, over all runs. The control table's family
marks (``weather``, ``flights``) say how recent the data is.

Every step writes its data first and moves its mark last: a run that stops in
between repeats the step, which changes nothing. One run is active at a time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.operators.dedup import newest_row
from tarmac.plans.control import advance_mark, bootstrap_control, read_mark, set_marks
from tarmac.plans.gold import GOLD_SPECS, create_gold_tables, load_gold, rebuild_gold
from tarmac.plans.ingest import BRONZE_SCHEMA, ingest_feed
from tarmac.plans.lake import Lake
from tarmac.plans.loads import build_gold_once
from tarmac.plans.releases import publish_tables
from tarmac.plans.reports import publish_reports
from tarmac.plans.silver import CLEANERS, FAMILIES, read_silver, run_silver_family, since_mark
from tarmac.session import EPOCH
from tarmac.sources.catalog import create_namespace, latest_version, path_exists, point_table, write_version
from tarmac.sources.payloads import FLIGHT_FEEDS, WEATHER_FEEDS
from tarmac.sources.sinks import append_run, read_appended
from tarmac.sources.tables import read_path, read_raw

SILVER_KEYS = {
    "weather_hourly": ["location", "interval_start"],
    "weather_daily": ["location", "day"],
    "departures": ["callsign", "location"],
    "arrivals": ["callsign", "location"],
}
RAW_OF = {
    "weather_hourly": "bronze_weather_hourly",
    "weather_daily": "bronze_weather_daily",
    "departures": "bronze_departures",
    "arrivals": "bronze_arrivals",
}


def silver_refresh(lake: Lake, family: str, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Move one family from raw to silver past its mark, then advance the
    mark to the newest stamp read. Returns each feed's silver rows of this
    batch."""
    spark = lake.spark
    mark = read_mark(spark.table(lake.control_table), family)
    newest = run_silver_family(lake, family, raw, mark)
    advance_mark(lake, family, newest)
    out = {}
    for feed in FAMILIES[family]:
        schema = CLEANERS[feed][1]
        written = newest is not None and path_exists(spark, lake.silver(feed))  # a feed may have had nothing new so far
        silver = read_path(spark, lake.silver(feed), schema) if written else spark.createDataFrame([], schema)
        out[feed] = since_mark(silver, mark)
    return out


def _silver_from_source(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    lake = Lake.fresh(spark, f"silver-{feed}")
    bootstrap_control(lake, read_raw(spark, source_dir, "metadata_table"))
    family = "weather" if feed in WEATHER_FEEDS else "flights"
    raw = {f: read_raw(spark, source_dir, RAW_OF[f]) for f in FAMILIES[family]}
    return silver_refresh(lake, family, raw)[feed]


def silver_weather_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned hourly weather landed since the weather mark."""
    return _silver_from_source(spark, source_dir, "weather_hourly")


def silver_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned daily weather landed since the weather mark."""
    return _silver_from_source(spark, source_dir, "weather_daily")


def silver_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned departures landed since the flights mark."""
    return _silver_from_source(spark, source_dir, "departures")


def silver_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned arrivals landed since the flights mark."""
    return _silver_from_source(spark, source_dir, "arrivals")


def bootstrap_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Idempotent setup: gold namespace, four typed empty gold tables and the
    control table seeded from the existing control rows. Runs setup twice and
    returns the control table."""
    lake = Lake.fresh(spark, "bootstrap")
    existing = read_raw(spark, source_dir, "metadata_table")
    for _ in range(2):
        create_namespace(spark, lake.database)
        create_gold_tables(lake)
        control = bootstrap_control(lake, existing)
    return control


def watermark_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each family's mark and the raw rows still waiting past it."""
    control = read_raw(spark, source_dir, "metadata_table")
    marks = spark.createDataFrame([(f, None) for f in FAMILIES], S.CONTROL).unionByName(control)
    marks = marks.where(F.col("source_name").isin(*FAMILIES)).groupBy("source_name").agg(
        F.coalesce(F.max("last_processed_date"), F.lit(datetime(1970, 1, 1)).cast("timestamp")).alias("last_processed_date")
    )
    stamps = [
        read_raw(spark, source_dir, RAW_OF[feed]).select(F.lit(family).alias("source_name"), "_ingested_at")
        for family, feeds in FAMILIES.items()
        for feed in feeds
    ]
    landed = stamps[0]
    for s in stamps[1:]:
        landed = landed.unionByName(s)
    # Marks are two rows: broadcasting them keeps the raw side unshuffled.
    pending = landed.join(F.broadcast(marks), "source_name").where(F.col("_ingested_at") > F.col("last_processed_date"))
    counts = pending.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("pending_rows"), F.min("_ingested_at").alias("oldest_pending")
    )
    return marks.join(counts, "source_name", "left").select(
        "source_name", "last_processed_date",
        F.coalesce("pending_rows", F.lit(0)).cast("bigint").alias("pending_rows"), "oldest_pending",
    )


def _payload_log(lake: Lake) -> str:
    return lake.path("control", "ingested_payloads")


def ingest_new_payloads(lake: Lake, payloads: DataFrame, locations: DataFrame, airports: DataFrame, at: datetime | None = None) -> None:
    """Ingest every payload not ingested before, each feed in one write,
    then record the payload ids. A rerun after a crash before the record
    re-appends identical rows, which the silver dedup absorbs."""
    spark = lake.spark
    log_path = _payload_log(lake)
    if path_exists(spark, log_path):
        fresh = payloads.join(spark.read.parquet(log_path), "payload_id", "left_anti")
    else:
        fresh = payloads
    feeds = list(WEATHER_FEEDS) + list(FLIGHT_FEEDS)
    # Independent feeds writing separate tables: submit their jobs together.
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        for done in [pool.submit(ingest_feed, lake, fresh, feed, locations, airports, at) for feed in feeds]:
            done.result()
    fresh.select("payload_id").write.mode("append").parquet(log_path)


def reopen_lake(lake: Lake) -> None:
    """Register the gold and control tables stored under the lake's root at
    their newest versions. A session without the catalog of the one that wrote
    them finds them this way."""
    spark = lake.spark
    create_namespace(spark, lake.database)
    create_namespace(spark, lake.control_database)
    stored = [(lake.gold_table(name), spec.schema, lake.gold_root(name)) for name, spec in GOLD_SPECS.items()]
    for name, schema, root in [*stored, (lake.control_table, S.CONTROL, lake.path("control"))]:
        version = latest_version(spark, root)
        if version:
            point_table(spark, name, schema, version)


def new_raw(lake: Lake, source_dir: str, feed: str, after: datetime = EPOCH) -> DataFrame:
    """Raw rows of ``feed`` that joined the lake after a run. The source's own
    raw table is read where it lies and belongs to the first run."""
    ingested = read_appended(lake.spark, lake.bronze(feed), BRONZE_SCHEMA[feed], after)
    return ingested if after.timestamp() > 0 else read_raw(lake.spark, source_dir, RAW_OF[feed]).unionByName(ingested)


#: The newest row of a key: by fetch, then by the times of the flight.
NEWEST_BY = {"departures": ["date_fs", "date_ls"], "arrivals": ["date_fs", "date_ls"]}


def _newest_silver(lake: Lake, feed: str, batch: DataFrame, start_over: bool = False) -> DataFrame:
    """Fold a silver batch into the table of each key's newest row, and return
    the rows of the batch that are in it: an older fetch never replaces a newer
    one, in whatever order they are taken in. ``start_over`` forgets the rows
    known so far."""
    schema, root = CLEANERS[feed][1], lake.path("control", "newest", feed)
    stored = None if start_over else latest_version(lake.spark, root)
    known = read_path(lake.spark, stored, schema) if stored else lake.spark.createDataFrame([], schema)
    rows = known.withColumn("in_batch", F.lit(False)).unionByName(batch.withColumn("in_batch", F.lit(True)))
    if feed == "weather_daily":
        rows = rows.withColumn("day", F.to_date("date"))
    path = write_version(newest_row(rows, SILVER_KEYS[feed], then=NEWEST_BY.get(feed, [])), root)
    return lake.spark.read.parquet(path).where("in_batch").select(*schema.fieldNames())


def silver_step(lake: Lake, source_dir: str, feed: str, at: datetime) -> datetime | None:
    """Clean the raw rows that are new to silver and append them. Returns the
    newest fetch among them."""
    control = lake.spark.table(lake.control_table)
    raw = new_raw(lake, source_dir, feed, read_mark(control, f"silver_{feed}"))
    newest = raw.agg(F.max("_ingested_at")).first()[0]
    if newest is not None:
        cleaner, schema = CLEANERS[feed]
        append_run(cleaner(raw), lake.silver(feed), schema, at)
    return newest


def gold_step(lake: Lake, feed: str, now: datetime | None = None) -> None:
    """Upsert into gold what is new in silver and newer than what gold has."""
    after = read_mark(lake.spark.table(lake.control_table), f"gold_{feed}")
    batch = read_silver(lake, feed, after)
    if not batch.isEmpty():
        load_gold(lake, feed, _newest_silver(lake, feed, batch), now=now, source_unique=True)


def refresh_lake(lake: Lake, source_dir: str, now: datetime | None = None) -> dict[str, DataFrame]:
    """One full refresh of a lake from a source folder.

    1. ingest landed payloads not ingested before;
    2. per feed: clean what is new and append it to silver;
    3. per feed: upsert what is new in silver into gold;
    4. publish both reports, and all tables together as a release.

    Every step can be rerun: payloads are logged, marks move after the data is
    written, and an upsert replayed changes nothing."""
    at = datetime.now(timezone.utc)
    reopen_lake(lake)
    create_gold_tables(lake)
    bootstrap_control(lake)  # a new lake starts before all data: the source's own marks say nothing about it
    ingest_new_payloads(lake, *(read_raw(lake.spark, source_dir, t) for t in ("landed_payloads", "locations", "airports")), at)
    for family, feeds in FAMILIES.items():
        newest = [silver_step(lake, source_dir, feed, at) for feed in feeds]
        set_marks(lake, {f"silver_{feed}": at for feed, top in zip(feeds, newest) if top} | {family: max(filter(None, newest), default=None)})
        for feed in feeds:
            gold_step(lake, feed, now)
        set_marks(lake, {f"gold_{feed}": at for feed, top in zip(feeds, newest) if top})
    publish_tables(lake, at.date())
    return publish_reports(lake.spark, lake.database)


def refresh_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """All layers from landed payloads to both reports in one restartable
    job; returns the hourly report. Running it twice on the same lake
    gives the same report."""
    lake = Lake.fresh(spark, "refresh")
    views = refresh_lake(lake, source_dir)
    return views["airport_traffic_by_hour"]


def rebuild_lake(lake: Lake, source_dir: str, now: datetime | None = None) -> dict[str, DataFrame]:
    """Rebuild silver, gold and both reports from all raw rows and all landed
    payloads, whatever the marks say. The new silver is appended as a run of its
    own, from which later refreshes go on; the marks move last, and the previous
    gold stays until the new one is written."""
    at = datetime.now(timezone.utc)
    reopen_lake(lake)
    bootstrap_control(lake)
    ingest_new_payloads(lake, *(read_raw(lake.spark, source_dir, t) for t in ("landed_payloads", "locations", "airports")), at)
    marks = {}
    for family, feeds in FAMILIES.items():
        for feed in feeds:
            cleaner, schema = CLEANERS[feed]
            raw = new_raw(lake, source_dir, feed)
            append_run(cleaner(raw), lake.silver(feed), schema, at)
            silver = read_appended(lake.spark, lake.silver(feed), schema, at - timedelta(microseconds=1))
            rebuild_gold(lake, feed, _newest_silver(lake, feed, silver, start_over=True), now=now)
            top = raw.agg(F.max("_ingested_at")).first()[0]
            marks |= {f"silver_{feed}": at, f"gold_{feed}": at, family: max(filter(None, [marks.get(family), top]), default=None)}
    set_marks(lake, marks)
    publish_tables(lake, at.date())
    return publish_reports(lake.spark, lake.database)


def rebuild_full_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hourly report over the whole history, after every layer was built
    anew from all raw rows and all landed payloads."""
    return rebuild_lake(Lake.fresh(spark, "rebuild"), source_dir)["airport_traffic_by_hour"]


#: Tables and reports of a lake, with the time of their newest event.
NEWEST_EVENT = {
    "weather_hourly": "IntervalStart", "weather_daily": "Date", "departures": "DepartureEnd", "arrivals": "ArrivalEnd",
    "airport_traffic_by_hour": "IntervalStart", "airport_traffic_daily": "Date",
}


def inventory(lake: Lake) -> DataFrame:
    """Reopen a stored lake from its root folder and list its tables and
    reports: ``name``, ``kind``, ``n_rows`` and the ``newest`` event."""
    spark = lake.spark
    reopen_lake(lake)
    views = publish_reports(spark, lake.database, ["airport_traffic_by_hour", "airport_traffic_daily"])

    def line(name: str, kind: str, table: str, time: str) -> DataFrame:
        return spark.table(table).agg(F.count(F.lit(1)).alias("n_rows"), F.max(time).cast("timestamp").alias("newest")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "n_rows", "newest"
        )

    found = line("metadata_table", "table", lake.control_table, "last_processed_date")
    for name, time in NEWEST_EVENT.items():
        found = found.unionByName(line(f"gold.{name}", "view" if name in views else "table", lake.gold_table(name), time))
    return found


def lake_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store gold and the control table under one root, then find and list
    everything again under new catalog names, knowing only that root."""
    stored = build_gold_once(spark, source_dir)
    bootstrap_control(stored, read_raw(spark, source_dir, "metadata_table"))
    return inventory(Lake(spark, stored.root, f"{stored.database}_again", f"{stored.control_database}_again"))
