"""Traffic counts and alerts kept up to date from raw flight streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.plans.lake import Lake
from tarmac.sources.catalog import path_exists
from tarmac.streaming.tables import BatchVersions, raw_stream, replace_keys, run_available, use_disk_state

COUNTS = S.struct(("location", S.STR), ("window_start", S.TS), ("window_end", S.TS), ("arrivals", S.LONG))
# One row per flight: its best fetch so far, the landing hour of that fetch,
# and what it was before the micro-batch that last changed it.
FLIGHTS = S.struct(
    ("location", S.STR), ("icao24", S.STR), ("firstSeen", S.LONG),
    ("ing", S.TS), ("last_seen", S.LONG), ("hour", S.TS),
    ("prev_ing", S.TS), ("prev_last_seen", S.LONG), ("prev_hour", S.TS),
    ("batch", S.LONG), ("fs_day", S.DATE),
)
IDENTITY = ["location", "icao24", "firstSeen"]


def _best_in_batch(rows: DataFrame) -> DataFrame:
    """Per flight in one micro-batch: the newest fetch, then the greatest
    ``lastSeen`` (a partial aggregation before the shuffle)."""
    best = F.max(F.struct("_ingested_at", "lastSeen")).alias("b")
    return rows.groupBy(*IDENTITY).agg(best).select(
        *IDENTITY,
        F.col("b._ingested_at").alias("b_ing"),
        F.col("b.lastSeen").alias("b_last"),
        F.date_trunc("hour", F.timestamp_seconds("b.lastSeen")).alias("b_hour"),
        F.to_date(F.timestamp_seconds("firstSeen")).alias("fs_day"),
    )


def _apply_batch(spark: SparkSession, lake: Lake, counts: BatchVersions, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of raw arrivals into the per-flight table and the
    hourly counts.

    Only the first-seen days the batch touches are read and rewritten. A
    flight row changed by batch ``b`` keeps its values from before ``b``,
    so if ``b`` is replayed after a crash (before or after the flight table
    was rewritten) the same deltas come out and the counts of version ``b``
    are rebuilt from the version before it: nothing counts twice."""
    flights_path = lake.path("gold", "stream_arrival_flights", "data")
    new = _best_in_batch(batch.where(F.col("lastSeen").isNotNull()))
    days = new.select("fs_day").distinct()
    stored = spark.read.schema(FLIGHTS).parquet(flights_path) if path_exists(spark, flights_path) else (
        spark.createDataFrame([], FLIGHTS)
    )
    touched = stored.join(F.broadcast(days), "fs_day", "left_semi")
    replayed = F.col("batch") == F.lit(batch_id)
    # The state of each stored flight as it was before this batch.
    before = touched.select(
        *IDENTITY, "fs_day",
        F.when(replayed, F.col("prev_ing")).otherwise(F.col("ing")).alias("o_ing"),
        F.when(replayed, F.col("prev_last_seen")).otherwise(F.col("last_seen")).alias("o_last"),
        F.when(replayed, F.col("prev_hour")).otherwise(F.col("hour")).alias("o_hour"),
        "ing", "last_seen", "hour", "prev_ing", "prev_last_seen", "prev_hour", "batch",
    )
    o, n = before.alias("o"), new.alias("n")
    match = (
        (F.col("o.location") == F.col("n.location"))
        & F.col("o.icao24").eqNullSafe(F.col("n.icao24"))
        & (F.col("o.firstSeen") == F.col("n.firstSeen"))
    )
    j = o.join(n, match, "full_outer")
    # Stored rows last changed by this very batch: it is being replayed.
    was_b = F.coalesce(F.col("o.batch") == F.lit(batch_id), F.lit(False))
    existed = F.col("o.o_ing").isNotNull()
    newer = F.struct(F.col("n.b_ing"), F.col("n.b_last")) > F.struct(F.col("o.o_ing"), F.col("o.o_last"))
    wins = F.col("n.b_ing").isNotNull() & (~existed | F.coalesce(newer, F.lit(False)))
    key = {c: F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")) for c in [*IDENTITY, "fs_day"]}
    key["icao24"] = F.when(F.col("o.location").isNotNull(), F.col("o.icao24")).otherwise(F.col("n.icao24"))
    rows = j.select(
        *[v.alias(k) for k, v in key.items()],
        wins.alias("wins"), existed.alias("existed"),
        F.col("o.o_hour").alias("o_hour"), F.col("n.b_hour").alias("b_hour"),
        F.when(wins, F.col("n.b_ing")).when(was_b, F.col("o.o_ing")).otherwise(F.col("o.ing")).alias("ing"),
        F.when(wins, F.col("n.b_last")).when(was_b, F.col("o.o_last")).otherwise(F.col("o.last_seen")).alias("last_seen"),
        F.when(wins, F.col("n.b_hour")).when(was_b, F.col("o.o_hour")).otherwise(F.col("o.hour")).alias("hour"),
        F.when(wins, F.col("o.o_ing")).otherwise(F.col("o.prev_ing")).alias("prev_ing"),
        F.when(wins, F.col("o.o_last")).otherwise(F.col("o.prev_last_seen")).alias("prev_last_seen"),
        F.when(wins, F.col("o.o_hour")).otherwise(F.col("o.prev_hour")).alias("prev_hour"),
        F.when(wins, F.lit(batch_id)).when(was_b, F.lit(None)).otherwise(F.col("o.batch")).cast("bigint").alias("batch"),
    ).persist()
    try:
        plus = rows.where("wins").select("location", F.col("b_hour").alias("window_start"), F.lit(1).alias("d"))
        minus = rows.where("wins AND existed").select("location", F.col("o_hour").alias("window_start"), F.lit(-1).alias("d"))
        deltas = plus.unionByName(minus).groupBy("location", "window_start").agg(F.sum("d").alias("d"))
        merged = counts.base_for(batch_id).join(deltas, ["location", "window_start"], "full_outer").select(
            "location", "window_start",
            (F.coalesce("arrivals", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("arrivals"),
        ).where("arrivals > 0").withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
        counts.commit(batch_id, merged)
        staged = lake.path("gold", "stream_arrival_flights", "staging", f"batch={batch_id}")
        rows.select(*FLIGHTS.fieldNames()).write.mode("overwrite").parquet(staged)
        (
            spark.read.schema(FLIGHTS).parquet(staged)
            .repartition("fs_day")  # one writer per day: one file per day folder
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("fs_day").parquet(flights_path)
        )
    finally:
        rows.unpersist()


def stream_hourly_arrival_counts(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Distinct arrivals per airport and UTC hour of landing, kept up to date
    from a stream of raw arrivals. Late rows update their own hour; a
    refetch that moves a flight's landing hour moves its count.

    Each micro-batch is folded into a per-flight table (partitioned by
    first-seen day, so a batch reads and rewrites only the days it touches)
    and turned into +1/-1 deltas on the small hourly counts table."""
    lake = lake or Lake.fresh(spark, "stream-counts")
    counts = BatchVersions(spark, lake.path("gold", "stream_hourly_arrivals"), COUNTS)
    rows = raw_stream(spark, source_dir, "bronze_arrivals", S.BRONZE_FLIGHTS).select(
        *IDENTITY, "lastSeen", "_ingested_at"
    )
    run_available(
        rows.writeStream.foreachBatch(lambda b, i: _apply_batch(spark, lake, counts, b, i)),
        lake.checkpoint("hourly_arrivals"),
    )
    return counts.current()


ALERTS = S.struct(
    ("location", S.STR), ("event_day", S.DATE), ("late_rows", S.LONG), ("first_late", S.TS), ("last_late", S.TS)
)


def stream_late_row_alerts(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Airport-days of raw departures with rows landing after 00:00 UTC two
    days past the event day (first-seen date), from a stream: late rows,
    first and last late landing. Counts live in the state store."""
    lake = lake or Lake.fresh(spark, "stream-alerts")
    use_disk_state(spark)
    rows = raw_stream(spark, source_dir, "bronze_departures", S.BRONZE_FLIGHTS)
    day = F.to_date(F.timestamp_seconds("firstSeen"))
    due = F.to_timestamp(F.date_add(day, 2))
    late = rows.where(F.col("_ingested_at") > due).groupBy("location", day.alias("event_day")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("_ingested_at").alias("first_late"), F.max("_ingested_at").alias("last_late")
    )
    table = BatchVersions(spark, lake.path("gold", "stream_late_rows"), ALERTS)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, replace_keys(table.base_for(batch_id), updates, ["location", "event_day"]))

    run_available(late.writeStream.outputMode("update").foreachBatch(upsert_batch), lake.checkpoint("late_rows"))
    return table.current()
