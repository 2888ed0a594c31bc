"""Landed payloads ingested continuously, each exactly once.

Each micro-batch of landed payloads is classified and unpacked like the
batch ingest jobs. Everything a batch writes goes to folders named by its
batch id and is overwritten on a replay, so a payload is never applied
twice even when a batch is re-run after a crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.plans.ingest import BRONZE_SCHEMA, QUARANTINE_COLS, flight_rows, parse_feed, weather_rows
from tarmac.plans.lake import Lake
from tarmac.sources.payloads import FLIGHT_FEEDS, WEATHER_FEEDS, classify
from tarmac.sources.tables import read_raw
from tarmac.streaming.tables import raw_stream, run_available


def land_batch(lake: Lake, batch: DataFrame, batch_id: int, locations: DataFrame, airports: DataFrame) -> None:
    """Classify one micro-batch of payloads, append yielded rows to the four
    raw tables and quarantine the rest, all under this batch's id."""
    batch = batch.persist()
    try:
        classify(batch).drop("body").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            lake.path("landing", "status", f"batch_id={batch_id}")
        )
        for feed in list(WEATHER_FEEDS) + list(FLIGHT_FEEDS):
            parsed = parse_feed(batch, feed)
            rows, rejected = (weather_rows(parsed, feed, locations) if feed in WEATHER_FEEDS else flight_rows(parsed, airports))
            rows.select(*BRONZE_SCHEMA[feed].fieldNames()).write.mode("overwrite").partitionBy("year", "month").parquet(
                f"{lake.bronze(feed)}/batch_id={batch_id}"
            )
            rejected.select(*QUARANTINE_COLS).write.mode("overwrite").parquet(
                lake.quarantine(f"payloads/feed={feed}/batch_id={batch_id}")
            )
    finally:
        batch.unpersist()


def stream_payload_landing(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Ingest landed payloads as a stream; returns per (feed, status) how
    many payloads arrived and how many rows they yielded."""
    lake = lake or Lake.fresh(spark, "stream-landing")
    locations = read_raw(spark, source_dir, "locations")
    airports = read_raw(spark, source_dir, "airports")
    payloads = raw_stream(spark, source_dir, "landed_payloads", S.LANDED_PAYLOADS)
    run_available(
        payloads.writeStream.foreachBatch(lambda b, i: land_batch(lake, b, i, locations, airports)),
        lake.checkpoint("payload_landing"),
    )
    status = spark.read.parquet(lake.path("landing", "status"))
    return status.groupBy("feed", "status").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )
