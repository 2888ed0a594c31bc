"""A live operations board: each airport's last 24 hours of traffic beside its
current weather, kept up to date from three raw streams."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions.time import utc_date
from tarmac.plans.lake import Lake
from tarmac.streaming.tables import BatchVersions, DayVersions, raw_stream, run_available

MEASURES = ["temperature_2m", "rain", "visibility", "wind_speed_10m"]
DAY_SECONDS = 86400

FLIGHTS = S.struct(
    ("direction", S.STR), ("location", S.STR), ("icao24", S.STR), ("firstSeen", S.LONG), ("newest", S.struct(("_ingested_at", S.TS), ("lastSeen", S.LONG))),
    ("event", S.LONG), ("day", S.DATE),
)
WEATHER = S.struct(("location", S.STR), ("date", S.TS), ("newest", S.struct(("_ingested_at", S.TS), *[(m, S.DBL) for m in MEASURES])), ("day", S.DATE))
#: The last event of each airport among the flights of one day.
LAST_EVENTS = S.struct(("location", S.STR), ("day", S.DATE), ("last_event", S.LONG))
BOARD = S.struct(
    ("location", S.STR), ("last_event", S.TS), ("departures_24h", S.LONG), ("arrivals_24h", S.LONG), *[(m, S.DBL) for m in MEASURES]
)


def _days(rows: DataFrame) -> list[date]:
    return [r.day for r in rows.select("day").distinct().collect()]


class AirportBoard:
    """The board and the state it is counted from.

    A refetch can move a flight's landing, and with it the newest event of its
    airport, in either direction. So the board is not added to: every distinct
    flight is kept, in partitions by first-seen day, and the airports that a
    batch touches are counted again from the days that reach into their last 24
    hours. Each table is versioned by batch, so a batch that is replayed after
    a stop gives the same rows again."""

    def __init__(self, spark: SparkSession, lake: Lake):
        root = lambda name: lake.path("gold", "airport_board", name)
        self.flights = DayVersions(spark, root("flights"), FLIGHTS, "day")
        self.weather = DayVersions(spark, root("weather"), WEATHER, "day")
        self.last_events = BatchVersions(spark, root("last_events"), LAST_EVENTS)
        self.board = BatchVersions(spark, root("board"), BOARD)

    def table(self) -> DataFrame:
        """The board as of the last finished batch."""
        return self.board.current()

    def _take_flights(self, batch: DataFrame, batch_id: int, days: list[date]) -> None:
        if days:
            new = batch.where("direction is not null").select(
                "direction", "location", "icao24", "firstSeen", F.struct("_ingested_at", "lastSeen").alias("newest"), "day"
            )
            stored = self.flights.before(batch_id, days).drop("event")
            best = stored.unionByName(new).groupBy("direction", "location", "icao24", "firstSeen", "day").agg(F.max("newest").alias("newest"))
            event = F.when(F.col("direction") == "departure", F.col("firstSeen")).otherwise(F.col("newest.lastSeen"))
            self.flights.replace_days(batch_id, days, best.withColumn("event", event))
        last = self.flights.current(days).groupBy("location", "day").agg(F.max("event").alias("last_event"))
        other_days = self.last_events.base_for(batch_id).where(~F.col("day").isin(days))
        self.last_events.commit(batch_id, other_days.unionByName(last.select(*LAST_EVENTS.fieldNames())))

    def _take_weather(self, batch: DataFrame, batch_id: int, days: list[date]) -> None:
        if days:
            new = batch.where("direction is null").select("location", "date", F.struct("_ingested_at", *MEASURES).alias("newest"), "day")
            rows = self.weather.before(batch_id, days).unionByName(new).groupBy("location", "date", "day").agg(F.max("newest").alias("newest"))
            self.weather.replace_days(batch_id, days, rows)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of all three streams into the board."""
        is_flight = F.col("direction").isNotNull()
        day = F.when(is_flight, utc_date(F.col("firstSeen"))).otherwise(F.to_date("date"))
        batch = batch.withColumn("day", day).persist()
        try:
            # One pass finds all days and airports that the batch touches.
            touched = batch.agg(
                F.collect_set(F.when(is_flight, F.col("day"))).alias("flight_days"), F.collect_set(F.when(~is_flight, F.col("day"))).alias("weather_days"),
                F.collect_set("location").alias("airports"),
            ).first()
            self._take_flights(batch, batch_id, touched.flight_days)
            self._take_weather(batch, batch_id, touched.weather_days)
        finally:
            batch.unpersist()
        is_touched = F.col("location").isin(touched.airports)
        by_day = self.last_events.current().where(is_touched)
        last = by_day.groupBy("location").agg(F.max("last_event").alias("last_event"))
        recent = by_day.withColumnRenamed("last_event", "day_event").join(last, "location").where(F.col("day_event") > F.col("last_event") - DAY_SECONDS)
        within = self.flights.current(_days(recent)).join(last, "location").where(F.col("event") > F.col("last_event") - DAY_SECONDS)
        counted = within.groupBy("location", "last_event").agg(
            F.count_if(F.col("direction") == "departure").alias("departures_24h"), F.count_if(F.col("direction") == "arrival").alias("arrivals_24h")
        ).withColumn("last_event", F.timestamp_seconds("last_event"))
        hour = F.date_trunc("hour", "last_event")
        weather = self.weather.current(_days(last.select(utc_date(F.col("last_event")).alias("day")))).select("location", "date", "newest.*")
        rows = counted.withColumn("date", hour).join(weather, ["location", "date"], "left").select(*BOARD.fieldNames())
        # An airport on the board keeps its flights, so each touched one has a new row.
        self.board.commit(batch_id, self.board.base_for(batch_id).where(~is_touched).unionByName(rows))


def board_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takeoffs, landings and hourly weather as one stream; ``direction`` is
    null for weather."""
    flights = [
        raw_stream(spark, source_dir, table, S.BRONZE_FLIGHTS).select(F.lit(direction).alias("direction"), "location", "icao24", "firstSeen", "lastSeen", "_ingested_at")
        for direction, table in (("departure", "bronze_departures"), ("arrival", "bronze_arrivals"))
    ]
    weather = raw_stream(spark, source_dir, "bronze_weather_hourly", S.BRONZE_WEATHER_HOURLY).select("location", "date", *MEASURES, "_ingested_at")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*flights, weather])


def stream_airport_board(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Take all raw rows that have landed since the last run into the board and
    return it. Late, repeated and refetched rows give the same board as rows in
    order."""
    lake = lake or Lake.fresh(spark, "airport-board")
    board = AirportBoard(spark, lake)
    run_available(board_stream(spark, source_dir).writeStream.foreachBatch(board.apply), lake.checkpoint("airport_board"))
    return board.table()
