"""Jobs over takeoffs and landings together.

The departure and arrival feeds see the same flights from two ends, repeat
rows and fetch flights again. A movement is a distinct flight of one feed
(``distinct_flights``); its event time is the takeoff in departures and the
landing in arrivals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.time import utc_date
from tarmac.operators.dedup import distinct_flights, newest_row
from tarmac.operators.intervals import merge_overlapping
from tarmac.operators.joins import latest_readings
from tarmac.plans.lake import Lake
from tarmac.sources.tables import read_raw

#: direction, raw table, event time, airport at the other end
FEEDS = (
    ("departure", "bronze_departures", "firstSeen", "estArrivalAirport"),
    ("arrival", "bronze_arrivals", "lastSeen", "estDepartureAirport"),
)


def movements(spark: SparkSession, source_dir: str, columns: Sequence[str] | None = ()) -> DataFrame:
    """Distinct flights of both feeds with their ``direction``, the second of
    the movement (``event``) and the airport at the ``other_end``, carrying
    ``columns`` (None: all, so that ties fall to the greatest whole row)."""
    parts = []
    for direction, table, event, other_end in FEEDS:
        flights = distinct_flights(read_raw(spark, source_dir, table), columns)
        other = F.col(other_end) if other_end in flights.columns else F.lit(None).cast("string")
        parts.append(flights.withColumns({"direction": F.lit(direction), "event": F.col(event), "other_end": other}))
    return parts[0].unionByName(parts[1])


def _known(code: Column) -> Column:
    return code.isNotNull() & (code != "")


def flight_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per actual flight of each aircraft. Records of both feeds and
    all airports that overlap in time are the same flight: a refetch with a
    shifted start does not count twice, nor do both ends of one trip. The
    origin comes from the earliest record that knows one, the destination from
    the latest. Records without an aircraft address are left out."""
    start, end = F.least("firstSeen", "lastSeen"), F.greatest("firstSeen", "lastSeen")
    origin, destination = F.col("estDepartureAirport"), F.col("estArrivalAirport")
    records = movements(spark, source_dir, None).where("icao24 is not null").select(
        "icao24",
        start.alias("first_seen"),
        end.alias("last_seen"),
        (F.col("direction") == "departure").cast("long").alias("n_departures"),
        (F.col("direction") == "arrival").cast("long").alias("n_arrivals"),
        F.when(_known(origin), F.struct(start.alias("at"), origin.alias("code"))).alias("origin"),
        F.when(_known(destination), F.struct((-end).alias("at"), destination.alias("code"))).alias("destination"),
    )
    merges = [F.sum(c).alias(c) for c in ("n_departures", "n_arrivals")] + [F.min(c).alias(c) for c in ("origin", "destination")]
    flights = merge_overlapping(records, ["icao24"], "first_seen", "last_seen", merges)
    return flights.select(
        "icao24", "first_seen", "last_seen", "n_departures", "n_arrivals",
        F.col("origin.code").alias("origin"), F.col("destination.code").alias("destination"),
    )


READINGS = ["temperature_2m", "rain", "visibility", "wind_speed_10m"]
OLDEST_READING_SECONDS = 3 * 3600


def movement_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every takeoff and landing with its site's last weather readings, each
    measure at most three hours old. Movements without any reading stay, so a
    gap in the weather loses no flight; later weather never reaches back."""
    hours = read_raw(spark, source_dir, "bronze_weather_hourly").select("location", "date", "_ingested_at", *READINGS)
    points = movements(spark, source_dir).select(
        "direction", "location", "icao24", F.col("firstSeen").alias("first_seen"), F.timestamp_seconds("event").alias("event_time")
    )
    newest = newest_row(hours, ["location", "date"])
    return latest_readings(points, newest, ["location"], "event_time", "date", READINGS, OLDEST_READING_SECONDS)


def _series_name(callsign: Column) -> Column:
    """A callsign in one spelling; NULL if it is blank."""
    return F.nullif(F.upper(F.trim(callsign)), F.lit(""))


def unknown_airports_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements whose other end is unknown, with the airport that the same
    callsign most often flies to or from there, and how many of its flights
    with a known other end agree."""
    # Later columns of the table cannot change which callsign and airport are kept.
    columns = ["callsign", "estDepartureAirport", "estArrivalAirport"]
    flights = movements(spark, source_dir, columns).withColumn("series", _series_name(F.col("callsign")))
    # One direction at a time, so that no task sorts the flights of both feeds.
    return reduce(DataFrame.unionByName, [_infer_other_end(flights.where(F.col("direction") == direction)) for direction, *_ in FEEDS])


def _infer_other_end(flights: DataFrame) -> DataFrame:
    """The flights of one direction whose other end is unknown, with the usual
    one of their series."""
    series = ["location", "series"]
    known = flights.where(_known(F.col("other_end")) & F.col("series").isNotNull()).groupBy(*series, "other_end").count()
    usual = known.groupBy(*series).agg(
        F.sum("count").alias("n_known"), F.min(F.struct((-F.col("count")).alias("less"), F.col("other_end").alias("code"))).alias("top")
    )
    unknown = flights.where(~F.coalesce(_known(F.col("other_end")), F.lit(False)))
    # A flight without a location has no series. The locations are compared as
    # values, NULL too: an inner filter on them would dedup the flights twice.
    own = F.when(F.col("flight.location").isNotNull(), F.col("flight.series"))
    same = F.col("flight.location").eqNullSafe(F.col("usual.location")) & (own == F.col("usual.series"))
    return unknown.alias("flight").join(usual.alias("usual"), same, "left").select(
        "direction", "flight.location", "icao24", F.col("firstSeen").alias("first_seen"),
        F.col("top.code").alias("inferred_airport"),
        F.coalesce("n_known", F.lit(0)).alias("n_known"),
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("n_agree"),
    )


HALF_DAY, DAY = 43200, 86400
LATE_SECONDS = 900


def _within_half_a_day(seconds: Column) -> Column:
    """Shift by whole days into [-12 h, 12 h)."""
    return F.pmod(seconds + HALF_DAY, F.lit(DAY)) - HALF_DAY


def punctuality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights per airport and day that left or landed late, measured against
    the usual time of day of their callsign there (the median): more than 15
    minutes after it is late. Callsigns seen on one flight only have no usual
    time and are left out.

    The median of a series is taken over its distinct offsets, at most one for
    each second of the day, so a callsign with very many flights stays small."""
    series = ["direction", "location", "callsign"]
    rows = reduce(DataFrame.unionByName, [
        read_raw(spark, source_dir, table).select(
            F.lit(direction).alias("direction"), "location", _series_name(F.col("callsign")).alias("callsign"), "firstSeen", "lastSeen", "_ingested_at"
        )
        for direction, table, _, _ in FEEDS
    ]).where("callsign is not null")
    flights = rows.groupBy(*series, "firstSeen").agg(F.max(F.struct("_ingested_at", "lastSeen")).alias("newest")).select(
        *series, F.when(F.col("direction") == "departure", F.col("firstSeen")).otherwise(F.col("newest.lastSeen")).alias("event")
    )
    earliest = flights.groupBy(*series).agg(F.min("event").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    offsets = flights.join(earliest, series).withColumn("offset", _within_half_a_day(F.col("event") - F.col("earliest")))
    usual = offsets.groupBy(*series).agg(F.percentile("offset", F.lit(0.5)).alias("usual"))
    delays = offsets.join(usual, series).withColumn("delay", _within_half_a_day(F.col("offset") - F.col("usual")))
    return delays.groupBy("direction", "location", utc_date(F.col("event")).alias("date")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col("delay") > LATE_SECONDS).alias("n_late"), F.avg("delay").alias("mean_delay")
    )


#: Size of the quantile sketches: ranks are right to about 0.1 %, and exact for
#: the first few thousand values.
SKETCH_K = 4096
#: Ranks are asked for a hair lower, so that 0.9 of 10 flights is the ninth one
#: and not, by rounding, the tenth.
RANK_SLACK = 1e-9


def summarise_hours(flights: DataFrame) -> DataFrame:
    """One summary of flight durations per direction, location and hour. Any
    set of summaries can be merged, so a new day only adds its own."""
    return flights.groupBy("direction", "location", F.date_trunc("hour", F.timestamp_seconds("event")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.kll_sketch_agg_bigint(F.col("lastSeen") - F.col("firstSeen"), F.lit(SKETCH_K)).alias("durations")
    )


def merge_summaries(hours: DataFrame, grain: str) -> DataFrame:
    """Median and 90th percentile per period of a ``grain`` (hour, day or
    month), from stored hourly summaries alone."""
    merged = hours.groupBy("direction", "location", F.date_trunc(grain, "hour").alias("period_start")).agg(
        F.sum("n_flights").alias("n_flights"), F.kll_merge_agg_bigint("durations", F.lit(SKETCH_K)).alias("durations")
    )
    return merged.select(
        "direction", "location", F.lit(grain).alias("grain"), "period_start", "n_flights",
        F.kll_sketch_get_quantile_bigint("durations", F.lit(0.5 - RANK_SLACK)).alias("p50"),
        F.kll_sketch_get_quantile_bigint("durations", F.lit(0.9 - RANK_SLACK)).alias("p90"),
    )


def duration_percentile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile flight duration per airport for every hour,
    day and month. Hourly summaries are stored as a table; longer periods are
    made from it without going back to the flights."""
    lake = Lake.fresh(spark, "durations")
    path = lake.path("gold", "duration_hours")
    summarise_hours(movements(spark, source_dir)).write.parquet(path)
    hours = spark.read.parquet(path)
    return reduce(DataFrame.unionByName, [merge_summaries(hours, grain) for grain in ("hour", "day", "month")])
