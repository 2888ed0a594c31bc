"""Traffic analytics over distinct flights.

Raw flight tables repeat rows (rerun batches) and refetch flights (late or
revised airport-days). Every report here first reduces a raw table to
distinct flights, ``(location, icao24, firstSeen)`` with NULL ``icao24``
equal to NULL, keeping the newest fetch (see ``distinct_flights``), then
aggregates. Aggregates shuffle on their grouping keys after a partial
(map-side) aggregation, so a hub airport with a large share of rows does
not land in one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.time import utc_date
from tarmac.operators.dedup import distinct_flights
from tarmac.sources.tables import read_raw


def duration():
    """Seconds between first and last position of a raw flight row."""
    return F.col("lastSeen") - F.col("firstSeen")


def _flights(spark: SparkSession, source_dir: str, table: str, *columns: str) -> DataFrame:
    """Distinct flights of ``table`` carrying only ``columns`` besides the
    identity and times, so the scan reads only those."""
    return distinct_flights(read_raw(spark, source_dir, table), columns)


def _known(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def route_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per estimated (origin, destination): distinct departures, distinct
    aircraft and mean duration in seconds."""
    flights = _flights(spark, source_dir, "bronze_departures", "estDepartureAirport", "estArrivalAirport").where(
        _known("estDepartureAirport") & _known("estArrivalAirport")
    )
    return flights.groupBy(
        F.col("estDepartureAirport").alias("origin"), F.col("estArrivalAirport").alias("destination")
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct("icao24").alias("aircraft"),
        F.avg(duration()).alias("avg_duration"),
    )


def _aircraft_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flights(spark, source_dir, "bronze_departures", "estDepartureAirport", "estArrivalAirport").where(
        F.col("icao24").isNotNull()
    )


def aircraft_daily_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per aircraft and UTC day of departure: legs flown, airborne seconds
    (negative durations count as 0) and distinct airports departed from."""
    return _aircraft_departures(spark, source_dir).groupBy(
        "icao24", utc_date(F.col("firstSeen")).alias("date")
    ).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.greatest(duration(), F.lit(0))).cast("bigint").alias("airborne_seconds"),
        F.countDistinct("location").alias("airports"),
    )


def aircraft_rotations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each departure of an aircraft paired with its next one: turnaround
    seconds and whether the next leg starts where this one ended.

    The window holds one aircraft's departures, a few per day."""
    w = Window.partitionBy("icao24").orderBy("firstSeen", "location")
    legs = _aircraft_departures(spark, source_dir).select(
        "icao24", "firstSeen", "lastSeen", "estArrivalAirport",
        F.lead("firstSeen").over(w).alias("next_first_seen"),
        F.lead("estDepartureAirport").over(w).alias("next_origin"),
        F.lead(F.lit(1)).over(w).alias("_has_next"),
    )
    return legs.where(F.col("_has_next").isNotNull()).select(
        "icao24",
        F.col("firstSeen").alias("first_seen"),
        "next_first_seen",
        (F.col("next_first_seen") - F.col("lastSeen")).alias("turnaround_seconds"),
        F.col("estArrivalAirport").alias("arrived_at"),
        "next_origin",
        (F.col("estArrivalAirport") == F.col("next_origin")).alias("consistent"),
    )


def _per_location_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    dep = _flights(spark, source_dir, "bronze_departures", "location").groupBy("location").agg(F.count(F.lit(1)).alias("departures"))
    arr = _flights(spark, source_dir, "bronze_arrivals", "location").groupBy("location").agg(F.count(F.lit(1)).alias("arrivals"))
    return dep.join(arr, "location", "full_outer").select(
        "location",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
    ).withColumn("flights", F.col("departures") + F.col("arrivals"))


def airport_traffic_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct departures and arrivals per airport and its share of all
    traffic. The grand total is summed over the counts, one row an airport."""
    share = F.col("flights") / F.sum("flights").over(Window.partitionBy())
    return _per_location_counts(spark, source_dir).withColumn("share", share).select(
        "location", "departures", "arrivals", "flights", "share"
    )


def departures_arrivals_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport and day: distinct departures (by first-seen date) against
    distinct arrivals (by last-seen date) and the net change on the ground."""
    dep = _flights(spark, source_dir, "bronze_departures", "location").groupBy(
        "location", utc_date(F.col("firstSeen")).alias("date")
    ).agg(F.count(F.lit(1)).alias("departures"))
    arr = _flights(spark, source_dir, "bronze_arrivals", "location").groupBy(
        "location", utc_date(F.col("lastSeen")).alias("date")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    j = dep.join(arr, ["location", "date"], "full_outer")
    return j.select(
        "location", "date",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
    ).withColumn("net", F.col("arrivals") - F.col("departures"))


def _arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flights(spark, source_dir, "bronze_arrivals", "location")


def hourly_traffic_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct arrivals by airport and UTC hour of day, with subtotals per
    airport, per hour of day and overall (NULL marks a subtotal)."""
    return _arrivals(spark, source_dir).cube(
        "location", F.hour(F.timestamp_seconds("lastSeen")).alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("arrivals"))


def busiest_hours_top3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport, the three UTC hours with the most distinct arrivals;
    ties go to the earlier hour."""
    per_hour = _arrivals(spark, source_dir).groupBy(
        "location", F.date_trunc("hour", F.timestamp_seconds("lastSeen")).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    w = Window.partitionBy("location").orderBy(F.col("arrivals").desc(), F.col("hour_start").asc())
    return per_hour.withColumn("rank", F.row_number().over(w)).where("rank <= 3").select(
        "location", "rank", "hour_start", "arrivals"
    )


def daily_arrival_counts(arrivals: DataFrame) -> DataFrame:
    """Distinct arrivals per airport and UTC date of last-seen, with every
    date from the airport's first to its last date present (0 when none)."""
    per_day = arrivals.groupBy("location", utc_date(F.col("lastSeen")).alias("date")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    span = per_day.groupBy("location").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    days = span.select("location", F.explode(F.sequence("d0", "d1")).alias("date"))
    return days.join(per_day, ["location", "date"], "left").select(
        "location", "date", F.coalesce("arrivals", F.lit(0)).alias("arrivals")
    )


def daily_traffic_7day_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distinct arrivals per airport with a trailing seven-day mean;
    days without flights count as 0, including days before the first."""
    daily = daily_arrival_counts(_arrivals(spark, source_dir))
    w = Window.partitionBy("location").orderBy("date").rowsBetween(-6, 0)
    return daily.withColumn("avg_7d", F.sum("arrivals").over(w) / F.lit(7.0))


def midnight_crossing_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport and arrival date: distinct arrivals, and those first seen
    on an earlier UTC date."""
    arr = _arrivals(spark, source_dir).withColumn("date", utc_date(F.col("lastSeen")))
    return arr.groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(utc_date(F.col("firstSeen")) != F.col("date"), 1)).alias("n_crossing"),
    )


def _both_directions(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    dep = _flights(spark, source_dir, "bronze_departures", *columns).withColumn("direction", F.lit("departure"))
    arr = _flights(spark, source_dir, "bronze_arrivals", *columns).withColumn("direction", F.lit("arrival"))
    return dep.unionByName(arr)


def unknown_airport_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport and direction, the share of distinct flights whose
    other-end airport is unknown (NULL or empty)."""
    flights = _both_directions(spark, source_dir, "estDepartureAirport", "estArrivalAirport")
    other = F.when(F.col("direction") == "departure", F.col("estArrivalAirport")).otherwise(F.col("estDepartureAirport"))
    unknown = other.isNull() | (other == "")
    return flights.groupBy("direction", "location").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count(F.when(unknown, 1)).alias("n_unknown")
    ).withColumn("share", F.col("n_unknown") / F.col("n_flights"))


# Durations above this many seconds (20 hours) are implausible for one leg.
LONGEST_PLAUSIBLE_FLIGHT = 72000


def flight_duration_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct flights with a negative or implausibly long duration."""
    flights = _both_directions(spark, source_dir, "callsign").withColumn("duration", duration())
    reason = F.when(F.col("duration") < 0, "negative").when(F.col("duration") > LONGEST_PLAUSIBLE_FLIGHT, "too_long")
    return flights.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "direction", "location", "icao24", F.col("firstSeen").alias("first_seen"), "callsign",
        F.col("lastSeen").alias("last_seen"), "duration", "reason",
    )


def _raw_both(spark: SparkSession, source_dir: str) -> DataFrame:
    dep = read_raw(spark, source_dir, "bronze_departures").withColumn("direction", F.lit("departure"))
    arr = read_raw(spark, source_dir, "bronze_arrivals").withColumn("direction", F.lit("arrival"))
    return dep.unionByName(arr)


def callsign_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Callsigns stored in more than one spelling at an airport, once
    surrounding white space and letter case are ignored."""
    rows = _raw_both(spark, source_dir).where(F.col("callsign").isNotNull())
    normal = F.upper(F.regexp_replace("callsign", r"^\s+|\s+$", ""))
    return (
        rows.withColumn("normal_callsign", normal)
        .where(F.col("normal_callsign") != "")
        .groupBy("location", "normal_callsign")
        .agg(F.countDistinct("callsign").alias("n_spellings"), F.count(F.lit(1)).alias("n_rows"))
        .where("n_spellings > 1")
    )


def airborne_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC hour, quiet hours included: departed flights airborne at some
    moment of it, and the most airborne at the same moment.

    A flight is airborne from its first-seen second up to, but not including,
    its last-seen second. Takeoffs and landings are added up per second first,
    so a busy hour has at most 3,600 rows to run through."""
    flights = _flights(spark, source_dir, "bronze_departures").where("lastSeen > firstSeen")
    hour_of = lambda c: F.floor(c / 3600)
    in_hours = flights.select(
        "firstSeen", "lastSeen", F.explode(F.sequence(hour_of(F.col("firstSeen")), hour_of(F.col("lastSeen") - 1))).alias("hour")
    )
    changes = in_hours.select("hour", "lastSeen", F.inline(F.array(
        F.struct(F.greatest("firstSeen", F.col("hour") * 3600).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("lastSeen").alias("at"), F.lit(-1).alias("change")),
    ))).where("at < (hour + 1) * 3600")
    per_second = changes.groupBy("hour", "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("entered"), F.max("lastSeen").alias("last")
    )
    so_far = Window.partitionBy("hour").orderBy("at")
    busy = per_second.withColumn("now", F.sum("change").over(so_far)).groupBy("hour").agg(
        F.sum("entered").alias("airborne"), F.max("now").alias("peak"), F.max("last").alias("last")
    )
    span = busy.agg(F.min("hour").alias("first"), hour_of(F.max("last")).alias("last")).where("first is not null")
    hours = span.select(F.explode(F.sequence("first", "last")).alias("hour"))
    return hours.join(busy, "hour", "left").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("airborne", "peak")],
    )


def late_flight_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per direction and airport: raw rows, rows landed after their normal
    fetch (after 00:00 UTC two days past the event day) and the longest
    delay past the end of the event day, in hours."""
    rows = _raw_both(spark, source_dir)
    event = F.when(F.col("direction") == "departure", F.col("firstSeen")).otherwise(F.col("lastSeen"))
    day = F.to_timestamp(utc_date(event))
    due = day + F.expr("INTERVAL 2 DAYS")
    day_end = day + F.expr("INTERVAL 1 DAY")
    delay_hours = (F.unix_micros("_ingested_at") - F.unix_micros(day_end)) / F.lit(3_600_000_000.0)
    return rows.groupBy("direction", "location").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_ingested_at") > due, 1)).alias("n_late"),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def flights_without_weather_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports whose flights reach the raw tables but which have no weather
    site of the same exact name, so the reports leave them out."""
    rows = _raw_both(spark, source_dir).groupBy("location").agg(F.count(F.lit(1)).alias("n_rows"))
    sites = read_raw(spark, source_dir, "locations").select(F.col("name").alias("location"))
    airports = read_raw(spark, source_dir, "airports").select(F.col("name").alias("location")).distinct().withColumn(
        "in_airports", F.lit(True)
    )
    missing = rows.join(sites, "location", "left_anti")
    return missing.join(airports, "location", "left").select(
        "location", "n_rows", F.coalesce("in_airports", F.lit(False)).alias("in_airports")
    )
