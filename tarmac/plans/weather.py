"""Weather analytics, alone and beside traffic.

"Weather hours" are the newest fetch per (site, hour) of the raw hourly
feed, "weather days" the newest per (site, UTC date) of the daily feed.
Arrivals meet the hour whose interval ``[date, date + 1 hour)`` holds their
landing time through the bucketed interval join, so the join is an
equi-join on (site, hour) rather than a comparison of every hour with every
flight of a site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions.time import one_hour, utc_date
from tarmac.operators.dedup import distinct_flights, newest_row
from tarmac.operators.joins import inner_interval_join, left_interval_join
from tarmac.sources.tables import bounded_broadcast, read_raw


def weather_hours(spark: SparkSession, source_dir: str, *measures: str) -> DataFrame:
    """Newest raw hourly row per (location, date), with ``interval_end``;
    with ``measures`` only those are read. Rows tied on the newest fetch are
    copies, so the pick does not depend on the columns kept."""
    raw = read_raw(spark, source_dir, "bronze_weather_hourly")
    if measures:
        raw = raw.select("location", "date", "_ingested_at", *measures)
    return newest_row(raw, ["location", "date"]).withColumn("interval_end", F.col("date") + one_hour())


def weather_days(spark: SparkSession, source_dir: str, *measures: str) -> DataFrame:
    """Newest raw daily row per (location, UTC date of ``date``); with
    ``measures`` only those are read."""
    raw = read_raw(spark, source_dir, "bronze_weather_daily")
    if measures:
        raw = raw.select("location", "date", "_ingested_at", *measures)
    return newest_row(raw.withColumn("day_date", F.to_date("date")), ["location", "day_date"])


def arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct arrivals with their landing time ``t``."""
    return distinct_flights(read_raw(spark, source_dir, "bronze_arrivals"), columns=["callsign"]).withColumn(
        "t", F.timestamp_seconds("lastSeen")
    )


def arrivals_in_hours(spark: SparkSession, source_dir: str, hours: DataFrame | None = None) -> DataFrame:
    """Distinct arrivals joined to the weather hour of their site holding
    their landing time; arrivals outside every hour are dropped."""
    hours = weather_hours(spark, source_dir) if hours is None else hours
    arr = arrivals(spark, source_dir).select("location", "icao24", "callsign", "firstSeen", "lastSeen", "t")
    return inner_interval_join(hours, arr, ["location"], "date", "interval_end", "t")


def _is_value(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def weather_interval_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every weather hour with each distinct arrival landing inside it; an
    hour without arrivals appears once with NULL arrival columns."""
    hours = weather_hours(spark, source_dir, "temperature_2m", "rain")
    arr = arrivals(spark, source_dir).select("location", "icao24", "callsign", "firstSeen", "lastSeen", "t")
    joined = left_interval_join(hours, arr, ["location"], "date", "interval_end", "t", interval_id=["location", "date"])
    return joined.select(
        "location", F.col("date").alias("interval_start"), "interval_end", "temperature_2m", "rain",
        "icao24", "callsign", F.col("firstSeen").alias("first_seen"), F.col("lastSeen").alias("last_seen"),
    )


def _band(measure: str, value: Column) -> Column:
    known = _is_value(value)
    if measure == "rain":
        b = (F.when(value == 0, "dry").when((value > 0) & (value < 2.5), "light")
             .when((value >= 2.5) & (value < 7.6), "moderate").when(value >= 7.6, "heavy"))
    elif measure == "visibility":
        b = (F.when(value < 1000, "fog").when(value < 5000, "mist").when(value < 10000, "haze").otherwise("clear"))
    else:
        b = (F.when(value < 20, "calm").when(value < 40, "breezy").when(value < 60, "strong").otherwise("gale"))
    return F.when(known, F.coalesce(b, F.lit("unknown"))).otherwise(F.lit("unknown"))


# Band edges: rain in mm (0 dry, 2.5 and 7.6 moderate/heavy), visibility in
# metres (1000 fog, 5000 mist, 10000 haze), wind in km/h (20, 40, 60).
BAND_MEASURES = {"rain": "rain", "visibility": "visibility", "wind": "wind_speed_10m"}


def traffic_by_weather_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival volume and mean duration by rain, visibility and wind band of
    the arrival hour."""
    hours = weather_hours(spark, source_dir, *BAND_MEASURES.values())
    joined = arrivals_in_hours(spark, source_dir, hours)
    per_hour = joined.groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("n_arr"), F.sum(F.col("lastSeen") - F.col("firstSeen")).alias("sum_dur")
    )
    banded = hours.join(per_hour, ["location", "date"], "left").select(
        F.coalesce("n_arr", F.lit(0)).alias("n_arr"),
        F.col("sum_dur"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), _band(m, F.col(c)).alias("band")) for m, c in BAND_MEASURES.items()
        ])).alias("mb"),
    )
    return banded.groupBy(F.col("mb.measure").alias("measure"), F.col("mb.band").alias("band")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("n_arr").alias("arrivals"),
        F.sum("sum_dur").alias("_dur"),
    ).select(
        "measure", "band", "hours", "arrivals",
        (F.col("arrivals") / F.col("hours")).alias("arrivals_per_hour"),
        F.when(F.col("arrivals") > 0, F.col("_dur") / F.col("arrivals")).alias("avg_duration"),
    )


def _daily_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals(spark, source_dir).groupBy("location", utc_date(F.col("lastSeen")).alias("day_date")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )


def snow_day_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily distinct arrivals per airport on days with and without
    snowfall in the daily feed."""
    days = weather_days(spark, source_dir, "snowfall_sum").where(_is_value(F.col("snowfall_sum")))
    days = days.select("location", "day_date", (F.col("snowfall_sum") > 0).alias("snow"))
    j = days.join(_daily_arrivals(spark, source_dir), ["location", "day_date"], "left")
    return j.groupBy("location", "snow").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.coalesce("arrivals", F.lit(0))).alias("avg_arrivals")
    )


def daylight_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport and day with known sunrise and sunset: distinct arrivals,
    and those landing between sunrise and sunset."""
    days = weather_days(spark, source_dir, "sunrise", "sunset").where(_is_value(F.col("sunrise")) & _is_value(F.col("sunset")))
    arr = arrivals(spark, source_dir).select("location", utc_date(F.col("lastSeen")).alias("day_date"), "lastSeen")
    j = days.select("location", "day_date", "sunrise", "sunset").join(arr, ["location", "day_date"], "left")
    in_daylight = (F.col("lastSeen") >= F.col("sunrise")) & (F.col("lastSeen") < F.col("sunset"))
    return j.groupBy("location", F.col("day_date").alias("date")).agg(
        F.count("lastSeen").alias("arrivals"), F.count(F.when(in_daylight, 1)).alias("daylight")
    )


def temperature_duration_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport, Pearson correlation between an hour's temperature and the
    mean duration of arrivals landing in that hour (NULL when undefined)."""
    hours = weather_hours(spark, source_dir, "temperature_2m").where(_is_value(F.col("temperature_2m")))
    per_hour = arrivals(spark, source_dir).groupBy(
        "location", F.date_trunc("hour", "t").alias("date")
    ).agg(F.avg(F.col("lastSeen") - F.col("firstSeen")).alias("mean_dur"))
    # Hours of the hourly feed are whole hours; the join is on (site, hour).
    pairs = hours.select("location", "date", "temperature_2m").join(per_hour, ["location", "date"])
    stats = pairs.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.corr("temperature_2m", "mean_dur").alias("_corr"),
        F.var_pop("temperature_2m").alias("_vx"),
        F.var_pop("mean_dur").alias("_vy"),
    )
    defined = (F.col("n_hours") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("location", "n_hours", F.when(defined, F.col("_corr")).alias("corr"))


def _finite(c: str) -> Column:
    return F.when(_is_value(F.col(c)), F.col(c))


def hourly_to_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly weather rolled up to full UTC days (all 24 hours present),
    beside the daily feed's own figures for that date."""
    hours = weather_hours(spark, source_dir, "temperature_2m", "rain")
    rolled = hours.groupBy("location", F.to_date("date").alias("day_date")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(_finite("temperature_2m")).alias("hourly_max"),
        F.min(_finite("temperature_2m")).alias("hourly_min"),
        F.sum(_finite("rain")).alias("hourly_rain"),
    ).where("_n = 24")
    daily = weather_days(spark, source_dir, "temperature_2m_max", "temperature_2m_min", "rain_sum").select(
        "location", "day_date",
        F.col("temperature_2m_max").alias("daily_max"),
        F.col("temperature_2m_min").alias("daily_min"),
        F.col("rain_sum").alias("daily_rain"),
    )
    return rolled.join(daily, ["location", "day_date"], "left").select(
        "location", F.col("day_date").alias("date"), "hourly_max", "hourly_min", "hourly_rain",
        "daily_max", "daily_min", "daily_rain",
    )


def forecast_revision_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far earlier fetches of a site-hour were from the newest fetch, by
    days of lead between the fetch date and the forecast date."""
    raw = read_raw(spark, source_dir, "bronze_weather_hourly")
    runs = raw.select("location", "date", "_ingested_at", "temperature_2m").dropDuplicates(
        ["location", "date", "_ingested_at"]
    )
    w = Window.partitionBy("location", "date")
    runs = runs.withColumn("_newest", F.max("_ingested_at").over(w)).withColumn(
        "_final", F.max_by("temperature_2m", "_ingested_at").over(w)
    )
    revisions = runs.where(
        (F.col("_ingested_at") != F.col("_newest")) & _is_value(F.col("temperature_2m")) & _is_value(F.col("_final"))
    )
    lead = F.datediff(F.to_date("date"), F.to_date("_ingested_at")).alias("lead_days")
    diff = F.abs(F.col("temperature_2m") - F.col("_final"))
    return revisions.groupBy("location", lead).agg(
        F.count(F.lit(1)).alias("n"), F.avg(diff).alias("mean_abs_diff"), F.max(diff).alias("max_abs_diff")
    )


def weather_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site: first and last hour, hours present and missing between
    them, and the longest run of consecutive missing hours."""
    present = read_raw(spark, source_dir, "bronze_weather_hourly").select("location", "date").distinct()
    w = Window.partitionBy("location").orderBy("date")
    secs = F.unix_seconds("date")
    gaps = present.withColumn("_gap", F.floor((secs - F.lag(secs).over(w)) / 3600) - 1)
    return gaps.groupBy("location").agg(
        F.min("date").alias("first_hour"),
        F.max("date").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_present"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    ).select(
        "location", "first_hour", "last_hour", "hours_present",
        (F.floor((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600) + 1 - F.col("hours_present"))
        .cast("bigint").alias("hours_missing"),
        F.greatest(F.col("longest_gap"), F.lit(0)).alias("longest_gap"),
    )


def latest_hourly_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every site and hour ever forecast, the measures of the newest
    fetch (NULL and NaN kept), how many fetches covered it and its rows.

    One aggregation: ``max_by`` keeps the newest row's measures, and the
    partial aggregation runs before the shuffle."""
    raw = read_raw(spark, source_dir, "bronze_weather_hourly")
    m = S.HOURLY_VARIABLES
    agg = raw.groupBy("location", "date").agg(
        F.max_by(F.struct(*m), "_ingested_at").alias("_v"),
        F.max("_ingested_at").alias("_ingested_at"),
        F.countDistinct("_ingested_at").alias("n_runs"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select("location", "date", *[F.col(f"_v.{c}").alias(c) for c in m], "_ingested_at", "n_runs", "n_rows")


FILLED_MEASURES = ("temperature_2m", "relative_humidity_2m", "cloud_cover", "visibility", "wind_speed_10m")


def hourly_weather_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """A gap-free hourly series per site. A missing reading is interpolated
    in time between the nearest recorded ones; before the first and after the
    last it takes the nearest. ``n_filled`` counts the readings filled in.

    A window holds one site's distinct hours, however many fetches there are. It
    runs once forwards and once backwards in time: a frame that ends with the last
    row would be read anew for every row."""
    newest = weather_hours(spark, source_dir, *FILLED_MEASURES).drop("interval_end", "_ingested_at")
    span = newest.groupBy("location").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    hours = span.select("location", F.explode(F.sequence("first", "last", one_hour())).alias("date"))
    series = hours.join(newest, ["location", "date"], "left")
    before = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("location").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    readings = {m: F.when(_is_value(F.col(m)), F.struct(F.unix_seconds("date").alias("t"), F.col(m).alias("v"))) for m in FILLED_MEASURES}
    near = series.select(
        "location", "date",
        *[F.when(_is_value(F.col(m)), F.col(m)).alias(m) for m in FILLED_MEASURES],
        *[F.last(r, ignorenulls=True).over(before).alias(f"{m}_before") for m, r in readings.items()],
        *[F.last(r, ignorenulls=True).over(after).alias(f"{m}_after") for m, r in readings.items()],
    )

    def filled(m: str) -> Column:
        x, y = F.col(f"{m}_before"), F.col(f"{m}_after")
        between = x.v + (y.v - x.v) * (F.unix_seconds("date") - x.t) / (y.t - x.t)
        return F.when(F.col(m).isNotNull(), F.col(m)).when(x.isNotNull() & y.isNotNull(), between).otherwise(F.coalesce(x.v, y.v))

    n_filled = sum((F.when(F.col(m).isNull() & filled(m).isNotNull(), 1).otherwise(0) for m in FILLED_MEASURES), F.lit(0))
    return near.select("location", "date", *[filled(m).alias(m) for m in FILLED_MEASURES], n_filled.cast("int").alias("n_filled"))


def weather_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each site-hour's weather with the time it was valid.

    Successive fetches with equal measures are one version; a value that
    changes and later returns starts a new one. The last has no end."""
    measures = S.HOURLY_VARIABLES
    fetches = read_raw(spark, source_dir, "bronze_weather_hourly").select("location", "date", "_ingested_at", *measures)
    fetches = fetches.dropDuplicates(["location", "date", "_ingested_at"])
    key = Window.partitionBy("location", "date")
    in_order = key.orderBy("_ingested_at")
    same = F.lit(True)
    for m in measures:
        same = same & F.col(m).eqNullSafe(F.lag(m).over(in_order))
    place = F.row_number().over(in_order)
    starts = fetches.select("*", place.alias("place"), F.count(F.lit(1)).over(key).alias("fetches"), same.alias("same")).where("place = 1 or not same")
    return starts.select(
        "location", "date", *measures,
        F.col("_ingested_at").alias("valid_from"),
        F.lead("_ingested_at").over(in_order).alias("valid_to"),
        (F.coalesce(F.lead("place").over(in_order), F.col("fetches") + 1) - F.col("place")).cast("bigint").alias("n_fetches"),
    )


def flight_weather_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct departure with the weather at takeoff and at landing, and
    the landing forecast already known at takeoff.

    The fetches of a site-hour are one sorted array, so a flight meets them in
    one equi-join, and a later fetch can't reach its forecast."""
    measures = {"rain": "rain", "visibility": "visibility", "wind": "wind_speed_10m"}
    # Later columns of the table can't change which of these values are kept.
    flights = distinct_flights(read_raw(spark, source_dir, "bronze_departures"), ["callsign", "estDepartureAirport", "estArrivalAirport"])
    names = read_raw(spark, source_dir, "airports").groupBy(F.col("icao").alias("estArrivalAirport")).agg(F.min("name").alias("destination"))
    fetch = F.struct("_ingested_at", *[F.col(c).alias(m) for m, c in measures.items()])
    known = read_raw(spark, source_dir, "bronze_weather_hourly").groupBy("location", "date").agg(F.sort_array(F.collect_set(fetch)).alias("fetches"))

    def hour(prefix: str, site: str, value: Column) -> DataFrame:
        return known.select(F.col("location").alias(site), F.col("date").alias(f"{prefix}_hour"), value.alias(prefix))

    newest = lambda fetches: F.try_element_at(fetches, F.lit(-1))

    hour_of = lambda c: F.date_trunc("hour", F.timestamp_seconds(c))
    facts = (
        flights.join(bounded_broadcast(names), "estArrivalAirport", "left")
        .withColumns({"origin_hour": hour_of("firstSeen"), "landing_hour": hour_of("lastSeen")})
        .join(hour("origin", "location", newest(F.col("fetches"))), ["location", "origin_hour"], "left")
        .join(hour("landing", "destination", F.col("fetches")), ["destination", "landing_hour"], "left")
        .withColumn("forecast", newest(F.filter("landing", lambda f: f["_ingested_at"] <= F.timestamp_seconds("firstSeen"))))
        .withColumn("landing", newest(F.col("landing")))
    )
    return facts.select(
        "location", "icao24", F.col("firstSeen").alias("first_seen"), F.col("lastSeen").alias("last_seen"), "callsign", "destination",
        *[F.col(side)[m].alias(f"{side}_{m}") for side in ("origin", "landing", "forecast") for m in measures],
    )


def airport_weather_delay_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport, weather measure and band of the landing hour: distinct
    arrivals, their mean duration and a 95% confidence interval of that mean
    (normal approximation, sample standard deviation; NULL below two
    flights), to see which airports' flight times move with rain, visibility
    or wind."""
    hours = weather_hours(spark, source_dir, *BAND_MEASURES.values())
    joined = arrivals_in_hours(spark, source_dir, hours)
    banded = joined.select(
        "location",
        (F.col("lastSeen") - F.col("firstSeen")).cast("double").alias("duration"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), _band(m, F.col(c)).alias("band")) for m, c in BAND_MEASURES.items()
        ])).alias("mb"),
    )
    stats = banded.groupBy("location", F.col("mb.measure").alias("measure"), F.col("mb.band").alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("duration").alias("mean_duration"), F.stddev_samp("duration").alias("_sd")
    )
    half = F.when(F.col("n") >= 2, F.lit(1.96) * F.col("_sd") / F.sqrt(F.col("n")))
    return stats.select(
        "location", "measure", "band", "n", "mean_duration",
        (F.col("mean_duration") - half).alias("ci_low"), (F.col("mean_duration") + half).alias("ci_high"),
    )
