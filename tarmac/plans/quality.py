"""Data-quality reports and row validation for the raw feeds.

Each report is one aggregation pass per table (all counters computed side by
side), reshaped to rows with ``stack``. Validation writes failing rows, with
the rules they break, to a quarantine table and passes the others on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.time import epoch_to_string
from tarmac.plans.lake import Lake
from tarmac.sources.tables import read_raw

RAW_FEEDS = {
    "bronze_weather_hourly": "weather_hourly",
    "bronze_weather_daily": "weather_daily",
    "bronze_departures": "departures",
    "bronze_arrivals": "arrivals",
}
DEDUP_KEYS = {
    "weather_hourly": ["location", "date"],
    "weather_daily": ["location", "date"],
    "departures": ["callsign", "location"],
    "arrivals": ["callsign", "location"],
}


def _stack(df: DataFrame, labels: list[str], value_cols: list[list[str]], names: list[str]) -> DataFrame:
    """Unpivot one wide row into one row per label."""
    parts = ", ".join(
        f"'{label}', " + ", ".join(f"`{c}`" for c in cols) for label, cols in zip(labels, value_cols)
    )
    return df.selectExpr(f"stack({len(labels)}, {parts}) AS ({', '.join(names)})")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: rows, NULLs and NaNs (NaN only in doubles)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"_null_{f.name}"))
        nan = F.count(F.when(F.isnan(F.col(f.name)), 1)) if f.dataType.typeName() in ("double", "float") else F.lit(0)
        aggs.append(nan.cast("bigint").alias(f"_nan_{f.name}"))
    wide = df.agg(*aggs)
    cols = [f.name for f in df.schema.fields]
    out = _stack(wide, cols, [["_rows", f"_null_{c}", f"_nan_{c}"] for c in cols], ["column_name", "n_rows", "n_null", "n_nan"])
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_null", "n_nan")


def bronze_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and NaN counts of every column of the four raw feeds."""
    parts = [null_profile(read_raw(spark, source_dir, t), t) for t in RAW_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def duplicate_report(df: DataFrame, feed: str, keys: list[str]) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL, NaN to NaN), distinct dedup
    keys and keys occurring more than once.

    One shuffle of the table: grouping by the whole row gives the distinct
    rows with their multiplicities (repeats collapse before the shuffle);
    the key figures then come from those distinct rows, a far smaller set."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = copies.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_d"))
    return per_key.agg(
        F.lit(feed).alias("feed"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("n_repeated_keys"),
    )


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats and repeated dedup keys per raw feed."""
    parts = [duplicate_report(read_raw(spark, source_dir, t), f, DEDUP_KEYS[f]) for t, f in RAW_FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


def _counts_from_quarantine(quarantined: DataFrame, totals: DataFrame, rules: list[str], group: list[str]) -> DataFrame:
    """Rule counts from the quarantined rows (which carry the rules they
    break) and per-group row totals, so the rules are evaluated only once,
    by the quarantine write. Every (group, rule) appears, 0 when no row
    broke the rule."""
    failed = quarantined.select(*group, F.explode("failed_rules").alias("rule")).groupBy(*group, "rule").agg(
        F.count(F.lit(1)).alias("n_failed")
    )
    grid = totals.withColumn("rule", F.explode(F.array(*[F.lit(r) for r in rules])))
    return grid.join(failed, [*group, "rule"], "left").select(
        *group, "rule", "n_rows", F.coalesce("n_failed", F.lit(0)).alias("n_failed")
    )


def failing_rows(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking at least one rule, with the list of rules broken."""
    broken = F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(r)) for r, ok in rules.items()]),
        lambda x: x.isNotNull(),
    )
    return rows.withColumn("failed_rules", broken).where(F.size("failed_rules") > 0)


def passing_rows(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows meeting every rule, unchanged."""
    every = reduce(lambda a, b: a & b, [F.coalesce(ok, F.lit(False)) for ok in rules.values()])
    return rows.where(every)


def flight_rules() -> dict[str, Column]:
    """Rules for raw flight rows; a NULL checked field fails, except a NULL
    ``icao24``. The site rule reads ``_known_site``, joined in first."""
    fs = F.timestamp_seconds("firstSeen")
    rules = {
        "order": F.col("lastSeen") >= F.col("firstSeen"),
        "icao24": F.col("icao24").isNull() | F.col("icao24").rlike("^[0-9a-f]{6}$"),
        "date_fs": F.col("date_fs") == epoch_to_string(F.col("firstSeen")),
        "date_ls": F.col("date_ls") == epoch_to_string(F.col("lastSeen")),
        "parts": (F.col("year") == F.year(fs)) & (F.col("month") == F.month(fs)) & (F.col("day") == F.dayofmonth(fs)),
        "site": F.col("_known_site"),
    }
    return rules


def validate_raw_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations per direction and rule over both raw flight tables.

    Failing rows go to quarantine with the rules they break, the others
    unchanged to a table of valid rows. The counts come from the quarantine
    and from row counts that read no columns."""
    names = read_raw(spark, source_dir, "airports").select(F.col("name").alias("location")).distinct()
    names = names.withColumn("_known_site", F.lit(True))
    tables = {"departure": "bronze_departures", "arrival": "bronze_arrivals"}
    raw = [read_raw(spark, source_dir, t).withColumn("direction", F.lit(d)) for d, t in tables.items()]
    rows = raw[0].unionByName(raw[1]).join(names, "location", "left").withColumn(
        "_known_site", F.coalesce("_known_site", F.lit(False))
    )
    rules = flight_rules()
    lake = Lake.fresh(spark, "validate-flights")
    path = lake.quarantine("flight_rows")
    failing = failing_rows(rows, rules).drop("_known_site")
    failing.write.mode("append").partitionBy("direction").parquet(path)
    passing_rows(rows, rules).drop("_known_site").write.mode("append").partitionBy("direction").parquet(lake.path("valid", "flight_rows"))
    quarantined = spark.read.schema(failing.schema).parquet(path)
    totals = reduce(
        DataFrame.unionByName,
        [read_raw(spark, source_dir, t).select(F.lit(d).alias("direction")).groupBy("direction").agg(
            F.count(F.lit(1)).alias("n_rows")) for d, t in tables.items()],
    )
    return _counts_from_quarantine(quarantined, totals, list(rules), ["direction"])


def weather_rules() -> dict[str, Column]:
    """Physical ranges for raw hourly rows: NULL passes a range rule, NaN
    fails it."""
    def within(c: str, lo: float | None, hi: float | None) -> Column:
        v = F.col(c)
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (v >= lo)
        if hi is not None:
            ok = ok & (v <= hi)
        return v.isNull() | (~F.isnan(v) & ok)

    d = F.col("date")
    return {
        "temperature": within("temperature_2m", -90, 60),
        "humidity": within("relative_humidity_2m", 0, 100),
        "cloud": within("cloud_cover", 0, 100),
        "precip": within("rain", 0, None) & within("showers", 0, None) & within("snowfall", 0, None),
        "wind": within("wind_speed_10m", 0, None) & within("wind_direction_10m", 0, 360),
        "hour": F.date_trunc("hour", d) == d,
        "parts": (F.col("year") == F.year(d)) & (F.col("month") == F.month(d)) & (F.col("day") == F.dayofmonth(d)),
    }


def validate_raw_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations per rule over raw hourly weather. One pass writes
    failing rows with the rules they break to quarantine; the counts come
    from the quarantine and a row count."""
    rows = read_raw(spark, source_dir, "bronze_weather_hourly")
    rules = weather_rules()
    lake = Lake.fresh(spark, "validate-weather")
    path = lake.quarantine("weather_rows")
    failing = failing_rows(rows, rules)
    failing.write.mode("append").parquet(path)
    totals = rows.select(F.lit(1).alias("_all")).groupBy("_all").agg(F.count(F.lit(1)).alias("n_rows"))
    quarantined = spark.read.schema(failing.schema).parquet(path).withColumn("_all", F.lit(1))
    return _counts_from_quarantine(quarantined, totals, list(rules), ["_all"]).drop("_all")
