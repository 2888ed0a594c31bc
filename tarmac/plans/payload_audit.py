"""What the landed payloads hold, and what became of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.operators.dedup import newest_row
from tarmac.plans.ingest import payload_rows
from tarmac.plans.loads import RAW_TABLE
from tarmac.sources.payloads import FLIGHT_FEEDS, WEATHER_FEEDS, classify
from tarmac.sources.tables import read_raw

SERIES_FIELDS = ["latitude", "longitude", "utc_offset_seconds", "start", "end", "step"]
DECLARED_FIELDS = {feed: [*SERIES_FIELDS, *variables] for feed, variables in WEATHER_FEEDS.items()} | {
    feed: ["records", *(f"records.{name}" for name, _ in S.FLIGHT_RECORD_FIELDS)] for feed in FLIGHT_FEEDS
}


def _json_type(value: Column) -> Column:
    """The JSON type of a variant."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.startswith("OBJECT<"), "object").when(kind.startswith("ARRAY<"), "array")
        .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number")
    )


def payload_fields(payloads: DataFrame) -> DataFrame:
    """Every field that the bodies carry, whatever the declared schemas say.

    A body is read once, as a variant, so no field is lost to a schema. It is
    the first of two array elements: what follows its first value would break
    the pair, so only whole, valid bodies count. The members of the body and of
    the objects in its ``records`` are listed, with the type of each value."""
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]'))), "$", "array<variant>")
    bodies = payloads.withColumn("pair", pair).where(F.size("pair") == 2).select("payload_id", "feed", "_ingested_at", F.get("pair", F.lit(0)).alias("whole"))
    bodies = bodies.where(_json_type(F.col("whole")) == "object")
    inside = F.coalesce(F.try_variant_get("whole", "$.records", "array<variant>"), F.array().cast("array<variant>"))
    objects = F.concat(
        F.array(F.struct(F.lit("").alias("prefix"), F.col("whole").alias("object"))),
        F.transform(inside, lambda r: F.struct(F.lit("records.").alias("prefix"), r.alias("object"))),
    )
    parts = bodies.select("payload_id", "feed", "_ingested_at", F.inline(objects))
    members = parts.lateralJoin(payloads.sparkSession.tvf.variant_explode(F.col("object").outer())).where("key is not null")
    return members.select("payload_id", "feed", "_ingested_at", F.concat("prefix", "key").alias("field"), _json_type(F.col("value")).alias("json_type"))


def payload_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed, field and JSON type: how often it occurs, in how many payloads,
    when it first and last landed, and whether the feed's schema declares it. A
    field renamed at the source shows up as one that is not declared."""
    fields = payload_fields(read_raw(spark, source_dir, "landed_payloads"))
    each = fields.groupBy("payload_id", "feed", "_ingested_at", "field", "json_type").agg(F.count(F.lit(1)).alias("n"))
    found = each.groupBy("feed", "field", "json_type").agg(
        F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_payloads"),
        F.min("_ingested_at").alias("first_landed"), F.max("_ingested_at").alias("last_landed"),
    )
    declared = reduce(lambda a, b: a | b, [(F.col("feed") == feed) & F.col("field").isin(names) for feed, names in DECLARED_FIELDS.items()])
    return found.select("feed", "field", "json_type", declared.alias("declared"), "n_values", "n_payloads", "first_landed", "last_landed")


#: What identifies a gold row in the raw rows of each feed, and what decides
#: between rows of one fetch before the whole row does.
GOLD_KEY = {
    "weather_hourly": ["location", "date"], "weather_daily": ["location", "_day"],
    "departures": ["callsign", "location"], "arrivals": ["callsign", "location"],
}
THEN_BY = {"departures": ["firstSeen", "lastSeen"], "arrivals": ["firstSeen", "lastSeen"]}


def newest_raw_rows(raw: DataFrame, feed: str) -> DataFrame:
    """The raw row that gold keeps for each of its keys, whatever the order in
    which the rows were taken in. Daily weather has its date as ``_day``."""
    if feed == "weather_daily":
        raw = raw.withColumn("_day", F.to_date("date"))
    return newest_row(raw, GOLD_KEY[feed], then=THEN_BY.get(feed, []))


def payload_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every landed payload: how many of its rows stand in gold
    and how many a newer fetch has replaced. A payload without rows has its
    reason as ``outcome`` (``empty``, ``malformed`` or ``unknown_site``)."""
    payloads, locations, airports = (read_raw(spark, source_dir, t) for t in ("landed_payloads", "locations", "airports"))
    counts = []
    for feed, table in RAW_TABLE.items():
        rows, _ = payload_rows(payloads, feed, locations, airports, keep=["payload_id"])
        stored = read_raw(spark, source_dir, table)
        columns = stored.columns
        kept = newest_raw_rows(stored.unionByName(rows.drop("payload_id")), feed).select(F.struct(*columns).alias("kept"), *[F.col(k).alias(f"_{k}") for k in GOLD_KEY[feed]])
        own = rows.withColumn("_day", F.to_date("date")) if feed == "weather_daily" else rows
        same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in GOLD_KEY[feed]])
        joined = own.withColumn("row", F.struct(*columns)).join(kept, same_key)
        counts.append(joined.groupBy("payload_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("row").eqNullSafe(F.col("kept"))).alias("current")))
    found = reduce(DataFrame.unionByName, counts)
    n_rows, n_current = (F.coalesce(c, F.lit(0)) for c in ("rows", "current"))
    outcome = F.when(F.col("status") != "ok", F.col("status")).when(n_rows == 0, "unknown_site").when(n_current == 0, "superseded").otherwise("delivered")
    return classify(payloads).join(found, "payload_id", "left").select(
        "payload_id", "feed", "site_key", outcome.alias("outcome"),
        n_rows.alias("n_rows"), n_current.alias("n_current"), (n_rows - n_current).alias("n_superseded"),
    )
