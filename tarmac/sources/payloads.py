"""Landed API payloads: parse, classify and unpack.

A landed payload is ``(payload_id, feed, site_key, _ingested_at, body)``
where ``body`` is the service's JSON response. Bodies are parsed with
``from_json`` against a declared schema (never inferred), once per row, and
each payload gets a status:

* ``empty``     - NULL body, or a flight body without records;
* ``malformed`` - not valid JSON, or a weather body whose series is not
  well formed (non-integer or missing start/end/step, step <= 0,
  end <= start, a variable missing, or an array of the wrong length);
* ``ok``        - everything else.

``n_rows`` is the number of rows an ok payload yields: one per time step
for weather, one per record for flights.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas as S

WEATHER_FEEDS = {"weather_hourly": S.HOURLY_VARIABLES, "weather_daily": S.DAILY_VARIABLES}
FLIGHT_FEEDS = ("departures", "arrivals")
CORRUPT = "_corrupt"
#: What a raw row takes over from its payload.
PAYLOAD_STAMP = ("site_key", "_ingested_at")
_INTEGER_TEXT = r"^-?[0-9]+$"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])


def _parse(body: Column, schema: T.StructType) -> Column:
    return F.from_json(body, _with_corrupt(schema), {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def _json_is_valid(body: Column) -> Column:
    """True when ``body`` is exactly one well-formed JSON value of any shape.

    The parser stops after the first value, so the body is read as the first
    of two array elements: whatever follows its value breaks the pair."""
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(',"end"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2)) == "end"), F.lit(False))


def _weather_columns(j: Column, feed: str) -> tuple[Column, Column, Column]:
    """Status, row count and typed series struct of a parsed weather body."""
    variables = WEATHER_FEEDS[feed]
    start, end, step = (j[c].try_cast("bigint") for c in ("start", "end", "step"))
    integral = reduce(lambda a, b: a & b, [F.coalesce(j[c].rlike(_INTEGER_TEXT), F.lit(False)) for c in ("start", "end", "step")])
    present = reduce(lambda a, b: a & b, [j[v].isNotNull() for v in variables])
    lengths_ok = reduce(lambda a, b: a & b, [(F.size(j[v]).cast("bigint") * step) == (end - start) for v in variables])
    status = (
        F.when(F.col("body").isNull(), F.lit("empty"))
        .when(j.isNull() | j[CORRUPT].isNotNull() | ~_json_is_valid(F.col("body")), F.lit("malformed"))
        .when(~integral, F.lit("malformed"))
        .when((step <= 0) | (end <= start), F.lit("malformed"))
        .when(~present, F.lit("malformed"))
        .when(~lengths_ok, F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    n_rows = F.when(status == "ok", (end - start) / step).otherwise(0).cast("bigint")
    series = F.struct(start.alias("start"), end.alias("end"), step.alias("step"), *[j[v].alias(v) for v in variables])
    return status, n_rows, series


def _flight_columns(j: Column) -> tuple[Column, Column, Column]:
    """Status, row count and records of a parsed flight body."""
    records = j["records"]
    status = (
        F.when(F.col("body").isNull(), F.lit("empty"))
        .when(~_json_is_valid(F.col("body")), F.lit("malformed"))
        .when(records.isNull() | (F.size(records) == 0), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    n_rows = F.when(status == "ok", F.size(records)).otherwise(0).cast("bigint")
    return status, n_rows, records


def weather_status(feed: str, payloads: DataFrame) -> DataFrame:
    """Parse weather bodies of ``feed`` and add ``status``, ``n_rows`` and a
    struct column ``w`` with integer ``start``, ``end``, ``step`` and one
    ``ARRAY<STRING>`` per variable (text keeps ``"NaN"`` apart from JSON
    ``null``)."""
    parsed = payloads.withColumn("_j", _parse(F.col("body"), S.weather_body(WEATHER_FEEDS[feed])))
    status, n_rows, series = _weather_columns(F.col("_j"), feed)
    return parsed.withColumns({"status": status, "n_rows": n_rows, "w": series}).drop("_j")


def flight_status(payloads: DataFrame) -> DataFrame:
    """Parse flight bodies and add ``status``, ``n_rows`` and ``records``."""
    parsed = payloads.withColumn("_j", _parse(F.col("body"), S.FLIGHTS_BODY))
    status, n_rows, records = _flight_columns(F.col("_j"))
    return parsed.withColumns({"status": status, "n_rows": n_rows, "records": records}).drop("_j")


def classify(payloads: DataFrame) -> DataFrame:
    """Status and row count of every landed payload, whatever its feed.

    One pass over the payloads: each body is parsed only by the parser of
    its own feed (the other parsers sit in branches that row never takes).
    Returns ``payload_id, feed, site_key, _ingested_at, body, status, n_rows``.
    Rows of unknown feeds are ``malformed`` (``empty`` without a body)."""
    feed = F.col("feed")
    parsed = payloads.select(
        "payload_id", "feed", "site_key", "_ingested_at", "body",
        *[F.when(feed == f, _parse(F.col("body"), S.weather_body(v))).alias(f"_{f}") for f, v in WEATHER_FEEDS.items()],
        F.when(feed.isin(*FLIGHT_FEEDS), _parse(F.col("body"), S.FLIGHTS_BODY)).alias("_flights"),
    )
    status = F.when(F.col("body").isNull(), F.lit("empty")).otherwise(F.lit("malformed"))
    n_rows = F.lit(0).cast("bigint")
    branches = [(feed == f, _weather_columns(F.col(f"_{f}"), f)) for f in WEATHER_FEEDS]
    branches.append((feed.isin(*FLIGHT_FEEDS), _flight_columns(F.col("_flights"))))
    for cond, (s_col, n_col, _) in reversed(branches):
        status = F.when(F.coalesce(cond, F.lit(False)), s_col).otherwise(status)
        n_rows = F.when(F.coalesce(cond, F.lit(False)), n_col).otherwise(n_rows)
    return parsed.select("payload_id", "feed", "site_key", "_ingested_at", "body", status.alias("status"), n_rows.alias("n_rows"))


def unpack_weather(ok_payloads: DataFrame, feed: str, keep: Sequence[str] = PAYLOAD_STAMP) -> DataFrame:
    """One row per ok payload and series position: ``date`` and each
    variable as DOUBLE (JSON null gives NULL, "NaN" gives NaN), plus the
    columns of the payload to ``keep``."""
    variables = WEATHER_FEEDS[feed]
    zipped = F.arrays_zip(*[F.col(f"w.{v}") for v in variables])
    exploded = ok_payloads.select(*keep, "w.start", "w.step", F.posexplode(zipped).alias("pos", "v"))
    return exploded.select(
        F.timestamp_seconds(F.col("start") + F.col("pos") * F.col("step")).alias("date"),
        *[F.col(f"v.{v}").try_cast("double").alias(v) for v in variables],
        *keep,
    )


def unpack_flights(ok_payloads: DataFrame, keep: Sequence[str] = PAYLOAD_STAMP) -> DataFrame:
    """One row per record of an ok flight payload: the twelve record fields
    (missing fields NULL), plus the columns of the payload to ``keep``."""
    return ok_payloads.select(*keep, F.inline("records")).select(*[name for name, _ in S.FLIGHT_RECORD_FIELDS], *keep)
