"""Declared schemas for every layer.

Nothing is inferred: each table is read and written against one of these
``StructType`` objects, so an all-NULL column for one airport cannot change
a type, and columns always come back in the declared order.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
DBL = T.DoubleType()
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampType()
DATE = T.DateType()
DEC = T.DecimalType(10, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Variables requested from the forecast service, in request order. A
# payload names its arrays after these, and the order is part of the result.
HOURLY_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "rain",
    "showers",
    "snowfall",
    "cloud_cover",
    "visibility",
    "wind_speed_10m",
    "wind_direction_10m",
]
DAILY_VARIABLES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "sunrise",
    "sunset",
    "rain_sum",
    "showers_sum",
    "snowfall_sum",
    "wind_speed_10m_max",
]

# The twelve fields of one flight record, in record order.
FLIGHT_RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", STR),
    ("callsign", STR),
    ("firstSeen", LONG),
    ("lastSeen", LONG),
    ("estDepartureAirport", STR),
    ("estArrivalAirport", STR),
    ("estDepartureAirportHorizDistance", LONG),
    ("estDepartureAirportVertDistance", LONG),
    ("estArrivalAirportHorizDistance", LONG),
    ("estArrivalAirportVertDistance", LONG),
    ("departureAirportCandidatesCount", LONG),
    ("arrivalAirportCandidatesCount", LONG),
]

# Config and control.
LOCATIONS = struct(("name", STR), ("latitude", DBL), ("longitude", DBL))
AIRPORTS = struct(("name", STR), ("icao", STR))
CONTROL = struct(("source_name", STR), ("last_processed_date", TS))
LANDED_PAYLOADS = struct(
    ("payload_id", LONG),
    ("feed", STR),
    ("site_key", STR),
    ("_ingested_at", TS),
    ("body", STR),
)

_SITE_TAIL = [
    ("location", STR),
    ("latitude", DBL),
    ("longitude", DBL),
    ("year", INT),
    ("month", INT),
    ("day", INT),
    ("_ingested_at", TS),
]

# Raw ("bronze") feeds.
BRONZE_WEATHER_HOURLY = struct(("date", TS), *[(v, DBL) for v in HOURLY_VARIABLES], *_SITE_TAIL)
BRONZE_WEATHER_DAILY = struct(("date", TS), *[(v, DBL) for v in DAILY_VARIABLES], *_SITE_TAIL)
BRONZE_FLIGHTS = struct(
    *FLIGHT_RECORD_FIELDS,
    ("date_fs", STR),
    ("date_ls", STR),
    ("year", INT),
    ("month", INT),
    ("day", INT),
    ("location", STR),
    ("_ingested_at", TS),
)

# Cleaned ("silver") feeds.
SILVER_WEATHER_HOURLY = struct(
    ("interval_start", TS),
    ("interval_end", TS),
    ("location", STR),
    ("temperature_2m", DEC),
    ("relative_humidity_2m", DBL),
    ("rain", DEC),
    ("showers", DEC),
    ("snowfall", DEC),
    ("cloud_cover", DBL),
    ("visibility", DBL),
    ("wind_speed_10m", DEC),
    ("wind_direction_10m", DEC),
    ("latitude", DBL),
    ("longitude", DBL),
    ("year", INT),
    ("month", INT),
    ("day", INT),
    ("_ingested_at", TS),
)
SILVER_WEATHER_DAILY = struct(
    ("date", TS),
    ("location", STR),
    ("temperature_2m_max", DEC),
    ("temperature_2m_min", DEC),
    ("sunrise", DBL),
    ("sunset", DBL),
    ("rain_sum", DEC),
    ("showers_sum", DEC),
    ("snowfall_sum", DEC),
    ("wind_speed_10m_max", DEC),
    ("latitude", DBL),
    ("longitude", DBL),
    ("year", INT),
    ("month", INT),
    ("day", INT),
    ("_ingested_at", TS),
)
SILVER_FLIGHTS = struct(
    ("callsign", STR),
    ("location", STR),
    ("estArrivalAirport", STR),
    ("estDepartureAirport", STR),
    ("icao24", STR),
    ("date_fs", TS),
    ("date_ls", TS),
    ("arrivalAirportCandidatesCount", LONG),
    ("departureAirportCandidatesCount", LONG),
    ("estArrivalAirportHorizDistance", LONG),
    ("estArrivalAirportVertDistance", LONG),
    ("estDepartureAirportHorizDistance", LONG),
    ("estDepartureAirportVertDistance", LONG),
    ("year", INT),
    ("month", INT),
    ("_ingested_at", TS),
)

# Reporting ("gold") tables. The "Celcius" spelling is part of the schema.
GOLD_WEATHER_HOURLY = struct(
    ("Location", STR),
    ("IntervalStart", TS),
    ("IntervalEnd", TS),
    ("TemperatureCelcius", DEC),
    ("RelativeHumidity", DEC),
    ("Rain", DEC),
    ("Showers", DEC),
    ("Snowfall", DEC),
    ("CloudCover", INT),
    ("Visibility", INT),
    ("WindSpeed", DEC),
    ("WindDirection", DEC),
    ("LastModifiedDate", TS),
)
GOLD_WEATHER_DAILY = struct(
    ("Location", STR),
    ("Date", DATE),
    ("MaxTemperatureCelcius", DEC),
    ("MinTemperatureCelcius", DEC),
    ("RainSum", DEC),
    ("ShowersSum", DEC),
    ("SnowfallSum", DEC),
    ("MaxWindSpeed", DEC),
    ("LastModifiedDate", TS),
)


def gold_flights(direction: str) -> T.StructType:
    """Gold departures or arrivals; only the start/end/time names differ."""
    word = "Departure" if direction == "departure" else "Arrival"
    return struct(
        ("Callsign", STR),
        ("Location", STR),
        ("DepartureAirport", STR),
        ("DestinationAirport", STR),
        (f"{word}Start", TS),
        (f"{word}End", TS),
        (f"{word}Time", INT),
        ("EstimatedDistance", DEC),
        ("LastModifiedDate", TS),
    )


GOLD_DEPARTURES = gold_flights("departure")
GOLD_ARRIVALS = gold_flights("arrival")

def weather_body(variables: list[str]) -> T.StructType:
    """JSON body of a weather payload. Numbers are read as text first, so
    that validation can tell "NaN" text and non-integers apart from JSON
    null."""
    return struct(
        ("start", STR),
        ("end", STR),
        ("step", STR),
        *[(v, T.ArrayType(STR)) for v in variables],
    )


FLIGHTS_BODY = struct(("records", T.ArrayType(struct(*FLIGHT_RECORD_FIELDS))))


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
