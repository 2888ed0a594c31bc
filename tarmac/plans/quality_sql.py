"""Independent DuckDB statements of what the data-quality reports return."""

from tarmac import schemas as S

_TABLES = {
    "bronze_weather_hourly": S.BRONZE_WEATHER_HOURLY,
    "bronze_weather_daily": S.BRONZE_WEATHER_DAILY,
    "bronze_departures": S.BRONZE_FLIGHTS,
    "bronze_arrivals": S.BRONZE_FLIGHTS,
}


def _profile(table: str) -> str:
    parts = []
    for f in _TABLES[table].fields:
        nan = f"count(*) FILTER (WHERE isnan({f.name}))" if f.dataType.typeName() == "double" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS n_null, CAST({nan} AS BIGINT) AS n_nan FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


BRONZE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t) for t in _TABLES)


def _dups(table: str, feed: str, keys: str) -> str:
    return f"""
SELECT '{feed}' AS feed, (SELECT count(*) FROM {table}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT {keys} FROM {table} GROUP BY ALL)) AS n_keys,
       (SELECT count(*) FROM (SELECT {keys} FROM {table} GROUP BY ALL HAVING count(*) > 1)) AS n_repeated_keys"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _dups("bronze_weather_hourly", "weather_hourly", "location, date"),
        _dups("bronze_weather_daily", "weather_daily", "location, date"),
        _dups("bronze_departures", "departures", "callsign, location"),
        _dups("bronze_arrivals", "arrivals", "callsign, location"),
    ]
)

_FLIGHT_RULES = {
    "order": "lastSeen >= firstSeen",
    "icao24": "icao24 IS NULL OR regexp_full_match(icao24, '[0-9a-f]{6}')",
    "date_fs": "date_fs = strftime(make_timestamp(firstSeen * 1000000), '%Y-%m-%d %H:%M:%S')",
    "date_ls": "date_ls = strftime(make_timestamp(lastSeen * 1000000), '%Y-%m-%d %H:%M:%S')",
    "parts": (
        "year = year(make_timestamp(firstSeen * 1000000)) AND month = month(make_timestamp(firstSeen * 1000000)) "
        "AND day = day(make_timestamp(firstSeen * 1000000))"
    ),
    "site": "location IN (SELECT name FROM airports WHERE name IS NOT NULL)",
}


def _rule_counts(rules: dict[str, str], source: str, group: str | None) -> str:
    parts = []
    for rule, ok in rules.items():
        head = f"{group} AS direction, " if group else ""
        by = " GROUP BY 1" if group else ""
        parts.append(
            f"SELECT {head}'{rule}' AS rule, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE NOT coalesce(({ok}), false)) AS n_failed FROM {source}{by}"
        )
    return "\nUNION ALL\n".join(parts)


VALIDATE_RAW_FLIGHTS_SQL = f"""
WITH raw AS (
  SELECT 'departure' AS direction, * FROM bronze_departures
  UNION ALL
  SELECT 'arrival' AS direction, * FROM bronze_arrivals
)
{_rule_counts(_FLIGHT_RULES, 'raw', 'direction')}
"""


def _within(c: str, lo=None, hi=None) -> str:
    cond = []
    if lo is not None:
        cond.append(f"{c} >= {lo}")
    if hi is not None:
        cond.append(f"{c} <= {hi}")
    return f"({c} IS NULL OR (NOT isnan({c}) AND {' AND '.join(cond)}))"


_WEATHER_RULES = {
    "temperature": _within("temperature_2m", -90, 60),
    "humidity": _within("relative_humidity_2m", 0, 100),
    "cloud": _within("cloud_cover", 0, 100),
    "precip": f"{_within('rain', 0)} AND {_within('showers', 0)} AND {_within('snowfall', 0)}",
    "wind": f"{_within('wind_speed_10m', 0)} AND {_within('wind_direction_10m', 0, 360)}",
    "hour": "date_trunc('hour', timezone('UTC', date)) = timezone('UTC', date)",
    "parts": (
        "year = year(timezone('UTC', date)) AND month = month(timezone('UTC', date)) "
        "AND day = day(timezone('UTC', date))"
    ),
}

VALIDATE_RAW_WEATHER_SQL = _rule_counts(_WEATHER_RULES, "bronze_weather_hourly", None)
