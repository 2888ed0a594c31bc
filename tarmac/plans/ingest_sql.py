"""Independent DuckDB statements of what the ingest, request and control
queries return. Payload bodies are read with DuckDB's JSON functions."""

from tarmac import schemas as S

_RUN_DATE = "DATE '2025-09-04'"


def _var_ok(v: str) -> str:
    return f"json_type(body, '$.{v}') = 'ARRAY' AND json_array_length(body, '$.{v}') * st = en - s0"


def _weather_status(feed: str, variables: list[str]) -> str:
    present = " AND ".join(_var_ok(v) for v in variables)
    ints = " AND ".join(f"coalesce(json_type(body, '$.{k}') IN ('UBIGINT', 'BIGINT'), false)" for k in ("start", "end", "step"))
    return f"""
SELECT payload_id, feed, site_key, _ingested_at, body, s0, en, st,
       CASE WHEN body IS NULL THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
            WHEN NOT ({ints}) THEN 'malformed'
            WHEN st <= 0 OR en <= s0 THEN 'malformed'
            WHEN NOT coalesce(({present}), false) THEN 'malformed'
            ELSE 'ok' END AS status
FROM (
  SELECT *, TRY_CAST(json_extract(body, '$.start') AS BIGINT) AS s0, TRY_CAST(json_extract(body, '$.end') AS BIGINT) AS en,
         TRY_CAST(json_extract(body, '$.step') AS BIGINT) AS st
  FROM landed_payloads WHERE feed = '{feed}' AND (body IS NULL OR json_valid(body))
  UNION ALL
  SELECT *, NULL, NULL, NULL FROM landed_payloads WHERE feed = '{feed}' AND body IS NOT NULL AND NOT json_valid(body)
)"""


_FLIGHT_STATUS = """
SELECT payload_id, feed, site_key, _ingested_at, body,
       CASE WHEN body IS NULL THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN coalesce(json_array_length(body, '$.records'), 0) = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM landed_payloads WHERE feed IN ('departures', 'arrivals')"""

_TRIAGE = f"""
hourly AS ({_weather_status('weather_hourly', S.HOURLY_VARIABLES)}),
daily AS ({_weather_status('weather_daily', S.DAILY_VARIABLES)}),
flights AS ({_FLIGHT_STATUS}),
triage AS (
  SELECT payload_id, feed, site_key, _ingested_at, status,
         CASE WHEN status = 'ok' THEN (en - s0) // st ELSE 0 END AS n_rows FROM hourly
  UNION ALL
  SELECT payload_id, feed, site_key, _ingested_at, status,
         CASE WHEN status = 'ok' THEN (en - s0) // st ELSE 0 END FROM daily
  UNION ALL
  SELECT payload_id, feed, site_key, _ingested_at, status,
         CASE WHEN status = 'ok' THEN json_array_length(body, '$.records') ELSE 0 END FROM flights
  UNION ALL
  SELECT payload_id, feed, site_key, _ingested_at,
         CASE WHEN body IS NULL THEN 'empty' ELSE 'malformed' END, 0
  FROM landed_payloads WHERE feed IS NULL OR feed NOT IN ('weather_hourly', 'weather_daily', 'departures', 'arrivals')
)"""

PAYLOAD_TRIAGE_SQL = f"""
WITH {_TRIAGE}
SELECT payload_id, feed, site_key, status, CAST(n_rows AS BIGINT) AS n_rows FROM triage
"""

PAYLOAD_COVERAGE_SQL = f"""
WITH {_TRIAGE}
SELECT feed, site_key, CAST(timezone('UTC', _ingested_at) AS DATE) AS landing_date, count(*) AS n_payloads,
       count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status = 'ok') > 0 AS usable,
       timezone('UTC', max(_ingested_at)) AS last_landed
FROM triage GROUP BY 1, 2, 3
"""


def _value(v: str) -> str:
    path = f"'$.{v}[' || i || ']'"
    return (
        f"CASE json_type(body, {path}) WHEN 'NULL' THEN NULL "
        f"WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(body, {path}) AS DOUBLE) "
        f"ELSE TRY_CAST(json_extract(body, {path}) AS DOUBLE) END AS {v}"
    )


def _ingest_weather(feed: str, variables: list[str]) -> str:
    cte = "hourly" if feed == "weather_hourly" else "daily"
    values = ",\n       ".join(_value(v) for v in variables)
    return f"""
WITH {cte} AS ({_weather_status(feed, variables)}),
ok AS (SELECT * FROM {cte} WHERE status = 'ok'),
steps AS (SELECT ok.*, unnest(range((en - s0) // st)) AS i FROM ok)
SELECT make_timestamp((s0 + i * st) * 1000000) AS date,
       {values},
       site_key AS location, l.latitude, l.longitude,
       CAST(year(make_timestamp((s0 + i * st) * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp((s0 + i * st) * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp((s0 + i * st) * 1000000)) AS INTEGER) AS day,
       timezone('UTC', _ingested_at) AS _ingested_at
FROM steps JOIN locations l ON l.name = steps.site_key
"""


INGEST_WEATHER_HOURLY_SQL = _ingest_weather("weather_hourly", S.HOURLY_VARIABLES)
INGEST_WEATHER_DAILY_SQL = _ingest_weather("weather_daily", S.DAILY_VARIABLES)


def _field(name: str, kind: str) -> str:
    if kind == "string":
        return f"json_extract_string(rec, '$.{name}') AS {name}"
    return f"TRY_CAST(json_extract(rec, '$.{name}') AS BIGINT) AS {name}"


def _ingest_flights(feed: str) -> str:
    fields = ",\n       ".join(_field(n, t.typeName()) for n, t in S.FLIGHT_RECORD_FIELDS)
    return f"""
WITH flights AS ({_FLIGHT_STATUS}),
ok AS (SELECT * FROM flights WHERE feed = '{feed}' AND status = 'ok'),
recs AS (SELECT ok.*, unnest(json_extract(body, '$.records[*]')) AS rec FROM ok),
typed AS (
  SELECT site_key, _ingested_at,
       {fields}
  FROM recs
)
SELECT icao24, callsign, firstSeen, lastSeen, estDepartureAirport, estArrivalAirport,
       estDepartureAirportHorizDistance, estDepartureAirportVertDistance, estArrivalAirportHorizDistance,
       estArrivalAirportVertDistance, departureAirportCandidatesCount, arrivalAirportCandidatesCount,
       strftime(make_timestamp(firstSeen * 1000000), '%Y-%m-%d %H:%M:%S') AS date_fs,
       strftime(make_timestamp(lastSeen * 1000000), '%Y-%m-%d %H:%M:%S') AS date_ls,
       CAST(year(make_timestamp(firstSeen * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(firstSeen * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(firstSeen * 1000000)) AS INTEGER) AS day,
       a.name AS location, timezone('UTC', _ingested_at) AS _ingested_at
FROM typed JOIN airports a ON a.icao = typed.site_key
"""


INGEST_DEPARTURES_SQL = _ingest_flights("departures")
INGEST_ARRIVALS_SQL = _ingest_flights("arrivals")

_list = ", ".join
WEATHER_REQUESTS_SQL = f"""
SELECT name, latitude, longitude,
       [{_list(repr(v) for v in S.HOURLY_VARIABLES)}] AS hourly,
       [{_list(repr(v) for v in S.DAILY_VARIABLES)}] AS daily,
       1 AS past_days
FROM locations
"""

FLIGHT_REQUESTS_SQL = f"""
SELECT name, icao, d.direction,
       CAST(epoch(CAST({_RUN_DATE} - INTERVAL 1 DAY AS TIMESTAMP)) AS BIGINT) AS begin,
       CAST(epoch(CAST({_RUN_DATE} - INTERVAL 1 DAY AS TIMESTAMP)) AS BIGINT) + 86399 AS "end"
FROM airports, (VALUES ('departure'), ('arrival')) d(direction)
"""

SITE_DIRECTORY_SQL = """
SELECT coalesce(l.name, a.name) AS name, l.latitude, l.longitude, a.icao,
       l.name IS NOT NULL AS has_weather, a.name IS NOT NULL AS has_airport
FROM locations l FULL OUTER JOIN airports a ON l.name = a.name
"""

_MARK = (
    "(SELECT coalesce(timezone('UTC', max(last_processed_date)), TIMESTAMP '1970-01-01 00:00:00') "
    "FROM metadata_table WHERE source_name = '{family}')"
)



def _mark_tz(family: str) -> str:
    """The family's mark as a zoned timestamp, to compare with raw stamps."""
    return (
        "(SELECT coalesce(max(last_processed_date), TIMESTAMPTZ '1970-01-01 00:00:00+00') "
        f"FROM metadata_table WHERE source_name = '{family}')"
    )


WATERMARK_STATUS_SQL = f"""
WITH marks AS (
  SELECT 'weather' AS source_name, {_MARK.format(family='weather')} AS last_processed_date
  UNION ALL SELECT 'flights', {_MARK.format(family='flights')}
),
landed AS (
  SELECT 'weather' AS source_name, timezone('UTC', _ingested_at) AS t FROM bronze_weather_hourly
  UNION ALL SELECT 'weather', timezone('UTC', _ingested_at) FROM bronze_weather_daily
  UNION ALL SELECT 'flights', timezone('UTC', _ingested_at) FROM bronze_departures
  UNION ALL SELECT 'flights', timezone('UTC', _ingested_at) FROM bronze_arrivals
)
SELECT m.source_name, m.last_processed_date,
       count(l.t) AS pending_rows, min(l.t) AS oldest_pending
FROM marks m LEFT JOIN landed l ON l.source_name = m.source_name AND l.t > m.last_processed_date
GROUP BY 1, 2
"""

BOOTSTRAP_CATALOG_SQL = """
SELECT source_name, coalesce(max(timezone('UTC', last_processed_date)), TIMESTAMP '1970-01-01 00:00:00') AS last_processed_date
FROM (
  SELECT source_name, last_processed_date FROM metadata_table
  UNION ALL SELECT 'weather', NULL UNION ALL SELECT 'flights', NULL
) GROUP BY 1
"""


def _dec(c: str) -> str:
    return f"coalesce(try_cast({c} AS DECIMAL(10,2)), 0) AS {c}"


def _dbl(c: str) -> str:
    return f"CASE WHEN try_cast({c} AS DECIMAL(10,2)) IS NULL THEN 0 ELSE {c} END AS {c}"


SILVER_WEATHER_HOURLY_SQL = f"""
WITH b AS (
  SELECT * FROM bronze_weather_hourly WHERE _ingested_at > {_mark_tz('weather')}
),
r AS (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS rn FROM b)
SELECT timezone('UTC', date) AS interval_start, timezone('UTC', date) + INTERVAL 1 HOUR AS interval_end, location,
       {_dec('temperature_2m')}, {_dbl('relative_humidity_2m')}, {_dec('rain')}, {_dec('showers')}, {_dec('snowfall')},
       {_dbl('cloud_cover')}, {_dbl('visibility')}, {_dec('wind_speed_10m')}, {_dec('wind_direction_10m')},
       latitude, longitude, year, month, day, timezone('UTC', _ingested_at) AS _ingested_at
FROM r WHERE rn = 1
"""

SILVER_WEATHER_DAILY_SQL = f"""
WITH b AS (
  SELECT * FROM bronze_weather_daily WHERE _ingested_at > {_mark_tz('weather')}
),
r AS (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS rn FROM b)
SELECT timezone('UTC', date) AS date, location,
       {_dec('temperature_2m_max')}, {_dec('temperature_2m_min')}, sunrise, sunset,
       {_dec('rain_sum')}, {_dec('showers_sum')}, {_dec('snowfall_sum')}, {_dec('wind_speed_10m_max')},
       latitude, longitude, year, month, day, timezone('UTC', _ingested_at) AS _ingested_at
FROM r WHERE rn = 1
"""


def _silver_flights(table: str) -> str:
    cols = [n for n, _ in S.FLIGHT_RECORD_FIELDS] + ["date_fs", "date_ls", "year", "month", "day", "location"]
    whole = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c not in ("firstSeen", "lastSeen"))
    mark = _mark_tz("flights")
    return f"""
WITH b AS (SELECT * FROM {table} WHERE _ingested_at > {mark}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY callsign, location
    ORDER BY _ingested_at DESC, firstSeen DESC NULLS LAST, lastSeen DESC NULLS LAST, {whole}) AS rn
  FROM b
)
SELECT callsign, location,
       coalesce(estArrivalAirport, 'unknown') AS estArrivalAirport,
       coalesce(estDepartureAirport, 'unknown') AS estDepartureAirport,
       coalesce(icao24, 'unknown') AS icao24,
       try_strptime(date_fs, '%Y-%m-%d %H:%M:%S') AS date_fs,
       try_strptime(date_ls, '%Y-%m-%d %H:%M:%S') AS date_ls,
       coalesce(arrivalAirportCandidatesCount, 0) AS arrivalAirportCandidatesCount,
       coalesce(departureAirportCandidatesCount, 0) AS departureAirportCandidatesCount,
       coalesce(estArrivalAirportHorizDistance, 0) AS estArrivalAirportHorizDistance,
       coalesce(estArrivalAirportVertDistance, 0) AS estArrivalAirportVertDistance,
       coalesce(estDepartureAirportHorizDistance, 0) AS estDepartureAirportHorizDistance,
       coalesce(estDepartureAirportVertDistance, 0) AS estDepartureAirportVertDistance,
       year, month, timezone('UTC', _ingested_at) AS _ingested_at
FROM r WHERE rn = 1
"""


SILVER_DEPARTURES_SQL = _silver_flights("bronze_departures")
SILVER_ARRIVALS_SQL = _silver_flights("bronze_arrivals")

MISSING_FLIGHT_FETCHES_SQL = f"""
WITH seen AS (
  SELECT DISTINCT direction, location, CAST(make_timestamp(t * 1000000) AS DATE) AS day FROM (
    SELECT 'departure' AS direction, location, firstSeen AS t FROM bronze_departures
    UNION ALL SELECT 'departure', location, firstSeen FROM ({INGEST_DEPARTURES_SQL})
    UNION ALL SELECT 'arrival', location, lastSeen FROM bronze_arrivals
    UNION ALL SELECT 'arrival', location, lastSeen FROM ({INGEST_ARRIVALS_SQL})
  ) WHERE t IS NOT NULL
),
days AS (
  SELECT CAST(unnest(generate_series(
    CAST((SELECT min(day) FROM seen WHERE direction = 'departure') AS TIMESTAMP),
    CAST((SELECT max(day) FROM seen WHERE direction = 'arrival') AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT a.name, a.icao, d.direction, days.day, CAST(epoch(days.day) AS BIGINT) AS begin, CAST(epoch(days.day) AS BIGINT) + 86399 AS end
FROM airports a, (VALUES ('departure'), ('arrival')) d(direction), days
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.direction = d.direction AND s.location = a.name AND s.day = days.day)
"""
