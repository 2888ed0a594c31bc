"""Independent DuckDB statements of what the streaming jobs hold once the
whole input has been read, however it was split into micro-batches."""

from tarmac.plans.ingest_sql import PAYLOAD_TRIAGE_SQL
from tarmac.plans.traffic_sql import distinct_flights_cte

_FLIGHT_COLS = [
    "icao24", "callsign", "firstSeen", "lastSeen", "estDepartureAirport", "estArrivalAirport",
    "estDepartureAirportHorizDistance", "estDepartureAirportVertDistance", "estArrivalAirportHorizDistance",
    "estArrivalAirportVertDistance", "departureAirportCandidatesCount", "arrivalAirportCandidatesCount",
    "date_fs", "date_ls", "year", "month", "day", "location", "_ingested_at",
]

STREAM_FLIGHTS_TO_SILVER_SQL = f"""
WITH raw AS (
  SELECT 'departure' AS direction, * FROM bronze_departures
  UNION ALL SELECT 'arrival' AS direction, * FROM bronze_arrivals
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY direction, callsign, location
    ORDER BY _ingested_at DESC, firstSeen DESC NULLS LAST, lastSeen DESC NULLS LAST,
             {", ".join(f"{c} DESC NULLS LAST" for c in _FLIGHT_COLS if c not in ("callsign", "location"))}) AS rn
  FROM raw
)
SELECT direction, callsign, location, icao24,
       coalesce(estDepartureAirport, 'unknown') AS estDepartureAirport,
       coalesce(estArrivalAirport, 'unknown') AS estArrivalAirport,
       try_strptime(date_fs, '%Y-%m-%d %H:%M:%S') AS date_fs, try_strptime(date_ls, '%Y-%m-%d %H:%M:%S') AS date_ls,
       lastSeen - firstSeen AS duration, timezone('UTC', _ingested_at) AS _ingested_at
FROM r WHERE rn = 1
"""

STREAM_WEATHER_TO_SILVER_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS rn FROM bronze_weather_hourly
)
SELECT location, timezone('UTC', date) AS interval_start, timezone('UTC', date) + INTERVAL 1 HOUR AS interval_end,
       coalesce(try_cast(temperature_2m AS DECIMAL(10,2)), 0) AS temperature_2m,
       CASE WHEN try_cast(relative_humidity_2m AS DECIMAL(10,2)) IS NULL THEN 0 ELSE relative_humidity_2m END AS relative_humidity_2m,
       coalesce(try_cast(rain AS DECIMAL(10,2)), 0) AS rain,
       CASE WHEN try_cast(cloud_cover AS DECIMAL(10,2)) IS NULL THEN 0 ELSE cloud_cover END AS cloud_cover,
       coalesce(try_cast(wind_speed_10m AS DECIMAL(10,2)), 0) AS wind_speed_10m,
       timezone('UTC', _ingested_at) AS _ingested_at
FROM r WHERE rn = 1
"""

STREAM_HOURLY_ARRIVAL_COUNTS_SQL = f"""
WITH {distinct_flights_cte('f', 'bronze_arrivals')}
SELECT location, date_trunc('hour', make_timestamp(lastSeen * 1000000)) AS window_start,
       date_trunc('hour', make_timestamp(lastSeen * 1000000)) + INTERVAL 1 HOUR AS window_end, count(*) AS arrivals
FROM f WHERE lastSeen IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_LATE_ROW_ALERTS_SQL = """
SELECT location, CAST(make_timestamp(firstSeen * 1000000) AS DATE) AS event_day, count(*) AS late_rows,
       timezone('UTC', min(_ingested_at)) AS first_late, timezone('UTC', max(_ingested_at)) AS last_late
FROM bronze_departures
WHERE timezone('UTC', _ingested_at) > CAST(CAST(make_timestamp(firstSeen * 1000000) AS DATE) AS TIMESTAMP) + INTERVAL 2 DAY
GROUP BY 1, 2
"""

STREAM_PAYLOAD_LANDING_SQL = f"""
WITH t AS ({PAYLOAD_TRIAGE_SQL})
SELECT feed, status, count(*) AS n_payloads, CAST(sum(n_rows) AS BIGINT) AS n_rows FROM t GROUP BY 1, 2
"""

STREAM_WEATHER_DAILY_TO_SILVER_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS rn FROM bronze_weather_daily
)
SELECT location, timezone('UTC', date) AS date,
       coalesce(try_cast(temperature_2m_max AS DECIMAL(10,2)), 0) AS temperature_2m_max,
       coalesce(try_cast(temperature_2m_min AS DECIMAL(10,2)), 0) AS temperature_2m_min,
       sunrise, sunset,
       coalesce(try_cast(rain_sum AS DECIMAL(10,2)), 0) AS rain_sum,
       coalesce(try_cast(showers_sum AS DECIMAL(10,2)), 0) AS showers_sum,
       coalesce(try_cast(snowfall_sum AS DECIMAL(10,2)), 0) AS snowfall_sum,
       coalesce(try_cast(wind_speed_10m_max AS DECIMAL(10,2)), 0) AS wind_speed_10m_max,
       timezone('UTC', _ingested_at) AS _ingested_at
FROM r WHERE rn = 1
"""

STREAM_AIRPORT_BOARD_SQL = """
WITH raw AS (
  SELECT 'departure' AS direction, location, icao24, firstSeen, lastSeen, _ingested_at FROM bronze_departures
  UNION ALL SELECT 'arrival', location, icao24, firstSeen, lastSeen, _ingested_at FROM bronze_arrivals
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY direction, location, icao24, firstSeen ORDER BY _ingested_at DESC, lastSeen DESC) AS k FROM raw
),
events AS (SELECT direction, location, CASE direction WHEN 'departure' THEN firstSeen ELSE lastSeen END AS event FROM ranked WHERE k = 1),
board AS (
  SELECT location, max(event) AS last FROM events GROUP BY location
),
counts AS (
  SELECT location, last, count(*) FILTER (direction = 'departure') AS departures_24h, count(*) FILTER (direction = 'arrival') AS arrivals_24h
  FROM events JOIN board USING (location) WHERE event > last - 86400 GROUP BY location, last
),
weather AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS k FROM bronze_weather_hourly
)
SELECT c.location, make_timestamp(last * 1000000) AS last_event, departures_24h, arrivals_24h, temperature_2m, rain, visibility, wind_speed_10m
FROM counts c LEFT JOIN weather w
  ON w.location = c.location AND w.k = 1 AND timezone('UTC', w.date) = make_timestamp((last // 3600) * 3600 * 1000000)
"""
