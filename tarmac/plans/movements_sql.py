"""Independent DuckDB statements of what the movement jobs return."""

from tarmac.plans.traffic_sql import distinct_flights_cte

_BOTH = f"""
WITH {distinct_flights_cte('dep', 'bronze_departures')}, {distinct_flights_cte('arr', 'bronze_arrivals')},
moves AS (
  SELECT 'departure' AS direction, *, firstSeen AS event, estArrivalAirport AS other_end FROM dep
  UNION ALL BY NAME
  SELECT 'arrival' AS direction, *, lastSeen AS event, estDepartureAirport AS other_end FROM arr
)"""

FLIGHT_LEDGER_SQL = f"""
{_BOTH},
spans AS (
  SELECT *, least(firstSeen, lastSeen) AS lo, greatest(firstSeen, lastSeen) AS hi FROM moves WHERE icao24 IS NOT NULL
),
breaks AS (
  SELECT *, coalesce(lo > max(hi) OVER (PARTITION BY icao24 ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS apart
  FROM spans
),
flights AS (SELECT *, sum(apart::INT) OVER (PARTITION BY icao24 ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS n FROM breaks)
SELECT icao24, min(lo) AS first_seen, max(hi) AS last_seen,
       count(*) FILTER (direction = 'departure') AS n_departures, count(*) FILTER (direction = 'arrival') AS n_arrivals,
       (list(estDepartureAirport ORDER BY lo, estDepartureAirport) FILTER (estDepartureAirport <> ''))[1] AS origin,
       (list(estArrivalAirport ORDER BY hi DESC, estArrivalAirport) FILTER (estArrivalAirport <> ''))[1] AS destination
FROM flights GROUP BY icao24, n
"""


def _last_reading(measure: str) -> str:
    return f"""
{measure}_at AS (
  SELECT m.id, max(w.date) AS at, arg_max(w.{measure}, w.date) AS value
  FROM points m JOIN hours w ON w.location = m.location AND w.date <= m.event_time AND w.date >= m.event_time - INTERVAL 3 HOUR
  WHERE w.{measure} IS NOT NULL AND NOT isnan(w.{measure}) GROUP BY m.id
)"""


_MEASURES = ["temperature_2m", "rain", "visibility", "wind_speed_10m"]

MOVEMENT_WEATHER_SQL = f"""
{_BOTH},
points AS (SELECT *, row_number() OVER () AS id, make_timestamptz(event * 1000000) AS event_time FROM moves),
hours AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS k FROM bronze_weather_hourly) WHERE k = 1
),
{', '.join(_last_reading(m) for m in _MEASURES)}
SELECT direction, location, icao24, firstSeen AS first_seen, timezone('UTC', event_time) AS event_time,
       {', '.join(f'{m}_at.value AS {m}' for m in _MEASURES)},
       timezone('UTC', least({', '.join(f'{m}_at.at' for m in _MEASURES)})) AS oldest_reading
FROM points {' '.join(f'LEFT JOIN {m}_at USING (id)' for m in _MEASURES)}
"""

UNKNOWN_AIRPORTS_INFERRED_SQL = f"""
{_BOTH},
named AS (SELECT *, nullif(upper(trim(callsign, ' ')), '') AS series FROM moves),
counts AS (
  SELECT direction, location, series, other_end, count(*) AS n FROM named WHERE other_end <> '' AND series IS NOT NULL GROUP BY ALL
),
usual AS (
  SELECT direction, location, series, CAST(sum(n) AS BIGINT) AS n_known, max(n) AS n_agree,
         (list(other_end ORDER BY n DESC, other_end))[1] AS code
  FROM counts GROUP BY ALL
)
SELECT m.direction, m.location, icao24, firstSeen AS first_seen, code AS inferred_airport,
       coalesce(n_known, 0) AS n_known, coalesce(n_agree, 0) AS n_agree
FROM named m LEFT JOIN usual u ON m.direction = u.direction AND m.location = u.location AND m.series = u.series
WHERE other_end IS NULL OR other_end = ''
"""


def _shifted(seconds: str) -> str:
    return f"(({seconds} + 43200) - 86400 * floor(({seconds} + 43200) / 86400) - 43200)"


PUNCTUALITY_REPORT_SQL = f"""
WITH rows_ AS (
  SELECT 'departure' AS direction, location, upper(trim(callsign, ' ')) AS cs, firstSeen, lastSeen, _ingested_at FROM bronze_departures
  UNION ALL
  SELECT 'arrival', location, upper(trim(callsign, ' ')), firstSeen, lastSeen, _ingested_at FROM bronze_arrivals
),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY direction, location, cs, firstSeen ORDER BY _ingested_at DESC, lastSeen DESC) AS k
  FROM rows_ WHERE cs <> ''
),
events AS (SELECT direction, location, cs, CASE direction WHEN 'departure' THEN firstSeen ELSE lastSeen END AS event FROM newest WHERE k = 1),
offsets AS (
  SELECT *, {_shifted('(event - min(event) OVER s)')} AS off, count(*) OVER s AS n FROM events WINDOW s AS (PARTITION BY direction, location, cs)
),
usual AS (SELECT *, median(off) OVER (PARTITION BY direction, location, cs) AS mid FROM offsets WHERE n > 1),
delays AS (SELECT *, {_shifted('(off - mid)')} AS delay FROM usual)
SELECT direction, location, CAST(make_timestamp(event * 1000000) AS DATE) AS date,
       count(*) AS n_flights, count(*) FILTER (delay > 900) AS n_late, avg(delay) AS mean_delay
FROM delays GROUP BY ALL
"""
