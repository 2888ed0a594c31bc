"""Independent DuckDB statements of what the traffic analytics return.

Raw tables are registered as views under their table names. Epoch seconds
become UTC wall-clock timestamps with ``make_timestamp(x * 1000000)``.
"""

_FLIGHT_COLS = [
    "icao24", "callsign", "firstSeen", "lastSeen", "estDepartureAirport", "estArrivalAirport",
    "estDepartureAirportHorizDistance", "estDepartureAirportVertDistance", "estArrivalAirportHorizDistance",
    "estArrivalAirportVertDistance", "departureAirportCandidatesCount", "arrivalAirportCandidatesCount",
    "date_fs", "date_ls", "year", "month", "day", "location",
]
_WHOLE_ROW = ", ".join(f"{c} DESC NULLS LAST" for c in _FLIGHT_COLS if c != "lastSeen")


def distinct_flights_cte(name: str, table: str) -> str:
    """CTE ``name``: one row per (location, icao24, firstSeen) of ``table``."""
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location, icao24, firstSeen
      ORDER BY _ingested_at DESC NULLS LAST, lastSeen DESC NULLS LAST, {_WHOLE_ROW}) AS rn
    FROM {table}) WHERE rn = 1
)"""


def _ts(x: str) -> str:
    return f"make_timestamp(({x}) * 1000000)"


def _day(x: str) -> str:
    return f"CAST({_ts(x)} AS DATE)"


ROUTE_COUNTS_SQL = f"""
WITH {distinct_flights_cte('dep', 'bronze_departures')}
SELECT estDepartureAirport AS origin, estArrivalAirport AS destination,
       count(*) AS flights, count(DISTINCT icao24) AS aircraft, avg(lastSeen - firstSeen) AS avg_duration
FROM dep
WHERE estDepartureAirport IS NOT NULL AND estDepartureAirport <> ''
  AND estArrivalAirport IS NOT NULL AND estArrivalAirport <> ''
GROUP BY 1, 2
"""

AIRCRAFT_DAILY_LEGS_SQL = f"""
WITH {distinct_flights_cte('dep', 'bronze_departures')}
SELECT icao24, {_day('firstSeen')} AS date, count(*) AS legs,
       CAST(sum(greatest(lastSeen - firstSeen, 0)) AS BIGINT) AS airborne_seconds,
       count(DISTINCT location) AS airports
FROM dep WHERE icao24 IS NOT NULL GROUP BY 1, 2
"""

AIRCRAFT_ROTATIONS_SQL = f"""
WITH {distinct_flights_cte('dep', 'bronze_departures')},
legs AS (
  SELECT icao24, firstSeen, lastSeen, estArrivalAirport,
         lead(firstSeen) OVER w AS next_first_seen,
         lead(estDepartureAirport) OVER w AS next_origin,
         lead(1) OVER w AS has_next
  FROM dep WHERE icao24 IS NOT NULL
  WINDOW w AS (PARTITION BY icao24 ORDER BY firstSeen, location)
)
SELECT icao24, firstSeen AS first_seen, next_first_seen, next_first_seen - lastSeen AS turnaround_seconds,
       estArrivalAirport AS arrived_at, next_origin, estArrivalAirport = next_origin AS consistent
FROM legs WHERE has_next IS NOT NULL
"""

_PER_LOCATION = f"""
{distinct_flights_cte('dep', 'bronze_departures')},
{distinct_flights_cte('arr', 'bronze_arrivals')},
d AS (SELECT location, count(*) AS departures FROM dep GROUP BY 1),
a AS (SELECT location, count(*) AS arrivals FROM arr GROUP BY 1),
c AS (
  SELECT coalesce(d.location, a.location) AS location, coalesce(departures, 0) AS departures,
         coalesce(arrivals, 0) AS arrivals, coalesce(departures, 0) + coalesce(arrivals, 0) AS flights
  FROM d FULL OUTER JOIN a ON d.location = a.location
)"""

AIRPORT_TRAFFIC_SHARE_SQL = f"""
WITH {_PER_LOCATION}
SELECT location, departures, arrivals, flights, flights / (SELECT sum(flights) FROM c) AS share FROM c
"""

DEPARTURES_ARRIVALS_BALANCE_SQL = f"""
WITH {distinct_flights_cte('dep', 'bronze_departures')},
{distinct_flights_cte('arr', 'bronze_arrivals')},
d AS (SELECT location, {_day('firstSeen')} AS date, count(*) AS departures FROM dep GROUP BY 1, 2),
a AS (SELECT location, {_day('lastSeen')} AS date, count(*) AS arrivals FROM arr GROUP BY 1, 2)
SELECT coalesce(d.location, a.location) AS location, coalesce(d.date, a.date) AS date,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(arrivals, 0) - coalesce(departures, 0) AS net
FROM d FULL OUTER JOIN a ON d.location = a.location AND d.date = a.date
"""

HOURLY_TRAFFIC_CUBE_SQL = f"""
WITH {distinct_flights_cte('arr', 'bronze_arrivals')}
SELECT location, CAST(hour({_ts('lastSeen')}) AS INTEGER) AS hour_of_day, count(*) AS arrivals
FROM arr GROUP BY CUBE (location, hour({_ts('lastSeen')}))
"""

BUSIEST_HOURS_TOP3_SQL = f"""
WITH {distinct_flights_cte('arr', 'bronze_arrivals')},
h AS (SELECT location, date_trunc('hour', {_ts('lastSeen')}) AS hour_start, count(*) AS arrivals FROM arr GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY arrivals DESC, hour_start) AS rank FROM h)
SELECT location, CAST(rank AS INTEGER) AS rank, hour_start, arrivals FROM r WHERE rank <= 3
"""

DAILY_TRAFFIC_7DAY_AVG_SQL = f"""
WITH {distinct_flights_cte('arr', 'bronze_arrivals')},
per_day AS (SELECT location, {_day('lastSeen')} AS date, count(*) AS arrivals FROM arr GROUP BY 1, 2),
span AS (SELECT location, min(date) AS d0, max(date) AS d1 FROM per_day GROUP BY 1),
days AS (SELECT location, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
full_days AS (
  SELECT days.location, days.date, coalesce(per_day.arrivals, 0) AS arrivals
  FROM days LEFT JOIN per_day ON days.location = per_day.location AND days.date = per_day.date
)
SELECT location, date, arrivals,
       sum(arrivals) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM full_days
"""

MIDNIGHT_CROSSING_FLIGHTS_SQL = f"""
WITH {distinct_flights_cte('arr', 'bronze_arrivals')}
SELECT location, {_day('lastSeen')} AS date, count(*) AS n_total,
       count(*) FILTER (WHERE {_day('firstSeen')} <> {_day('lastSeen')}) AS n_crossing
FROM arr GROUP BY 1, 2
"""

_BOTH = f"""
{distinct_flights_cte('dep', 'bronze_departures')},
{distinct_flights_cte('arr', 'bronze_arrivals')},
f AS (
  SELECT 'departure' AS direction, *, estArrivalAirport AS other_end FROM dep
  UNION ALL
  SELECT 'arrival' AS direction, *, estDepartureAirport AS other_end FROM arr
)"""

UNKNOWN_AIRPORT_SHARE_SQL = f"""
WITH {_BOTH}
SELECT direction, location, count(*) AS n_flights,
       count(*) FILTER (WHERE other_end IS NULL OR other_end = '') AS n_unknown,
       count(*) FILTER (WHERE other_end IS NULL OR other_end = '') / count(*) AS share
FROM f GROUP BY 1, 2
"""

FLIGHT_DURATION_ANOMALIES_SQL = f"""
WITH {_BOTH}
SELECT direction, location, icao24, firstSeen AS first_seen, callsign, lastSeen AS last_seen,
       lastSeen - firstSeen AS duration,
       CASE WHEN lastSeen - firstSeen < 0 THEN 'negative' ELSE 'too_long' END AS reason
FROM f WHERE lastSeen - firstSeen < 0 OR lastSeen - firstSeen > 72000
"""

_RAW_BOTH = """
raw AS (
  SELECT 'departure' AS direction, * FROM bronze_departures
  UNION ALL
  SELECT 'arrival' AS direction, * FROM bronze_arrivals
)"""

CALLSIGN_SPELLING_VARIANTS_SQL = f"""
WITH {_RAW_BOTH},
n AS (
  SELECT location, callsign, upper(regexp_replace(callsign, '^\\s+|\\s+$', '', 'g')) AS normal_callsign
  FROM raw WHERE callsign IS NOT NULL
)
SELECT location, normal_callsign, count(DISTINCT callsign) AS n_spellings, count(*) AS n_rows
FROM n WHERE normal_callsign <> '' GROUP BY 1, 2 HAVING count(DISTINCT callsign) > 1
"""

LATE_FLIGHT_ROWS_SQL = f"""
WITH {_RAW_BOTH},
e AS (
  SELECT direction, location, timezone('UTC', _ingested_at) AS landed,
         CAST(CAST({_ts("CASE WHEN direction = 'departure' THEN firstSeen ELSE lastSeen END")} AS DATE) AS TIMESTAMP) AS day
  FROM raw
)
SELECT direction, location, count(*) AS n_rows,
       count(*) FILTER (WHERE landed > day + INTERVAL 2 DAY) AS n_late,
       max(epoch_us(landed - (day + INTERVAL 1 DAY)) / 3600000000.0) AS max_delay_hours
FROM e GROUP BY 1, 2
"""

FLIGHTS_WITHOUT_WEATHER_SITE_SQL = f"""
WITH {_RAW_BOTH},
c AS (SELECT location, count(*) AS n_rows FROM raw GROUP BY 1)
SELECT location, n_rows, location IN (SELECT name FROM airports) AS in_airports
FROM c WHERE location NOT IN (SELECT name FROM locations)
"""

AIRBORNE_BY_HOUR_SQL = f"""
WITH {distinct_flights_cte('f', 'bronze_departures')},
air AS (SELECT firstSeen AS a, lastSeen AS b FROM f WHERE lastSeen > firstSeen),
hours AS (SELECT unnest(range((SELECT min(a) // 3600 FROM air), (SELECT max(b) // 3600 + 1 FROM air))) AS h),
moments AS (SELECT h, h * 3600 AS t FROM hours UNION SELECT a // 3600, a FROM air),
together AS (SELECT m.h, m.t, count(*) AS n FROM moments m JOIN air ON a <= m.t AND b > m.t GROUP BY 1, 2),
peaks AS (SELECT h, max(n) AS peak FROM together GROUP BY 1),
busy AS (SELECT h, count(*) AS airborne FROM hours JOIN air ON a < (h + 1) * 3600 AND b > h * 3600 GROUP BY 1)
SELECT make_timestamp(h * 3600000000) AS hour_start, coalesce(airborne, 0) AS airborne, coalesce(peak, 0) AS peak
FROM hours LEFT JOIN busy USING (h) LEFT JOIN peaks USING (h)
"""
