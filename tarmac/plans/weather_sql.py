"""Independent DuckDB statements of what the weather analytics return."""

from tarmac.plans.traffic_sql import distinct_flights_cte

_MEASURES = (
    "temperature_2m, relative_humidity_2m, rain, showers, snowfall, cloud_cover, visibility, "
    "wind_speed_10m, wind_direction_10m"
)

# Newest raw hourly row per (location, date); timestamps as UTC wall clock.
_HOURS = f"""
hours AS (
  SELECT location, timezone('UTC', date) AS date, timezone('UTC', date) + INTERVAL 1 HOUR AS interval_end,
         {_MEASURES}, timezone('UTC', _ingested_at) AS _ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS rn
        FROM bronze_weather_hourly) WHERE rn = 1
)"""

_DAYS = """
days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(timezone('UTC', date) AS DATE) AS day_date,
           row_number() OVER (PARTITION BY location, CAST(timezone('UTC', date) AS DATE) ORDER BY _ingested_at DESC) AS rn
    FROM bronze_weather_daily) WHERE rn = 1
)"""

_ARRIVALS = f"""
{distinct_flights_cte('arr0', 'bronze_arrivals')},
arr AS (SELECT *, make_timestamp(lastSeen * 1000000) AS t FROM arr0)"""


def _ok(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


WEATHER_INTERVAL_JOIN_SQL = f"""
WITH {_HOURS}, {_ARRIVALS}
SELECT h.location, h.date AS interval_start, h.interval_end, h.temperature_2m, h.rain,
       a.icao24, a.callsign, a.firstSeen AS first_seen, a.lastSeen AS last_seen
FROM hours h LEFT JOIN arr a ON h.location = a.location AND a.t >= h.date AND a.t < h.interval_end
"""

TRAFFIC_BY_WEATHER_BAND_SQL = f"""
WITH {_HOURS}, {_ARRIVALS},
per_hour AS (
  SELECT h.location, h.date, count(a.t) AS n_arr, sum(a.lastSeen - a.firstSeen) AS sum_dur
  FROM hours h LEFT JOIN arr a ON h.location = a.location AND a.t >= h.date AND a.t < h.interval_end
  GROUP BY 1, 2
),
banded AS (
  SELECT h.*, p.n_arr, p.sum_dur,
    CASE WHEN NOT {_ok('rain')} THEN 'unknown' WHEN rain = 0 THEN 'dry' WHEN rain > 0 AND rain < 2.5 THEN 'light'
         WHEN rain >= 2.5 AND rain < 7.6 THEN 'moderate' WHEN rain >= 7.6 THEN 'heavy' ELSE 'unknown' END AS rain_band,
    CASE WHEN NOT {_ok('visibility')} THEN 'unknown' WHEN visibility < 1000 THEN 'fog' WHEN visibility < 5000 THEN 'mist'
         WHEN visibility < 10000 THEN 'haze' ELSE 'clear' END AS vis_band,
    CASE WHEN NOT {_ok('wind_speed_10m')} THEN 'unknown' WHEN wind_speed_10m < 20 THEN 'calm'
         WHEN wind_speed_10m < 40 THEN 'breezy' WHEN wind_speed_10m < 60 THEN 'strong' ELSE 'gale' END AS wind_band
  FROM hours h JOIN per_hour p ON h.location = p.location AND h.date = p.date
),
long AS (
  SELECT 'rain' AS measure, rain_band AS band, n_arr, sum_dur FROM banded
  UNION ALL SELECT 'visibility', vis_band, n_arr, sum_dur FROM banded
  UNION ALL SELECT 'wind', wind_band, n_arr, sum_dur FROM banded
)
SELECT measure, band, count(*) AS hours, sum(n_arr) AS arrivals, sum(n_arr) / count(*) AS arrivals_per_hour,
       CASE WHEN sum(n_arr) > 0 THEN sum(sum_dur) / sum(n_arr) END AS avg_duration
FROM long GROUP BY 1, 2
"""

SNOW_DAY_TRAFFIC_SQL = f"""
WITH {_DAYS}, {_ARRIVALS},
per_day AS (SELECT location, CAST(t AS DATE) AS day_date, count(*) AS arrivals FROM arr GROUP BY 1, 2)
SELECT d.location, d.snowfall_sum > 0 AS snow, count(*) AS days, avg(coalesce(p.arrivals, 0)) AS avg_arrivals
FROM days d LEFT JOIN per_day p ON d.location = p.location AND d.day_date = p.day_date
WHERE {_ok('d.snowfall_sum')}
GROUP BY 1, 2
"""

DAYLIGHT_ARRIVALS_SQL = f"""
WITH {_DAYS}, {_ARRIVALS}
SELECT d.location, d.day_date AS date, count(a.lastSeen) AS arrivals,
       count(*) FILTER (WHERE a.lastSeen >= d.sunrise AND a.lastSeen < d.sunset) AS daylight
FROM days d LEFT JOIN arr a ON d.location = a.location AND CAST(a.t AS DATE) = d.day_date
WHERE {_ok('d.sunrise')} AND {_ok('d.sunset')}
GROUP BY 1, 2
"""

TEMPERATURE_DURATION_CORRELATION_SQL = f"""
WITH {_HOURS}, {_ARRIVALS},
per_hour AS (SELECT location, date_trunc('hour', t) AS date, avg(lastSeen - firstSeen) AS mean_dur FROM arr GROUP BY 1, 2),
pairs AS (
  SELECT h.location, h.temperature_2m AS x, p.mean_dur AS y
  FROM hours h JOIN per_hour p ON h.location = p.location AND h.date = p.date
  WHERE {_ok('h.temperature_2m')}
)
SELECT location, count(*) AS n_hours,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM pairs GROUP BY 1
"""


def _finite(c: str) -> str:
    return f"CASE WHEN {_ok(c)} THEN {c} END"


HOURLY_TO_DAILY_ROLLUP_SQL = f"""
WITH {_HOURS}, {_DAYS},
rolled AS (
  SELECT location, CAST(date AS DATE) AS day_date, count(*) AS n,
         max({_finite('temperature_2m')}) AS hourly_max, min({_finite('temperature_2m')}) AS hourly_min,
         sum({_finite('rain')}) AS hourly_rain
  FROM hours GROUP BY 1, 2
)
SELECT r.location, r.day_date AS date, hourly_max, hourly_min, hourly_rain,
       d.temperature_2m_max AS daily_max, d.temperature_2m_min AS daily_min, d.rain_sum AS daily_rain
FROM rolled r LEFT JOIN days d ON r.location = d.location AND r.day_date = d.day_date
WHERE r.n = 24
"""

FORECAST_REVISION_DRIFT_SQL = f"""
WITH runs AS (
  SELECT DISTINCT ON (location, date, _ingested_at) location, timezone('UTC', date) AS date,
         timezone('UTC', _ingested_at) AS ingested, temperature_2m
  FROM bronze_weather_hourly
),
final AS (
  SELECT location, date, arg_max_null(temperature_2m, ingested) AS final_t, max(ingested) AS newest FROM runs GROUP BY 1, 2
)
SELECT r.location, CAST(CAST(r.date AS DATE) - CAST(r.ingested AS DATE) AS INTEGER) AS lead_days, count(*) AS n,
       avg(abs(r.temperature_2m - f.final_t)) AS mean_abs_diff, max(abs(r.temperature_2m - f.final_t)) AS max_abs_diff
FROM runs r JOIN final f ON r.location = f.location AND r.date = f.date
WHERE r.ingested <> f.newest AND {_ok('r.temperature_2m')} AND {_ok('f.final_t')}
GROUP BY 1, 2
"""

WEATHER_COVERAGE_GAPS_SQL = """
WITH p AS (SELECT DISTINCT location, timezone('UTC', date) AS date FROM bronze_weather_hourly),
g AS (
  SELECT location, date,
         floor(epoch(date - lag(date) OVER (PARTITION BY location ORDER BY date)) / 3600) - 1 AS gap
  FROM p
)
SELECT location, min(date) AS first_hour, max(date) AS last_hour, count(*) AS hours_present,
       CAST(floor(epoch(max(date) - min(date)) / 3600) + 1 - count(*) AS BIGINT) AS hours_missing,
       CAST(greatest(coalesce(max(gap), 0), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY 1
"""

LATEST_HOURLY_FORECAST_SQL = f"""
SELECT location, timezone('UTC', date) AS date,
       arg_max_null(temperature_2m, _ingested_at) AS temperature_2m,
       arg_max_null(relative_humidity_2m, _ingested_at) AS relative_humidity_2m,
       arg_max_null(rain, _ingested_at) AS rain, arg_max_null(showers, _ingested_at) AS showers,
       arg_max_null(snowfall, _ingested_at) AS snowfall, arg_max_null(cloud_cover, _ingested_at) AS cloud_cover,
       arg_max_null(visibility, _ingested_at) AS visibility, arg_max_null(wind_speed_10m, _ingested_at) AS wind_speed_10m,
       arg_max_null(wind_direction_10m, _ingested_at) AS wind_direction_10m,
       timezone('UTC', max(_ingested_at)) AS _ingested_at,
       count(DISTINCT _ingested_at) AS n_runs, count(*) AS n_rows
FROM bronze_weather_hourly GROUP BY location, date
"""

AIRPORT_WEATHER_DELAY_EFFECT_SQL = f"""
WITH {_HOURS}, {_ARRIVALS},
j AS (
  SELECT h.location, h.rain, h.visibility, h.wind_speed_10m, CAST(a.lastSeen - a.firstSeen AS DOUBLE) AS duration
  FROM hours h JOIN arr a ON h.location = a.location AND a.t >= h.date AND a.t < h.interval_end
),
banded AS (
  SELECT location, duration, 'rain' AS measure,
    CASE WHEN NOT {_ok('rain')} THEN 'unknown' WHEN rain = 0 THEN 'dry' WHEN rain > 0 AND rain < 2.5 THEN 'light'
         WHEN rain >= 2.5 AND rain < 7.6 THEN 'moderate' WHEN rain >= 7.6 THEN 'heavy' ELSE 'unknown' END AS band FROM j
  UNION ALL
  SELECT location, duration, 'visibility',
    CASE WHEN NOT {_ok('visibility')} THEN 'unknown' WHEN visibility < 1000 THEN 'fog' WHEN visibility < 5000 THEN 'mist'
         WHEN visibility < 10000 THEN 'haze' ELSE 'clear' END FROM j
  UNION ALL
  SELECT location, duration, 'wind',
    CASE WHEN NOT {_ok('wind_speed_10m')} THEN 'unknown' WHEN wind_speed_10m < 20 THEN 'calm'
         WHEN wind_speed_10m < 40 THEN 'breezy' WHEN wind_speed_10m < 60 THEN 'strong' ELSE 'gale' END FROM j
)
SELECT location, measure, band, count(*) AS n, avg(duration) AS mean_duration,
       avg(duration) - CASE WHEN count(*) >= 2 THEN 1.96 * stddev_samp(duration) / sqrt(count(*)) END AS ci_low,
       avg(duration) + CASE WHEN count(*) >= 2 THEN 1.96 * stddev_samp(duration) / sqrt(count(*)) END AS ci_high
FROM banded GROUP BY 1, 2, 3
"""

_FILLED = ("temperature_2m", "relative_humidity_2m", "cloud_cover", "visibility", "wind_speed_10m")
_VALUE = {
    m: f"CASE WHEN b_{m}.v IS NULL THEN a_{m}.v WHEN a_{m}.v IS NULL OR a_{m}.t = b_{m}.t THEN b_{m}.v "
    f"ELSE b_{m}.v + (a_{m}.v - b_{m}.v) * epoch(g.date - b_{m}.t) / epoch(a_{m}.t - b_{m}.t) END"
    for m in _FILLED
}
HOURLY_WEATHER_FILLED_SQL = f"""
WITH {_HOURS},
grid AS (SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 HOUR)) AS date FROM hours GROUP BY location),
{', '.join(f"r_{m} AS (SELECT location, date AS t, {m} AS v FROM hours WHERE {_ok(m)})" for m in _FILLED)}
SELECT g.location, g.date, {', '.join(f"{v} AS {m}" for m, v in _VALUE.items())},
       {' + '.join(f"CAST({v} IS NOT NULL AND b_{m}.t IS DISTINCT FROM g.date AS INT)" for m, v in _VALUE.items())} AS n_filled
FROM grid g
{' '.join(f"ASOF LEFT JOIN r_{m} b_{m} ON g.location = b_{m}.location AND g.date >= b_{m}.t "
          f"ASOF LEFT JOIN r_{m} a_{m} ON g.location = a_{m}.location AND g.date <= a_{m}.t" for m in _FILLED)}
"""

_FETCHES = f"""
fetches AS (
  SELECT location, timezone('UTC', date) AS date, timezone('UTC', _ingested_at) AS fetched, {_MEASURES}
  FROM (SELECT *, row_number() OVER (PARTITION BY location, date, _ingested_at) AS rn FROM bronze_weather_hourly) WHERE rn = 1
)"""

WEATHER_VERSION_HISTORY_SQL = f"""
WITH {_FETCHES},
marked AS (
  SELECT *, CAST(lag(row({_MEASURES})) OVER (PARTITION BY location, date ORDER BY fetched) IS DISTINCT FROM row({_MEASURES}) AS INT) AS new
  FROM fetches
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY location, date ORDER BY fetched) AS version FROM marked),
versions AS (
  SELECT location, date, version, {', '.join(f"first({m.strip()}) AS {m.strip()}" for m in _MEASURES.split(','))},
         min(fetched) AS valid_from, count(*) AS n_fetches
  FROM numbered GROUP BY location, date, version
)
SELECT location, date, {_MEASURES}, valid_from,
       lead(valid_from) OVER (PARTITION BY location, date ORDER BY valid_from) AS valid_to, n_fetches
FROM versions
"""

_SIDES = ("origin", "landing", "forecast")
FLIGHT_WEATHER_FACTS_SQL = f"""
WITH {_HOURS}, {_FETCHES},
picked AS (
  SELECT *, row_number() OVER (
    PARTITION BY location, icao24, firstSeen
    ORDER BY _ingested_at DESC, lastSeen DESC, callsign DESC NULLS LAST, estDepartureAirport DESC NULLS LAST, estArrivalAirport DESC NULLS LAST
  ) AS rn FROM bronze_departures
),
f AS (
  SELECT row_number() OVER () AS id, location, icao24, firstSeen, lastSeen, callsign,
         (SELECT min(name) FROM airports WHERE icao = estArrivalAirport) AS destination,
         date_trunc('hour', make_timestamp(firstSeen * 1000000)) AS origin_hour,
         date_trunc('hour', make_timestamp(lastSeen * 1000000)) AS landing_hour
  FROM picked WHERE rn = 1
),
known AS (
  SELECT id, w.*, row_number() OVER (PARTITION BY id ORDER BY fetched DESC) AS rn
  FROM f JOIN fetches w ON w.location = destination AND w.date = landing_hour AND w.fetched <= make_timestamp(firstSeen * 1000000)
)
SELECT f.location, icao24, firstSeen AS first_seen, lastSeen AS last_seen, callsign, destination,
       {', '.join(f"{side}.{c} AS {side}_{n}" for side in _SIDES for n, c in (('rain', 'rain'), ('visibility', 'visibility'), ('wind', 'wind_speed_10m')))}
FROM f
LEFT JOIN hours origin ON origin.location = f.location AND origin.date = origin_hour
LEFT JOIN hours landing ON landing.location = destination AND landing.date = landing_hour
LEFT JOIN known forecast ON forecast.id = f.id AND forecast.rn = 1
"""
