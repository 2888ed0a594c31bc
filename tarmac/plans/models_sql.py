"""Independent DuckDB statement of the hourly arrival anomalies."""

from tarmac.plans.traffic_sql import distinct_flights_cte

HOURLY_ARRIVAL_ANOMALIES_SQL = f"""
WITH {distinct_flights_cte('f', 'bronze_arrivals')},
a AS (SELECT location, make_timestamp(lastSeen * 1000000) AS t FROM f),
counts AS (SELECT location, date_trunc('hour', t) AS hour_start, count(*) AS n FROM a GROUP BY 1, 2),
span AS (SELECT location, CAST(min(t) AS DATE) AS d0, CAST(max(t) AS DATE) AS d1 FROM a GROUP BY 1),
grid AS (
  SELECT location, unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour_start
  FROM span
),
full_counts AS (
  SELECT g.location, g.hour_start, coalesce(c.n, 0) AS arrivals, hour(g.hour_start) AS hod
  FROM grid g LEFT JOIN counts c ON g.location = c.location AND g.hour_start = c.hour_start
),
stats AS (SELECT location, hod, avg(arrivals) AS mean, stddev_pop(arrivals) AS sd FROM full_counts GROUP BY 1, 2)
SELECT f.location, f.hour_start, f.arrivals, s.mean, s.sd, (f.arrivals - s.mean) / s.sd AS z
FROM full_counts f JOIN stats s ON f.location = s.location AND f.hod = s.hod
WHERE s.sd > 0 AND abs((f.arrivals - s.mean) / s.sd) > 3
"""
