"""Independent SQL statements of what the gold loads and reports return.

Written for DuckDB over the raw tables registered as views under their
table names; the tests run them beside the Spark jobs and compare rows.
Timestamps are read as UTC wall-clock values. Means are rounded half away
from zero with integer arithmetic, as the jobs do.
"""

# Newest cleaned row per site and hour, under gold names.
_GOLD_WEATHER_HOURLY = """
hourly_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS rn
  FROM bronze_weather_hourly
),
gold_weather_hourly AS (
  SELECT location AS Location,
         timezone('UTC', date) AS IntervalStart,
         timezone('UTC', date) + INTERVAL 1 HOUR AS IntervalEnd,
         coalesce(try_cast(temperature_2m AS DECIMAL(10,2)), 0) AS TemperatureCelcius,
         coalesce(try_cast(CASE WHEN try_cast(relative_humidity_2m AS DECIMAL(10,2)) IS NULL THEN 0 ELSE relative_humidity_2m END AS DECIMAL(10,2)), 0) AS RelativeHumidity,
         coalesce(try_cast(rain AS DECIMAL(10,2)), 0) AS Rain,
         coalesce(try_cast(showers AS DECIMAL(10,2)), 0) AS Showers,
         coalesce(try_cast(snowfall AS DECIMAL(10,2)), 0) AS Snowfall,
         CAST(trunc(CASE WHEN try_cast(cloud_cover AS DECIMAL(10,2)) IS NULL THEN 0 ELSE cloud_cover END) AS INTEGER) AS CloudCover,
         CAST(trunc(CASE WHEN try_cast(visibility AS DECIMAL(10,2)) IS NULL THEN 0 ELSE visibility END) AS INTEGER) AS Visibility,
         coalesce(try_cast(wind_speed_10m AS DECIMAL(10,2)), 0) AS WindSpeed,
         coalesce(try_cast(wind_direction_10m AS DECIMAL(10,2)), 0) AS WindDirection
  FROM hourly_ranked WHERE rn = 1
)"""

_GOLD_WEATHER_DAILY = """
daily_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS rn
  FROM bronze_weather_daily
),
gold_weather_daily AS (
  SELECT location AS Location,
         CAST(timezone('UTC', date) AS DATE) AS Date,
         coalesce(try_cast(temperature_2m_max AS DECIMAL(10,2)), 0) AS MaxTemperatureCelcius,
         coalesce(try_cast(temperature_2m_min AS DECIMAL(10,2)), 0) AS MinTemperatureCelcius,
         coalesce(try_cast(rain_sum AS DECIMAL(10,2)), 0) AS RainSum,
         coalesce(try_cast(showers_sum AS DECIMAL(10,2)), 0) AS ShowersSum,
         coalesce(try_cast(snowfall_sum AS DECIMAL(10,2)), 0) AS SnowfallSum,
         coalesce(try_cast(wind_speed_10m_max AS DECIMAL(10,2)), 0) AS MaxWindSpeed
  FROM daily_ranked WHERE rn = 1
)"""


def _gold_flights(table: str, word: str) -> str:
    name = "gold_departures" if word == "Departure" else "gold_arrivals"
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY callsign, location
    ORDER BY _ingested_at DESC NULLS LAST, firstSeen DESC NULLS LAST, lastSeen DESC NULLS LAST,
             icao24 DESC NULLS LAST, callsign DESC NULLS LAST,
             estDepartureAirport DESC NULLS LAST, estArrivalAirport DESC NULLS LAST,
             estDepartureAirportHorizDistance DESC NULLS LAST, estDepartureAirportVertDistance DESC NULLS LAST,
             estArrivalAirportHorizDistance DESC NULLS LAST, estArrivalAirportVertDistance DESC NULLS LAST,
             departureAirportCandidatesCount DESC NULLS LAST, arrivalAirportCandidatesCount DESC NULLS LAST,
             date_fs DESC NULLS LAST, date_ls DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST,
             day DESC NULLS LAST, location DESC NULLS LAST) AS rn
  FROM {table}
),
{name} AS (
  SELECT callsign AS Callsign,
         location AS Location,
         coalesce(estDepartureAirport, 'unknown') AS DepartureAirport,
         coalesce(estArrivalAirport, 'unknown') AS DestinationAirport,
         try_strptime(date_fs, '%Y-%m-%d %H:%M:%S') AS {word}Start,
         try_strptime(date_ls, '%Y-%m-%d %H:%M:%S') AS {word}End,
         CAST(epoch(try_strptime(date_ls, '%Y-%m-%d %H:%M:%S')) - epoch(try_strptime(date_fs, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS {word}Time,
         CAST(round(sqrt(power(coalesce(estArrivalAirportHorizDistance, 0), 2) + power(coalesce(estArrivalAirportVertDistance, 0), 2)), 2) AS DECIMAL(10,2)) AS EstimatedDistance
  FROM {name}_ranked WHERE rn = 1
)"""


def _mean2(x: str) -> str:
    return (
        f"CAST((CASE WHEN sum({x}) < 0 THEN -1 ELSE 1 END) * "
        f"((abs(CAST(sum({x}) AS HUGEINT)) * 200 + count({x})) // nullif(count({x}) * 2, 0)) AS DOUBLE) / 100"
    )


def _mean2_dec(x: str) -> str:
    cents = f"CAST(sum({x}) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST((CASE WHEN sum({x}) < 0 THEN -1 ELSE 1 END) * "
        f"((abs({cents}) * 2 + count({x})) // nullif(count({x}) * 2, 0)) AS DECIMAL(38,0)) / 100 AS DECIMAL(11,2))"
    )


def _by_hour(word: str) -> str:
    src = "gold_departures" if word == "Departure" else "gold_arrivals"
    return f"""
{word.lower()}s_by_hour AS (
  SELECT Location, date_trunc('hour', {word}Start) AS {word}Start,
         count(Callsign) AS {word}sCount,
         {_mean2(f'{word}Time')} AS Average{word}Time
  FROM {src} GROUP BY 1, 2
)"""


def _by_day(word: str) -> str:
    src = "gold_departures" if word == "Departure" else "gold_arrivals"
    short = "Dep" if word == "Departure" else "Arr"
    return f"""
{word.lower()}s_by_day AS (
  SELECT Location, CAST({word}End AS DATE) AS Date,
         count(Callsign) AS {word}sCount,
         {_mean2(f'{word}Time')} AS Average{word}Time,
         {_mean2_dec('EstimatedDistance')} AS AverageDistance{short}
  FROM {src} GROUP BY 1, 2
)"""


AIRPORT_TRAFFIC_BY_HOUR_SQL = f"""
WITH {_GOLD_WEATHER_HOURLY},
{_gold_flights('bronze_arrivals', 'Arrival')},
{_gold_flights('bronze_departures', 'Departure')},
{_by_hour('Arrival')},
{_by_hour('Departure')}
SELECT wh.Location, wh.IntervalStart, wh.IntervalEnd, wh.TemperatureCelcius, wh.RelativeHumidity,
       wh.Rain, wh.Showers, wh.Snowfall, wh.CloudCover, wh.Visibility, wh.WindSpeed,
       ar.ArrivalsCount, dp.DeparturesCount, ar.AverageArrivalTime, dp.AverageDepartureTime
FROM gold_weather_hourly wh
LEFT JOIN arrivals_by_hour ar
  ON wh.Location = ar.Location AND wh.IntervalStart <= ar.ArrivalStart AND wh.IntervalEnd > ar.ArrivalStart
LEFT JOIN departures_by_hour dp
  ON wh.Location = dp.Location AND wh.IntervalStart <= dp.DepartureStart AND wh.IntervalEnd > dp.DepartureStart
"""

AIRPORT_TRAFFIC_DAILY_SQL = f"""
WITH {_GOLD_WEATHER_DAILY},
{_gold_flights('bronze_arrivals', 'Arrival')},
{_gold_flights('bronze_departures', 'Departure')},
{_by_day('Arrival')},
{_by_day('Departure')}
SELECT wd.Location, wd.Date, wd.MaxTemperatureCelcius, wd.MinTemperatureCelcius, wd.RainSum,
       wd.SnowfallSum, wd.ShowersSum, wd.MaxWindSpeed,
       ar.ArrivalsCount, dp.DeparturesCount, ar.AverageArrivalTime, dp.AverageDepartureTime,
       ar.AverageDistanceArr, dp.AverageDistanceDep
FROM gold_weather_daily wd
LEFT JOIN arrivals_by_day ar ON wd.Location = ar.Location AND wd.Date = ar.Date
LEFT JOIN departures_by_day dp ON wd.Location = dp.Location AND wd.Date = dp.Date
"""

ARRIVALS_BY_HOUR_SQL = f"""
WITH {_gold_flights('bronze_arrivals', 'Arrival')},
{_by_hour('Arrival')}
SELECT * FROM arrivals_by_hour
"""

DEPARTURES_BY_HOUR_SQL = f"""
WITH {_gold_flights('bronze_departures', 'Departure')},
{_by_hour('Departure')}
SELECT * FROM departures_by_hour
"""

ARRIVALS_BY_DAY_SQL = f"""
WITH {_gold_flights('bronze_arrivals', 'Arrival')},
{_by_day('Arrival')}
SELECT * FROM arrivals_by_day
"""

DEPARTURES_BY_DAY_SQL = f"""
WITH {_gold_flights('bronze_departures', 'Departure')},
{_by_day('Departure')}
SELECT * FROM departures_by_day
"""

GOLD_ARRIVALS_ROW_COUNT_SQL = """
SELECT count(*) AS n_rows FROM (SELECT DISTINCT callsign, location FROM bronze_arrivals)
"""


def _staged(table: str, word: str) -> str:
    return f"""
SELECT callsign, location,
       coalesce(estArrivalAirport, 'unknown') AS estArrivalAirport,
       coalesce(estDepartureAirport, 'unknown') AS estDepartureAirport,
       coalesce(icao24, 'unknown') AS icao24,
       try_strptime(date_fs, '%Y-%m-%d %H:%M:%S') AS date_fs,
       try_strptime(date_ls, '%Y-%m-%d %H:%M:%S') AS date_ls,
       CAST(lastSeen - firstSeen AS INTEGER) AS {word}Time,
       sqrt(power(coalesce(estArrivalAirportHorizDistance, 0), 2) + power(coalesce(estArrivalAirportVertDistance, 0), 2)) AS estDistance
FROM {table}
"""


STAGE_DEPARTURES_SQL = _staged("bronze_departures", "Departure")
STAGE_ARRIVALS_SQL = _staged("bronze_arrivals", "Arrival")


def _two_loads_weather_hourly(strict: bool) -> str:
    """Two loads split at the weather mark, stamped 2026-01-01 and -02."""
    measures = ["TemperatureCelcius", "RelativeHumidity", "Rain", "Showers", "Snowfall", "CloudCover", "Visibility", "WindSpeed"]
    if strict:
        changed = " OR ".join(
            f"(b1.{m} IS NOT NULL AND b2.raw_{m} IS NOT NULL AND b1.{m} <> b2.raw_{m})" for m in measures
        )
    else:
        changed = " OR ".join(f"b1.{m} IS DISTINCT FROM b2.{m}" for m in measures)
    raw_cols = {
        "TemperatureCelcius": "temperature_2m", "RelativeHumidity": "relative_humidity_2m", "Rain": "rain",
        "Showers": "showers", "Snowfall": "snowfall", "CloudCover": "cloud_cover", "Visibility": "visibility",
        "WindSpeed": "wind_speed_10m",
    }
    dec = {"TemperatureCelcius", "Rain", "Showers", "Snowfall", "WindSpeed"}

    def batch(name: str, cond: str) -> str:
        raws = ",\n".join(
            (f"coalesce(try_cast({src} AS DECIMAL(10,2)), 0) AS raw_{m}" if m in dec
             else f"CASE WHEN isnan({src}) THEN 0 ELSE coalesce({src}, 0) END AS raw_{m}")
            for m, src in raw_cols.items()
        )
        return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS rn
  FROM bronze_weather_hourly WHERE {cond}
),
{name} AS (
  SELECT location AS Location, timezone('UTC', date) AS IntervalStart,
         timezone('UTC', date) + INTERVAL 1 HOUR AS IntervalEnd,
         coalesce(try_cast(temperature_2m AS DECIMAL(10,2)), 0) AS TemperatureCelcius,
         CAST(CASE WHEN try_cast(relative_humidity_2m AS DECIMAL(10,2)) IS NULL THEN 0 ELSE relative_humidity_2m END AS DECIMAL(10,2)) AS RelativeHumidity,
         coalesce(try_cast(rain AS DECIMAL(10,2)), 0) AS Rain,
         coalesce(try_cast(showers AS DECIMAL(10,2)), 0) AS Showers,
         coalesce(try_cast(snowfall AS DECIMAL(10,2)), 0) AS Snowfall,
         CAST(trunc(CASE WHEN try_cast(cloud_cover AS DECIMAL(10,2)) IS NULL THEN 0 ELSE cloud_cover END) AS INTEGER) AS CloudCover,
         CAST(trunc(CASE WHEN try_cast(visibility AS DECIMAL(10,2)) IS NULL THEN 0 ELSE visibility END) AS INTEGER) AS Visibility,
         coalesce(try_cast(wind_speed_10m AS DECIMAL(10,2)), 0) AS WindSpeed,
         coalesce(try_cast(wind_direction_10m AS DECIMAL(10,2)), 0) AS WindDirection,
         {raws}
  FROM {name}_ranked WHERE rn = 1
)"""

    mark = "(SELECT coalesce(max(last_processed_date), TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM metadata_table WHERE source_name = 'weather')"
    pick = ",\n       ".join(f"CASE WHEN b2.Location IS NOT NULL OR b2.IntervalStart IS NOT NULL THEN b2.{m} ELSE b1.{m} END AS {m}" for m in measures)
    return f"""
WITH {batch('b1', f'_ingested_at <= {mark}')},
{batch('b2', f'_ingested_at > {mark}')},
joined AS (
  SELECT b1.Location AS l1, b1.IntervalStart AS s1, b2.Location AS l2, b2.IntervalStart AS s2,
         b1.IntervalEnd AS e1, b2.IntervalEnd AS e2, b1.WindDirection AS w1, b2.WindDirection AS w2,
         {pick},
         (b1.Location IS NOT NULL) AS in1, (b2.Location IS NOT NULL) AS in2,
         coalesce({changed}, false) AS changed
  FROM b1 FULL OUTER JOIN b2 ON b1.Location = b2.Location AND b1.IntervalStart = b2.IntervalStart
)
SELECT CASE WHEN in2 THEN l2 ELSE l1 END AS Location,
       CASE WHEN in2 THEN s2 ELSE s1 END AS IntervalStart,
       CASE WHEN in1 THEN e1 ELSE e2 END AS IntervalEnd,
       {", ".join(measures)},
       CASE WHEN in1 THEN w1 ELSE w2 END AS WindDirection,
       CASE WHEN NOT in1 THEN TIMESTAMP '2026-01-02 00:00:00'
            WHEN NOT in2 THEN TIMESTAMP '2026-01-01 00:00:00'
            WHEN changed THEN TIMESTAMP '2026-01-02 00:00:00'
            ELSE TIMESTAMP '2026-01-01 00:00:00' END AS LastModifiedDate
FROM joined
"""


GOLD_WEATHER_HOURLY_TWO_LOADS_SQL = _two_loads_weather_hourly(strict=False)
GOLD_WEATHER_HOURLY_TWO_LOADS_STRICT_SQL = _two_loads_weather_hourly(strict=True)


def _mark_tz(family: str) -> str:
    return (
        "(SELECT coalesce(max(last_processed_date), TIMESTAMPTZ '1970-01-01 00:00:00+00') "
        f"FROM metadata_table WHERE source_name = '{family}')"
    )


_STAMP1 = "TIMESTAMP '2026-01-01 00:00:00'"
_STAMP2 = "TIMESTAMP '2026-01-02 00:00:00'"


def _two_loads(batch_sql, keys: list[str], measures: list[str], insert_only: list[str], order: list[str]) -> str:
    """Two loads of batches b1 and b2 (one row per key each) into empty gold."""
    on = " AND ".join(f"b1.{k} IS NOT DISTINCT FROM b2.{k}" for k in keys)
    changed = " OR ".join(f"b1.{m} IS DISTINCT FROM b2.{m}" for m in measures)
    cols = []
    for c in order:
        if c in keys or c in measures:
            cols.append(f"CASE WHEN b2.present THEN b2.{c} ELSE b1.{c} END AS {c}")
        elif c in insert_only:
            cols.append(f"CASE WHEN b1.present THEN b1.{c} ELSE b2.{c} END AS {c}")
    return f"""
WITH {batch_sql('b1', '<=')},
{batch_sql('b2', '>')}
SELECT {", ".join(cols)},
       CASE WHEN b1.present IS NULL THEN {_STAMP2}
            WHEN b2.present IS NULL THEN {_STAMP1}
            WHEN {changed} THEN {_STAMP2} ELSE {_STAMP1} END AS LastModifiedDate
FROM b1 FULL OUTER JOIN b2 ON {on}
"""


def _daily_batch(name: str, op: str) -> str:
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, CAST(timezone('UTC', date) AS DATE)
                               ORDER BY _ingested_at DESC, date DESC) AS rn
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingested_at DESC) AS r0
                       FROM bronze_weather_daily WHERE _ingested_at {op} {_mark_tz('weather')}) WHERE r0 = 1)
),
{name} AS (
  SELECT true AS present, location AS Location, CAST(timezone('UTC', date) AS DATE) AS Date,
         coalesce(try_cast(temperature_2m_max AS DECIMAL(10,2)), 0) AS MaxTemperatureCelcius,
         coalesce(try_cast(temperature_2m_min AS DECIMAL(10,2)), 0) AS MinTemperatureCelcius,
         coalesce(try_cast(rain_sum AS DECIMAL(10,2)), 0) AS RainSum,
         coalesce(try_cast(showers_sum AS DECIMAL(10,2)), 0) AS ShowersSum,
         coalesce(try_cast(snowfall_sum AS DECIMAL(10,2)), 0) AS SnowfallSum,
         coalesce(try_cast(wind_speed_10m_max AS DECIMAL(10,2)), 0) AS MaxWindSpeed
  FROM {name}_ranked WHERE rn = 1
)"""


_DAILY_MEASURES = ["MaxTemperatureCelcius", "MinTemperatureCelcius", "RainSum", "ShowersSum", "SnowfallSum", "MaxWindSpeed"]
GOLD_WEATHER_DAILY_TWO_LOADS_SQL = _two_loads(
    _daily_batch, ["Location", "Date"], _DAILY_MEASURES, [], ["Location", "Date", *_DAILY_MEASURES]
)

_FLIGHT_ORDER = (
    "_ingested_at DESC, firstSeen DESC NULLS LAST, lastSeen DESC NULLS LAST, icao24 DESC NULLS LAST, "
    "estDepartureAirport DESC NULLS LAST, estArrivalAirport DESC NULLS LAST, "
    "estDepartureAirportHorizDistance DESC NULLS LAST, estDepartureAirportVertDistance DESC NULLS LAST, "
    "estArrivalAirportHorizDistance DESC NULLS LAST, estArrivalAirportVertDistance DESC NULLS LAST, "
    "departureAirportCandidatesCount DESC NULLS LAST, arrivalAirportCandidatesCount DESC NULLS LAST, "
    "date_fs DESC NULLS LAST, date_ls DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST"
)


def _flight_batch(table: str, word: str):
    def batch(name: str, op: str) -> str:
        return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY callsign, location ORDER BY {_FLIGHT_ORDER}) AS rn
  FROM {table} WHERE _ingested_at {op} {_mark_tz('flights')}
),
{name} AS (
  SELECT true AS present, callsign AS Callsign, location AS Location,
         coalesce(estDepartureAirport, 'unknown') AS DepartureAirport,
         coalesce(estArrivalAirport, 'unknown') AS DestinationAirport,
         try_strptime(date_fs, '%Y-%m-%d %H:%M:%S') AS {word}Start,
         try_strptime(date_ls, '%Y-%m-%d %H:%M:%S') AS {word}End,
         CAST(epoch(try_strptime(date_ls, '%Y-%m-%d %H:%M:%S')) - epoch(try_strptime(date_fs, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS {word}Time,
         CAST(round(sqrt(power(coalesce(estArrivalAirportHorizDistance, 0), 2) + power(coalesce(estArrivalAirportVertDistance, 0), 2)), 2) AS DECIMAL(10,2)) AS EstimatedDistance
  FROM {name}_ranked WHERE rn = 1
)"""

    return batch


def _flights_two_loads(table: str, word: str) -> str:
    measures = ["DestinationAirport", f"{word}Start", f"{word}End", f"{word}Time", "EstimatedDistance"]
    order = ["Callsign", "Location", "DepartureAirport", "DestinationAirport", f"{word}Start", f"{word}End",
             f"{word}Time", "EstimatedDistance"]
    return _two_loads(_flight_batch(table, word), ["Callsign", "Location"], measures, ["DepartureAirport"], order)


GOLD_DEPARTURES_TWO_LOADS_SQL = _flights_two_loads("bronze_departures", "Departure")
GOLD_ARRIVALS_TWO_LOADS_SQL = _flights_two_loads("bronze_arrivals", "Arrival")

def _history_sql(table: str, word: str) -> str:
    return f"""
WITH r AS (
  SELECT *, try_strptime(date_fs, '%Y-%m-%d %H:%M:%S') AS start_ts,
         row_number() OVER (
           PARTITION BY callsign, location, try_strptime(date_fs, '%Y-%m-%d %H:%M:%S')
           ORDER BY _ingested_at DESC, lastSeen DESC NULLS LAST, icao24 DESC NULLS LAST, firstSeen DESC NULLS LAST,
                    estDepartureAirport DESC NULLS LAST, estArrivalAirport DESC NULLS LAST,
                    estDepartureAirportHorizDistance DESC NULLS LAST, estDepartureAirportVertDistance DESC NULLS LAST,
                    estArrivalAirportHorizDistance DESC NULLS LAST, estArrivalAirportVertDistance DESC NULLS LAST,
                    departureAirportCandidatesCount DESC NULLS LAST, arrivalAirportCandidatesCount DESC NULLS LAST,
                    date_fs DESC NULLS LAST, date_ls DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST,
                    day DESC NULLS LAST) AS rn
  FROM {table}
)
SELECT callsign AS Callsign, location AS Location, start_ts AS {word}Start,
       coalesce(estDepartureAirport, 'unknown') AS DepartureAirport,
       coalesce(estArrivalAirport, 'unknown') AS DestinationAirport,
       try_strptime(date_ls, '%Y-%m-%d %H:%M:%S') AS {word}End,
       CAST(lastSeen - firstSeen AS INTEGER) AS {word}Time,
       CAST(round(sqrt(power(coalesce(estArrivalAirportHorizDistance, 0), 2) + power(coalesce(estArrivalAirportVertDistance, 0), 2)), 2) AS DECIMAL(10,2)) AS EstimatedDistance,
       {_STAMP1} AS LastModifiedDate
FROM r WHERE rn = 1
"""


GOLD_ARRIVALS_HISTORY_SQL = _history_sql("bronze_arrivals", "Arrival")
GOLD_DEPARTURES_HISTORY_SQL = _history_sql("bronze_departures", "Departure")


def _withdrawn(gold_table: str, raw: str, callsign: str, event_time: str) -> str:
    return f"""
SELECT '{gold_table}' AS gold_table, location, {callsign} AS callsign, {event_time} AS event_time,
       CASE WHEN count(*) FILTER (d <> bad) > 0 THEN 'restored' ELSE 'removed' END AS action,
       max(timezone('UTC', _ingested_at)) FILTER (d <> bad) AS restored_from
FROM (SELECT *, CAST(timezone('UTC', _ingested_at) AS DATE) AS d FROM {raw}), bad_day
GROUP BY ALL HAVING max(d) = any_value(bad)"""


_LANDED = " INTERSECT ".join(f"SELECT CAST(timezone('UTC', _ingested_at) AS DATE) AS d FROM {t}" for t in (
    "bronze_weather_hourly", "bronze_weather_daily", "bronze_departures", "bronze_arrivals"))

#: Gold rows that came from the latest day on which every feed landed rows.
WITHDRAW_FETCH_DAY_SQL = f"""
WITH bad_day AS (SELECT max(d) AS bad FROM ({_LANDED}))
{_withdrawn('weather_hourly', 'bronze_weather_hourly', 'CAST(NULL AS VARCHAR)', "timezone('UTC', date)")}
UNION ALL {_withdrawn('weather_daily', 'bronze_weather_daily', 'CAST(NULL AS VARCHAR)', "CAST(CAST(timezone('UTC', date) AS DATE) AS TIMESTAMP)")}
UNION ALL {_withdrawn('departures', 'bronze_departures', 'callsign', 'CAST(NULL AS TIMESTAMP)')}
UNION ALL {_withdrawn('arrivals', 'bronze_arrivals', 'callsign', 'CAST(NULL AS TIMESTAMP)')}
"""
