"""Traffic analytics against independent DuckDB statements, on the small
copy of the tables that holds NULLs, repeated rows and repeated keys."""

import pytest

from tarmac.plans import traffic, traffic_sql
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (traffic.route_counts, traffic_sql.ROUTE_COUNTS_SQL),
    (traffic.aircraft_daily_legs, traffic_sql.AIRCRAFT_DAILY_LEGS_SQL),
    (traffic.aircraft_rotations, traffic_sql.AIRCRAFT_ROTATIONS_SQL),
    (traffic.airport_traffic_share, traffic_sql.AIRPORT_TRAFFIC_SHARE_SQL),
    (traffic.departures_arrivals_balance, traffic_sql.DEPARTURES_ARRIVALS_BALANCE_SQL),
    (traffic.hourly_traffic_cube, traffic_sql.HOURLY_TRAFFIC_CUBE_SQL),
    (traffic.busiest_hours_top3, traffic_sql.BUSIEST_HOURS_TOP3_SQL),
    (traffic.daily_traffic_7day_avg, traffic_sql.DAILY_TRAFFIC_7DAY_AVG_SQL),
    (traffic.midnight_crossing_flights, traffic_sql.MIDNIGHT_CROSSING_FLIGHTS_SQL),
    (traffic.unknown_airport_share, traffic_sql.UNKNOWN_AIRPORT_SHARE_SQL),
    (traffic.flight_duration_anomalies, traffic_sql.FLIGHT_DURATION_ANOMALIES_SQL),
    (traffic.callsign_spelling_variants, traffic_sql.CALLSIGN_SPELLING_VARIANTS_SQL),
    (traffic.late_flight_rows, traffic_sql.LATE_FLIGHT_ROWS_SQL),
    (traffic.airborne_by_hour, traffic_sql.AIRBORNE_BY_HOUR_SQL),
    (traffic.flights_without_weather_site, traffic_sql.FLIGHTS_WITHOUT_WEATHER_SITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, sql))
