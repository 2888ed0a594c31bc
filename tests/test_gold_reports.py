"""Gold loads and the two reports against independent DuckDB statements."""

import pytest

from tarmac.plans import loads, loads_sql
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (loads.airport_traffic_by_hour_report, loads_sql.AIRPORT_TRAFFIC_BY_HOUR_SQL),
    (loads.airport_traffic_daily_report, loads_sql.AIRPORT_TRAFFIC_DAILY_SQL),
    (loads.arrivals_by_hour_report, loads_sql.ARRIVALS_BY_HOUR_SQL),
    (loads.departures_by_day_report, loads_sql.DEPARTURES_BY_DAY_SQL),
    (loads.gold_arrivals_row_count, loads_sql.GOLD_ARRIVALS_ROW_COUNT_SQL),
    (loads.staged_departures, loads_sql.STAGE_DEPARTURES_SQL),
    (loads.gold_weather_hourly_two_loads, loads_sql.GOLD_WEATHER_HOURLY_TWO_LOADS_SQL),
    (loads.gold_weather_hourly_two_loads_strict, loads_sql.GOLD_WEATHER_HOURLY_TWO_LOADS_STRICT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, sql))


def test_flagship_matches_sql_small(spark, small):
    assert_same_rows(
        loads.airport_traffic_by_hour_report(spark, small).collect(),
        duck_rows(small, loads_sql.AIRPORT_TRAFFIC_BY_HOUR_SQL),
    )
