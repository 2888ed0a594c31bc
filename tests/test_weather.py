"""Weather analytics against independent DuckDB statements."""

import pytest

from tarmac.plans import weather, weather_sql
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (weather.weather_interval_join, weather_sql.WEATHER_INTERVAL_JOIN_SQL),
    (weather.traffic_by_weather_band, weather_sql.TRAFFIC_BY_WEATHER_BAND_SQL),
    (weather.airport_weather_delay_effect, weather_sql.AIRPORT_WEATHER_DELAY_EFFECT_SQL),
    (weather.snow_day_traffic, weather_sql.SNOW_DAY_TRAFFIC_SQL),
    (weather.daylight_arrivals, weather_sql.DAYLIGHT_ARRIVALS_SQL),
    (weather.temperature_duration_correlation, weather_sql.TEMPERATURE_DURATION_CORRELATION_SQL),
    (weather.hourly_to_daily_rollup, weather_sql.HOURLY_TO_DAILY_ROLLUP_SQL),
    (weather.forecast_revision_drift, weather_sql.FORECAST_REVISION_DRIFT_SQL),
    (weather.weather_coverage_gaps, weather_sql.WEATHER_COVERAGE_GAPS_SQL),
    (weather.latest_hourly_forecast, weather_sql.LATEST_HOURLY_FORECAST_SQL),
    (weather.hourly_weather_filled, weather_sql.HOURLY_WEATHER_FILLED_SQL),
    (weather.weather_version_history, weather_sql.WEATHER_VERSION_HISTORY_SQL),
    (weather.flight_weather_facts, weather_sql.FLIGHT_WEATHER_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, sql), rel=1e-7)


def test_filling_reads_no_frame_up_to_the_last_row(spark, odd, capsys):
    weather.hourly_weather_filled(spark, odd).explain(True)
    plan = capsys.readouterr().out.lower()
    assert "windowspec" in plan and "unboundedfollowing" not in plan  # such frames take quadratic time


def test_flight_facts_keep_only_columns_that_matter(spark, odd, capsys):
    weather.flight_weather_facts(spark, odd).explain()
    plan = capsys.readouterr().out
    assert "estArrivalAirport" in plan and "departureAirportCandidatesCount" not in plan
