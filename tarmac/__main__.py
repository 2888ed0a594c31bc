"""Command line: run the refresh, or one job, on a Spark cluster.

    python -m tarmac refresh SOURCE_DIR LAKE_ROOT
    python -m tarmac run JOB SOURCE_DIR OUTPUT_PATH
    python -m tarmac list

``refresh`` runs one incremental refresh of the lake at ``LAKE_ROOT`` from
the raw tables in ``SOURCE_DIR`` (ingest new payloads, silver, gold, views,
release). ``run`` writes the result of one job as
Parquet to ``OUTPUT_PATH``. With ``spark-submit``, pass the package with
``--py-files`` and call ``tarmac/__main__.py``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tarmac.plans import (
    backfill,
    estimates,
    ingest,
    loads,
    models,
    movements,
    network,
    payload_audit,
    prediction,
    quality,
    refresh,
    releases,
    traffic,
    weather,
)
from tarmac.plans.lake import Lake
from tarmac.streaming import board, landing
from tarmac.streaming import silver as stream_silver
from tarmac.streaming import traffic as stream_traffic

JOBS = {
    "airport_traffic_by_hour": loads.airport_traffic_by_hour_report,
    "airport_traffic_daily": loads.airport_traffic_daily_report,
    "gold_weather_hourly": loads.gold_weather_hourly_two_loads,
    "gold_weather_daily": loads.gold_weather_daily_two_loads,
    "gold_departures": loads.gold_departures_two_loads,
    "gold_arrivals": loads.gold_arrivals_two_loads,
    "gold_arrivals_history": backfill.gold_arrivals_history,
    "gold_departures_history": backfill.gold_departures_history,
    "backfill_event_window": backfill.backfill_event_window,
    "withdraw_fetch_day": backfill.withdraw_fetch_day,
    "gold_release_log": releases.gold_release_log,
    "payload_field_profile": payload_audit.payload_field_profile,
    "payload_delivery_audit": payload_audit.payload_delivery_audit,
    "flight_ledger": movements.flight_ledger,
    "movement_weather": movements.movement_weather,
    "duration_percentile_report": movements.duration_percentile_report,
    "punctuality_report": movements.punctuality_report,
    "unknown_airports_inferred": movements.unknown_airports_inferred,
    "flight_time_prediction": prediction.flight_time_prediction,
    "watermark_status": refresh.watermark_status,
    "payload_triage": ingest.payload_triage,
    "payload_coverage": ingest.payload_coverage,
    "site_directory": ingest.site_directory,
    "route_counts": traffic.route_counts,
    "airport_traffic_share": traffic.airport_traffic_share,
    "late_flight_rows": traffic.late_flight_rows,
    "weather_interval_join": weather.weather_interval_join,
    "traffic_by_weather_band": weather.traffic_by_weather_band,
    "airport_weather_delay_effect": weather.airport_weather_delay_effect,
    "weather_coverage_gaps": weather.weather_coverage_gaps,
    "bronze_null_profile": quality.bronze_null_profile,
    "duplicate_key_report": quality.duplicate_key_report,
    "validate_raw_flights": quality.validate_raw_flights,
    "validate_raw_weather": quality.validate_raw_weather,
    "approx_distinct_aircraft": estimates.approx_distinct_aircraft,
    "approx_heavy_routes": estimates.approx_heavy_routes,
    "airport_network_rank": network.airport_network_rank,
    "airport_connected_components": network.airport_connected_components,
    "duration_weather_regression": models.duration_weather_regression,
    "hourly_arrival_anomalies": models.hourly_arrival_anomalies,
    "arrival_count_forecast": models.arrival_count_forecast,
    "stream_airport_board": board.stream_airport_board,
    "stream_flights_to_silver": stream_silver.stream_flights_to_silver,
    "stream_weather_daily_to_silver": stream_silver.stream_weather_daily_to_silver,
    "stream_hourly_arrival_counts": stream_traffic.stream_hourly_arrival_counts,
    "stream_payload_landing": landing.stream_payload_landing,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="one incremental refresh of a lake")
    r.add_argument("source_dir")
    r.add_argument("lake_root")
    j = sub.add_parser("run", help="run one job and write its result as Parquet")
    j.add_argument("job", choices=sorted(JOBS))
    j.add_argument("source_dir")
    j.add_argument("output")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name}: {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = SparkSession.builder.appName(f"tarmac-{args.command}").getOrCreate()
    if args.command == "refresh":
        lake = Lake(spark, args.lake_root)
        refresh.refresh_lake(lake, args.source_dir)
    else:
        JOBS[args.job](spark, args.source_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
