"""Config readers and declared-schema reads."""

import json
import os
import tempfile

from tarmac.sources.tables import read_airports, read_locations, read_raw


def test_json_configs_read_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Site names made up for the test; one is non-ASCII and one lacks a coordinate.
    locations = [
        {"name": "Vådenholm", "latitude": 1.5, "longitude": -2.25},
        {"name": "Plain Field", "latitude": 3.0},
    ]
    airports = [{"name": "Vådenholm", "icao": "QXAA"}]
    for name, rows in (("locations.json", locations), ("airports.json", airports)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            json.dump(rows, f, ensure_ascii=False, indent=2)
    loc = read_locations(spark, os.path.join(folder, "locations.json"))
    assert loc.columns == ["name", "latitude", "longitude"]
    assert sorted(map(tuple, loc.collect())) == [("Plain Field", 3.0, None), ("Vådenholm", 1.5, -2.25)]
    air = read_airports(spark, os.path.join(folder, "airports.json"))
    assert [tuple(r) for r in air.collect()] == [("Vådenholm", "QXAA")]


def test_raw_reads_keep_declared_order(spark, odd):
    df = read_raw(spark, odd, "bronze_arrivals")
    assert df.columns[0] == "icao24" and df.columns[-1] == "_ingested_at"
    assert dict(df.dtypes)["_ingested_at"] == "timestamp"


def test_jobs_pin_utc_whatever_the_session_zone(spark, odd):
    from tarmac.plans import traffic, traffic_sql
    from tests.conftest import assert_same_rows, duck_rows

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = traffic.midnight_crossing_flights(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(rows, duck_rows(odd, traffic_sql.MIDNIGHT_CROSSING_FLIGHTS_SQL))
