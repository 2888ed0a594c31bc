"""Payload triage and unpacking on small made-up payloads."""

import json
import math
from datetime import datetime

from tarmac import schemas as S
from tarmac.sources.payloads import classify, flight_status, unpack_flights, unpack_weather, weather_status

T = datetime(2025, 9, 4, 1, 0)
START = 1756684800  # 2025-09-01 00:00 UTC


def _hourly(n=3, **override):
    body = {"latitude": 1.0, "longitude": 2.0, "utc_offset_seconds": 0, "start": START, "end": START + n * 3600, "step": 3600}
    for v in S.HOURLY_VARIABLES:
        body[v] = [1.5] * n
    body.update(override)
    return json.dumps(body)


def _payloads(spark, rows):
    return spark.createDataFrame([(i, f, k, T, b) for i, (f, k, b) in enumerate(rows)], S.LANDED_PAYLOADS)


def test_triage_statuses_and_row_counts(spark):
    # Every body below is made up for the test; some are deliberately broken.
    rec = {"icao24": "abc123", "callsign": "XY12    ", "firstSeen": START, "lastSeen": START + 60}
    rows = [
        ("weather_hourly", "A", _hourly()),  # ok, 3 rows
        ("weather_hourly", "A", _hourly(temperature_2m=[1.0, None, "NaN"])),  # ok: null and "NaN" values
        ("weather_hourly", "A", None),  # empty
        ("weather_hourly", "A", _hourly()[:-20]),  # cut off: malformed
        ("weather_hourly", "A", _hourly(rain=[1.0])),  # unequal length: malformed
        ("weather_hourly", "A", _hourly(start=START + 0.5)),  # non-integer start: malformed
        ("weather_hourly", "A", _hourly(step=0)),  # step <= 0: malformed
        ("weather_hourly", "A", _hourly(end=START)),  # end <= start: malformed
        ("weather_hourly", "A", json.dumps({k: v for k, v in json.loads(_hourly()).items() if k != "snowfall"})),
        ("weather_daily", "A", _hourly()),  # daily variables missing: malformed
        ("departures", "QAAA", json.dumps({"records": [rec, rec]})),  # ok, 2 rows
        ("departures", "QAAA", json.dumps({"records": []})),  # empty
        ("arrivals", "QAAA", json.dumps({"other": 1})),  # records missing: empty
        ("arrivals", "QAAA", "[1, 2]"),  # valid JSON without records: empty
        ("arrivals", "QAAA", '{"records": [{"icao24": "ab'),  # cut off: malformed
        ("arrivals", "QAAA", json.dumps({"records": [{"icao24": "x", "firstSeen": "soon"}]})),  # wrong type: ok
        ("radar", "QAAA", "{}"),  # unknown feed: malformed
    ]
    got = [(r["status"], r["n_rows"]) for r in classify(_payloads(spark, rows)).orderBy("payload_id").collect()]
    assert got == [
        ("ok", 3), ("ok", 3), ("empty", 0), ("malformed", 0), ("malformed", 0), ("malformed", 0),
        ("malformed", 0), ("malformed", 0), ("malformed", 0), ("malformed", 0),
        ("ok", 2), ("empty", 0), ("empty", 0), ("empty", 0), ("malformed", 0), ("ok", 1), ("malformed", 0),
    ]


def test_text_after_or_around_the_value_is_malformed(spark):
    # Made-up bodies, deliberately corrupted: each is a good one with a flaw.
    flights = json.dumps({"records": [{"icao24": "abc123", "firstSeen": START, "lastSeen": START + 60}]})
    flaws = [lambda b: b + " trailing", lambda b: b + "}", lambda b: b + "]", lambda b: b + "]}", lambda b: b + "," + b, lambda b: b.replace('"', "'")]
    rows = [(feed, "A", flaw(body)) for feed, body in (("arrivals", flights), ("weather_hourly", _hourly())) for flaw in flaws]
    assert {r["status"] for r in classify(_payloads(spark, rows)).collect()} == {"malformed"}


def test_weather_unpacks_positions_nulls_and_nan(spark):
    # Made-up series of three hours.
    body = _hourly(temperature_2m=[1.25, None, "NaN"])
    parsed = weather_status("weather_hourly", _payloads(spark, [("weather_hourly", "A", body)]))
    rows = unpack_weather(parsed.where("status = 'ok'"), "weather_hourly").orderBy("date").collect()
    assert [r["date"] for r in rows] == [datetime(2025, 9, 1, h) for h in range(3)]
    temps = [r["temperature_2m"] for r in rows]
    assert temps[0] == 1.25 and temps[1] is None and math.isnan(temps[2])
    assert all(r["rain"] == 1.5 and r["site_key"] == "A" for r in rows)


def test_flight_records_keep_text_and_missing_fields(spark):
    # Made-up records: trailing spaces kept, a missing field is NULL.
    recs = [{"icao24": "abc123", "callsign": "XY12    ", "firstSeen": START, "lastSeen": START + 60}, {"callsign": ""}]
    parsed = flight_status(_payloads(spark, [("arrivals", "QAAA", json.dumps({"records": recs}))]))
    rows = unpack_flights(parsed.where("status = 'ok'")).collect()
    assert rows[0]["callsign"] == "XY12    " and rows[0]["firstSeen"] == START
    assert rows[1]["callsign"] == "" and rows[1]["icao24"] is None and rows[1]["firstSeen"] is None
