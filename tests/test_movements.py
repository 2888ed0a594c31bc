"""Jobs over takeoffs and landings, against statements and hand-worked rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tarmac.operators.intervals import merge_overlapping
from tarmac.plans import movements, movements_sql
from tarmac.schemas import BRONZE_FLIGHTS
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (movements.flight_ledger, movements_sql.FLIGHT_LEDGER_SQL),
    (movements.movement_weather, movements_sql.MOVEMENT_WEATHER_SQL),
    (movements.unknown_airports_inferred, movements_sql.UNKNOWN_AIRPORTS_INFERRED_SQL),
    (movements.punctuality_report, movements_sql.PUNCTUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source).collect(), duck_rows(source, sql), rel=1e-6)


def test_overlapping_intervals_merge_as_by_hand(spark):
    """Made-up intervals, several days long or sharing only an end."""
    draw = random.Random(3)
    rows = [("a", s := draw.randint(0, 10**6), s + draw.choice([0, 10, 3000, 200_000]), 1) for _ in range(300)] + [("b", 5, 9, 1), ("b", 9, 12, 1), ("b", 13, 13, 1)]
    expected = []
    for key, start, end, _ in sorted(rows):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            expected[-1][2:] = [max(end, expected[-1][2]), expected[-1][3] + 1]
        else:
            expected.append([key, start, end, 1])
    merged = merge_overlapping(spark.createDataFrame(rows, "k string, s long, e long, n long"), ["k"], "s", "e", [F.sum("n").alias("n")])
    assert sorted(map(list, merged.collect())) == expected


def test_no_second_of_an_aircraft_lies_in_two_flights(spark, odd):
    flights = defaultdict(list)
    for r in movements.flight_ledger(spark, odd).collect():
        flights[r.icao24].append((r.first_seen, r.last_seen))
    for spans in flights.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_inferred_airports_equal_a_count_by_hand(spark, tmp_path):
    """Made-up flights with missing sites and many ties that only the whole row decides."""
    draw = random.Random(11)
    names = BRONZE_FLIGHTS.fieldNames()
    ends = {"departure": "estArrivalAirport", "arrival": "estDepartureAirport"}
    expected = []
    for direction, table, *_ in movements.FEEDS:
        rows = []
        for _ in range(600):
            known = {
                "icao24": draw.choice([None, "a1", "b2"]), "callsign": draw.choice([None, " ", "ab1", "AB1 ", "CD2"]), "location": draw.choice([None, "X", "Y"]), "firstSeen": draw.randint(0, 40), "lastSeen": 50,
                "estDepartureAirport": draw.choice([None, "", "P", "Q"]), "estArrivalAirport": draw.choice([None, "", "P", "Q"]), "day": draw.randint(1, 3), "_ingested_at": datetime(2025, 1, draw.randint(1, 2)),
            }
            rows.append(tuple(known.get(n) for n in names))
        spark.createDataFrame(rows, BRONZE_FLIGHTS).write.parquet(f"{tmp_path}/{table}.parquet")
        newest = {}
        for r in (dict(zip(names, row)) for row in rows):
            rank = (r["_ingested_at"], [(r[n] is not None, r[n]) for n in names])
            key = r["location"], r["icao24"], r["firstSeen"]
            newest[key] = max(newest.get(key, (rank, r)), (rank, r), key=lambda x: x[0])
        series = lambda r: (r["location"], (r["callsign"] or "").strip().upper())
        counts = defaultdict(Counter)
        for _, r in newest.values():
            if r[ends[direction]] and r["location"] and series(r)[1]:
                counts[series(r)][r[ends[direction]]] += 1
        for (location, icao24, first_seen), (_, r) in newest.items():
            if not r[ends[direction]]:
                found = counts.get(series(r), {})
                code = min(found, key=lambda c: (-found[c], c), default=None)
                expected.append((direction, location, icao24, first_seen, code, sum(found.values()), found[code] if code else 0))
    result = movements.unknown_airports_inferred(spark, str(tmp_path))
    assert_same_rows(result.collect(), expected)
    assert result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("ReusedExchange") == 2


def test_duration_percentiles_stay_within_one_percent_of_the_ranks(spark, small):
    report = movements.duration_percentile_report(spark, small).collect()
    flights = defaultdict(list)
    for r in movements.movements(spark, small).collect():
        at = datetime(1970, 1, 1) + timedelta(seconds=r.event)
        hour, day = at.replace(minute=0, second=0), at.replace(hour=0, minute=0, second=0)
        for grain, start in (("hour", hour), ("day", day), ("month", day.replace(day=1))):
            flights[r.direction, r.location, grain, start].append(r.lastSeen - r.firstSeen)
    assert len(report) == len(flights)
    for r in report:
        values = sorted(flights[r.direction, r.location, r.grain, r.period_start])
        assert r.n_flights == len(values)
        for tenths, found in ((5, r.p50), (9, r.p90)):
            wanted = -(-len(values) * tenths // 10)
            assert min(abs(i + 1 - wanted) for i, v in enumerate(values) if v == found) <= len(values) / 100


def test_summaries_of_every_size_are_exact_or_close(spark):
    """Made-up durations, one location per number of flights."""
    rows = spark.range(1, 121).unionByName(spark.createDataFrame([(30_000,)], "id long")).select(F.col("id").cast("string").alias("location"), F.explode(F.sequence(F.lit(1), "id")).alias("lastSeen"))
    flights = rows.select(F.lit("arrival").alias("direction"), "location", "lastSeen", F.lit(0).alias("firstSeen"), (F.col("lastSeen") % 50 * 3600).alias("event"))
    for r in movements.merge_summaries(movements.summarise_hours(flights), "month").collect():
        for tenths, found in ((5, r.p50), (9, r.p90)):
            assert abs(found - -(-r.n_flights * tenths // 10)) <= (0 if r.n_flights < 100 else r.n_flights / 100)
