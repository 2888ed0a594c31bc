"""Flight time prediction: accuracy on later flights, and no look ahead."""

import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tarmac.operators.dedup import distinct_flights
from tarmac.plans.prediction import flight_time_prediction, group_means, training_cutoff
from tarmac.sources.tables import read_raw


@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_error_is_at_most_half_that_of_the_airports_mean(spark, request, folder):
    source = request.getfixturevalue(folder)
    flights = distinct_flights(read_raw(spark, source, "bronze_departures"), ()).collect()
    starts = sorted(r.firstSeen for r in flights)
    cutoff = starts[-(-len(starts) * 4 // 5) - 1]
    past = defaultdict(list)
    for r in flights:
        if max(r.firstSeen, r.lastSeen) <= cutoff:
            past[r.location].append(r.lastSeen - r.firstSeen)
            past[None].append(r.lastSeen - r.firstSeen)
    found = flight_time_prediction(spark, source).collect()
    assert len(found) == sum(s > cutoff for s in starts)
    mean = lambda values: sum(values) / len(values)
    baseline = mean([abs(r.actual - mean(past.get(r.location) or past[None])) for r in found])
    assert mean([abs(r.actual - r.predicted) for r in found]) <= 0.5 * baseline


def test_later_landings_change_no_prediction(spark, small):
    before = {(r.location, r.icao24, r.first_seen): r.predicted for r in flight_time_prediction(spark, small).collect()}
    cutoff = min(first for *_, first in before) - 1
    table = pq.read_table(os.path.join(small, "bronze_departures.parquet"))
    later = pc.greater(table["firstSeen"], cutoff)
    moved = pc.if_else(later, pc.add(table["lastSeen"], 5000), table["lastSeen"])
    table = table.set_column(table.schema.get_field_index("lastSeen"), "lastSeen", moved.cast(pa.int64()))
    changed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(table, os.path.join(changed, "bronze_departures.parquet"))
    after = {(r.location, r.icao24, r.first_seen): r.predicted for r in flight_time_prediction(spark, changed).collect()}
    assert after == pytest.approx(before)


def test_cutoff_and_groups_by_hand(spark):
    for n in (1, 4, 5, 6, 11, 100):
        flights = spark.createDataFrame([(i * 1000,) for i in range(n)], "firstSeen long")
        assert training_cutoff(flights) == (-(-n * 4 // 5) - 1) * 1000
    assert training_cutoff(flights.limit(0)) is None
    rows = [("a", "x", 100.0), ("a", "x", 110.0), ("a", "y", 300.0), ("b", "z", 1000.0), ("b", "z", 1010.0)]
    (_, pairs) = group_means(spark.createDataFrame(rows, "l string, c string, duration double"), [["l"], ["l", "c"]])
    found = {r.c: r.expected for r in pairs.collect()}
    assert 105 < found["x"] < 200 and found["y"] < 300 and found["z"] == pytest.approx(1005, abs=30)
