"""Operators on small frames built here, including NULL keys and ties."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tarmac.functions.numeric import mean_half_up, mean_half_up_decimal
from tarmac.operators.dedup import distinct_flights, newest_row
from tarmac.operators.upsert import RepeatedKeys, update_matched, upsert

T0 = datetime(2025, 1, 1)
T1 = datetime(2025, 1, 2)
SCHEMA = "k string, v int, fixed string, LastModifiedDate timestamp"
SOURCE = "k string, v int, fixed string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_upsert_cases(spark):
    target = spark.createDataFrame(
        [("same", 1, "a", T0), ("changed", 1, "a", T0), ("untouched", 1, "a", T0), (None, 1, "a", T0), ("to_null", 5, "a", T0)],
        SCHEMA,
    )
    source = spark.createDataFrame(
        [("same", 1, "b"), ("changed", 2, "b"), ("new", 3, "b"), (None, 1, "b"), ("to_null", None, "b")], SOURCE
    )
    out = upsert(target, source, ["k"], ["v"], ["fixed"], now=T1)
    assert _rows(out) == _rows(
        spark.createDataFrame(
            [
                ("same", 1, "a", T0),  # no change: stamp kept
                ("changed", 2, "a", T1),  # value and stamp move, insert-only kept
                ("untouched", 1, "a", T0),
                (None, 1, "a", T0),  # NULL key matches NULL key
                ("to_null", None, "a", T1),  # a change to NULL is a change
                ("new", 3, "b", T1),
            ],
            SCHEMA,
        )
    )


def test_upsert_replay_changes_nothing(spark):
    target = spark.createDataFrame([("a", 1, "x", T0)], SCHEMA)
    source = spark.createDataFrame([("a", 2, "y"), ("b", 3, "y")], SOURCE)
    once = upsert(target, source, ["k"], ["v"], ["fixed"], now=T1)
    twice = upsert(once, source, ["k"], ["v"], ["fixed"], now=datetime(2025, 1, 3))
    assert _rows(once) == _rows(twice)


def test_upsert_strict_ignores_changes_to_or_from_null(spark):
    target = spark.createDataFrame([("a", None, "x", T0), ("b", 1, "x", T0)], SCHEMA)
    source = spark.createDataFrame([("a", 2, "y", 2), ("b", None, "y", None)], SOURCE + ", raw_v int")
    out = upsert(target, source, ["k"], ["v"], ["fixed"], now=T1, raw_compare={"v": "raw_v"})
    assert _rows(out) == [("a", 2, "x", T0), ("b", None, "x", T0)]


def test_upsert_rejects_repeated_keys(spark):
    target = spark.createDataFrame([], SCHEMA)
    source = spark.createDataFrame([(None, 1, "a"), (None, 2, "b")], SOURCE)
    with pytest.raises(RepeatedKeys):
        upsert(target, source, ["k"], ["v"], ["fixed"], now=T1)


def test_update_matched_ignores_unmatched(spark):
    target = spark.createDataFrame([("w", T0), ("f", T0)], "source_name string, last_processed_date timestamp")
    source = spark.createDataFrame([("w", T1), ("other", T1)], "source_name string, last_processed_date timestamp")
    out = update_matched(target, source, ["source_name"], ["last_processed_date"])
    assert _rows(out) == [("f", T0), ("w", T1)]


def test_newest_row_is_independent_of_partitioning(spark):
    rows = [("s", 1, T0, 5), ("s", 1, T1, 4), ("s", 1, T1, 6), (None, 2, T0, 1), (None, 2, T0, 1)]
    df = spark.createDataFrame(rows, "location string, k int, _ingested_at timestamp, x int")
    a = _rows(newest_row(df, ["location", "k"]))
    b = _rows(newest_row(df.repartition(5), ["location", "k"]))
    assert a == b == [("s", 1, T1, 6), (None, 2, T0, 1)]


def test_distinct_flights_treats_null_aircraft_as_one(spark):
    cols = "location string, icao24 string, firstSeen long, lastSeen long, _ingested_at timestamp, callsign string"
    rows = [("A", None, 10, 20, T0, "x"), ("A", None, 10, 30, T0, "y"), ("A", None, 10, 25, T1, "z"), ("A", "abc", 10, 20, T0, "q")]
    out = _rows(distinct_flights(spark.createDataFrame(rows, cols)))
    assert out == [("A", "abc", 10, 20, T0, "q"), ("A", None, 10, 25, T1, "z")]


def _brute_force(intervals, points):
    out = []
    for key, s, e, iid in intervals:
        hits = [(key, s, e, iid, pid, t) for pkey, t, pid in points if pkey == key and s <= t < e]
        out += hits or [(key, s, e, iid, None, None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _half_up(numerator: int, denominator: int) -> float:
    return float((Decimal(numerator) / Decimal(denominator)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_exact_means(spark):
    rnd = random.Random(5)
    groups = {g: [rnd.randint(-20000, 20000) for _ in range(rnd.randint(1, 9))] for g in range(60)}
    groups[60] = [1, 2, 2, 2]  # 1.75
    groups[61] = [41] + [1] * 39  # 2.0 mean with ties nearby
    groups[62] = [-1, -2]  # -1.5 rounds away from zero
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(63, None)]
    df = spark.createDataFrame(rows, "g int, x int")
    got = {
        r["g"]: (r["m"], r["d"])
        for r in df.groupBy("g").agg(
            mean_half_up("x").alias("m"), mean_half_up_decimal("CAST(x AS DECIMAL(10,2)) / 100").alias("d")
        ).collect()
    }
    for g, vs in groups.items():
        assert got[g][0] == _half_up(sum(vs), len(vs))
        assert float(got[g][1]) == _half_up(sum(vs), 100 * len(vs))
    assert got[63] == (None, None)


def test_frequent_items_with_one_key_holding_a_third(spark):
    from collections import Counter

    from tarmac.operators.sketches import frequent_items

    rnd = random.Random(11)
    # Made-up routes: one holds a third of the rows, a few are frequent, many are rare.
    keys = ["HUB"] * 3000 + [f"F{i}" for i in range(20) for _ in range(150)] + [f"R{rnd.randint(0, 2999)}" for _ in range(3000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "route string").repartition(12)
    found = frequent_items(df, "route", 50).collect()
    est = {r["item"]: r["count"] for r in found}
    true = Counter(keys)
    assert len(est) == 50 and {r["n"] for r in found} == {len(keys)}
    assert all(abs(true[route] - c) <= len(keys) / 400 for route, c in est.items())
    assert all(route in est for route, c in true.items() if c >= len(keys) / 100)
