"""Releases of the gold tables: counts, isolation of readers and replays."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tarmac.plans import releases
from tarmac.plans.gold import GOLD_SPECS
from tarmac.plans.lake import Lake
from tarmac.plans.loads import RAW_TABLE
from tarmac.plans.silver import clean_flights, gather_flights
from tarmac.sources.tables import read_raw
from tests.conftest import assert_same_rows


def _raw(spark, source):
    return {feed: read_raw(spark, source, table) for feed, table in RAW_TABLE.items()}


def _folders(path):
    return [name for name in os.listdir(path.removeprefix("file:")) if name.startswith("v")]


def _gold_by_hand(feed, rows, gold):
    """One run over plain rows: upsert and count."""
    from tarmac.plans.gold import gold_source
    from tarmac.plans.silver import CLEANERS

    spec = GOLD_SPECS[feed]
    counts = [0, 0, 0]
    for r in gold_source(feed, CLEANERS[feed][0](rows)).collect():
        key = tuple(r[k] for k in spec.keys)
        old = gold.get(key)
        new = {c: r[c] for c in spec.update_cols}
        counts[0 if old is None else 1 if old != new else 2] += 1
        gold[key] = new
    return counts


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_log_equals_a_replay_by_hand(spark, request, folder):
    raw = _raw(spark, request.getfixturevalue(folder))
    found = releases.release_history(Lake.fresh(spark, "releases-test"), raw)
    expected, gold = [], {feed: {} for feed in raw}
    for day in releases.landing_dates(raw.values()):
        for feed, rows in raw.items():
            counts = _gold_by_hand(feed, rows.where(F.to_date("_ingested_at") == F.lit(day)), gold[feed])
            expected.append((day, feed, *counts, len(gold[feed])))
    assert_same_rows(found.collect(), expected)


def test_readers_keep_their_release_and_replays_change_nothing(spark, small):
    lake = Lake.fresh(spark, "release-readers")
    raw = _raw(spark, small)
    first, second = releases.landing_dates(raw.values())[:2]
    on = lambda day: {feed: rows.where(F.to_date("_ingested_at") == F.lit(day)) for feed, rows in raw.items()}
    releases.run_release(lake, first, on(first))
    opened = releases.open_release(lake)
    names = [*GOLD_SPECS, "airport_traffic_by_hour", "airport_traffic_daily"]
    read = lambda database: {n: sorted(map(str, spark.table(f"{database}.{n}").drop("_group").collect())) for n in names}
    before = read(opened)
    releases.run_release(lake, second, on(second))
    assert read(opened) == before  # the old release is still readable as it was
    newer = read(releases.open_release(lake))
    assert newer != before
    releases.run_release(lake, second + timedelta(days=30), on(second))
    assert read(releases.open_release(lake)) == newer  # stamps included


def test_a_failed_run_leaves_the_last_release_in_force(spark, small, monkeypatch):
    lake = Lake.fresh(spark, "release-fails")
    raw = _raw(spark, small)
    kept = releases.run_release(lake, date(2025, 1, 1), {"weather_daily": raw["weather_daily"].limit(3)})
    broken = raw["arrivals"].withColumn("lastSeen", F.raise_error(F.lit("made up for the test")).cast("long"))
    with pytest.raises(Exception, match="made up"):
        releases.run_release(lake, date(2025, 1, 2), {"weather_daily": raw["weather_daily"], "arrivals": broken})
    assert releases.latest_version(spark, lake.path("releases")) == kept
    assert sum(releases.read_release(lake)["weather_daily"].rows.values()) == 3


def test_a_load_reads_and_writes_only_the_groups_it_touches(spark):
    lake = Lake.fresh(spark, "groups")
    spec = GOLD_SPECS["weather_daily"]
    now = datetime(2025, 1, 1, tzinfo=timezone.utc)
    row = lambda i, value: (f"Site {i}", date(2025, 1, 1), *[value] * len(spec.update_cols))
    schema = releases.T.StructType(spec.schema.fields[:-1])
    source = lambda rows: spark.createDataFrame(rows, "a string, b date, " + ", ".join(f"c{i} int" for i in range(len(spec.update_cols)))).toDF(*schema.fieldNames())
    first = releases.load_groups(lake, spec, releases.TableState(), source([row(i, 1) for i in range(200)]), now)
    second = releases.load_groups(lake, spec, first, source([row(7, 2)]), now + timedelta(days=1))
    assert (second.inserted, second.changed, second.unchanged) == (0, 1, 0) and sum(second.rows.values()) == 200
    assert sum(second.folders[g] != first.folders[g] for g in first.folders) == 1 and len(first.folders) == releases.KEY_GROUPS


def test_a_replay_writes_each_table_once_and_gives_the_releases_of_single_runs(spark, small):
    raw = _raw(spark, small)
    replayed, single = Lake.fresh(spark, "replay"), Lake.fresh(spark, "single-runs")
    releases.release_history(replayed, raw)
    days = releases.landing_dates(raw.values())
    logged = sorted(f"{replayed.path('releases')}/{name}" for name in _folders(replayed.path("releases")))
    assert len(logged) == len(days) > 1
    assert all(len(_folders(replayed.gold_root(feed))) == 1 for feed in raw)
    read = lambda database, name: sorted(map(str, spark.table(f"{database}.{name}").collect()))
    for day, release in zip(days, logged):
        releases.run_release(single, day, {feed: rows.where(F.to_date("_ingested_at") == F.lit(day)) for feed, rows in raw.items()})
        one, other = releases.open_release(replayed, release), releases.open_release(single)
        for name in [*GOLD_SPECS, "airport_traffic_by_hour", "airport_traffic_daily"]:
            assert read(one, name) == read(other, name)
    # A later run goes on from a replayed release.
    for lake in (replayed, single):
        releases.run_release(lake, days[-1] + timedelta(days=9), {feed: rows.where(F.to_date("_ingested_at") == F.lit(days[0])) for feed, rows in raw.items()})
    one, other = releases.open_release(replayed), releases.open_release(single)
    assert all(read(one, name) == read(other, name) for name in GOLD_SPECS)


def test_all_runs_of_flights_are_merged_with_one_shuffle(spark, small):
    landed = read_raw(spark, small, "bronze_departures").withColumn("_run", F.to_date("_ingested_at"))
    merged = releases.merge_runs(GOLD_SPECS["departures"], releases.run_batches("departures", landed))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("+- Sort [") == 1


def test_frequent_and_missing_callsigns_keep_their_newest_row_per_run(spark):
    """Made-up flights: one callsign and the missing ones have most of the rows."""
    names = ["BUSY1"] * 6 + [None] * 4 + ["", "RARE1", "RARE2"]
    rows = [(names[i % 13], "AB"[i % 2], i // 7, i % 5, datetime(2025, 1, 1 + i % 3, i % 4), str(i % 11)) for i in range(400)]
    flights = spark.createDataFrame(rows + rows[:50], "callsign string, location string, firstSeen long, lastSeen long, _ingested_at timestamp, icao24 string")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in releases.S.BRONZE_FLIGHTS if f.name not in flights.columns}
    landed = flights.withColumns(missing).select(*releases.S.BRONZE_FLIGHTS.fieldNames()).withColumn("_run", F.to_date("_ingested_at"))
    expected = clean_flights(landed, ["_run"]).collect()
    for most_rows in (100_000, 20, 0):
        gathered = gather_flights(landed, ["_run"], most_rows)
        assert (gathered.count() < landed.count()) == (most_rows < 100_000)
        assert_same_rows(clean_flights(gathered, ["_run"]).collect(), expected)
