"""Streaming jobs over input split into several files, stopped and
restarted midway, against DuckDB statements over the whole tables."""

import os
import re
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tarmac.plans.lake import Lake
from tarmac.streaming import board, landing, results_sql, silver, traffic
from tests.conftest import RAW_TABLES, assert_same_rows, duck_rows

PARTS = 3


def _split_source(source_dir: str) -> tuple[str, list[tuple[str, list[str]]]]:
    """A copy of the source folder where every table is a folder of PARTS
    files; returns the folder and, per table, the part files held back."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    held = []
    for t in RAW_TABLES:
        table = pq.read_table(os.path.join(source_dir, f"{t}.parquet"))
        folder = os.path.join(out, f"{t}.parquet")
        os.makedirs(folder)
        n = table.num_rows
        pending = []
        for i in range(PARTS):
            part = table.slice(i * n // PARTS, (i + 1) * n // PARTS - i * n // PARTS)
            name = f"part-{i}.parquet"
            if i < PARTS - 1:
                pq.write_table(part, os.path.join(folder, name))
            else:
                stash = os.path.join(out, f"{t}-{name}")
                pq.write_table(part, stash)
                pending.append((stash, os.path.join(folder, name)))
        held.append((t, pending))
    return out, held


def _release(held):
    for _, pending in held:
        for stash, final in pending:
            os.link(stash, final)


JOBS = [
    (silver.stream_flights_to_silver, results_sql.STREAM_FLIGHTS_TO_SILVER_SQL),
    (silver.stream_weather_to_silver, results_sql.STREAM_WEATHER_TO_SILVER_SQL),
    (silver.stream_weather_daily_to_silver, results_sql.STREAM_WEATHER_DAILY_TO_SILVER_SQL),
    (traffic.stream_hourly_arrival_counts, results_sql.STREAM_HOURLY_ARRIVAL_COUNTS_SQL),
    (traffic.stream_late_row_alerts, results_sql.STREAM_LATE_ROW_ALERTS_SQL),
    (board.stream_airport_board, results_sql.STREAM_AIRPORT_BOARD_SQL),
    (landing.stream_payload_landing, results_sql.STREAM_PAYLOAD_LANDING_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_stream_with_restart_equals_whole_input(spark, odd, job, sql):
    source, held = _split_source(odd)
    lake = Lake.fresh(spark, "stream-test")
    job(spark, source, lake=lake)  # first run sees two of three parts
    _release(held)
    result = job(spark, source, lake=lake)  # restart from the checkpoint
    assert_same_rows(result.collect(), duck_rows(odd, sql))
    again = job(spark, source, lake=lake)  # nothing new: nothing changes
    assert_same_rows(again.collect(), duck_rows(odd, sql))


def test_replayed_micro_batch_counts_nothing_twice(spark, odd):
    from tarmac.sources.tables import read_raw
    from tarmac.streaming.tables import BatchVersions
    from tarmac.streaming.traffic import COUNTS, _apply_batch

    raw = read_raw(spark, odd, "bronze_arrivals")
    first, second = raw.randomSplit([0.5, 0.5], seed=4)
    first, second = first.persist(), second.persist()
    lake = Lake.fresh(spark, "replay-test")
    counts = BatchVersions(spark, lake.path("gold", "counts"), COUNTS)
    _apply_batch(spark, lake, counts, first, 0)
    _apply_batch(spark, lake, counts, second, 1)
    once = counts.current().collect()
    # Batch 1 again, as after a crash once its results were written but
    # before the stream recorded it: the same counts come out.
    _apply_batch(spark, lake, counts, second, 1)
    assert_same_rows(counts.current().collect(), once)
    assert_same_rows(once, duck_rows(odd, results_sql.STREAM_HOURLY_ARRIVAL_COUNTS_SQL))


def _move(table, location, last_seen, landed):
    """A made-up landing of one aircraft, fetched on a given day."""
    return (table, location, "abc123", 1_000, last_seen, datetime(2025, 1, landed))


def test_board_follows_an_event_that_moves_back(spark):
    """Made-up flights: the newest landing is revised to two days earlier."""
    columns = "direction string, location string, icao24 string, firstSeen long, lastSeen long, _ingested_at timestamp"
    batch = lambda *rows: spark.createDataFrame(list(rows), columns).selectExpr("*", "cast(null as timestamp) as date", *[f"cast(null as double) as {m}" for m in board.MEASURES])
    other = ("arrival", "A", "def456", 2_000, 100_000, datetime(2025, 1, 1))
    table = board.AirportBoard(spark, Lake.fresh(spark, "board-test"))
    read = lambda: [(r.last_event.timestamp(), r.departures_24h, r.arrivals_24h) for r in table.table().collect()]
    table.apply(batch(_move("arrival", "A", 300_000, 1), other), 0)
    assert read() == [(300_000, 0, 1)]
    for _ in range(2):  # the second time as after a stop before the progress was stored
        table.apply(batch(_move("arrival", "A", 120_000, 3), _move("arrival", "A", 500_000, 2)), 1)
        assert read() == [(120_000, 0, 2)]
    table.apply(batch(("departure", "A", None, 110_000, 111_000, datetime(2025, 1, 1))), 2)
    assert read() == [(120_000, 1, 2)]


def test_board_reads_its_recent_flights_once(spark, monkeypatch):
    """Made-up flights and weather in two batches, the second without flights."""
    columns = "direction string, location string, icao24 string, firstSeen long, lastSeen long, _ingested_at timestamp, date timestamp, " + ", ".join(f"{m} double" for m in board.MEASURES)
    at, blank = datetime(2025, 1, 2), [None] * len(board.MEASURES)
    flights = [("departure", name, "abc123", 1_000 + i, 2_000, at, None, *blank) for i, name in enumerate(["A", "B", None])]
    weather = lambda name, value: (None, name, None, None, None, at, datetime(1970, 1, 1), *[value] * len(blank))
    table = board.AirportBoard(spark, Lake.fresh(spark, "board-plan"))
    plans, commit = [], table.board.commit

    def keep_plan(batch_id, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        commit(batch_id, rows)

    monkeypatch.setattr(table.board, "commit", keep_plan)
    read = lambda: sorted((r.location, r.departures_24h, r.rain) for r in table.table().collect())
    table.apply(spark.createDataFrame([*flights, weather("A", 1.0)], columns), 0)
    assert read() == [("A", 1, 1.0), ("B", 1, None)]
    table.apply(spark.createDataFrame([weather("B", 2.0), weather("C", 3.0), weather(None, 4.0)], columns), 1)
    assert read() == [("A", 1, 1.0), ("B", 1, 2.0)]
    assert [len(re.findall(r"FileScan parquet \[[^]]*\bevent#", plan)) for plan in plans] == [1, 1]
