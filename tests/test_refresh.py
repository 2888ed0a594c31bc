"""Incremental refresh, control table and backfill behaviour."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.plans import backfill, refresh
from tarmac.plans.control import advance_mark, bootstrap_control, read_mark, set_marks, start_empty_control
from tarmac.plans.gold import GOLD_SPECS, gold_source, start_empty
from tarmac.plans.lake import Lake
from tarmac.plans.releases import open_release
from tarmac.plans.silver import CLEANERS
from tarmac.sources.tables import read_raw
from tests.conftest import assert_same_rows

T0 = datetime(2025, 1, 1)


def _control_rows(df):
    return sorted((r["source_name"], r["last_processed_date"]) for r in df.collect())


def test_bootstrap_is_idempotent_and_folds_existing_rows(spark):
    lake = Lake.fresh(spark, "ctl-test")
    start_empty_control(lake)
    existing = spark.createDataFrame(
        [("weather", T0), ("weather", T0), ("flights", None), ("Other ", T0)], S.CONTROL
    )
    first = _control_rows(bootstrap_control(lake, existing))
    second = _control_rows(bootstrap_control(lake, existing))
    assert first == second == [("Other ", T0), ("flights", datetime(1970, 1, 1)), ("weather", T0)]


def test_marks_move_forward_only_and_not_on_empty_batches(spark):
    lake = Lake.fresh(spark, "ctl-test")
    start_empty_control(lake)
    bootstrap_control(lake, None)
    later = datetime(2025, 2, 1)
    advance_mark(lake, "weather", later)
    advance_mark(lake, "weather", T0)  # older: ignored
    advance_mark(lake, "flights", None)  # empty batch: unchanged
    control = spark.table(lake.control_table)
    assert read_mark(control, "weather") == later
    assert read_mark(control, "flights") == datetime(1970, 1, 1)


def test_refresh_twice_changes_nothing(spark, odd):
    lake = Lake.fresh(spark, "refresh-test")
    start_empty(lake)
    start_empty_control(lake)
    now = datetime(2026, 5, 1)
    first = refresh.refresh_lake(lake, odd, now=now)["airport_traffic_by_hour"].collect()
    gold_first = {t: spark.table(lake.gold_table(t)).collect() for t in ("weather_hourly", "arrivals")}
    marks_first = _control_rows(spark.table(lake.control_table))
    second = refresh.refresh_lake(lake, odd, now=datetime(2026, 5, 2))["airport_traffic_by_hour"].collect()
    assert_same_rows(second, first)
    for t, rows in gold_first.items():
        assert_same_rows(spark.table(lake.gold_table(t)).collect(), rows)  # stamps included
    assert _control_rows(spark.table(lake.control_table)) == marks_first
    # The marks moved to the newest raw stamp of each family.
    newest = max(
        read_raw(spark, odd, t).agg(F.max("_ingested_at")).first()[0] for t in ("bronze_departures", "bronze_arrivals")
    )
    payload_newest = (
        read_raw(spark, odd, "landed_payloads").where(F.col("feed").isin("departures", "arrivals"))
        .where(F.col("body").isNotNull()).agg(F.max("_ingested_at")).first()[0]
    )
    assert dict(marks_first)["flights"] >= newest
    assert dict(marks_first)["flights"] <= max(newest, payload_newest, datetime(1970, 1, 1))


def test_backfill_touches_only_rows_of_the_window(spark, odd):
    lake = Lake.fresh(spark, "backfill-test")
    from tarmac.plans.loads import FIRST_LOAD_AT, RAW_TABLE, build_gold_once

    build_gold_once(spark, odd, now=FIRST_LOAD_AT, lake=lake)
    before = {r["Location"] + str(r["IntervalStart"]): r for r in spark.table(lake.gold_table("weather_hourly")).collect()}
    raw = {feed: read_raw(spark, odd, table) for feed, table in RAW_TABLE.items()}
    start = min(r["IntervalStart"] for r in before.values()).date()
    backfill.backfill(lake, raw, start, start, now=datetime(2026, 6, 1))
    after = {r["Location"] + str(r["IntervalStart"]): r for r in spark.table(lake.gold_table("weather_hourly")).collect()}
    assert set(after) == set(before)
    for k, row in after.items():
        if row["IntervalStart"].date() != start:
            assert row == before[k]
    # Rebuilding from the same raw rows changes no value, so no stamp moves.
    assert all(after[k]["LastModifiedDate"] == before[k]["LastModifiedDate"] for k in after)


def _history_rows(spark, rows):
    from tarmac import schemas as S

    return spark.createDataFrame(rows, S.BRONZE_FLIGHTS)


def test_history_load_rewrites_only_touched_partitions(spark):
    import glob

    # Two flights of one made-up callsign in September and October.
    def row(first, last, ing, dest):
        fs = datetime.fromtimestamp(first, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        ls = datetime.fromtimestamp(last, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        d = datetime.fromtimestamp(first, timezone.utc)
        return ("abc123", "CS1", first, last, "QAAA", dest, 1, 1, 3, 4, 1, 1, fs, ls, d.year, d.month, d.day, "Site", ing)

    sep, oct_ = 1756771200, 1759363200  # 2025-09-02 and 2025-10-02, 00:00 UTC
    lake = Lake.fresh(spark, "history-test")
    spark.sql(f"DROP TABLE IF EXISTS {lake.gold_table('arrivals_history')}")
    first = _history_rows(spark, [row(sep, sep + 3600, T0, "QBBB"), row(oct_, oct_ + 3600, T0, "QBBB")])
    backfill.load_arrivals_history(lake, first, now=T0)
    root = lake.path("gold", "arrivals_history", "data").replace("file:", "")
    sep_files = sorted(glob.glob(f"{root}/year=2025/month=9/*.parquet"))
    later = datetime(2025, 2, 1)
    second = _history_rows(spark, [row(oct_, oct_ + 3600, later, "QCCC")])
    table = backfill.load_arrivals_history(lake, second, now=later)
    assert sorted(glob.glob(f"{root}/year=2025/month=9/*.parquet")) == sep_files
    got = sorted((r["ArrivalStart"].month, r["DestinationAirport"], r["LastModifiedDate"]) for r in table.collect())
    assert got == [(9, "QBBB", T0), (10, "QCCC", later)]


def _gold_state(spark, lake):
    return {t: spark.table(lake.gold_table(t)).collect() for t in ("weather_hourly", "weather_daily", "departures", "arrivals")}


def _fresh(spark, label):
    lake = Lake.fresh(spark, label)
    start_empty(lake)
    start_empty_control(lake)
    return lake


def test_crash_between_silver_and_gold_loses_nothing(spark, odd):
    now = datetime(2026, 5, 1)
    clean = _fresh(spark, "crash-ref")
    refresh.refresh_lake(clean, odd, now=now)
    want = _gold_state(spark, clean)

    # A run that appended silver and advanced its marks, then stopped before
    # loading gold.
    partial = _fresh(spark, "crash-b")
    bootstrap_control(partial)
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    refresh.ingest_new_payloads(partial, *(read_raw(spark, odd, t) for t in ("landed_payloads", "locations", "airports")), at)
    for feed in refresh.RAW_OF:
        refresh.silver_step(partial, odd, feed, at)
    set_marks(partial, {f"silver_{feed}": at for feed in refresh.RAW_OF})
    refresh.refresh_lake(partial, odd, now=now)  # the rerun
    for t in want:
        assert_same_rows(spark.table(partial.gold_table(t)).collect(), want[t])


def _source_with(spark, source, folder, payloads):
    """The source's tables with other landed payloads."""
    os.makedirs(folder)
    for name in os.listdir(source):
        if not name.startswith("landed_payloads"):
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    payloads.write.parquet(os.path.join(folder, "landed_payloads.parquet"))
    return str(folder)


def test_payloads_taken_in_late_reach_gold(spark, odd, tmp_path):
    payloads = read_raw(spark, odd, "landed_payloads")
    middle = payloads.agg(F.percentile_approx(F.col("_ingested_at"), 0.5)).first()[0]
    newer = _source_with(spark, odd, tmp_path / "newer", payloads.where(F.col("_ingested_at") > F.lit(middle)))
    in_order, late = _fresh(spark, "in-order"), _fresh(spark, "late")
    refresh.refresh_lake(in_order, odd)
    refresh.refresh_lake(late, newer)
    incomplete = _gold_state(spark, late)
    refresh.refresh_lake(late, odd)  # now the older payloads come in as well
    changed = 0
    for feed, spec in GOLD_SPECS.items():
        columns = [*spec.keys, *spec.update_cols]
        want, found = (spark.table(each.gold_table(feed)).select(columns).collect() for each in (in_order, late))
        assert_same_rows(found, want)
        changed += len(found) > len(incomplete[feed])
    assert changed


def test_readers_of_a_release_see_no_half_refresh(spark, small, tmp_path):
    payloads = read_raw(spark, small, "landed_payloads")
    lake = _fresh(spark, "half")
    refresh.refresh_lake(lake, _source_with(spark, small, tmp_path / "none", payloads.limit(0)))
    opened = open_release(lake)
    report = lambda name: sorted(map(str, spark.table(f"{name}.airport_traffic_by_hour").collect()))
    before = report(opened)
    at = datetime.now(timezone.utc)
    refresh.ingest_new_payloads(lake, *(read_raw(spark, small, t) for t in ("landed_payloads", "locations", "airports")), at)
    refresh.silver_step(lake, small, "weather_hourly", at)
    refresh.gold_step(lake, "weather_hourly")  # stops here: weather is new, flights are not
    assert report(open_release(lake)) == report(opened) == before
    refresh.refresh_lake(lake, small)
    assert report(open_release(lake)) == report(lake.database) != before


def test_refresh_keeps_all_history(spark, small):
    report = refresh.refresh_end_to_end(spark, small)
    raw = spark.read.parquet(f"{small}/bronze_weather_hourly.parquet").select("location", "date").distinct()
    assert report.count() >= raw.where("location is not null and date is not null").count()


def test_jobs_leave_live_tables_alone(spark, small):
    from tarmac.plans import loads

    live = Lake(spark, Lake.fresh(spark, "live").root)
    refresh.refresh_lake(live, small)
    tables = [live.control_table, "gold.arrivals", "gold.airport_traffic_by_hour"]
    before = [sorted(map(str, spark.table(t).collect())) for t in tables]
    for job in (refresh.bootstrap_catalog, refresh.silver_arrivals, loads.arrivals_by_hour_report, loads.gold_arrivals_two_loads):
        job(spark, small).count()
    assert [sorted(map(str, spark.table(t).collect())) for t in tables] == before


def test_silver_takes_a_family_with_one_new_feed(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/bronze_departures.parquet")
    raw.limit(0).write.parquet(f"{tmp_path}/bronze_departures.parquet")
    for table in ("bronze_arrivals", "metadata_table"):
        os.symlink(f"{small}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    assert refresh.silver_departures(spark, str(tmp_path)).count() == 0
    assert refresh.silver_arrivals(spark, str(tmp_path)).count() == refresh.silver_arrivals(spark, small).count()


def test_a_lake_reopens_from_its_root_and_refreshes_without_change(spark, small):
    lake = Lake.fresh(spark, "stored")
    refresh.refresh_lake(lake, small, now=T0)
    gold, silver = _gold_state(spark, lake), spark.read.parquet(lake.silver("arrivals")).count()
    # Other names: this catalog knows nothing of the tables yet.
    again = Lake(spark, lake.root, f"{lake.database}_again", f"{lake.control_database}_again")
    refresh.refresh_lake(again, small, now=datetime(2025, 6, 1))
    assert spark.read.parquet(lake.silver("arrivals")).count() == silver
    for table, rows in _gold_state(spark, again).items():
        assert_same_rows(rows, gold[table])  # stamps included


def test_rebuild_gives_the_report_of_a_first_refresh(spark, odd):
    lake = Lake.fresh(spark, "rebuild-test")
    first = refresh.rebuild_lake(lake, odd, now=T0)["airport_traffic_by_hour"].collect()
    assert_same_rows(first, refresh.refresh_end_to_end(spark, odd).collect())
    assert_same_rows(refresh.rebuild_lake(lake, odd, now=T0)["airport_traffic_by_hour"].collect(), first)


def test_inventory_lists_tables_and_reports(spark, small):
    found = {r["name"]: r for r in refresh.lake_inventory(spark, small).collect()}
    assert len(found) == 7 and found["gold.airport_traffic_daily"]["kind"] == "view"
    assert found["gold.airport_traffic_by_hour"]["n_rows"] == found["gold.weather_hourly"]["n_rows"] > 0
    assert found["metadata_table"]["newest"] is not None


def test_backfill_replaces_the_rows_of_its_range(spark, small):
    """A made-up fix: another wind direction and airport on the first day."""
    from tarmac.plans.loads import FIRST_LOAD_AT, RAW_TABLE, build_gold_once
    from tarmac.plans.silver import read_silver

    lake = build_gold_once(spark, small, now=FIRST_LOAD_AT)
    raw = {feed: read_raw(spark, small, RAW_TABLE[feed]) for feed in ("weather_hourly", "arrivals")}
    day = raw["weather_hourly"].agg(F.min(F.to_date("date"))).first()[0]
    before = {feed: spark.table(lake.gold_table(feed)).collect() for feed in raw}
    fixed = {
        "weather_hourly": raw["weather_hourly"].withColumn("wind_direction_10m", F.lit(7.0)),
        "arrivals": raw["arrivals"].withColumn("estDepartureAirport", F.lit("QFIX")),
    }
    for _ in range(2):
        backfill.backfill(lake, fixed, day, day, now=datetime(2026, 6, 1))
    for feed, start, column, value in (("weather_hourly", "IntervalStart", "WindDirection", 7), ("arrivals", "ArrivalStart", "DepartureAirport", "QFIX")):
        after = spark.table(lake.gold_table(feed)).collect()
        outside = lambda rows: [r for r in rows if r[start].date() != day]
        inside = [r for r in after if r[start].date() == day]
        assert_same_rows(outside(after), outside(before[feed]))
        assert len(after) == len(before[feed]) and inside and all(r[column] == value for r in inside)
        silver = read_silver(lake, feed)
        assert silver.count() == CLEANERS[feed][0](fixed[feed].where(backfill._event_date(feed) == F.lit(day))).count()


def test_withdrawn_day_leaves_gold_as_if_it_had_never_landed(spark, odd):
    from tarmac.plans import loads_sql
    from tarmac.plans.loads import FIRST_LOAD_AT, RAW_TABLE, build_gold_once
    from tests.conftest import duck_rows

    listed = backfill.withdraw_fetch_day(spark, odd)
    assert_same_rows(listed.collect(), duck_rows(odd, loads_sql.WITHDRAW_FETCH_DAY_SQL))
    raw = {feed: read_raw(spark, odd, table) for feed, table in RAW_TABLE.items()}
    day = raw["arrivals"].agg(F.max(F.to_date("_ingested_at"))).first()[0]
    lake = build_gold_once(spark, odd, now=FIRST_LOAD_AT)
    backfill.withdraw_landings(lake, raw, day)
    for feed, rows in raw.items():
        wanted = gold_source(feed, CLEANERS[feed][0](rows.where(F.to_date("_ingested_at") != F.lit(day))))
        assert_same_rows(spark.table(lake.gold_table(feed)).select(wanted.columns).collect(), wanted.collect())
