"""Properties of the core jobs and their physical plans."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.operators.dedup import newest_row
from tarmac.operators.upsert import upsert
from tarmac.plans import loads, silver, traffic
from tarmac.sources.tables import read_raw
from tests.conftest import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = read_raw(spark, odd, "bronze_departures")
    a = silver.clean_flights(raw).collect()
    b = silver.clean_flights(raw.repartition(7, "icao24")).collect()
    c = silver.clean_flights(raw.orderBy(F.rand(3)).coalesce(1)).collect()
    assert_same_rows(a, b)
    assert_same_rows(a, c)


def test_mark_filter_reaches_the_scan(spark, odd):
    raw = read_raw(spark, odd, "bronze_arrivals")
    plan = _plan(silver.clean_flights(silver.since_mark(raw, datetime(2025, 9, 2))))
    assert "PushedFilters: [IsNotNull(_ingested_at), GreaterThan(_ingested_at," in plan


def test_core_plans_have_no_python_and_no_cartesian_products(spark, odd):
    for df in (
        loads.airport_traffic_by_hour_report(spark, odd),
        loads.airport_traffic_daily_report(spark, odd),
        loads.gold_departures_two_loads(spark, odd),
        traffic.route_counts(spark, odd),
    ):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_dedup_sends_one_row_per_key_and_map_task(spark, odd):
    plan = _plan(silver.clean_flights(read_raw(spark, odd, "bronze_arrivals")))
    assert "WindowGroupLimit" in plan


T0 = datetime(2025, 1, 1)
T1 = datetime(2025, 1, 2)
SCHEMA = "k string, v int, fixed string, _ingested_at timestamp"
GOLD = "k string, v int, fixed string, LastModifiedDate timestamp"

keys = st.sampled_from(["a", "b", "c", None])
rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["x", "y"])), max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=rows, second=rows)
def test_two_batches_equal_one_combined_batch_but_for_stamps_and_insert_only(spark, first, second):
    b1 = spark.createDataFrame([(k, v, f, T0) for k, v, f in first], SCHEMA)
    b2 = spark.createDataFrame([(k, v, f, T1) for k, v, f in second], SCHEMA)
    empty = spark.createDataFrame([], GOLD)

    def batch(df):
        return newest_row(df, ["k"]).drop("_ingested_at")

    two = upsert(upsert(empty, batch(b1), ["k"], ["v"], ["fixed"], now=T0), batch(b2), ["k"], ["v"], ["fixed"], now=T1)
    one = upsert(empty, batch(b1.unionByName(b2)), ["k"], ["v"], ["fixed"], now=T1)
    assert_same_rows(two.select("k", "v").collect(), one.select("k", "v").collect())
    replay = upsert(two, batch(b2), ["k"], ["v"], ["fixed"], now=datetime(2025, 1, 3))
    assert_same_rows(replay.collect(), two.collect())


def test_a_whole_flight_feed_sorts_only_newest_fetches(spark, odd):
    raw = read_raw(spark, odd, "bronze_arrivals")
    again = raw.unionByName(raw.withColumn("_ingested_at", F.col("_ingested_at") + F.expr("interval 1 day")))
    kept = silver.newest_flight_fetches(again)
    assert kept.count() <= raw.count() < again.count()
    assert silver.newest_flight_fetches(again, most_keys=0).count() == again.count()
    assert kept.columns == raw.columns
    assert_same_rows(silver.clean_whole_feed("arrivals", again).collect(), silver.clean_flights(again).collect())
