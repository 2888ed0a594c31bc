"""Approximate, graph and model queries against exact computations done
here with pandas and numpy on the collected inputs of the small tables."""

import math

import duckdb
import numpy as np
import pytest

from tarmac.plans import estimates, network, traffic_sql
from tests.conftest import duck_rows


def _distinct(source_dir, table):
    return duck_rows(source_dir, f"WITH {traffic_sql.distinct_flights_cte('f', table)} SELECT * FROM f")


def test_approx_distinct_aircraft_bounds(spark, medium):
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in duck_rows(
            medium,
            "SELECT location, CAST(make_timestamp(lastSeen * 1000000) AS DATE), count(DISTINCT icao24) "
            "FROM bronze_arrivals GROUP BY 1, 2",
        )
    )
    got = {(r["location"], r["date"]): r["aircraft_estimate"] for r in estimates.approx_distinct_aircraft(spark, medium).collect()}
    assert set(got) == set(exact)
    close = 0
    for k, true in exact.items():
        if true <= 100:
            assert got[k] == true, (k, got[k], true)
        close += abs(got[k] - true) <= 0.05 * true
    assert close >= 0.95 * len(exact)


def test_approx_duration_quantiles_rank_error(spark, odd):
    rows = _distinct(odd, "bronze_arrivals")
    cols = [d for d in duck_rows(odd, "SELECT column_name FROM (DESCRIBE SELECT * FROM bronze_arrivals)")]
    names = [c[0] for c in cols]
    by_loc = {}
    for r in rows:
        rec = dict(zip(names, r))
        by_loc.setdefault(rec["location"], []).append(rec["lastSeen"] - rec["firstSeen"])
    for r in estimates.approx_duration_quantiles(spark, odd).collect():
        d = sorted(by_loc[r["location"]])
        n = len(d)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks, (r["location"], v)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_routes_bounds(spark, medium):
    counts = duck_rows(
        medium,
        "SELECT estDepartureAirport, estArrivalAirport, count(*) FROM bronze_departures "
        "WHERE estDepartureAirport <> '' AND estArrivalAirport <> '' GROUP BY 1, 2",
    )
    n = sum(c for _, _, c in counts)
    true = {(a, b): c for a, b, c in counts}
    got = {(r["origin"], r["destination"]): r["est_count"] for r in estimates.approx_heavy_routes(spark, medium).collect()}
    for route, c in true.items():
        if c >= 0.01 * n:
            assert route in got
    for route, est in got.items():
        assert true[route] >= 0.005 * n
        assert abs(est - true[route]) <= 0.005 * n


def test_sampled_estimate_within_bound(spark, medium):
    totals = dict(duck_rows(medium, "SELECT location, count(*) FROM bronze_arrivals GROUP BY 1"))
    f = 0.01
    rows = estimates.sampled_traffic_estimate(spark, medium, fraction=f, seed=3).collect()
    again = estimates.sampled_traffic_estimate(spark, medium, fraction=f, seed=3).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    for r in rows:
        t = totals[r["location"]]
        assert abs(r["estimate"] - t) <= 4 * math.sqrt(t * (1 - f) / f)


def _exact_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    sinks = out == 0
    m[:, ~sinks] /= out[~sinks]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (m @ r + r[sinks].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_iteration(spark, odd):
    edges = duck_rows(
        odd,
        f"WITH {traffic_sql.distinct_flights_cte('f', 'bronze_departures')} "
        "SELECT estDepartureAirport, estArrivalAirport, count(*) FROM f "
        "WHERE estDepartureAirport <> '' AND estArrivalAirport <> '' AND estDepartureAirport <> estArrivalAirport GROUP BY 1, 2",
    )
    want = _exact_pagerank(edges)
    got = {r["icao"]: r["rank"] for r in network.airport_network_rank(spark, odd).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_components_match_union_find(spark, odd):
    pairs = duck_rows(
        odd,
        "SELECT estDepartureAirport, estArrivalAirport FROM bronze_departures WHERE estDepartureAirport <> '' AND estArrivalAirport <> '' "
        "UNION ALL SELECT estDepartureAirport, estArrivalAirport FROM bronze_arrivals WHERE estDepartureAirport <> '' AND estArrivalAirport <> ''",
    )
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in pairs:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r["icao"]: (r["component"], r["component_size"]) for r in network.airport_connected_components(spark, odd).collect()}
    assert got == want


def test_components_of_long_chains_and_stars(spark):
    from tarmac.operators.graph import connected_components

    chain = [(i, i + 1) for i in range(1000, 1600)]
    star = [(5000, i) for i in range(3000, 3200)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (8, None)], "u long, v long")
    nodes = spark.createDataFrame([(i,) for pair in [*chain, *star] for i in pair] + [(7,), (8,)], "node long")
    got = {r.node: r.label for r in connected_components(edges, nodes).collect()}
    assert got == {**{i: 1000 for i in range(1000, 1601)}, **{i: 3000 for i in [*range(3000, 3200), 5000]}, 7: 7, 8: 8}
