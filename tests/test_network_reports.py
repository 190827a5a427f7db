"""Route-network reports over the real tables: SQL restatements and brute-force checks."""

from __future__ import annotations

import pytest

from flightlens.plans import network_reports as nr
from tests.conftest import assert_matches_sql, duck_rows

SQL_CASES = [
    (nr.airport_vertices, nr.AIRPORT_VERTICES_SQL),
    (nr.flight_edges, nr.FLIGHT_EDGES_SQL),
    (nr.service_edges, nr.SERVICE_EDGES_SQL),
    (nr.airport_degree_counts, nr.AIRPORT_DEGREE_COUNTS_SQL),
    (nr.sfo_worst_routes, nr.SFO_WORST_ROUTES_SQL),
    (nr.hop_distance_from_airport, nr.HOP_DISTANCE_FROM_AIRPORT_SQL),
    (nr.all_pairs_min_hops, nr.ALL_PAIRS_MIN_HOPS_SQL),
    (nr.weak_components_report, nr.WEAK_COMPONENTS_SQL),
    (nr.strong_components_report, nr.STRONG_COMPONENTS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_network_table_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql)


def _routes(folder):
    _, rows = duck_rows(
        folder,
        """SELECT DISTINCT f.Origin, f.Dest FROM flight_records f
           JOIN carrier_codes c ON f.UniqueCarrier = c.Code JOIN airport_list a ON f.Dest = a.iata
           WHERE f.Origin IN (SELECT iata FROM airport_list)""",
    )
    _, ids = duck_rows(folder, "SELECT iata FROM airport_list")
    adj = {}
    for s, d in rows:
        adj.setdefault(s, set()).add(d)
    return [i for (i,) in ids], adj


def _bfs(adj, src):
    dist = {src: 0}
    frontier = [src]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    return dist


def test_hops_match_brute_force(spark, sf001):
    ids, adj = _routes(sf001)
    got = {(r["airport"], r["hops"]) for r in nr.hop_distance_from_airport(spark, sf001).collect()}
    assert got == set(_bfs(adj, "SFO").items())
    pairs = {(r["src"], r["dst"]): r["hops"] for r in nr.all_pairs_min_hops(spark, sf001).collect()}
    want = {(s, t): d for s in ids for t, d in _bfs(adj, s).items() if s != t}
    assert pairs == want


def test_pagerank_sums_to_vertex_count(spark, sf001):
    ranks = nr.airport_pagerank_all(spark, sf001).collect()
    assert len(ranks) == 320
    assert sum(r["pagerank"] for r in ranks) == pytest.approx(320.0)
    top = nr.airport_pagerank_top20(spark, sf001).collect()
    assert len(top) == 20
    values = [r["pagerank"] for r in top]
    assert values == sorted(values, reverse=True)


def test_monthly_pagerank_each_month_sums_to_vertex_count(spark, sf001):
    rows = nr.monthly_pagerank(spark, sf001).collect()
    per_month = {}
    for r in rows:
        per_month[r["Month"]] = per_month.get(r["Month"], 0.0) + r["pagerank"]
    assert set(per_month) <= set(range(1, 13))
    for total in per_month.values():
        assert total == pytest.approx(320.0)


def test_components_match_brute_force(spark, sf001):
    ids, adj = _routes(sf001)
    reach = {x: set(_bfs(adj, x)) for x in ids}
    strong = {r["airport"]: r["component"] for r in nr.strong_components_report(spark, sf001).collect()}
    assert set(strong) == set(ids)
    for x in ids:
        assert strong[x] == min(u for u in ids if x in reach[u] and u in reach[x])
    und = {}
    for s, ds in adj.items():
        for d in ds:
            und.setdefault(s, set()).add(d)
            und.setdefault(d, set()).add(s)
    weak = {r["airport"]: r["component"] for r in nr.weak_components_report(spark, sf001).collect()}
    for x in ids:
        assert weak[x] == min(_bfs(und, x))


def _python_pagerank(vertices, weights, iterations=5, reset=0.15):
    out = {}
    for (s, d), w in weights.items():
        out[s] = out.get(s, 0.0) + w
    r = dict.fromkeys(vertices, 1.0)
    for _ in range(iterations):
        nr_ = dict.fromkeys(vertices, reset)
        for (s, d), w in weights.items():
            nr_[d] += (1 - reset) * r[s] * w / out[s]
        r = nr_
    total = sum(r.values())
    return {v: x * len(vertices) / total for v, x in r.items()}


def _flight_edges(folder):
    _, rows = duck_rows(
        folder,
        """SELECT f.Origin, f.Dest, f.Month, f.UniqueCarrier FROM flight_records f
           JOIN carrier_codes c ON f.UniqueCarrier = c.Code JOIN airport_list a ON f.Dest = a.iata
           WHERE f.Origin IN (SELECT iata FROM airport_list)""",
    )
    return rows


def test_pagerank_variants_match_power_iteration(spark, sf001):
    ids, _ = _routes(sf001)
    rows = _flight_edges(sf001)
    weights = {}
    for o, d, _, _ in rows:
        weights[(o, d)] = weights.get((o, d), 0) + 1
    want = _python_pagerank(ids, weights)
    got = {r["id"]: r["pagerank"] for r in nr.airport_pagerank_all(spark, sf001).collect()}
    for v in ids:
        assert got[v] == pytest.approx(want[v], rel=1e-9)

    monthly = {(r["Month"], r["airport"]): r["pagerank"] for r in nr.monthly_pagerank(spark, sf001).collect()}
    for m in (1, 7):
        w = {}
        for o, d, mm, _ in rows:
            if mm == m:
                w[(o, d)] = w.get((o, d), 0) + 1
        want_m = _python_pagerank(ids, w)
        for v in ids:
            assert monthly[(m, v)] == pytest.approx(want_m[v], rel=1e-9)

    per_carrier = {(r["UniqueCarrier"], r["airport"]): r["pagerank"] for r in nr.carrier_network_pagerank(spark, sf001).collect()}
    carrier = sorted({c for _, _, _, c in rows})[0]
    w = {}
    for o, d, _, c in rows:
        if c == carrier:
            w[(o, d)] = w.get((o, d), 0) + 1
    verts = sorted({x for k in w for x in k})
    want_c = _python_pagerank(verts, w)
    assert {a for (c, a) in per_carrier if c == carrier} == set(verts)
    for v in verts:
        assert per_carrier[(carrier, v)] == pytest.approx(want_c[v], rel=1e-9)


def test_rno_stl_paths_match_brute_force_at_sf01(spark):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.1")
    _, svc = duck_rows(
        folder,
        """SELECT DISTINCT f.Origin, f.Dest, f.UniqueCarrier, f.FlightNum FROM flight_records f
           JOIN carrier_codes c ON f.UniqueCarrier = c.Code JOIN airport_list a ON f.Dest = a.iata
           WHERE f.Origin IN (SELECT iata FROM airport_list) AND f.Dest <> 'SJC'""",
    )
    adj = {}
    by_route = {}
    for o, d, c, n in svc:
        adj.setdefault(o, set()).add(d)
        by_route.setdefault((o, d), []).append((c, n))
    dist = _bfs(adj, "RNO")
    want = []
    if "STL" in dist and dist["STL"] <= 10:
        hops = dist["STL"]

        def walk(node, seq, legs):
            if len(seq) - 1 == hops:
                if node == "STL":
                    want.append((hops, tuple(seq), tuple(legs)))
                return
            for nxt in adj.get(node, ()):
                for lab in by_route[(node, nxt)]:
                    walk(nxt, seq + [nxt], legs + [lab])

        walk("RNO", ["RNO"], [])
    got = [
        (r["hops"], tuple(r["airports"]), tuple((f["UniqueCarrier"], f["FlightNum"]) for f in r["flights"]))
        for r in nr.paths_rno_stl_avoid_sjc(spark, folder).collect()
    ]
    assert want
    assert sorted(got) == sorted(want)
