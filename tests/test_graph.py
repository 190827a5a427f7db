"""Graph operators on hand-checkable graphs and against brute-force versions."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from flightlens.operators.graph import (
    Graph,
    distinct_routes,
    fewest_hop_paths,
    hop_distances,
    pagerank,
    personalized_pagerank,
    strong_components,
    weak_components,
    weighted_routes,
)

# Vertices A..E; A->B twice (flights 1 and 2), A->C, B->C, C->A, C->D. D is a sink, E isolated.
SMALL_EDGES = [
    ("A", "B", "X1", 1),
    ("A", "B", "X1", 2),
    ("A", "C", "X1", 3),
    ("B", "C", "X1", 4),
    ("C", "A", "X1", 5),
    ("C", "D", "X1", 6),
]


@pytest.fixture(scope="module")
def small(spark):
    v = spark.createDataFrame([(x, f"{x} city") for x in "ABCDE"], "id string, city string")
    e = spark.createDataFrame(SMALL_EDGES, "src string, dst string, UniqueCarrier string, FlightNum int")
    return Graph(v, e)


def _paths(df):
    return sorted(
        (r["hops"], tuple(r["airports"]), tuple((f["UniqueCarrier"], f["FlightNum"]) for f in r["flights"]))
        for r in df.collect()
    )


def test_single_shortest_path(small):
    assert _paths(fewest_hop_paths(small, "A", "D", 3)) == [(2, ("A", "C", "D"), (("X1", 3), ("X1", 6)))]


def test_parallel_edges_give_separate_paths(small):
    got = _paths(fewest_hop_paths(small, "C", "B", 3))
    assert got == [
        (2, ("C", "A", "B"), (("X1", 5), ("X1", 1))),
        (2, ("C", "A", "B"), (("X1", 5), ("X1", 2))),
    ]


def test_edge_filter_applies_to_every_hop(small):
    got = _paths(fewest_hop_paths(small, "A", "D", 5, ~((F.col("src") == "A") & (F.col("dst") == "C"))))
    assert [p[1] for p in got] == [("A", "B", "C", "D")] * 2


def test_bound_unreachable_and_zero_hop(small):
    assert fewest_hop_paths(small, "A", "D", 1).count() == 0
    assert fewest_hop_paths(small, "D", "A", 5).count() == 0
    assert fewest_hop_paths(small, "A", "E", 5).count() == 0
    assert _paths(fewest_hop_paths(small, "A", "A", 3)) == [(0, ("A",), ())]
    assert fewest_hop_paths(small, "Q", "A", 3).count() == 0


def test_pagerank_known_values(small):
    ranks = pagerank(small.vertices.select("id"), weighted_routes(small.edges), 0.15, 5)
    got = {r["id"]: r["pagerank"] for r in ranks.collect()}
    expected = {
        "A": 1.086428836519,
        "B": 0.950353013002,
        "C": 1.534101244149,
        "D": 1.086428836519,
        "E": 0.342688069811,
    }
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    assert sum(got.values()) == pytest.approx(5.0)


# --------------------------------------------------------------------------
# Brute-force versions on random graphs the test builds


def _random_graph(seed: int, n: int = 12, m: int = 26):
    rnd = random.Random(seed)
    names = [f"V{i:02d}" for i in range(n)]
    edges = []
    for i in range(m):
        a, b = rnd.sample(names, 2)
        edges.append((a, b, rnd.choice(["C1", "C2"]), 100 + i % 5))
    # A repeated edge and an edge to a vertex that is not listed (an odd row).
    edges.append(edges[0])
    edges.append((names[0], "ZZZ", "C1", 1))
    return names, edges


def _adj(edges, names):
    ok = set(names)
    adj = {}
    for s, d, *_ in edges:
        if s in ok and d in ok:
            adj.setdefault(s, set()).add(d)
    return adj


def _bfs(adj, src):
    dist = {src: 0}
    frontier = [src]
    while frontier:
        nxt = []
        for u in frontier:
            for v in sorted(adj.get(u, ())):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    return dist


def _graph(spark, names, edges):
    v = spark.createDataFrame([(x,) for x in names], "id string")
    e = spark.createDataFrame(edges, "src string, dst string, UniqueCarrier string, FlightNum int")
    return Graph(v, e)


@pytest.mark.parametrize("seed", [1, 2, 5, 6])
def test_hops_and_components_match_brute_force(spark, seed):
    names, edges = _random_graph(seed)
    g = _graph(spark, names, edges)
    routes = distinct_routes(g.usable_edges())
    adj = _adj(edges, names)
    got = {(r["src"], r["id"]): r["hops"] for r in hop_distances(g.vertices, routes, g.vertices.select(F.col("id").alias("src"))).collect()}
    want = {(s, t): d for s in names for t, d in _bfs(adj, s).items()}
    assert got == want

    und = {}
    for s, ds in adj.items():
        for d in ds:
            und.setdefault(s, set()).add(d)
            und.setdefault(d, set()).add(s)
    weak = {r["id"]: r["component"] for r in weak_components(g.vertices, routes).collect()}
    for x in names:
        assert weak[x] == min(_bfs(und, x))
    strong = {r["id"]: r["component"] for r in strong_components(g.vertices, routes).collect()}
    reach = {x: set(_bfs(adj, x)) for x in names}
    for x in names:
        assert strong[x] == min(u for u in names if x in reach[u] and u in reach[x])


def _all_shortest(edges, names, s, t, bound, keep=lambda e: True):
    ok = set(names)
    usable = [e for e in edges if e[0] in ok and e[1] in ok and keep(e)]
    if s not in ok:
        return []
    if s == t:
        return [(0, (s,), ())]
    for h in range(1, bound + 1):
        found = []
        for legs in itertools.product(usable, repeat=h):
            if legs[0][0] != s or legs[-1][1] != t:
                continue
            if all(legs[i][1] == legs[i + 1][0] for i in range(h - 1)):
                seq = (s,) + tuple(l[1] for l in legs)
                found.append((h, seq, tuple((l[2], l[3]) for l in legs)))
        if found:
            return sorted(found)
    return []


@pytest.mark.parametrize("seed", [3, 4])
def test_paths_match_brute_force(spark, seed):
    names, edges = _random_graph(seed, n=8, m=16)
    dedup = sorted(set(edges))
    g = _graph(spark, names, dedup)
    for s, t in [(names[0], names[5]), (names[2], names[7]), (names[1], names[1])]:
        got = _paths(fewest_hop_paths(g, s, t, 4))
        assert got == _all_shortest(dedup, names, s, t, 4)


def test_personalized_pagerank_matches_power_iteration(spark):
    names, edges = _random_graph(7)
    g = _graph(spark, names, edges)
    usable = g.usable_edges()
    got = {r["id"]: r["score"] for r in personalized_pagerank(g.vertices, weighted_routes(usable), names[0], 0.15, 20).collect()}
    ok = set(names)
    w = {}
    for s, d, *_ in edges:
        if s in ok and d in ok:
            w[(s, d)] = w.get((s, d), 0) + 1
    out = {}
    for (s, d), x in w.items():
        out[s] = out.get(s, 0) + x
    r = {x: (1.0 if x == names[0] else 0.0) for x in names}
    for _ in range(20):
        nr = {x: (0.15 if x == names[0] else 0.0) for x in names}
        for (s, d), x in w.items():
            nr[d] += 0.85 * r[s] * x / out[s]
        r = nr
    for x in names:
        assert got[x] == pytest.approx(r[x], abs=1e-12)


def test_grouped_pagerank_equals_separate_runs(spark):
    names, edges = _random_graph(9)
    g = _graph(spark, names, edges)
    usable = g.usable_edges().withColumn("grp", (F.col("FlightNum") % 2).cast("int"))
    verts = g.vertices.select("id", F.explode(F.array(F.lit(0), F.lit(1))).alias("grp"))
    grouped = {(r["grp"], r["id"]): r["pagerank"] for r in pagerank(verts, weighted_routes(usable, ["grp"]), group=["grp"]).collect()}
    for k in (0, 1):
        one = pagerank(g.vertices, weighted_routes(usable.where(F.col("grp") == k)))
        for r in one.collect():
            assert grouped[(k, r["id"])] == pytest.approx(r["pagerank"], abs=1e-12)


def test_cheapest_paths_reach_the_end_of_a_long_chain(spark):
    """Many cheap legs beat one dear leg, however many there are."""
    from flightlens.operators.graph import least_cost_paths

    names = [f"v{i:02d}" for i in range(15)]
    vertices = spark.createDataFrame([(n,) for n in names], "id string")
    legs = [(a, b, 1.0) for a, b in zip(names, names[1:])] + [(names[0], names[-1], 100.0)]
    best = least_cost_paths(vertices, spark.createDataFrame(legs, "src string, dst string, cost double"), names[0])
    assert {r["id"]: (r["cost"], r["path"]) for r in best.collect()} == {
        n: (float(i), names[: i + 1]) for i, n in enumerate(names)
    }
