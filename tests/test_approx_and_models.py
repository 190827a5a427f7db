"""Approximate reports against exact answers, models against held-out baselines."""

from __future__ import annotations

import heapq

import pytest
from flightlens.plans import network_reports as nr

PARSE = "TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER)"


def test_least_delay_paths_match_dijkstra(spark, sf001):
    costs = {(r["src"], r["dst"]): r["cost"] for r in nr.route_expected_delay(nr.load_tables(spark, sf001)).collect()}
    adj = {}
    for (s, d), c in costs.items():
        adj.setdefault(s, []).append((d, c))
    dist = {"SFO": 0.0}
    heap = [(0.0, "SFO")]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, c in adj.get(u, ()):
            if d + c < dist.get(v, float("inf")):
                dist[v] = d + c
                heapq.heappush(heap, (d + c, v))
    got = {r["target"]: r for r in nr.least_delay_paths(spark, sf001).collect()}
    assert set(got) == set(dist) - {"SFO"}
    for t, r in got.items():
        assert r["total_expected_delay"] == pytest.approx(dist[t], rel=1e-12)
        legs = list(zip(r["airports"][:-1], r["airports"][1:]))
        assert sum(costs[leg] for leg in legs) == pytest.approx(dist[t], rel=1e-12)
