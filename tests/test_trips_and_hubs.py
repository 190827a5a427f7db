"""Earliest trips, hub importance and grouped path searches, against plain searches on small made-up networks."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict, deque

import pytest

from flightlens.operators.centrality import betweenness
from flightlens.operators.trips import earliest_arrivals
from flightlens.plans import latest_flights, network_reports


def plain_arrivals(flights, start, connection):
    """Earliest due time and fewest legs per (day, place), by trying every trip."""
    best = {}
    for day in {f[0] for f in flights}:
        own = [f for f in flights if f[0] == day]
        todo = [(start, None, 0)]
        seen = set()
        while todo:
            place, ready, legs = todo.pop()
            for _, src, dst, leaves, due, _ in own:
                if src == place and dst != start and (ready is None or leaves >= ready + connection):
                    state = (dst, due, legs + 1)
                    if state not in seen and legs < 8:
                        seen.add(state)
                        todo.append(state)
                        best[day, dst] = min(best.get((day, dst), (due, legs + 1)), (due, legs + 1))
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_earliest_arrivals_match_trying_every_trip(spark, seed):
    rng = random.Random(seed)
    flights = []
    for i in range(120):
        src, dst = rng.sample("SABCDE", 2)
        leaves = rng.randrange(0, 1400, 10)
        flights.append((rng.randrange(3), src, dst, leaves, leaves + rng.randrange(30, 300, 10), i))
    df = spark.createDataFrame(flights, "day long, src string, dst string, leaves long, due long, leg int")
    found = earliest_arrivals(df, "S", 30).collect()
    assert {(r["day"], r["id"]): (r["due"], r["legs"]) for r in found} == plain_arrivals(flights, "S", 30)
    for r in found:
        trip = [flights[i] for i in r["flights"]]
        assert len(trip) == r["legs"] and trip[0][1] == "S" and trip[-1][2:5:2] == (r["id"], r["due"])
        assert all(a[2] == b[1] and b[3] >= a[4] + 30 for a, b in itertools.pairwise(trip))


def test_a_later_arrival_on_the_way_can_save_a_leg(spark):
    """B is reached at 90 over A or at 100 directly; both catch the flight to C at 200."""
    flights = [(0, "S", "A", 0, 30, 0), (0, "A", "B", 60, 90, 1), (0, "S", "B", 0, 100, 2), (0, "B", "C", 200, 260, 3)]
    df = spark.createDataFrame(flights, "day long, src string, dst string, leaves long, due long, leg int")
    found = {r["id"]: (r["due"], r["legs"], r["flights"]) for r in earliest_arrivals(df, "S", 30).collect()}
    assert found == {"A": (30, 1, [0]), "B": (90, 2, [0, 1]), "C": (260, 2, [2, 3])}


def test_trips_of_the_given_tables_can_be_flown(spark, sf0001):
    rows = latest_flights.earliest_trips(spark, sf0001).collect()
    assert rows and len({(r["trip_date"], r["airport"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["flights"][0]["Origin"] == "SFO" and r["flights"][-1]["Dest"] == r["airport"] != "SFO"
        assert len(r["flights"]) == r["legs"]
        assert all(0 <= (f["flight_date"] - r["trip_date"]).days <= 1 for f in r["flights"])


def plain_betweenness(nodes, edges):
    """Brandes' algorithm."""
    out, score = defaultdict(list), dict.fromkeys(nodes, 0.0)
    for a, b in edges:
        out[a].append(b)
    for s in nodes:
        hops, paths, before, order, todo = {s: 0}, defaultdict(float, {s: 1}), defaultdict(list), [], deque([s])
        while todo:
            v = todo.popleft()
            order.append(v)
            for w in out[v]:
                if w not in hops:
                    hops[w] = hops[v] + 1
                    todo.append(w)
                if hops[w] == hops[v] + 1:
                    paths[w] += paths[v]
                    before[w].append(v)
        share = defaultdict(float)
        for w in reversed(order):
            for v in before[w]:
                share[v] += paths[v] / paths[w] * (1 + share[w])
            if w != s:
                score[w] += share[w]
    return score


@pytest.mark.parametrize(("seed", "routes"), [(1, 25), (2, 60), (3, 1), (4, 0)])
def test_betweenness_matches_a_plain_search(spark, seed, routes):
    rng = random.Random(seed)
    nodes = [f"n{i}" for i in range(14)]
    edges = {tuple(rng.choices(nodes, k=2)) for _ in range(routes)}
    found = betweenness(spark.createDataFrame([(n,) for n in nodes], "id string"), spark.createDataFrame(list(edges), "src string, dst string"))
    expected = plain_betweenness(nodes, {(a, b) for a, b in edges if a != b})
    assert {r["id"]: pytest.approx(r["betweenness"]) for r in found.collect()} == expected


def test_betweenness_adds_up_to_the_stops_of_all_connections(spark, sf0001):
    hubs = network_reports.airport_betweenness(spark, sf0001).agg({"betweenness": "sum"}).first()[0]
    stops = network_reports.all_pairs_min_hops(spark, sf0001).selectExpr("sum(hops - 1)").first()[0]
    assert hubs == pytest.approx(stops)
