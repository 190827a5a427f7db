"""The route network: airports as vertices, flights or services as edges.

Graph edges come from flights that match a listed carrier and a listed
*destination* airport (the origin is not checked when edges are built; the
search and ranking algorithms then use only edges whose two ends are
airports). Two edge sets serve different questions:

* flight edges, one per delivered flight row: traffic-weighted PageRank;
* service edges, one per distinct (origin, destination, flight number,
  carrier): path searches, where parallel services give separate paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.operators import delays
from flightlens.operators.centrality import betweenness
from flightlens.operators.graph import (
    Graph,
    distinct_routes,
    fewest_hop_paths,
    hop_distances,
    least_cost_paths,
    pagerank,
    personalized_pagerank,
    strong_components,
    weak_components,
    weighted_routes,
)
from flightlens.operators.prepare import join_carriers, join_dest_airport, keep_listed_origin, late, parse_delays
from flightlens.plans.oracle_sql import parsed
from flightlens.session import cut_lineage
from flightlens.sources.tables import FlightTables, load_tables

EDGE_COLUMNS = ("src", "dst", "dstCity", "UniqueCarrier", "FlightNum", "Month", "ArrDelay", "DepDelay")


def matched_flights(t: FlightTables, year: int | None = None) -> DataFrame:
    """Flights joined to a listed carrier and a listed destination (with its city).

    ``year`` restricts the rows to one Year; the filter reaches the scan.
    """
    f = t.flights
    if year is not None:
        f = f.where(F.col("Year") == F.lit(year))
    f = parse_delays(
        f.select("Year", "Month", "UniqueCarrier", "FlightNum", "Origin", "Dest", "ArrDelay", "DepDelay"),
        ("ArrDelay", "DepDelay"),
    )
    return join_dest_airport(join_carriers(f, t.carriers), t.airports, "dstCity")


def flight_edge_frame(t: FlightTables, year: int | None = None) -> DataFrame:
    """One edge per matched flight: ``src, dst, dstCity, UniqueCarrier, FlightNum, Month, ArrDelay, DepDelay``."""
    m = matched_flights(t, year)
    return m.select(F.col("Origin").alias("src"), F.col("Dest").alias("dst"), *EDGE_COLUMNS[2:])


def service_edge_frame(t: FlightTables, year: int | None = None) -> DataFrame:
    """One edge per distinct service ``(src, dst, FlightNum, UniqueCarrier)``."""
    return flight_edge_frame(t, year).select("src", "dst", "FlightNum", "UniqueCarrier").distinct()


def route_frame(t: FlightTables, year: int | None = None) -> DataFrame:
    """Distinct directed routes ``(src, dst)`` whose two ends are listed airports."""
    edges = keep_listed_origin(flight_edge_frame(t, year).select("src", "dst"), t.airports)
    return distinct_routes(edges)


def vertex_frame(t: FlightTables) -> DataFrame:
    """Vertices for the searches and rankings: every listed airport (``id``, ``city``)."""
    return t.airports.select(F.col("iata").alias("id"), "city").distinct()


# --------------------------------------------------------------------------
# Vertex and edge tables


def airport_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """The airport vertex table: every listed airport once, ``iata`` renamed ``id``."""
    t = load_tables(spark, folder)
    return t.airports.select(F.col("iata").alias("id"), "airport", "state", "city").distinct()


AIRPORT_VERTICES_SQL = "SELECT DISTINCT iata AS id, airport, state, city FROM airport_list"

_MATCHED_CTE = f"""
m AS (
  SELECT f.Origin AS src, f.Dest AS dst, a.city AS dstCity, f.UniqueCarrier, f.FlightNum, f.Month,
         {parsed('f.ArrDelay')} AS ArrDelay, {parsed('f.DepDelay')} AS DepDelay
  FROM flight_records f JOIN carrier_codes c ON f.UniqueCarrier = c.Code
  JOIN airport_list a ON f.Dest = a.iata)"""


def flight_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One graph edge per matched flight row, with the destination city; repeats stay."""
    return flight_edge_frame(load_tables(spark, folder))


FLIGHT_EDGES_SQL = f"WITH {_MATCHED_CTE} SELECT * FROM m"


def service_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct flight services of the route graph."""
    return service_edge_frame(load_tables(spark, folder))


SERVICE_EDGES_SQL = f"WITH {_MATCHED_CTE} SELECT DISTINCT src, dst, FlightNum, UniqueCarrier FROM m"


def airport_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed airport: routes, services and flights out and in (zero when none).

    Flights are counted per service, services per route, and routes per airport, so the
    flights are read once and no distinct count is needed.
    """
    t = load_tables(spark, folder)
    e = keep_listed_origin(flight_edge_frame(t).select("src", "dst", "FlightNum", "UniqueCarrier"), t.airports)
    services = e.groupBy("src", "dst", "FlightNum", "UniqueCarrier").agg(F.count(F.lit(1)).alias("flights"))
    routes = services.groupBy("src", "dst").agg(
        F.lit(1).alias("routes"), F.count("FlightNum").alias("services"), F.sum("flights").alias("flights")
    )
    counted = ("routes", "services", "flights")
    totals = delays.roll_up_ends(
        routes, {f"out_{c}": c for c in counted}, {f"in_{c}": c for c in counted}, ("src", "dst")
    )
    joined = t.airports.select("iata").join(totals, "iata", "left")
    counts = ["out_routes", "in_routes", "out_services", "in_services", "out_flights", "in_flights"]
    return joined.select(
        F.col("iata").alias("airport"), *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


AIRPORT_DEGREE_COUNTS_SQL = f"""
WITH {_MATCHED_CTE},
e AS (SELECT * FROM m WHERE src IN (SELECT iata FROM airport_list)),
o AS (SELECT src AS airport, count(DISTINCT dst) AS out_routes,
             count(DISTINCT (dst, FlightNum, UniqueCarrier)) AS out_services, count(*) AS out_flights
      FROM e GROUP BY src),
i AS (SELECT dst AS airport, count(DISTINCT src) AS in_routes,
             count(DISTINCT (src, FlightNum, UniqueCarrier)) AS in_services, count(*) AS in_flights
      FROM e GROUP BY dst)
SELECT a.iata AS airport, coalesce(out_routes, 0) AS out_routes, coalesce(in_routes, 0) AS in_routes,
       coalesce(out_services, 0) AS out_services, coalesce(in_services, 0) AS in_services,
       coalesce(out_flights, 0) AS out_flights, coalesce(in_flights, 0) AS in_flights
FROM airport_list a LEFT JOIN o ON a.iata = o.airport LEFT JOIN i ON a.iata = i.airport
"""


# --------------------------------------------------------------------------
# Worst routes


def network_cube(t: FlightTables, year: int | None = None) -> DataFrame:
    """Flight edges aggregated per service and month: one scan serves every network report.

    Rows are ``(src, dst, dstCity, UniqueCarrier, FlightNum, Month)`` with
    ``flights`` (edge count), and ``arr_sum`` / ``arr_n`` over late arrivals.
    Its size is bounded by services x months, not by flight volume.
    """
    late_arr = late("ArrDelay")
    return flight_edge_frame(t, year).groupBy(
        "src", "dst", "dstCity", "UniqueCarrier", "FlightNum", "Month"
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.when(late_arr, F.col("ArrDelay"))).cast("long").alias("arr_sum"),
        F.count(F.when(late_arr, 1)).alias("arr_n"),
    )


def worst_routes_in(cube: DataFrame, origin: str = "SFO", k: int = 10) -> DataFrame:
    """From a network cube: the ``k`` routes out of ``origin`` with the largest mean late-arrival delay."""
    agg = (
        cube.where((F.col("src") == F.lit(origin)) & (F.col("arr_n") > 0))
        .groupBy("src", "dst", "dstCity")
        .agg((F.sum("arr_sum").cast("double") / F.sum("arr_n")).alias("avg_arr_delay"))
    )
    return delays.largest_k(agg, "avg_arr_delay", ["dst"], k)


def worst_routes_from(t: FlightTables, origin: str = "SFO", k: int = 10, year: int | None = None) -> DataFrame:
    """The ``k`` routes out of ``origin`` with the largest mean late-arrival delay."""
    flights = flight_edge_frame(t, year).where((F.col("src") == F.lit(origin)) & late("ArrDelay"))
    routes = flights.groupBy("src", "dst", "dstCity").agg(F.avg("ArrDelay").alias("avg_arr_delay"))
    return delays.largest_k(routes, "avg_arr_delay", ["dst"], k)


def sfo_worst_routes(spark: SparkSession, folder: str, origin: str = "SFO", k: int = 10) -> DataFrame:
    """The ten routes out of SFO with the largest mean arrival delay among late arrivals."""
    return worst_routes_from(load_tables(spark, folder), origin, k)


SFO_WORST_ROUTES_SQL = f"""
WITH {_MATCHED_CTE}
SELECT src, dst, dstCity, avg(ArrDelay) AS avg_arr_delay
FROM m WHERE src = 'SFO' AND ArrDelay > 0
GROUP BY src, dst, dstCity ORDER BY avg_arr_delay DESC, dst LIMIT 10
"""


# --------------------------------------------------------------------------
# Path searches


def service_paths(
    t: FlightTables,
    source: str,
    target: str,
    max_hops: int,
    edge_filter=None,
    year: int | None = None,
) -> DataFrame:
    """Every fewest-hop service path from ``source`` to ``target`` within ``max_hops``."""
    graph = Graph(vertex_frame(t), service_edge_frame(t, year))
    return fewest_hop_paths(graph, source, target, max_hops, edge_filter)


def paths_ord_rno(
    spark: SparkSession, folder: str, source: str = "ORD", target: str = "RNO", max_hops: int = 3
) -> DataFrame:
    """All fewest-hop flight-service paths from ORD to RNO within three hops."""
    return service_paths(load_tables(spark, folder), source, target, max_hops)


def paths_ord_rno_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A repeatable preview: the first ``n`` ORD to RNO paths in (airports, flights) order."""
    paths = paths_ord_rno(spark, folder)
    first = paths.orderBy("airports", "flights").limit(n)
    w = Window.orderBy("airports", "flights")
    return first.select(F.row_number().over(w).alias("position"), "hops", "airports", "flights")


def paths_rno_stl_avoid_sjc(
    spark: SparkSession,
    folder: str,
    source: str = "RNO",
    target: str = "STL",
    avoid: str = "SJC",
    max_hops: int = 10,
) -> DataFrame:
    """All fewest-hop service paths from RNO to STL within ten hops, never landing at SJC."""
    return service_paths(load_tables(spark, folder), source, target, max_hops, F.col("dst") != F.lit(avoid))


# --------------------------------------------------------------------------
# Hops and components on the distinct route graph


def hop_distance_from_airport(spark: SparkSession, folder: str, source: str = "SFO") -> DataFrame:
    """Fewest hops from ``source`` to every airport it reaches (itself at 0)."""
    t = load_tables(spark, folder)
    src = t.airports.where(F.col("iata") == F.lit(source)).select(F.col("iata").alias("src"))
    d = hop_distances(vertex_frame(t), route_frame(t), src)
    return d.select(F.col("id").alias("airport"), F.col("hops").cast("int"))


def all_pairs_min_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest hops for every ordered pair of distinct airports where the second is reachable."""
    t = load_tables(spark, folder)
    v = vertex_frame(t)
    d = hop_distances(v, route_frame(t), v.select(F.col("id").alias("src")))
    return d.where(F.col("src") != F.col("id")).select("src", F.col("id").alias("dst"), F.col("hops").cast("int"))


def airport_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the network's fewest-hop connections run through each listed airport; 0 if none do."""
    t = load_tables(spark, folder)
    return betweenness(vertex_frame(t), route_frame(t)).select(F.col("id").alias("airport"), "betweenness")


def weak_components_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected parts of the route graph, named by their smallest airport code."""
    t = load_tables(spark, folder)
    c = weak_components(vertex_frame(t).select("id"), route_frame(t))
    return c.select(F.col("id").alias("airport"), "component")


def strong_components_report(spark: SparkSession, folder: str) -> DataFrame:
    """Strongly connected parts of the route graph, named by their smallest airport code."""
    t = load_tables(spark, folder)
    c = strong_components(vertex_frame(t).select("id"), route_frame(t))
    return c.select(F.col("id").alias("airport"), "component")


# --------------------------------------------------------------------------
# PageRank


def _ranked_edges(t: FlightTables, year: int | None = None) -> DataFrame:
    """Flight edges whose origin is also a listed airport."""
    return keep_listed_origin(flight_edge_frame(t, year), t.airports)


def pagerank_in(cube: DataFrame, t: FlightTables, months_before: int | None = None) -> DataFrame:
    """Traffic-weighted PageRank of every listed airport from a network cube: ``id, city, pagerank``.

    Edges whose origin is not a listed airport are left out; the weight of a
    route is its flight count.
    """
    e = keep_listed_origin(cube, t.airports)
    if months_before is not None:
        e = e.where(F.col("Month") < F.lit(months_before))
    weighted = e.groupBy("src", "dst").agg(F.sum("flights").cast("double").alias("weight"))
    v = vertex_frame(t)
    ranks = pagerank(v.select("id"), weighted, reset=0.15, iterations=5)
    return v.join(ranks, "id").select("id", "city", "pagerank")


def airport_pagerank(t: FlightTables, months_before: int | None = None, year: int | None = None) -> DataFrame:
    """Traffic-weighted PageRank of every listed airport: ``id, city, pagerank``."""
    return pagerank_in(network_cube(t, year), t, months_before)


def top_pagerank(ranks: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest ranks, ties by id; ranks are compared at 1e-9 so float noise cannot reorder ties."""
    return ranks.orderBy(F.round("pagerank", 9).desc(), F.col("id").asc()).limit(k)


def airport_pagerank_top20(
    spark: SparkSession, folder: str, k: int = 20, months_before: int = 3, year: int | None = None
) -> DataFrame:
    """Twenty airports with the highest traffic-weighted PageRank over January and February, of one year or all."""
    return top_pagerank(airport_pagerank(load_tables(spark, folder), months_before, year), k)


def airport_pagerank_all(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-weighted PageRank of every listed airport over all flights."""
    return airport_pagerank(load_tables(spark, folder))


def monthly_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-weighted PageRank per calendar month (years pooled), all listed airports each month.

    One PageRank per month runs in the same jobs (the month is a group key).
    Each month's vertex set is the airport list, built by expanding every
    airport into the twelve months and keeping the months that have edges.
    """
    t = load_tables(spark, folder)
    routes = cut_lineage(weighted_routes(_ranked_edges(t), ["Month"]))
    months = routes.select("Month").distinct()
    v = vertex_frame(t).select("id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("Month"))
    v = v.join(months, "Month", "left_semi")
    ranks = pagerank(v, routes, group=["Month"])
    return ranks.select("Month", F.col("id").alias("airport"), "pagerank")


def personalized_pagerank_report(
    spark: SparkSession, folder: str, source: str = "SFO", reset: float = 0.15, iterations: int = 20
) -> DataFrame:
    """PageRank restarting at ``source``: how strongly traffic from it flows to each airport."""
    t = load_tables(spark, folder)
    scores = personalized_pagerank(
        vertex_frame(t).select("id"), weighted_routes(_ranked_edges(t)), source, reset, iterations
    )
    return scores.select(F.col("id").alias("airport"), "score")


def carrier_network_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-weighted PageRank within each carrier's own network.

    A carrier's vertices are the airports at either end of its edges.
    """
    t = load_tables(spark, folder)
    routes = cut_lineage(weighted_routes(_ranked_edges(t), ["UniqueCarrier"]))
    v = routes.select("UniqueCarrier", F.explode(F.array("src", "dst")).alias("id")).distinct()
    ranks = pagerank(v, routes, group=["UniqueCarrier"])
    return ranks.select("UniqueCarrier", F.col("id").alias("airport"), "pagerank")


# --------------------------------------------------------------------------
# Least expected delay


def route_expected_delay(t: FlightTables, year: int | None = None) -> DataFrame:
    """Expected arrival delay per route: mean of ``max(ArrDelay, 0)`` over flights with a known delay.

    Early arrivals count as zero delay, so every route cost is non-negative.
    Routes are those of the route graph (both ends listed airports).
    """
    e = _ranked_edges(t, year).where(F.col("ArrDelay").isNotNull())
    return e.groupBy("src", "dst").agg(
        F.avg(F.greatest(F.col("ArrDelay"), F.lit(0))).alias("cost"), F.count(F.lit(1)).alias("flights")
    )


def least_delay_paths(
    spark: SparkSession, folder: str, source: str = "SFO", target: str | None = None
) -> DataFrame:
    """Connections from ``source`` with the smallest total expected arrival delay.

    For each reachable airport (or only ``target``), the cheapest chain of
    routes, where a route's cost is its expected arrival delay in minutes.
    Columns: source, target, hops, airports, total_expected_delay.
    """
    t = load_tables(spark, folder)
    best = least_cost_paths(vertex_frame(t), route_expected_delay(t), source)
    best = best.where(F.col("id") != F.lit(source))
    if target is not None:
        best = best.where(F.col("id") == F.lit(target))
    return best.select(
        F.lit(source).alias("source"),
        F.col("id").alias("target"),
        F.col("hops").cast("int").alias("hops"),
        F.col("path").alias("airports"),
        F.col("cost").alias("total_expected_delay"),
    )


# --------------------------------------------------------------------------
# SQL restatements of the hop and component reports (recursive CTEs)

_ROUTES_CTE = """
routes AS (
  SELECT DISTINCT f.Origin AS src, f.Dest AS dst
  FROM flight_records f JOIN carrier_codes c ON f.UniqueCarrier = c.Code
  JOIN airport_list a ON f.Dest = a.iata
  WHERE f.Origin IN (SELECT iata FROM airport_list))"""

# Walks of every length up to the airport count; the shortest one per pair is the hop distance.
_WALKS_CTE = """
walks(src, node, hops) AS (
  SELECT iata, iata, 0 FROM airport_list
  UNION
  SELECT w.src, r.dst, w.hops + 1 FROM walks w JOIN routes r ON w.node = r.src
  WHERE w.hops < (SELECT count(*) FROM airport_list))"""

ALL_PAIRS_MIN_HOPS_SQL = f"""
WITH RECURSIVE {_ROUTES_CTE}, {_WALKS_CTE}
SELECT src, node AS dst, CAST(min(hops) AS INTEGER) AS hops FROM walks WHERE src <> node GROUP BY src, node
"""

HOP_DISTANCE_FROM_AIRPORT_SQL = f"""
WITH RECURSIVE {_ROUTES_CTE}, {_WALKS_CTE}
SELECT node AS airport, CAST(min(hops) AS INTEGER) AS hops FROM walks WHERE src = 'SFO' GROUP BY node
"""

WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_ROUTES_CTE},
both_ways AS (SELECT src, dst FROM routes UNION SELECT dst, src FROM routes),
reach(src, node) AS (
  SELECT iata, iata FROM airport_list
  UNION
  SELECT r.src, b.dst FROM reach r JOIN both_ways b ON r.node = b.src)
SELECT node AS airport, min(src) AS component FROM reach GROUP BY node
"""

STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {_ROUTES_CTE},
reach(src, node) AS (
  SELECT iata, iata FROM airport_list
  UNION
  SELECT r.src, e.dst FROM reach r JOIN routes e ON r.node = e.src)
SELECT a.node AS airport, min(a.src) AS component
FROM reach a JOIN reach b ON a.src = b.node AND a.node = b.src
GROUP BY a.node
"""
