"""Reports on a few flights made up for these tests, with results worked out by hand."""

from __future__ import annotations

import pytest

from flightlens.plans import delay_reports as dr
from flightlens.plans import network_reports as nr
from flightlens.sources.tables import FlightTables

# Year, Month, DayOfWeek, UniqueCarrier, FlightNum, Origin, Dest, ArrDelay, DepDelay.
# Carrier XX and airport ZZZ are not listed.
FLIGHTS = """
2007,1,1,C0,1,ORD,SFO,10,20
2008,1,7,C0,1,ORD,SFO,30,-2
2008,1,1,C0,1,ORD,SFO,-16,4
2008,2,3,C0,1,ORD,SFO,NA,9
2008,2,3,C1,2,ORD,SFO,NA,15
2008,2,4,C1,2,ORD,SFO,0,0
2008,3,5,C1,3,SFO,ORD,40,50
2008,3,5,C1,4,SFO,JFK,8,6
2008,3,6,C1,5,SFO,LGA,12,NA
2008,3,6,C1,6,SFO,ZZZ,100,100
2008,1,1,XX,7,ORD,SFO,500,500
"""
AIRPORTS = {
    "SFO": "San Francisco", "ORD": "Chicago", "JFK": "New York", "LGA": "New York", "RNO": "Reno", "SJC": "San Jose",
}


def tables(spark, text: str) -> FlightTables:
    rows = [line.split(",") for line in text.split()]
    flights = spark.createDataFrame(
        [(int(y), int(m), int(d), c, int(n), *rest) for y, m, d, c, n, *rest in rows],
        "Year int, Month int, DayOfWeek int, UniqueCarrier string, FlightNum int, Origin string, Dest string, "
        "ArrDelay string, DepDelay string",
    )
    carriers = spark.createDataFrame([("C0", "Carrier C0"), ("C1", "Carrier C1")], "Code string, Description string")
    airports = spark.createDataFrame(
        [(code, code, city, "-") for code, city in AIRPORTS.items()], "iata string, airport string, city string, state string"
    )
    return FlightTables(flights, carriers, airports)


@pytest.mark.parametrize(
    "report, expected",
    [
        (dr.sfo_monthly_arr_delay, [(1, "Jan", 20.0)]),
        (dr.sfo_monthly_dep_delay, [(1, "Jan", 12.0), (2, "Feb", 12.0)]),
        (dr.ord_monthly_dep_delay, [(3, "Mar", 50.0)]),
        (dr.sfo_weekday_arr_delay, [(1, "Monday", 10.0), (7, "Sunday", 30.0)]),
        (dr.carrier_arr_delay, [("C0", "Carrier C0", 20.0), ("C1", "Carrier C1", 40.0)]),
        (dr.sfo_carrier_ranking, [(1, "C1", "Carrier C1", None), (2, "C0", "Carrier C0", -3.0)]),
        (dr.sfo_carrier_ranking_zero_fill, [(1, "C0", "Carrier C0", -2.0), (2, "C1", "Carrier C1", 0.0)]),
        (dr.sfo_carrier_ranking_late_arrivals, [(1, "C0", "Carrier C0", 20.0)]),
        (
            dr.city_pair_arr_delay,
            [
                ("Carrier C0", "Chicago", "San Francisco", 20.0),
                ("Carrier C1", "San Francisco", "Chicago", 40.0),
                ("Carrier C1", "San Francisco", "New York", 10.0),
            ],
        ),
        (dr.east_coast_dep_delay, [(3, "Mar", 6.0)]),
        (dr.east_coast_arr_delay, [(3, "Mar", 8.0)]),
    ],
)
def test_delay_report_values(spark, report, expected):
    assert sorted(map(tuple, report(spark, tables(spark, FLIGHTS)).collect())) == expected


def test_worst_routes_in_order(spark):
    found = nr.sfo_worst_routes(spark, tables(spark, FLIGHTS)).collect()
    assert [(r["dst"], r["avg_arr_delay"]) for r in found] == [("ORD", 40.0), ("LGA", 12.0), ("JFK", 8.0)]


def test_paths_and_their_preview_have_rows(spark):
    """Two services to SFO and one on to Reno give two paths of two hops."""
    flights = "2008,1,1,C0,1,ORD,SFO,0,0 2008,1,1,C1,2,ORD,SFO,0,0 2008,1,1,C0,3,SFO,RNO,0,0 2008,1,1,C0,4,SFO,SJC,0,0"
    given = tables(spark, flights)
    paths = nr.paths_ord_rno(spark, given).collect()
    assert [(r["hops"], list(r["airports"])) for r in paths] == [(2, ["ORD", "SFO", "RNO"])] * 2
    assert [r["position"] for r in nr.paths_ord_rno_preview(spark, given).collect()] == [1, 2]


def test_top_ranks_use_january_and_february_only(spark):
    winter = "2008,1,1,C0,1,ORD,SFO,0,0 2008,2,1,C0,2,SFO,JFK,0,0"
    ranks = lambda text: [tuple(r) for r in nr.airport_pagerank_top20(spark, tables(spark, text)).collect()]
    assert ranks(f"{winter} 2008,3,1,C0,3,JFK,ORD,0,0") == ranks(winter)
    assert ranks(f"{winter} 2008,2,1,C0,3,JFK,ORD,0,0") != ranks(winter)
