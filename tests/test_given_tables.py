"""Reports on frames and CSV files, and rules that need hand-made flights."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightlens.plans import curation, delay_reports
from flightlens.sources.tables import FLIGHT_COLUMNS, FlightTables, load_tables, read_flight_records


def test_a_table_that_a_report_does_not_use_is_not_opened(spark, sf0001):
    def missing():
        raise AssertionError("not needed")

    given = load_tables(spark, sf0001)
    assert delay_reports.carrier_arr_delay(spark, FlightTables(given.flights, given.carriers, missing)).count() > 0


def _legs(spark, sf0001, legs):
    """Flights of one aircraft on one day: (departure time, origin, destination, arrival delay, departure delay)."""
    base = read_flight_records(spark, sf0001).limit(1)
    rows = None
    for number, (time, origin, dest, arr, dep) in enumerate(legs):
        changed = {
            "TailNum": F.lit("N1"), "UniqueCarrier": F.lit("AA"), "FlightNum": F.lit(number), "CRSDepTime": F.lit(time),
            "Origin": F.lit(origin), "Dest": F.lit(dest), "ArrDelay": F.lit(arr), "DepDelay": F.lit(dep),
            "Cancelled": F.lit(0),
        }
        row = base.withColumns(changed).select(*FLIGHT_COLUMNS)
        rows = row if rows is None else rows.unionByName(row)
    return rows


def test_only_connecting_legs_count_as_knock_on(spark, sf0001):
    flights = _legs(spark, sf0001, [(800, "SFO", "ORD", "30", "0"), (1200, "ORD", "JFK", "5", "20"), (1500, "SFO", "SEA", "0", "50")])
    carriers = spark.createDataFrame([("AA", "Made-up Air")], "Code string, Description string")
    found = curation.late_aircraft_knock_on(spark, FlightTables(flights, carriers, carriers)).collect()
    assert [tuple(r) for r in found] == [("AA", 1, 20.0, 0, None)]
