"""The delay reports written as Spark SQL over named views.

``register_views`` names the parsed flights, the carrier list and the
airport list as temporary views; the report statements then run as plain
Spark SQL with named parameters (no string formatting of values), and
Catalyst plans them exactly like the DataFrame versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.parse import MONTH_ABBREVIATIONS, WEEKDAY_NAMES
from flightlens.operators.prepare import normalize_flights
from flightlens.sources.tables import FlightTables, load_tables

# View names used by the statements below.
FLIGHTS_VIEW = "flights_parsed"
CARRIERS_VIEW = "carrier_names"
AIRPORTS_VIEW = "airport_names"

_MONTHS = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS)
_DAYS = ", ".join(f"'{d}'" for d in WEEKDAY_NAMES)

# Mean of a delay column over late flights bound for one airport, per calendar month.
MONTHLY_LATE_MEAN = f"""
SELECT f.Month,
       CASE WHEN f.Month BETWEEN 1 AND 12 THEN get(array({_MONTHS}), f.Month - 1) END AS MonthName,
       avg(CASE WHEN :measure = 'arr' THEN f.ArrDelay ELSE f.DepDelay END) AS mean_delay
FROM {FLIGHTS_VIEW} f JOIN {CARRIERS_VIEW} c ON f.UniqueCarrier = c.Code
WHERE f.Dest = :airport
  AND (CASE WHEN :measure = 'arr' THEN f.ArrDelay ELSE f.DepDelay END) > 0
GROUP BY f.Month
"""

# Mean arrival delay over late arrivals bound for one airport, per day of week.
WEEKDAY_LATE_MEAN = f"""
SELECT f.DayOfWeek,
       CASE WHEN f.DayOfWeek BETWEEN 1 AND 7 THEN get(array({_DAYS}), f.DayOfWeek - 1) END AS WeekDay,
       avg(f.ArrDelay) AS AvgArrivalDelay
FROM {FLIGHTS_VIEW} f JOIN {CARRIERS_VIEW} c ON f.UniqueCarrier = c.Code
WHERE f.Dest = :airport AND f.ArrDelay > 0
GROUP BY f.DayOfWeek
"""


def register_views(t: FlightTables) -> None:
    """Name the parsed flights and both lists as temporary views of their session."""
    normalize_flights(t.flights).createOrReplaceTempView(FLIGHTS_VIEW)
    t.carriers.createOrReplaceTempView(CARRIERS_VIEW)
    t.airports.createOrReplaceTempView(AIRPORTS_VIEW)


def monthly_late_mean_sql(spark: SparkSession, airport: str, measure: str, alias: str) -> DataFrame:
    """Run the monthly statement for ``airport`` and ``measure`` ('arr' or 'dep') over the views."""
    df = spark.sql(MONTHLY_LATE_MEAN, args={"airport": airport, "measure": measure})
    return df.withColumnRenamed("mean_delay", alias)


def sql_over_views(spark: SparkSession, folder: str, airport: str = "SFO") -> DataFrame:
    """Mean arrival delay of late arrivals bound for ``airport`` per month, written in Spark SQL."""
    register_views(load_tables(spark, folder))
    return monthly_late_mean_sql(spark, airport, "arr", "TotalArrivalDelay")


def weekday_sql_over_views(spark: SparkSession, folder: str, airport: str = "SFO") -> DataFrame:
    """Mean arrival delay of late arrivals bound for ``airport`` per weekday, written in Spark SQL."""
    register_views(load_tables(spark, folder))
    return spark.sql(WEEKDAY_LATE_MEAN, args={"airport": airport})
