"""Operational reports in which each flight counts once, in its latest delivered version.

* ``carrier_month_restatements``: how monthly figures moved after publication;
* ``airport_day_against_normal``: an airport's day beside its own last four weeks;
* ``missed_connections``: planned connections that the delays broke;
* ``earliest_trips``: the earliest planned arrival at every airport, day by day.

The ``*_SQL`` constants restate each report in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.functions.parse import parse_int_text
from flightlens.operators.prepare import keep_listed_origin, late, parse_delays
from flightlens.operators.trips import earliest_arrivals
from flightlens.plans.curation import LATEST_VERSIONS_SQL, NATURAL_KEY, latest_versions
from flightlens.session import bounded_broadcast, stored
from flightlens.sources.tables import FlightTables, load_tables


def of_listed_carriers(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """The flights whose carrier is listed, each once however often the list names it."""
    codes = bounded_broadcast(carriers.select(F.col("Code").alias("_code")).distinct())
    return flights.join(codes, flights["UniqueCarrier"] == codes["_code"], "left_semi")


def latest_flights(t: FlightTables, *columns: str) -> DataFrame:
    """The latest version of each flight of a listed carrier: its key and ``columns``, with delays parsed."""
    latest = latest_versions(of_listed_carriers(t.flights, t.carriers), (*NATURAL_KEY, *columns))
    return parse_delays(latest, ("ArrDelay", "DepDelay"))


_LATEST_CTE = f"""
lv AS ({LATEST_VERSIONS_SQL}),
f AS (SELECT * FROM lv WHERE UniqueCarrier IN (SELECT Code FROM carrier_codes))"""


# --------------------------------------------------------------------------
# Restated months


def carrier_month_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and month: flights and mean late-arrival delay as published and as known now.

    A month is published when the second month after it begins (UTC), from the rows
    delivered until then. Both versions of a flight come from one aggregate per flight
    over narrow rows: delivery time, file and delay text decide which version is latest.
    """
    t = load_tables(spark, folder)
    delivered = F.date_from_unix_date(F.floor(F.unix_seconds("ingest_ts") / 86400).cast("int"))
    in_time = F.year(delivered) * 12 + F.month(delivered) < F.col("Year") * 12 + F.col("Month") + 2
    version = F.struct("ingest_ts", "source_file", "ArrDelay")
    flights = of_listed_carriers(t.flights, t.carriers).groupBy(*NATURAL_KEY).agg(
        F.max(version).alias("final"), F.max(F.when(in_time, version)).alias("published")
    )
    figures = flights.select(
        "UniqueCarrier",
        "Year",
        "Month",
        F.col("published").isNotNull().alias("was_published"),
        parse_int_text("published.ArrDelay").alias("published_delay"),
        parse_int_text("final.ArrDelay").alias("final_delay"),
    )
    return figures.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count_if("was_published").alias("published_flights"),
        F.count(F.lit(1)).alias("final_flights"),
        F.avg(F.when(late("published_delay"), F.col("published_delay"))).alias("published_avg_delay"),
        F.avg(F.when(late("final_delay"), F.col("final_delay"))).alias("final_avg_delay"),
    )


_PUBLISHED_ROWS = (
    "(SELECT * FROM flight_records "
    "WHERE epoch(ingest_ts) < epoch(make_date(Year, Month, 1) + INTERVAL 2 MONTH))"
)

CARRIER_MONTH_RESTATEMENTS_SQL = f"""
WITH {_LATEST_CTE},
p AS ({LATEST_VERSIONS_SQL.replace('FROM flight_records', f'FROM {_PUBLISHED_ROWS}')}),
published AS (
  SELECT UniqueCarrier, Year, Month, count(*) AS n, avg(ArrDelay) FILTER (WHERE ArrDelay > 0) AS mean
  FROM p GROUP BY ALL),
final AS (
  SELECT UniqueCarrier, Year, Month, count(*) AS n, avg(ArrDelay) FILTER (WHERE ArrDelay > 0) AS mean
  FROM f GROUP BY ALL)
SELECT UniqueCarrier, Year, Month, coalesce(published.n, 0) AS published_flights, final.n AS final_flights,
       published.mean AS published_avg_delay, final.mean AS final_avg_delay
FROM final LEFT JOIN published USING (UniqueCarrier, Year, Month)
"""


# --------------------------------------------------------------------------
# Unusual days


def airport_day_against_normal(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Each airport's departures per day beside the same figures over its ``days`` days before.

    Flights are first summed per airport and day; the window then runs over those sums,
    one row per day, and weighs every earlier flight the same.
    """
    flights = latest_flights(load_tables(spark, folder), "DepDelay", "Cancelled").where(F.col("Origin").isNotNull())
    daily = flights.groupBy("Origin", F.make_date("Year", "Month", "DayofMonth").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(late("DepDelay")).alias("late"),
        F.sum(F.when(late("DepDelay"), F.col("DepDelay"))).alias("minutes"),
    )
    before = Window.partitionBy("Origin").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    prior = lambda c: F.sum(c).over(before)
    return daily.select(
        "Origin",
        "flight_date",
        "flights",
        F.try_divide("cancelled", "flights").alias("cancel_share"),
        F.try_divide("minutes", "late").alias("avg_dep_delay"),
        F.try_divide(prior("cancelled"), prior("flights")).alias("prior_cancel_share"),
        F.try_divide(prior("minutes"), prior("late")).alias("prior_avg_dep_delay"),
    )


AIRPORT_DAY_AGAINST_NORMAL_SQL = f"""
WITH {_LATEST_CTE},
d AS (
  SELECT Origin, make_date(Year, Month, DayofMonth) AS flight_date, count(*) AS flights,
         count(*) FILTER (WHERE Cancelled = 1) AS cancelled, count(*) FILTER (WHERE DepDelay > 0) AS late,
         sum(DepDelay) FILTER (WHERE DepDelay > 0) AS minutes
  FROM f WHERE Origin IS NOT NULL GROUP BY ALL)
SELECT d.Origin, d.flight_date, d.flights, d.cancelled / d.flights AS cancel_share,
       d.minutes / nullif(d.late, 0) AS avg_dep_delay,
       sum(e.cancelled) / nullif(sum(e.flights), 0) AS prior_cancel_share,
       sum(e.minutes) / nullif(sum(e.late), 0) AS prior_avg_dep_delay
FROM d LEFT JOIN d e ON e.Origin = d.Origin AND d.flight_date - e.flight_date BETWEEN 1 AND 28
GROUP BY d.Origin, d.flight_date, d.flights, d.cancelled, d.minutes, d.late
"""


# --------------------------------------------------------------------------
# Missed connections


def _minute_of_day(c: str) -> Column:
    return F.floor(F.col(c) / 100) * 60 + F.col(c) % 100


def planned_times() -> tuple[Column, Column]:
    """When a flight leaves and when it is due, in minutes since 1970; due the next day if before its departure."""
    minute = F.unix_date(F.make_date("Year", "Month", "DayofMonth")).cast("long") * 1440
    overnight = F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), 1440).otherwise(0)
    return minute + _minute_of_day("CRSDepTime"), minute + _minute_of_day("CRSArrTime") + overnight


def missed_connections(spark: SparkSession, folder: str, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per connecting airport: planned connections, and how many the delays broke.

    A flight connects to the first flight to each other airport that leaves ``shortest`` to
    ``longest`` minutes after it is due. Seen from the onward flight, these are the arrivals
    due since the one before it on its route could last be reached. That span is at most
    ``longest - shortest`` minutes, so flights meet on airport and hour, each arrival meets at
    most one flight per route, and a hub's flights are spread over its hours.
    """
    leaves, due = planned_times()
    flights = latest_flights(load_tables(spark, folder), "CRSDepTime", "CRSArrTime", "ArrDelay", "DepDelay").select(
        "UniqueCarrier", "FlightNum", "Origin", "Dest", "ArrDelay", "DepDelay", leaves.alias("leaves"), due.alias("due")
    )
    flights = stored(flights, "connecting-flights")
    first = F.min(F.struct("UniqueCarrier", "FlightNum", "DepDelay"))
    onward = flights.where("Origin IS NOT NULL AND Dest IS NOT NULL").groupBy(
        F.col("Origin").alias("airport"), F.col("Dest").alias("onward_to"), "leaves"
    ).agg(first["DepDelay"].alias("onward_delay"))
    before = F.lag("leaves").over(Window.partitionBy("airport", "onward_to").orderBy("leaves"))
    earliest = F.greatest(F.col("leaves") - longest, before - shortest + 1)
    latest = F.col("leaves") - shortest
    onward = onward.select("*", earliest.alias("earliest"), latest.alias("latest")).withColumn(
        "hour", F.explode(F.sequence(F.floor(F.col("earliest") / 60), F.floor(F.col("latest") / 60)))
    )
    arrivals = flights.select(
        F.col("Dest").alias("airport"), F.floor(F.col("due") / 60).alias("hour"), "due", "ArrDelay",
        F.col("Origin").alias("came_from"),
    )
    planned = arrivals.join(onward, ["airport", "hour"]).where(
        F.col("due").between(F.col("earliest"), F.col("latest"))
        & ~F.col("onward_to").eqNullSafe(F.col("came_from"))
        & F.col("ArrDelay").isNotNull()
        & F.col("onward_delay").isNotNull()
    )
    broken = F.col("due") + F.col("ArrDelay") > F.col("leaves") + F.col("onward_delay")
    return planned.groupBy("airport").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(broken).alias("missed"),
        F.avg(broken.cast("double")).alias("missed_share"),
    )


MISSED_CONNECTIONS_SQL = f"""
WITH {_LATEST_CTE},
m AS (
  SELECT row_number() OVER () AS id, UniqueCarrier, FlightNum, Origin, Dest, ArrDelay, DepDelay,
         date_diff('day', DATE '1970-01-01', make_date(Year, Month, DayofMonth)) * 1440 AS day,
         CRSDepTime // 100 * 60 + CRSDepTime % 100 AS dep,
         CRSArrTime // 100 * 60 + CRSArrTime % 100 + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS arr
  FROM f),
c AS (
  SELECT a.Dest AS airport, a.ArrDelay, b.DepDelay, a.day + a.arr AS due, b.day + b.dep AS leaves
  FROM m a JOIN m b ON a.Dest = b.Origin AND b.day + b.dep - a.day - a.arr BETWEEN 30 AND 180
  WHERE b.Dest IS NOT NULL AND b.Dest IS DISTINCT FROM a.Origin
  QUALIFY row_number() OVER (PARTITION BY a.id, b.Dest ORDER BY b.day + b.dep, b.UniqueCarrier, b.FlightNum) = 1)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE due + ArrDelay > leaves + DepDelay) AS missed,
       count(*) FILTER (WHERE due + ArrDelay > leaves + DepDelay) / count(*) AS missed_share
FROM c WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL GROUP BY airport
"""


# --------------------------------------------------------------------------
# Earliest trips


def earliest_trips(spark: SparkSession, folder: str, start: str = "SFO", connection: int = 30, days: int = 2) -> DataFrame:
    """Per day and airport: the earliest planned arrival from ``start`` and the flights that get there.

    A trip for a day uses flights that leave within ``days`` days from then on, each at least
    ``connection`` minutes after the one before was due. Cancelled flights count, as they were planned.
    minutes are counted from the start of the day, by the clock; legs is the fewest flights due then.
    """
    t = load_tables(spark, folder)
    leaves, due = planned_times()
    leg = F.struct(F.make_date("Year", "Month", "DayofMonth").alias("flight_date"), "UniqueCarrier", "FlightNum", "Origin", "Dest")
    flights = latest_flights(t, "CRSDepTime", "CRSArrTime").select(
        F.col("Origin").alias("src"), F.col("Dest").alias("dst"), leaves.alias("leaves"), due.alias("due"), leg.alias("leg")
    )
    flights = keep_listed_origin(keep_listed_origin(flights, t.airports), t.airports, "dst")
    # Of flights that leave together on one route, only the first to arrive is ever of use.
    first = flights.groupBy("src", "dst", "leaves").agg(F.min(F.struct("due", "leg")).alias("f"))
    flights = stored(first.select("src", "dst", "leaves", "f.*"), "useful-flights")
    day = F.floor(F.col("leaves") / 1440)
    served = flights.where(F.col("src") == start).select(day.alias("day")).distinct()
    dated = flights.withColumn("day", F.explode(F.sequence(day - (days - 1), day)))
    dated = dated.join(bounded_broadcast(served), "day", "left_semi")
    found = earliest_arrivals(dated, start, connection)
    return found.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("trip_date"),
        F.col("id").alias("airport"),
        (F.col("due") - F.col("day") * 1440).cast("int").alias("minutes"),
        "legs",
        "flights",
    )
