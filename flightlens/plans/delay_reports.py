"""The delay reports: mean delays by month, weekday, carrier, city pair and airport.

Each function reads the tables in ``folder`` and returns a lazy DataFrame.
Unless stated otherwise a report joins carriers exactly (unmatched rows drop),
parses delay text to whole minutes, averages *late* flights only (delay > 0)
and counts every delivered row, repeats and revisions included.

The ``*_SQL`` constants restate each report in SQL over the raw tables; tests
compare the Spark result with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.parse import hhmm_hour, month_name, weekday_name
from flightlens.operators import delays
from flightlens.operators.prepare import (
    EAST_COAST_AIRPORTS,
    carrier_flights,
    fill_missing_delays,
    join_carriers,
    join_city_pair,
    join_dest_airport,
    late,
    parse_delays,
)
from flightlens.plans.oracle_sql import CARRIER_FLIGHTS_CTE, month_label, parsed, weekday_label
from flightlens.sources.tables import load_tables


def _cf(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return carrier_flights(t.flights, t.carriers)


# --------------------------------------------------------------------------
# Monthly and weekly reports for one airport


def sfo_monthly_arr_delay(spark: SparkSession, folder: str, airport: str = "SFO") -> DataFrame:
    """Mean arrival delay of late arrivals bound for ``airport``, per calendar month."""
    return delays.monthly_mean_delay(_cf(spark, folder), airport, "ArrDelay", "TotalArrivalDelay")


SFO_MONTHLY_ARR_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT Month, {month_label('Month')} AS MonthName, avg(ArrDelay) AS TotalArrivalDelay
FROM cf WHERE Dest = 'SFO' AND ArrDelay > 0 GROUP BY Month
"""


def sfo_monthly_dep_delay(spark: SparkSession, folder: str, airport: str = "SFO") -> DataFrame:
    """Mean departure delay of late departures bound *for* ``airport``, per month.

    Flights are selected by destination, so this measures how late flights
    bound for the airport left their origins; ``sfo_monthly_dep_delay_leaving``
    selects by origin instead.
    """
    return delays.monthly_mean_delay(_cf(spark, folder), airport, "DepDelay", "AvgDepDelay")


SFO_MONTHLY_DEP_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT Month, {month_label('Month')} AS MonthName, avg(DepDelay) AS AvgDepDelay
FROM cf WHERE Dest = 'SFO' AND DepDelay > 0 GROUP BY Month
"""


def ord_monthly_dep_delay(spark: SparkSession, folder: str, airport: str = "ORD") -> DataFrame:
    """Mean departure delay of late departures bound for ``airport`` (Chicago), per month."""
    return delays.monthly_mean_delay(_cf(spark, folder), airport, "DepDelay", "AvgDepDelay")


ORD_MONTHLY_DEP_DELAY_SQL = SFO_MONTHLY_DEP_DELAY_SQL.replace("'SFO'", "'ORD'")


def sfo_monthly_dep_delay_leaving(spark: SparkSession, folder: str, airport: str = "SFO") -> DataFrame:
    """Mean departure delay of late departures *leaving* ``airport``, per month."""
    return delays.monthly_mean_delay(
        _cf(spark, folder), airport, "DepDelay", "AvgDepDelay", role="origin"
    )


SFO_MONTHLY_DEP_DELAY_LEAVING_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT Month, {month_label('Month')} AS MonthName, avg(DepDelay) AS AvgDepDelay
FROM cf WHERE Origin = 'SFO' AND DepDelay > 0 GROUP BY Month
"""


def sfo_weekday_arr_delay(spark: SparkSession, folder: str, airport: str = "SFO") -> DataFrame:
    """Mean arrival delay of late arrivals bound for ``airport``, per day of week."""
    return delays.weekday_mean_delay(_cf(spark, folder), airport, "ArrDelay", "AvgArrivalDelay")


SFO_WEEKDAY_ARR_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT DayOfWeek, {weekday_label('DayOfWeek')} AS WeekDay, avg(ArrDelay) AS AvgArrivalDelay
FROM cf WHERE Dest = 'SFO' AND ArrDelay > 0 GROUP BY DayOfWeek
"""


# --------------------------------------------------------------------------
# Carrier reports


def carrier_arr_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay of late arrivals per carrier, all airports and years."""
    return delays.carrier_mean_delay(_cf(spark, folder))


CARRIER_ARR_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT UniqueCarrier, AirlineName, avg(ArrDelay) AS AverageArrivalDelay
FROM cf WHERE ArrDelay > 0 GROUP BY UniqueCarrier, AirlineName ORDER BY UniqueCarrier
"""


def sfo_carrier_ranking(spark: SparkSession, folder: str, airport: str = "SFO") -> DataFrame:
    """Carriers bound for ``airport`` ranked by mean arrival delay, best first.

    The population is late *departures*; their arrival delays are averaged
    unfiltered, so early arrivals pull a mean down and NULL means rank first.
    """
    return delays.carrier_ranking(_cf(spark, folder), airport, population="DepDelay")


SFO_CARRIER_RANKING_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE},
agg AS (
  SELECT UniqueCarrier, AirlineName, avg(ArrDelay) AS AverageArrivalDelay
  FROM cf WHERE Dest = 'SFO' AND DepDelay > 0 GROUP BY UniqueCarrier, AirlineName)
SELECT CAST(row_number() OVER (ORDER BY AverageArrivalDelay ASC NULLS FIRST, UniqueCarrier) AS INTEGER)
         AS position, UniqueCarrier, AirlineName, AverageArrivalDelay
FROM agg
"""


def sfo_carrier_ranking_late_arrivals(spark: SparkSession, folder: str, airport: str = "SFO") -> DataFrame:
    """Carriers bound for ``airport`` ranked by mean delay of their late arrivals."""
    return delays.carrier_ranking(_cf(spark, folder), airport, population="ArrDelay")


SFO_CARRIER_RANKING_LATE_ARRIVALS_SQL = SFO_CARRIER_RANKING_SQL.replace(
    "DepDelay > 0", "ArrDelay > 0"
)


def sfo_carrier_ranking_zero_fill(spark: SparkSession, folder: str, airport: str = "SFO") -> DataFrame:
    """The ranking after missing delays are filled with zero before filtering.

    A NULL departure delay becomes 0 and so is never late; a NULL arrival
    delay of a late departure counts as an on-time arrival.
    """
    t = load_tables(spark, folder)
    cols = ["Year", "Month", "DayOfWeek", "UniqueCarrier", "Origin", "Dest", "ArrDelay", "DepDelay"]
    flights = fill_missing_delays(parse_delays(t.flights.select(*cols), ("ArrDelay", "DepDelay")))
    return delays.carrier_ranking(join_carriers(flights, t.carriers), airport, population="DepDelay")


SFO_CARRIER_RANKING_ZERO_FILL_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE},
agg AS (
  SELECT UniqueCarrier, AirlineName, avg(coalesce(ArrDelay, 0)) AS AverageArrivalDelay
  FROM cf WHERE Dest = 'SFO' AND coalesce(DepDelay, 0) > 0 GROUP BY UniqueCarrier, AirlineName)
SELECT CAST(row_number() OVER (ORDER BY AverageArrivalDelay ASC NULLS FIRST, UniqueCarrier) AS INTEGER)
         AS position, UniqueCarrier, AirlineName, AverageArrivalDelay
FROM agg
"""


def carrier_monthly_arr_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean late-arrival delay per carrier, year and month: a trend per airline."""
    return (
        _cf(spark, folder)
        .where(late("ArrDelay"))
        .groupBy("UniqueCarrier", "AirlineName", "Year", "Month")
        .agg(F.avg("ArrDelay").alias("avg_arr_delay"))
    )


CARRIER_MONTHLY_ARR_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT UniqueCarrier, AirlineName, Year, Month, avg(ArrDelay) AS avg_arr_delay
FROM cf WHERE ArrDelay > 0 GROUP BY UniqueCarrier, AirlineName, Year, Month
"""


def carrier_route_arr_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean late-arrival delay per carrier and directed route (Origin, Dest)."""
    return (
        _cf(spark, folder)
        .where(late("ArrDelay") & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("UniqueCarrier", "Origin", "Dest")
        .agg(F.avg("ArrDelay").alias("avg_arr_delay"))
    )


CARRIER_ROUTE_ARR_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT UniqueCarrier, Origin, Dest, avg(ArrDelay) AS avg_arr_delay
FROM cf WHERE ArrDelay > 0 AND Origin IS NOT NULL AND Dest IS NOT NULL
GROUP BY UniqueCarrier, Origin, Dest
"""


def cancellation_rate_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scheduled flights cancelled, per carrier, year and month."""
    t = load_tables(spark, folder)
    rows = join_carriers(t.flights.select("UniqueCarrier", "Year", "Month", "Cancelled"), t.carriers)
    return (
        rows.groupBy("UniqueCarrier", "Year", "Month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(F.col("Cancelled") == 1, 1)).alias("cancelled"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))
    )


CANCELLATION_RATE_BY_CARRIER_MONTH_SQL = """
SELECT f.UniqueCarrier, f.Year, f.Month, count(*) AS flights,
       count(*) FILTER (WHERE f.Cancelled = 1) AS cancelled,
       (count(*) FILTER (WHERE f.Cancelled = 1))::DOUBLE / count(*) AS cancel_rate
FROM flight_records f JOIN carrier_codes c ON f.UniqueCarrier = c.Code
GROUP BY f.UniqueCarrier, f.Year, f.Month
"""

# Cause columns and the names of their minute totals.
CAUSE_COLUMNS = (
    ("CarrierDelay", "carrier_min"),
    ("WeatherDelay", "weather_min"),
    ("NASDelay", "nas_min"),
    ("SecurityDelay", "security_min"),
    ("LateAircraftDelay", "late_aircraft_min"),
)


def delay_cause_minutes_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Total delay minutes per cause for each carrier, from the five cause columns.

    ``delayed_flights`` counts rows with at least one cause value.
    """
    t = load_tables(spark, folder)
    causes = [c for c, _ in CAUSE_COLUMNS]
    rows = join_carriers(parse_delays(t.flights.select("UniqueCarrier", *causes), causes), t.carriers)
    any_cause = F.coalesce(*[F.col(c) for c in causes]).isNotNull()
    return rows.groupBy("UniqueCarrier").agg(
        *[F.sum(F.col(c).cast("long")).alias(name) for c, name in CAUSE_COLUMNS],
        F.count(F.when(any_cause, 1)).alias("delayed_flights"),
    )


DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = f"""
WITH p AS (
  SELECT f.UniqueCarrier,
         {parsed('f.CarrierDelay')} AS c1, {parsed('f.WeatherDelay')} AS c2,
         {parsed('f.NASDelay')} AS c3, {parsed('f.SecurityDelay')} AS c4,
         {parsed('f.LateAircraftDelay')} AS c5
  FROM flight_records f JOIN carrier_codes c ON f.UniqueCarrier = c.Code)
SELECT UniqueCarrier, sum(c1)::BIGINT AS carrier_min, sum(c2)::BIGINT AS weather_min,
       sum(c3)::BIGINT AS nas_min, sum(c4)::BIGINT AS security_min,
       sum(c5)::BIGINT AS late_aircraft_min,
       count(*) FILTER (WHERE coalesce(c1, c2, c3, c4, c5) IS NOT NULL) AS delayed_flights
FROM p GROUP BY UniqueCarrier
"""


# --------------------------------------------------------------------------
# City pairs


def _city_flights(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    cf = carrier_flights(t.flights, t.carriers).select("AirlineName", "Origin", "Dest", "ArrDelay")
    return join_city_pair(cf, t.airports)


def city_joined_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with airline name and origin and destination cities (both ends listed)."""
    return _city_flights(spark, folder).select("AirlineName", "OriginCity", "DestCity", "ArrDelay")


CITY_JOINED_FLIGHTS_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT cf.AirlineName, a.city AS OriginCity, b.city AS DestCity, cf.ArrDelay
FROM cf JOIN airport_list a ON cf.Origin = a.iata JOIN airport_list b ON cf.Dest = b.iata
"""


def city_pair_arr_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean late-arrival delay per airline name and origin-city/destination-city pair."""
    return delays.city_pair_mean_delay(_city_flights(spark, folder))


CITY_PAIR_ARR_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT cf.AirlineName, a.city AS OriginCity, b.city AS DestCity, avg(cf.ArrDelay) AS AverageArrivalDelay
FROM cf JOIN airport_list a ON cf.Origin = a.iata JOIN airport_list b ON cf.Dest = b.iata
WHERE cf.ArrDelay > 0
GROUP BY cf.AirlineName, a.city, b.city
"""


def city_pair_best_five(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` airline/city-pair groups with the smallest mean late-arrival delay."""
    pairs = city_pair_arr_delay(spark, folder)
    return delays.smallest_k(
        pairs, "AverageArrivalDelay", ["AirlineName", "OriginCity", "DestCity"], k
    )


CITY_PAIR_BEST_FIVE_SQL = f"""
WITH g AS ({CITY_PAIR_ARR_DELAY_SQL})
SELECT CAST(row_number() OVER (ORDER BY AverageArrivalDelay ASC NULLS FIRST,
         AirlineName ASC NULLS FIRST, OriginCity ASC NULLS FIRST, DestCity ASC NULLS FIRST) AS INTEGER)
         AS position, AirlineName, OriginCity, DestCity, AverageArrivalDelay
FROM g
ORDER BY position LIMIT 5
"""


# --------------------------------------------------------------------------
# East Coast


def east_coast_dep_delay(
    spark: SparkSession, folder: str, airports: Sequence[str] = EAST_COAST_AIRPORTS
) -> DataFrame:
    """Mean departure delay of late departures bound for the East Coast set, per month."""
    return delays.monthly_mean_delay(
        _cf(spark, folder), airports, "DepDelay", "AverageDepDelay"
    ).orderBy("Month")


EAST_COAST_DEP_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT Month, {month_label('Month')} AS MonthName, avg(DepDelay) AS AverageDepDelay
FROM cf WHERE Dest IN ('ATL','BOS','BWI','DCA','IAD','JFK') AND DepDelay > 0
GROUP BY Month ORDER BY Month
"""


def east_coast_arr_delay(
    spark: SparkSession, folder: str, airports: Sequence[str] = EAST_COAST_AIRPORTS
) -> DataFrame:
    """Mean arrival delay of late arrivals bound for the East Coast set, per month."""
    return delays.monthly_mean_delay(
        _cf(spark, folder), airports, "ArrDelay", "AverageArrDelay"
    ).orderBy("Month")


EAST_COAST_ARR_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT Month, {month_label('Month')} AS MonthName, avg(ArrDelay) AS AverageArrDelay
FROM cf WHERE Dest IN ('ATL','BOS','BWI','DCA','IAD','JFK') AND ArrDelay > 0
GROUP BY Month ORDER BY Month
"""


def east_coast_best_month(
    spark: SparkSession, folder: str, airports: Sequence[str] = EAST_COAST_AIRPORTS
) -> DataFrame:
    """The month with the smallest mean arrival delay and the one with the smallest departure delay."""
    bound = _cf(spark, folder).where(F.col("Dest").isin(sorted(airports)))
    monthly = bound.groupBy("Month").agg(
        F.avg(F.when(late("ArrDelay"), F.col("ArrDelay"))).alias("arrival"),
        F.avg(F.when(late("DepDelay"), F.col("DepDelay"))).alias("departure"),
    )
    return delays.best_months(monthly, {"arrival": "arrival", "departure": "departure"})


EAST_COAST_BEST_MONTH_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE},
ec AS (SELECT * FROM cf WHERE Dest IN ('ATL','BOS','BWI','DCA','IAD','JFK')),
m AS (
  SELECT 'arrival' AS measure, Month, avg(ArrDelay) AS avg_delay FROM ec WHERE ArrDelay > 0 GROUP BY Month
  UNION ALL
  SELECT 'departure', Month, avg(DepDelay) FROM ec WHERE DepDelay > 0 GROUP BY Month),
r AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY avg_delay, Month) AS rn FROM m)
SELECT measure, Month, {month_label('Month')} AS MonthName, avg_delay FROM r WHERE rn = 1
"""


# --------------------------------------------------------------------------
# Flight views and labels


def carrier_joined_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with their carrier name: the join under every delay report."""
    return _cf(spark, folder)


CARRIER_JOINED_FLIGHTS_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT Year, Month, DayOfWeek, UniqueCarrier, Origin, Dest, ArrDelay, DepDelay, AirlineName FROM cf
"""


def calendar_labels(spark: SparkSession, folder: str) -> DataFrame:
    """English month and weekday labels for each (Month, DayOfWeek) pair found in flights."""
    t = load_tables(spark, folder)
    pairs = t.flights.select("Month", "DayOfWeek").distinct()
    return pairs.select(
        "Month",
        "DayOfWeek",
        month_name("Month").alias("MonthName"),
        weekday_name("DayOfWeek").alias("WeekDay"),
    )


CALENDAR_LABELS_SQL = f"""
SELECT Month, DayOfWeek, {month_label('Month')} AS MonthName, {weekday_label('DayOfWeek')} AS WeekDay
FROM (SELECT DISTINCT Month, DayOfWeek FROM flight_records)
"""


# --------------------------------------------------------------------------
# Every-airport and network-wide reports


def airport_monthly_arr_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean late-arrival delay per destination airport and calendar month."""
    return (
        _cf(spark, folder)
        .where(late("ArrDelay") & F.col("Dest").isNotNull())
        .groupBy("Dest", "Month")
        .agg(F.avg("ArrDelay").alias("avg_arr_delay"))
        .select("Dest", "Month", month_name("Month").alias("MonthName"), "avg_arr_delay")
    )


AIRPORT_MONTHLY_ARR_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT Dest, Month, {month_label('Month')} AS MonthName, avg(ArrDelay) AS avg_arr_delay
FROM cf WHERE ArrDelay > 0 AND Dest IS NOT NULL GROUP BY Dest, Month
"""


def airport_weekday_arr_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean late-arrival delay per destination airport and day of week."""
    return (
        _cf(spark, folder)
        .where(late("ArrDelay") & F.col("Dest").isNotNull())
        .groupBy("Dest", "DayOfWeek")
        .agg(F.avg("ArrDelay").alias("avg_arr_delay"))
        .select("Dest", "DayOfWeek", weekday_name("DayOfWeek").alias("WeekDay"), "avg_arr_delay")
    )


AIRPORT_WEEKDAY_ARR_DELAY_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT Dest, DayOfWeek, {weekday_label('DayOfWeek')} AS WeekDay, avg(ArrDelay) AS avg_arr_delay
FROM cf WHERE ArrDelay > 0 AND Dest IS NOT NULL GROUP BY Dest, DayOfWeek
"""


def year_month_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide mean late-arrival and late-departure delay per year and month.

    One pass: both means are conditional aggregates over the same groups.
    """
    return (
        _cf(spark, folder)
        .groupBy("Year", "Month")
        .agg(
            F.avg(F.when(late("ArrDelay"), F.col("ArrDelay"))).alias("avg_arr_delay"),
            F.avg(F.when(late("DepDelay"), F.col("DepDelay"))).alias("avg_dep_delay"),
        )
    )


YEAR_MONTH_DELAY_TREND_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT Year, Month, avg(ArrDelay) FILTER (WHERE ArrDelay > 0) AS avg_arr_delay,
       avg(DepDelay) FILTER (WHERE DepDelay > 0) AS avg_dep_delay
FROM cf GROUP BY Year, Month
"""


def departure_hour_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean late-departure delay per origin airport and scheduled departure hour."""
    t = load_tables(spark, folder)
    rows = parse_delays(t.flights.select("UniqueCarrier", "Origin", "CRSDepTime", "DepDelay"), ("DepDelay",))
    rows = join_carriers(rows, t.carriers)
    return (
        rows.where(late("DepDelay") & F.col("Origin").isNotNull())
        .groupBy("Origin", hhmm_hour("CRSDepTime").alias("hour"))
        .agg(F.avg("DepDelay").alias("avg_dep_delay"))
    )


DEPARTURE_HOUR_DELAY_SQL = f"""
WITH p AS (
  SELECT f.Origin, CAST((f.CRSDepTime // 100) % 24 AS INTEGER) AS hour, {parsed('f.DepDelay')} AS DepDelay
  FROM flight_records f JOIN carrier_codes c ON f.UniqueCarrier = c.Code)
SELECT Origin, hour, avg(DepDelay) AS avg_dep_delay
FROM p WHERE DepDelay > 0 AND Origin IS NOT NULL GROUP BY Origin, hour
"""


def airport_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed airport: mean late-departure delay leaving it, mean late-arrival delay reaching it.

    Flights are summed per route first, then per airport, and joined to the
    airport list last, so no flight row is shuffled by airport and the hub
    adds no skew.
    """
    t = load_tables(spark, folder)
    routes = carrier_flights(t.flights, t.carriers).groupBy("Origin", "Dest").agg(
        F.sum(F.when(late("DepDelay"), F.col("DepDelay"))).alias("dep_sum"),
        F.count_if(late("DepDelay")).alias("dep_n"),
        F.sum(F.when(late("ArrDelay"), F.col("ArrDelay"))).alias("arr_sum"),
        F.count_if(late("ArrDelay")).alias("arr_n"),
    )
    totals = delays.roll_up_ends(
        routes, {"dep_sum": "dep_sum", "dep_n": "dep_n"}, {"arr_sum": "arr_sum", "arr_n": "arr_n"}
    )
    return t.airports.select("iata", "city").join(totals, "iata", "left").select(
        "iata",
        "city",
        F.try_divide("dep_sum", "dep_n").alias("dep_avg"),
        F.try_divide("arr_sum", "arr_n").alias("arr_avg"),
    )


AIRPORT_DELAY_PROFILE_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE},
dep AS (SELECT Origin, avg(DepDelay) AS dep_avg FROM cf WHERE DepDelay > 0 GROUP BY Origin),
arr AS (SELECT Dest, avg(ArrDelay) AS arr_avg FROM cf WHERE ArrDelay > 0 GROUP BY Dest)
SELECT a.iata, a.city, dep.dep_avg, arr.arr_avg
FROM airport_list a LEFT JOIN dep ON a.iata = dep.Origin LEFT JOIN arr ON a.iata = arr.Dest
"""


def worst_routes_per_origin(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every origin, the ``k`` destinations with the largest mean late-arrival delay.

    Destinations must be listed airports (their city is reported); origins
    are not checked. Ranking is a window partitioned by origin.
    """
    t = load_tables(spark, folder)
    cf = carrier_flights(t.flights, t.carriers).select("Origin", "Dest", "ArrDelay")
    routes = (
        join_dest_airport(cf, t.airports)
        .where(late("ArrDelay") & F.col("Origin").isNotNull())
        .groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst"), "dstCity")
        .agg(F.avg("ArrDelay").alias("avg_arr_delay"))
    )
    ranked = delays.largest_k_per_group(routes, ["src"], "avg_arr_delay", ["dst"], k)
    return ranked.select("src", "rank", "dst", "dstCity", "avg_arr_delay")


WORST_ROUTES_PER_ORIGIN_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE},
g AS (
  SELECT cf.Origin AS src, cf.Dest AS dst, a.city AS dstCity, avg(cf.ArrDelay) AS avg_arr_delay
  FROM cf JOIN airport_list a ON cf.Dest = a.iata
  WHERE cf.ArrDelay > 0 AND cf.Origin IS NOT NULL
  GROUP BY cf.Origin, cf.Dest, a.city),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY src ORDER BY avg_arr_delay DESC, dst) AS INTEGER) AS rank
      FROM g)
SELECT src, rank, dst, dstCity, avg_arr_delay FROM r WHERE rank <= 10
"""


# --------------------------------------------------------------------------
# Punctuality and reliability


# Arrival at least this many minutes late counts as not on time.
ON_TIME_MINUTES = 15


def carrier_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and year: flown flights, the share on time (arrived < 15 minutes late), mean arrival delay.

    Flown flights are carrier-matched rows with a known arrival delay
    (cancelled and diverted flights have none). Early arrivals count as on
    time and pull the mean down.
    """
    cf = _cf(spark, folder).where(F.col("ArrDelay").isNotNull())
    return cf.groupBy("UniqueCarrier", "AirlineName", "Year").agg(
        F.count(F.lit(1)).alias("flown"),
        F.avg((F.col("ArrDelay") < ON_TIME_MINUTES).cast("double")).alias("on_time_rate"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
    )


CARRIER_ON_TIME_RATE_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE}
SELECT UniqueCarrier, AirlineName, Year, count(*) AS flown,
       avg(CASE WHEN ArrDelay < 15 THEN 1.0 ELSE 0.0 END) AS on_time_rate, avg(ArrDelay) AS avg_arr_delay
FROM cf WHERE ArrDelay IS NOT NULL GROUP BY UniqueCarrier, AirlineName, Year
"""


def route_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route: scheduled flights, cancelled, diverted and 15-minute-late shares.

    Every carrier-matched row with both airport codes present counts as
    scheduled; the late share is over flights with a known arrival delay.
    """
    t = load_tables(spark, folder)
    rows = parse_delays(
        t.flights.select("UniqueCarrier", "Origin", "Dest", "Cancelled", "Diverted", "ArrDelay"), ("ArrDelay",)
    )
    rows = join_carriers(rows, t.carriers).where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    return rows.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.avg((F.col("Cancelled") == 1).cast("double")).alias("cancelled_share"),
        F.avg((F.col("Diverted") == 1).cast("double")).alias("diverted_share"),
        F.avg((F.col("ArrDelay") >= ON_TIME_MINUTES).cast("double")).alias("late_share"),
    )


ROUTE_RELIABILITY_SQL = f"""
SELECT f.Origin, f.Dest, count(*) AS scheduled,
       avg(CASE WHEN f.Cancelled = 1 THEN 1.0 ELSE 0.0 END) AS cancelled_share,
       avg(CASE WHEN f.Diverted = 1 THEN 1.0 ELSE 0.0 END) AS diverted_share,
       avg(CASE WHEN {parsed('f.ArrDelay')} >= 15 THEN 1.0
                WHEN {parsed('f.ArrDelay')} IS NOT NULL THEN 0.0 END) AS late_share
FROM flight_records f JOIN carrier_codes c ON f.UniqueCarrier = c.Code
WHERE f.Origin IS NOT NULL AND f.Dest IS NOT NULL
GROUP BY f.Origin, f.Dest
"""


def airport_taxi_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed airport: mean taxi-out minutes of departures and mean taxi-in minutes of arrivals.

    Minutes are summed per route, then per airport, and joined to the airport list last.
    """
    t = load_tables(spark, folder)
    f = join_carriers(t.flights.select("UniqueCarrier", "Origin", "Dest", "TaxiIn", "TaxiOut"), t.carriers)
    routes = f.groupBy("Origin", "Dest").agg(
        F.sum("TaxiOut").alias("out_sum"), F.count("TaxiOut").alias("out_n"),
        F.sum("TaxiIn").alias("in_sum"), F.count("TaxiIn").alias("in_n"),
    )
    totals = delays.roll_up_ends(
        routes, {"out_sum": "out_sum", "departures_timed": "out_n"}, {"in_sum": "in_sum", "arrivals_timed": "in_n"}
    )
    return t.airports.select("iata", "city").join(totals, "iata", "left").select(
        "iata", "city",
        F.try_divide("out_sum", "departures_timed").alias("avg_taxi_out"),
        F.try_divide("in_sum", "arrivals_timed").alias("avg_taxi_in"),
        F.coalesce("departures_timed", F.lit(0)).alias("departures_timed"),
        F.coalesce("arrivals_timed", F.lit(0)).alias("arrivals_timed"),
    )


AIRPORT_TAXI_TIMES_SQL = """
WITH f AS (SELECT f.* FROM flight_records f JOIN carrier_codes c ON f.UniqueCarrier = c.Code),
o AS (SELECT Origin AS iata, avg(TaxiOut) AS avg_taxi_out, count(TaxiOut) AS departures_timed FROM f GROUP BY Origin),
i AS (SELECT Dest AS iata, avg(TaxiIn) AS avg_taxi_in, count(TaxiIn) AS arrivals_timed FROM f GROUP BY Dest)
SELECT a.iata, a.city, o.avg_taxi_out, i.avg_taxi_in,
       coalesce(o.departures_timed, 0) AS departures_timed, coalesce(i.arrivals_timed, 0) AS arrivals_timed
FROM airport_list a LEFT JOIN o ON a.iata = o.iata LEFT JOIN i ON a.iata = i.iata
"""


def udf_calendar_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar labels of every (Month, DayOfWeek) pair in flights, from the pandas UDFs.

    The UDF labels are computed after the distinct pairs are found, so the
    Python step sees one row per pair, not one per flight.
    """
    from flightlens.functions.label_udfs import month_name_udf, weekday_name_udf

    pairs = load_tables(spark, folder).flights.select("Month", "DayOfWeek").distinct()
    return pairs.select(
        "Month", "DayOfWeek", month_name_udf("Month").alias("MonthName"), weekday_name_udf("DayOfWeek").alias("WeekDay")
    )
