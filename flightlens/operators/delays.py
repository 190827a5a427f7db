"""Mean-delay reports over the carrier-joined flight view.

Every mean is over *late* flights only (delay strictly positive) unless a
function says otherwise. Aggregations are plain ``groupBy().agg(avg)``: Spark
runs a partial aggregate before the shuffle, so a hub airport holding a tenth
of all rows, or one carrier holding a third, adds no skew to the exchange.
Labels are attached after aggregation so they are computed once per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.parse import month_name, weekday_name
from flightlens.operators.prepare import late


def _at_airport(cf: DataFrame, airport: str | Sequence[str], role: str) -> DataFrame:
    col = {"dest": "Dest", "origin": "Origin"}[role]
    if isinstance(airport, str):
        return cf.where(F.col(col) == F.lit(airport))
    return cf.where(F.col(col).isin(sorted(airport)))


def monthly_mean_delay(
    cf: DataFrame,
    airport: str | Sequence[str],
    measure: str,
    alias: str,
    role: str = "dest",
) -> DataFrame:
    """Per calendar month (years pooled), the mean ``measure`` of late flights at ``airport``.

    ``role='dest'`` keeps flights bound for the airport (the default, also for
    departure delay); ``role='origin'`` keeps flights leaving it. ``airport``
    may be one code or a set of codes. Columns: Month, MonthName, <alias>.
    """
    rows = _at_airport(cf, airport, role).where(late(measure))
    agg = rows.groupBy("Month").agg(F.avg(measure).alias(alias))
    return agg.select("Month", month_name("Month").alias("MonthName"), alias)


def weekday_mean_delay(
    cf: DataFrame, airport: str, measure: str, alias: str, role: str = "dest"
) -> DataFrame:
    """Per day of week (1 Monday .. 7 Sunday), the mean ``measure`` of late flights."""
    rows = _at_airport(cf, airport, role).where(late(measure))
    agg = rows.groupBy("DayOfWeek").agg(F.avg(measure).alias(alias))
    return agg.select("DayOfWeek", weekday_name("DayOfWeek").alias("WeekDay"), alias)


def carrier_mean_delay(cf: DataFrame, measure: str = "ArrDelay", alias: str = "AverageArrivalDelay") -> DataFrame:
    """Per carrier, the mean ``measure`` over its late flights, sorted by code."""
    return (
        cf.where(late(measure))
        .groupBy("UniqueCarrier", "AirlineName")
        .agg(F.avg(measure).alias(alias))
        .orderBy("UniqueCarrier")
    )


def carrier_ranking(
    cf: DataFrame,
    airport: str,
    population: str = "DepDelay",
    measure: str = "ArrDelay",
    alias: str = "AverageArrivalDelay",
) -> DataFrame:
    """Carriers at ``airport`` ranked by mean ``measure``, best (smallest) first.

    ``population`` picks the rows: ``'DepDelay'`` keeps late departures and
    then averages *arrival* delay without filtering it, so early arrivals
    count and a carrier whose arrivals are all NULL ranks first with a NULL
    mean. ``population='ArrDelay'`` averages late arrivals only.

    The ranked table has one row per carrier, so its size is bounded by the
    carrier list; the single ordered window over it is cheap.
    """
    rows = _at_airport(cf, airport, "dest").where(late(population))
    agg = rows.groupBy("UniqueCarrier", "AirlineName").agg(F.avg(measure).alias(alias))
    order = Window.orderBy(F.col(alias).asc_nulls_first(), F.col("UniqueCarrier").asc())
    return agg.select(
        F.row_number().over(order).alias("position"), "UniqueCarrier", "AirlineName", alias
    )


def city_pair_mean_delay(city_flights: DataFrame, alias: str = "AverageArrivalDelay") -> DataFrame:
    """Mean late-arrival delay per airline name and origin/destination city.

    Groups on stored text: airports sharing a city name merge, also across
    states, and a NULL airline name forms one group.
    """
    return (
        city_flights.where(late("ArrDelay"))
        .groupBy("AirlineName", "OriginCity", "DestCity")
        .agg(F.avg("ArrDelay").alias(alias))
    )


def smallest_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the smallest ``measure`` (NULLs first), ties by ``keys``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    ``k`` rows per partition, so only ``k`` rows ever reach one task.
    """
    order = [F.col(measure).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in keys]
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), *df.columns)


def largest_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``keys`` ascending."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*order).limit(k)


def largest_k_per_group(
    df: DataFrame, group: Sequence[str], measure: str, keys: Sequence[str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Per group, the ``k`` rows with the largest ``measure``, ties by ``keys``.

    The window partitions by the group, so each task ranks only its groups.
    """
    w = Window.partitionBy(*group).orderBy(
        F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in keys]
    )
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_months(monthly: DataFrame, means: dict[str, str]) -> DataFrame:
    """For each mean of a monthly report, the month where it is smallest, ties to the smaller month.

    ``means`` maps the label of each row to the column that holds the mean. An arg-min
    written as ``min(struct(mean, month))``: a single partial aggregate, no sort.
    """
    figures = F.array(
        *[
            F.struct(F.lit(label).alias("measure"), F.col(c).alias("v"), F.col("Month").alias("m"))
            for label, c in means.items()
        ]
    )
    figures = monthly.select(F.inline(figures)).where(F.col("v").isNotNull())
    best = figures.groupBy("measure").agg(F.min(F.struct("v", "m")).alias("b"))
    return best.select(
        "measure",
        F.col("b.m").alias("Month"),
        month_name("b.m").alias("MonthName"),
        F.col("b.v").alias("avg_delay"),
    )


def roll_up_ends(
    routes: DataFrame, leaving: dict[str, str], reaching: dict[str, str], ends: tuple[str, str] = ("Origin", "Dest")
) -> DataFrame:
    """Totals per airport (column ``iata``) from one row per route.

    ``leaving`` maps each result column to the column summed over the routes out of the
    airport, ``reaching`` does so for the routes into it. Each route is expanded into its two
    ends, so both directions come from one scan of the flights.
    """
    names = [*leaving, *reaching]

    def end(code: str, columns: dict[str, str]) -> Column:
        totals = [(F.col(columns[n]) if n in columns else F.lit(None)).cast("long").alias(n) for n in names]
        return F.struct(F.col(code).alias("iata"), *totals)

    both = routes.select(F.inline(F.array(end(ends[0], leaving), end(ends[1], reaching))))
    return both.groupBy("iata").agg(*[F.sum(n).alias(n) for n in names])
