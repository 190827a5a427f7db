"""Parsing, filtering and the dimension joins under every report.

The carrier and airport lists are small dimensions; they are broadcast after a
row-count check (``bounded_broadcast``), so the flight side is never shuffled
for these joins and a hub airport or a dominant carrier causes no skew.
All joins are exact and case-sensitive inner equi-joins: a code missing from a
list, a lower-case variant or a NULL key drops the flight row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.parse import parse_int_text
from flightlens.session import bounded_broadcast
from flightlens.sources.tables import DELAY_TEXT_COLUMNS

# Destination airports of the East Coast delay reports.
EAST_COAST_AIRPORTS = ("ATL", "BOS", "BWI", "DCA", "IAD", "JFK")


def parse_delays(flights: DataFrame, columns: Iterable[str] = DELAY_TEXT_COLUMNS) -> DataFrame:
    """Replace each delay text column present in ``flights`` by its int value, in place.

    Columns that already hold integers (curated input) are left as they are.
    """
    text = {f.name for f in flights.schema.fields if isinstance(f.dataType, T.StringType)}
    todo = {c: parse_int_text(c) for c in columns if c in text}
    return flights.withColumns(todo) if todo else flights


def normalize_flights(raw: DataFrame) -> DataFrame:
    """Parse the seven delay columns and ``Month`` of raw flight rows, in place.

    Rows are never dropped: text that does not parse becomes NULL.
    """
    out = parse_delays(raw)
    if "Month" in out.columns:
        out = out.withColumn("Month", parse_int_text("Month"))
    return out


def fill_missing_delays(flights: DataFrame, value: int = 0) -> DataFrame:
    """Replace NULL parsed delays by ``value`` (an opt-in variant; reports do not fill)."""
    present = [c for c in DELAY_TEXT_COLUMNS if c in flights.columns]
    return flights.fillna(value, subset=present)


def late(c: str) -> Column:
    """Predicate for a late flight on delay column ``c``: strictly positive minutes.

    NULL, zero and negative (early) values are all excluded.
    """
    return F.col(c) > 0


def join_carriers(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights with ``AirlineName`` from the carrier list; unmatched rows drop.

    Matches ``UniqueCarrier = Code`` exactly. The carrier list is broadcast
    after a size check.
    """
    dim = bounded_broadcast(
        carriers.select(F.col("Code").alias("_code"), F.col("Description").alias("AirlineName"))
    )
    return flights.join(dim, flights["UniqueCarrier"] == dim["_code"], "inner").drop("_code")


def carrier_flights(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """The carrier-joined, delay-parsed flight view behind every delay report.

    Columns: Year, Month, DayOfWeek, UniqueCarrier, Origin, Dest, ArrDelay,
    DepDelay (ints) and AirlineName.
    """
    cols = ["Year", "Month", "DayOfWeek", "UniqueCarrier", "Origin", "Dest", "ArrDelay", "DepDelay"]
    return join_carriers(parse_delays(flights.select(*cols), ("ArrDelay", "DepDelay")), carriers)


def join_dest_airport(flights: DataFrame, airports: DataFrame, city_alias: str = "dstCity") -> DataFrame:
    """Flights whose ``Dest`` is a listed airport, with that airport's city.

    ``Origin`` is not checked here, matching the route-graph edge rule.
    """
    dim = bounded_broadcast(
        airports.select(F.col("iata").alias("_dst_iata"), F.col("city").alias(city_alias))
    )
    return flights.join(dim, flights["Dest"] == dim["_dst_iata"], "inner").drop("_dst_iata")


def join_city_pair(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with ``OriginCity`` and ``DestCity``; both ends must be listed."""
    cities = bounded_broadcast(airports.select("iata", "city"))
    o = cities.select(F.col("iata").alias("_o_iata"), F.col("city").alias("OriginCity"))
    d = cities.select(F.col("iata").alias("_d_iata"), F.col("city").alias("DestCity"))
    return (
        flights.join(o, flights["Origin"] == o["_o_iata"], "inner")
        .join(d, F.col("Dest") == d["_d_iata"], "inner")
        .drop("_o_iata", "_d_iata")
    )


def keep_listed_origin(edges: DataFrame, airports: DataFrame, col: str = "src") -> DataFrame:
    """Keep rows whose ``col`` is a listed airport code (a broadcast semi-join)."""
    ids = bounded_broadcast(airports.select(F.col("iata").alias("_ok_id")))
    return edges.join(ids, edges[col] == ids["_ok_id"], "left_semi")
