"""Earliest arrivals by flights that can really be caught, for many days at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import bounded_broadcast, cut_lineage


def earliest_arrivals(flights: DataFrame, start: str, connection: int) -> DataFrame:
    """For each day and vertex reached from ``start``: day, id, due, legs and flights.

    ``flights`` has day, src, dst, leaves, due and leg (what names the flight); times are whole
    minutes. A flight can follow another if it leaves at least ``connection`` minutes after that
    one was due. due is the earliest possible time, legs the fewest flights that are due then, and
    flights the leg of each.

    Step k finds what can be reached by k flights, starting from the vertices that step k - 1 reached
    earlier than before. The first step that reaches a vertex at its earliest time therefore does so
    with the fewest flights, even if a later arrival on the way is what saves a leg. There are as
    many steps as the longest trip has legs. A flight meets only the arrivals of its own day and
    airport, so a hub's flights are spread over the days.
    """
    flights = flights.where(F.col("dst") != start)
    kind = flights.schema["leg"].dataType.simpleString()
    first = flights.where(F.col("src") == start).groupBy("day").agg(F.min("leaves").alias("leaves"))
    reached = cut_lineage(
        first.select(
            "day", F.lit(start).alias("id"), (F.col("leaves") - connection).alias("due"), F.lit(0).alias("legs"),
            F.array().cast(f"array<{kind}>").alias("flights"),
        )
    )
    new = reached
    while True:
        before = new.select("day", F.col("id").alias("src"), F.col("due").alias("_ready"), "legs", F.col("flights").alias("_flown"))
        caught = flights.join(bounded_broadcast(before), ["day", "src"]).where(F.col("leaves") >= F.col("_ready") + connection)
        trip = F.struct("due", F.concat("_flown", F.array("leg")).alias("flights"), (F.col("legs") + 1).alias("legs"))
        offers = caught.groupBy("day", F.col("dst").alias("id")).agg(F.min(trip).alias("trip"))
        known = reached.select("day", "id", F.col("due").alias("_known"))
        new = cut_lineage(
            offers.join(known, ["day", "id"], "left")
            .where(F.col("_known").isNull() | (F.col("trip.due") < F.col("_known")))
            .select("day", "id", "trip.due", "trip.legs", "trip.flights")
        )
        if new.isEmpty():
            return reached.where(F.col("id") != start)
        reached = cut_lineage(reached.join(new, ["day", "id"], "left_anti").unionByName(new))
