"""How much of a network's shortest connections run through each vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import bounded_broadcast, cut_lineage


def betweenness(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """id and betweenness of every vertex: its share of the fewest-hop paths between each two others, summed.

    ``vertices`` has id, ``routes`` distinct src and dst among them. A search from every vertex at
    once counts the shortest paths to each other vertex, one level of hops after the other. Then
    the levels are walked back: a vertex answers for the share of paths that runs through it,
    which follows from the shares of the vertices behind it. There are two small joins for each
    level, and no path is ever listed.
    """
    ids = cut_lineage(vertices.select("id").distinct())
    r = bounded_broadcast(cut_lineage(routes.where("src <> dst").select(F.col("src").alias("_from"), F.col("dst").alias("_to"))))
    levels = [ids.select(F.col("id").alias("start"), "id", F.lit(1.0).alias("paths"))]
    seen = levels[0].select("start", "id")
    while True:
        step = levels[-1].join(r, F.col("id") == F.col("_from")).groupBy("start", F.col("_to").alias("id"))
        step = cut_lineage(step.agg(F.sum("paths").alias("paths")).join(seen, ["start", "id"], "left_anti"))
        if step.isEmpty():
            break
        levels.append(step)
        seen = seen.unionByName(step.select("start", "id"))

    shares = None
    behind = levels[-1].withColumn("share", F.lit(0.0))
    for level in reversed(levels[1:-1]):
        owed = behind.select("start", F.col("id").alias("_to"), ((1 + F.col("share")) / F.col("paths")).alias("_owed"))
        through = level.join(r, F.col("id") == F.col("_from")).join(owed, ["start", "_to"])
        through = through.groupBy("start", "id").agg(F.sum(F.col("paths") * F.col("_owed")).alias("share"))
        behind = cut_lineage(level.join(through, ["start", "id"], "left").withColumn("share", F.coalesce("share", F.lit(0.0))))
        part = behind.select("id", "share")
        shares = part if shares is None else shares.unionByName(part)
    if shares is None:
        return ids.withColumn("betweenness", F.lit(0.0))
    total = shares.groupBy("id").agg(F.sum("share").alias("betweenness"))
    return ids.join(total, "id", "left").select("id", F.coalesce("betweenness", F.lit(0.0)).alias("betweenness"))
