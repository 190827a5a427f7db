"""Graph algorithms on DataFrames: a vertex frame (``id``) and an edge frame (``src``, ``dst``).

Everything here is iterative DataFrame code: each step is a join of the
current state with the edges followed by an aggregate, and the loop state is
checkpointed to the shared checkpoint folder (``cut_lineage``) so a lost
executor recomputes one step, not the whole loop. Parallel edges are collapsed
(or summed into weights) before any loop starts, so the loops work on the
distinct route graph however many flights it carries.

The Spark driver only decides whether to run another step, from one small
aggregate per step; no vertex or edge set is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.session import bounded_broadcast, cut_lineage


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst``.

    Endpoints are not validated on construction; ``usable_edges`` keeps the
    edges whose two ends are both vertices.
    """

    vertices: DataFrame
    edges: DataFrame

    def usable_edges(self, edge_filter: Column | str | None = None) -> DataFrame:
        """Edges passing ``edge_filter`` whose ends are both vertices (two semi-joins)."""
        e = self.edges
        if edge_filter is not None:
            e = e.where(edge_filter)
        ids = self.vertices.select(F.col("id").alias("_vid"))
        e = e.join(ids, e["src"] == ids["_vid"], "left_semi")
        return e.join(ids, e["dst"] == ids["_vid"], "left_semi")


def distinct_routes(edges: DataFrame) -> DataFrame:
    """Collapse parallel edges to one ``(src, dst)`` row each."""
    return edges.select("src", "dst").distinct()


def weighted_routes(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Sum parallel edges into ``weight`` per ``(group..., src, dst)`` (a partial aggregate)."""
    return edges.groupBy(*group, "src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


# --------------------------------------------------------------------------
# Breadth-first search


def hop_distances(vertices: DataFrame, routes: DataFrame, sources: DataFrame) -> DataFrame:
    """Fewest hops from each source to every vertex it reaches.

    ``sources`` has one column ``src`` of start vertices (one or many). Runs
    all searches at once: the state is ``(src, id, hops)``, each step joins
    the newest level with the routes and anti-joins what is already visited.
    The result includes ``(s, s, 0)`` for every source that is a vertex.
    """
    ids = vertices.select(F.col("id"))
    start = sources.select("src").distinct().join(ids, F.col("src") == ids["id"], "inner")
    visited = cut_lineage(start.select("src", F.col("id"), F.lit(0).alias("hops")))
    frontier = visited
    r = bounded_broadcast(cut_lineage(routes.select(F.col("src").alias("_from"), F.col("dst").alias("_to"))))
    hops = 0
    while True:
        hops += 1
        step = (
            frontier.join(r, frontier["id"] == r["_from"])
            .select("src", F.col("_to").alias("id"))
            .distinct()
            .join(visited.select("src", "id"), ["src", "id"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        step = cut_lineage(step)
        if step.isEmpty():
            return visited
        # A union of checkpointed levels: no recomputation, a flat lineage.
        visited = visited.unionByName(step)
        frontier = step


def fewest_hop_paths(
    graph: Graph,
    source: str,
    target: str,
    max_hops: int,
    edge_filter: Column | str | None = None,
    label_cols: Sequence[str] = ("UniqueCarrier", "FlightNum"),
) -> DataFrame:
    """Every fewest-hop directed path from ``source`` to ``target`` within ``max_hops``.

    Parallel edges give separate paths: each leg is labelled by one edge's
    ``label_cols``. Columns: ``hops``, ``airports`` (vertex ids from source to
    target) and ``flights`` (one struct of ``label_cols`` per leg).

    Three steps keep parallel edges out of the search loop:
    1. breadth-first levels over the distinct routes until the target is
       reached (or the frontier empties, or the bound is hit);
    2. a walk back from the target keeping only routes that lie on some
       shortest path (level ``h`` to level ``h + 1``);
    3. the id sequences are extended level by level, and the edge labels
       are joined on, one join per leg.
    """
    spark = graph.vertices.sparkSession
    edges = graph.usable_edges(edge_filter).select("src", "dst", *label_cols)
    label_type = T.StructType([edges.schema[c] for c in label_cols])
    label_struct = F.struct(*[F.col(c) for c in label_cols])
    empty_flights = F.array().cast(T.ArrayType(label_type))
    out_cols = ["hops", "airports", "flights"]

    src_vertex = graph.vertices.where(F.col("id") == F.lit(source)).select("id").distinct()
    empty = spark.createDataFrame(
        [], T.StructType([T.StructField("hops", T.IntegerType()),
                          T.StructField("airports", T.ArrayType(T.StringType())),
                          T.StructField("flights", T.ArrayType(label_type))])
    )
    if src_vertex.isEmpty():
        return empty
    if source == target:
        return src_vertex.select(
            F.lit(0).alias("hops"), F.array(F.col("id")).alias("airports"), empty_flights.alias("flights")
        )

    edges = cut_lineage(edges.distinct())
    routes = cut_lineage(distinct_routes(edges))
    r = bounded_broadcast(routes.select(F.col("src").alias("_from"), F.col("dst").alias("_to")))
    levels = [src_vertex.select("id")]
    visited = levels[0]
    reached_at = None
    for h in range(1, max_hops + 1):
        step = (
            levels[-1].join(r, levels[-1]["id"] == r["_from"])
            .select(F.col("_to").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
        )
        step = cut_lineage(step)
        stats = step.agg(
            F.count(F.lit(1)).alias("n"), F.max((F.col("id") == F.lit(target)).cast("int")).alias("hit")
        ).first()
        if stats["n"] == 0:
            return empty
        levels.append(step)
        if stats["hit"] == 1:
            reached_at = h
            break
        visited = visited.unionByName(step)
    if reached_at is None:
        return empty

    # Walk back: keep level-h vertices with a route into the kept level h+1.
    keep = [None] * (reached_at + 1)
    keep[reached_at] = levels[reached_at].where(F.col("id") == F.lit(target))
    dag = [None] * reached_at
    for h in range(reached_at - 1, -1, -1):
        nxt = keep[h + 1].select(F.col("id").alias("_to"))
        hop_routes = (
            levels[h].join(r, levels[h]["id"] == r["_from"]).join(nxt, "_to").select("_from", "_to")
        )
        dag[h] = cut_lineage(hop_routes)
        keep[h] = dag[h].select(F.col("_from").alias("id")).distinct()

    # Extend id sequences along the shortest-path routes, then label each leg.
    paths = src_vertex.select(F.array(F.col("id")).alias("airports"))
    for h in range(reached_at):
        d = dag[h]
        paths = paths.join(d, F.element_at("airports", -1) == d["_from"]).select(
            F.concat("airports", F.array(F.col("_to"))).alias("airports")
        )
    paths = cut_lineage(paths)
    # Only services on shortest-path routes can label a leg; broadcast them
    # after a size check so the expansion never shuffles by (hot) route.
    on_paths = dag[0]
    for d in dag[1:]:
        on_paths = on_paths.unionByName(d)
    labels = edges.select("src", "dst", label_struct.alias("_label")).join(
        on_paths.select(F.col("_from").alias("src"), F.col("_to").alias("dst")).distinct(), ["src", "dst"], "left_semi"
    )
    labels = bounded_broadcast(cut_lineage(labels))
    out = paths.withColumn("flights", empty_flights)
    for i in range(reached_at):
        out = out.join(
            labels,
            (F.element_at("airports", i + 1) == labels["src"]) & (F.element_at("airports", i + 2) == labels["dst"]),
        ).select("airports", F.concat("flights", F.array("_label")).alias("flights"))
        if i + 1 < reached_at:
            # Each leg multiplies the rows; let adaptive execution spread them over tasks.
            out = out.hint("rebalance")
    return out.select(F.lit(reached_at).alias("hops"), "airports", "flights").select(*out_cols)


# --------------------------------------------------------------------------
# Connected components


def min_label_fixpoint(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the smallest ``label`` along directed ``edges`` until nothing changes.

    ``labels`` has ``(id, label)``; ``edges`` has ``(src, dst)`` among those
    ids. At the fixpoint each vertex holds the smallest label of any vertex
    that reaches it (itself included). Each step is a join, a grouped min and
    a checkpoint; the Spark driver only checks whether any label changed.
    """
    labels = cut_lineage(labels)
    e = bounded_broadcast(edges.select(F.col("src").alias("id"), F.col("dst").alias("_to")))
    while True:
        offers = labels.join(e, "id").select(F.col("_to").alias("id"), "label")
        updated = labels.unionByName(offers).groupBy("id").agg(F.min("label").alias("label"))
        updated = cut_lineage(updated)
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "id").where(
            F.col("label") != F.col("_old")
        )
        if changed.isEmpty():
            return updated
        labels = updated


def weak_components(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id of its weakly connected part.

    Minimum-label propagation over the undirected routes until no label
    changes; an isolated vertex keeps its own id. Routes with an end that is
    not a vertex are ignored. Columns: ``id``, ``component``.
    """
    ids = cut_lineage(vertices.select("id").distinct())
    e = _among(routes, ids)
    und = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    labels = min_label_fixpoint(ids.select("id", F.col("id").alias("label")), cut_lineage(und))
    return labels.select("id", F.col("label").alias("component"))


def _among(routes: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct routes whose two ends are both in ``ids``, without self-loops."""
    e = routes.select("src", "dst").where(F.col("src") != F.col("dst"))
    e = e.join(ids.select(F.col("id").alias("src")), "src", "left_semi")
    return e.join(ids.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst").distinct()


def strong_components(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id among vertices it reaches and is reached from.

    Forward-backward colouring, all in DataFrame steps:

    1. trim: a vertex with no incoming or no outgoing route among the
       remaining vertices is a component on its own; repeat;
    2. colour: propagate minimum ids forward, so each vertex holds the
       smallest id that reaches it; a vertex whose colour is its own id is a
       root;
    3. walk backward from each root over routes inside its colour; the
       vertices reached form the root's component, named by the root, which
       is the smallest id in it;
    4. remove the finished components and repeat on the rest.

    Work per round is proportional to routes times path length; nothing
    pairs vertices with each other. Columns: ``id``, ``component``.
    """
    remaining = cut_lineage(vertices.select("id").distinct())
    edges = cut_lineage(_among(routes, remaining))
    done: list[DataFrame] = []
    while True:
        while True:
            inner = cut_lineage(_among(edges, remaining))
            has_both = inner.select(F.col("src").alias("id")).distinct().join(
                inner.select(F.col("dst").alias("id")).distinct(), "id"
            )
            trimmed = cut_lineage(remaining.join(has_both, "id", "left_anti"))
            if trimmed.isEmpty():
                break
            done.append(trimmed.select("id", F.col("id").alias("component")))
            remaining = cut_lineage(remaining.join(trimmed, "id", "left_anti"))
        if remaining.isEmpty():
            break
        colours = min_label_fixpoint(remaining.select("id", F.col("id").alias("label")), inner)
        same = cut_lineage(
            inner.join(colours.select(F.col("id").alias("src"), F.col("label").alias("c")), "src").join(
                colours.select(F.col("id").alias("dst"), F.col("label").alias("c")), ["dst", "c"]
            )
        )
        back = bounded_broadcast(same.select(F.col("dst").alias("id"), "c", F.col("src").alias("_from")))
        marked = cut_lineage(colours.where(F.col("id") == F.col("label")).select("id", F.col("label").alias("c")))
        frontier = marked
        while True:
            step = (
                frontier.join(back, ["id", "c"])
                .select(F.col("_from").alias("id"), "c")
                .distinct()
                .join(marked.select("id"), "id", "left_anti")
            )
            step = cut_lineage(step)
            if step.isEmpty():
                break
            marked = marked.unionByName(step)
            frontier = step
        marked = cut_lineage(marked)
        done.append(marked.select("id", F.col("c").alias("component")))
        remaining = cut_lineage(remaining.join(marked, "id", "left_anti"))
        if remaining.isEmpty():
            break
    out = done[0] if done else remaining.select("id", F.col("id").alias("component"))
    for d in done[1:]:
        out = out.unionByName(d)
    return out


# --------------------------------------------------------------------------
# PageRank


def pagerank(
    vertices: DataFrame,
    weighted: DataFrame,
    reset: float = 0.15,
    iterations: int = 5,
    group: Sequence[str] = (),
    checkpoint_every: int = 5,
) -> DataFrame:
    """Static PageRank with traffic weights, rescaled so ranks sum to the vertex count.

    ``vertices`` has ``(group..., id)``; ``weighted`` has ``(group..., src,
    dst, weight)``. With ``w(u, v)`` the weight and ``out(u)`` its sum over
    ``v``: ``r0 = 1``; ``r(k+1)(v) = reset + (1 - reset) * sum_u rk(u) w(u,v) / out(u)``;
    the result is ``r * N / sum(r)`` per group, ``N`` the group's vertex
    count. Sinks lose mass during the steps and the rescale restores it.
    ``group`` runs one independent PageRank per group value (per month, per
    carrier) in the same jobs. Columns: ``group..., id, pagerank``.
    """
    g = list(group) or ["_all"]
    if not group:
        vertices = vertices.withColumn("_all", F.lit(0))
        weighted = weighted.withColumn("_all", F.lit(0))
    outw = weighted.groupBy(*g, "src").agg(F.sum("weight").alias("_out"))
    trans = weighted.join(outw, [*g, "src"]).select(
        *g, F.col("src").alias("id"), F.col("dst").alias("_to"), (F.col("weight") / F.col("_out")).alias("_p")
    )
    # The transition table has one row per route: broadcast it after a size check.
    trans = bounded_broadcast(cut_lineage(trans))
    verts = cut_lineage(vertices.select(*g, "id").distinct())
    ranks = verts.withColumn("_r", F.lit(1.0))
    for i in range(iterations):
        contrib = (
            ranks.join(trans, [*g, "id"])
            .groupBy(*g, F.col("_to").alias("id"))
            .agg(F.sum(F.col("_r") * F.col("_p")).alias("_c"))
        )
        ranks = verts.join(contrib, [*g, "id"], "left").select(
            *g, "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("_c"), F.lit(0.0))).alias("_r")
        )
        if (i + 1) % checkpoint_every == 0 or i + 1 == iterations:
            ranks = cut_lineage(ranks)
    totals = ranks.groupBy(*g).agg(F.sum("_r").alias("_s"), F.count(F.lit(1)).alias("_n"))
    out = ranks.join(totals, g, "inner").select(
        *g, "id", (F.col("_r") * F.col("_n") / F.col("_s")).alias("pagerank")
    )
    return out if group else out.drop("_all")


def personalized_pagerank(
    vertices: DataFrame,
    weighted: DataFrame,
    source: str,
    reset: float = 0.15,
    iterations: int = 20,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank that restarts at ``source``; mass leaving sinks is lost, nothing is rescaled.

    ``r0`` is 1 at the source and 0 elsewhere;
    ``r(k+1)(v) = reset * [v = source] + (1 - reset) * sum_u rk(u) w(u,v) / out(u)``.
    Columns: ``id``, ``score``.
    """
    outw = weighted.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = bounded_broadcast(
        cut_lineage(
            weighted.join(outw, "src").select(
                F.col("src").alias("id"), F.col("dst").alias("_to"), (F.col("weight") / F.col("_out")).alias("_p")
            )
        )
    )
    verts = cut_lineage(vertices.select("id").distinct())
    is_src = (F.col("id") == F.lit(source)).cast("double")
    ranks = verts.withColumn("_r", is_src)
    for i in range(iterations):
        contrib = (
            ranks.where(F.col("_r") != 0)
            .join(trans, "id")
            .groupBy(F.col("_to").alias("id"))
            .agg(F.sum(F.col("_r") * F.col("_p")).alias("_c"))
        )
        ranks = verts.join(contrib, "id", "left").select(
            "id", (F.lit(reset) * is_src + F.lit(1.0 - reset) * F.coalesce(F.col("_c"), F.lit(0.0))).alias("_r")
        )
        if (i + 1) % checkpoint_every == 0 or i + 1 == iterations:
            ranks = cut_lineage(ranks)
    return ranks.select("id", F.col("_r").alias("score"))


# --------------------------------------------------------------------------
# Weighted shortest paths


def least_cost_paths(
    vertices: DataFrame, costs: DataFrame, source: str
) -> DataFrame:
    """Cheapest directed path from ``source`` to every reachable vertex (Bellman-Ford).

    ``costs`` has ``(src, dst, cost)`` with non-negative costs, one row per
    route. Each round relaxes every route out of the vertices improved in
    the last round; the best label per vertex is an arg-min written as
    ``min(struct(cost, hops, path))``, so ties go to fewer hops, then to the
    smaller path. Costs are non-negative, so the rounds end once no label
    improves, after at most as many rounds as there are vertices.
    Columns: ``id``, ``cost``, ``hops``, ``path`` (vertex ids from the source).
    """
    ids = vertices.select("id").distinct()
    c = cut_lineage(
        costs.select(F.col("src").alias("id"), F.col("dst").alias("_to"), F.col("cost").alias("_w"))
        .join(ids, "id", "left_semi")
        .join(ids.select(F.col("id").alias("_to")), "_to", "left_semi")
    )
    best = cut_lineage(
        ids.where(F.col("id") == F.lit(source)).select(
            "id", F.lit(0.0).alias("cost"), F.lit(0).alias("hops"), F.array(F.col("id")).alias("path")
        )
    )
    changed = best
    while True:
        offers = changed.join(c, "id").select(
            F.col("_to").alias("id"),
            (F.col("cost") + F.col("_w")).alias("cost"),
            (F.col("hops") + 1).alias("hops"),
            F.concat("path", F.array("_to")).alias("path"),
        )
        merged = best.unionByName(offers).groupBy("id").agg(
            F.min(F.struct("cost", "hops", "path")).alias("_b")
        ).select("id", "_b.cost", "_b.hops", "_b.path")
        merged = cut_lineage(merged)
        improved = merged.join(
            best.select("id", F.col("cost").alias("_old"), F.col("hops").alias("_oh")), "id", "left"
        ).where(
            F.col("_old").isNull() | (F.col("cost") < F.col("_old"))
            | ((F.col("cost") == F.col("_old")) & (F.col("hops") < F.col("_oh")))
        ).select("id", "cost", "hops", "path")
        improved = cut_lineage(improved)
        best = merged
        if improved.isEmpty():
            return best
        changed = improved
