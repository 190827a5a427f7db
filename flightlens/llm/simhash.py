"""Near-duplicate groups by SimHash, with candidates from a pigeonring filter.

A text's 64-bit fingerprint holds the majority of each bit over the hashes of its word
shingles. Two texts are linked if their fingerprints differ in at most ``distance`` bits.

**Pigeonring.** Lay the 64 bits out as a ring of ``segments`` equal segments. If two
fingerprints differ in at most d bits in all, then from some segment on, every chain of
l consecutive segments differs in at most l * d / m bits. While that budget is below one
the segments are equal, so the pair shares them exactly: they are the join key. The
longer chains then prune candidates before the full comparison.

**Work on distinct fingerprints.** Copies share one, so a group of copies of any size is a
single row here. A key that more than ``bucket`` fingerprints share is not expanded into
pairs. Its fingerprints are linked exactly another way: each one is listed under itself
and under every fingerprint one flipped bit away. Two that differ in at most two bits meet
under a common one, and no such group has more than 65 members.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import map_rows, stored, without
from flightlens.session import cut_lineage

BITS = 64


def fingerprint(text: str | bytes | None, shingle: int = 3) -> int:
    """The SimHash of one text: ASCII letters lower-cased, word shingles hashed by XXH64, seed 42.

    A bit is set if it is set in over half of the hashes, repeats included. A text shorter
    than a shingle is hashed whole; one without words has fingerprint zero.
    """
    words = (text.encode() if isinstance(text, str) else text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(min(shingle, len(words)))))
    digest, votes, n = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64), 0
    while hashes := [digest(b" ".join(run), 42) for run in islice(runs, 100_000)]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row of ``docs``."""

    def work(rows):
        for doc_id, text in rows:
            yield doc_id, _signed(fingerprint(text, shingle))

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_rows(texts, ["doc_id", "text"], "doc_id long, fp long", work)


def _mask(segments: list[int], sizes: list[int]) -> int:
    """The bits of some segments, as a signed 64-bit number."""
    starts = np.cumsum([0, *sizes])
    bits = sum(((1 << sizes[s]) - 1) << int(starts[s]) for s in segments)
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def ring_chains(distance: int, segments: int) -> list[list[tuple[int, int]]]:
    """For each starting segment, the chains as (mask of their bits, bits that may differ)."""
    sizes = [BITS // segments + (i < BITS % segments) for i in range(segments)]
    return [
        [
            (_mask([(start + i) % segments for i in range(length)], sizes), length * distance // segments)
            for length in range(1, segments + 1)
        ]
        for start in range(segments)
    ]


def _apart(a: Column, b: Column, mask: int = -1) -> Column:
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(mask)))


def links(fps: DataFrame, distance: int = 2, segments: int = 5, bucket: int = 64) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``fp`` within ``distance`` bits.

    Every linked pair is joined by the result directly or through another link of it.
    """
    if not 0 < distance <= 2 or distance >= segments:
        raise ValueError("distance must be 1 or 2, and below the number of segments")
    chains = ring_chains(distance, segments)
    shared = [[mask for mask, budget in chain if budget == 0][-1] for chain in chains]
    keyed = fps.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(mask)) for mask in shared])).alias("start", "key")
    )
    sizes = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = cut_lineage(keyed.join(sizes, ["start", "key"]))

    few = keyed.where(F.col("n") <= bucket)
    a, b = few.alias("a"), few.alias("b")
    fa, fb = F.col("a.fp"), F.col("b.fp")
    within = F.lit(False)
    for start, chain in enumerate(chains):
        near = F.lit(True)
        for mask, budget in chain:
            if budget:
                near = near & (_apart(fa, fb, mask) <= budget)
        within = within | ((F.col("a.start") == start) & near)
    same_key = (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
    pairs = a.join(b, same_key & (fa < fb) & within & (_apart(fa, fb) <= distance)).select(
        fa.alias("a"), fb.alias("b")
    )

    crowded = keyed.where(F.col("n") > bucket).select("fp").distinct()
    if distance == 1:  # a flipped bit must lead to the other itself
        flips = F.array(*[F.col("fp").bitwiseAND(F.lit(_mask([i], [1] * BITS)).bitwiseNOT()) for i in range(BITS)])
        around = crowded.select("fp", F.posexplode(flips).alias("bit", "centre"))
    else:
        flips = F.array(
            F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_mask([i], [1] * BITS))) for i in range(BITS)]
        )
        around = crowded.select("fp", F.lit(0).alias("bit"), F.explode(flips).alias("centre"))
    groups = around.groupBy("bit", "centre").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    stars = groups.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b")
    return pairs.unionByName(stars).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The connected component (its smallest member) of every node of ``edges`` (a, b).

    Alternates two steps that link each node's larger and smaller neighbours to its
    smallest one, until every component is a star. The number of edges never grows, and
    the number of steps is about the logarithm of the longest path.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = cut_lineage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def near_duplicates(
    docs: DataFrame, *, shingle: int = 3, distance: int = 2, segments: int = 5, bucket: int = 64
) -> DataFrame:
    """One row per document: doc_id, its fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that links lead to, the document itself included.
    ``docs`` has doc_id and text. Texts without words, null ones included, share
    fingerprint zero and are linked like any other. Rows without a doc_id get the
    component of their text, or null if it has no other member.
    """
    marked, named = _groups(docs, shingle, distance, segments, bucket)
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2, segments: int = 5, bucket: int = 64
) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row (doc_id, fp), and the group of each fingerprint (fp, part, component_id).

    ``part`` tells groups apart even if they share their smallest doc_id.
    """
    marked = stored(fingerprints(docs, shingle), "simhash")
    first = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("doc")))
    parts = components(links(first.select("fp"), distance, segments, bucket))
    parts = parts.unionByName(parts.select(F.col("component").alias("node"), "component").distinct())
    member = first.join(parts, first["fp"] == parts["node"], "left")
    smallest = member.where("component is not null").groupBy("component").agg(F.min("doc").alias("least"))
    named = member.join(smallest, "component", "left").select(
        "fp", F.coalesce("component", "fp").alias("part"), F.coalesce("least", "doc").alias("component_id")
    )
    return marked, named


def one_of_each(docs: DataFrame, *, shingle: int = 3, **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest doc_id stays. Rows that share a doc_id are told apart by
    their texts: one of them stays for each group that the doc_id stands for. Rows without a
    doc_id all stay.
    """
    marked, named = _groups(docs, shingle, **settings)
    groups = stored(marked.join(named, "fp").select("doc_id", "fp", "part", "component_id"), "simhash-groups")
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return without(docs, groups.where("doc_id <> component_id"))
    repeated = stored(repeated, "simhash-repeated")
    once = without(without(docs, repeated), groups.where("doc_id <> component_id"))
    smallest = groups.where("doc_id = component_id").select(
        F.col("doc_id").alias("_id"), F.col("fp").alias("_fp"), F.col("part").alias("_part")
    ).distinct()
    mark = F.udf(lambda text: _signed(fingerprint(text, shingle)), "long")
    again = docs.join(repeated, "doc_id", "left_semi").withColumn("_print", mark(F.col("text").cast("binary")))
    again = again.join(smallest, (again["doc_id"] == smallest["_id"]) & (again["_print"] == smallest["_fp"]))
    return once.unionByName(again.dropDuplicates(["doc_id", "_part"]).select(*docs.columns))
