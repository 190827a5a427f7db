"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

The documents of a source fall into a fixed number of blocks by a hash of their id.
A source's target (in words) decides how many of its blocks the mix draws: the blocks
are put in a random order, whole passes over the source come first, and the last pass
stops where the target is met. Those exact quotas are then dealt to the output shards
by a splitting tree: at each node one multivariate-hypergeometric draw divides the
blocks of every source between the left and the right half of the shards. Each shard
therefore holds a fair random sample of the whole mix, and the quotas hold exactly
over all shards. A shard's draws are disjoint runs of the source's random block order;
its documents are shuffled within the shard.

What is planned on the Spark driver is one number per source and block, whatever the
number of documents. The random order depends on the seed and the source alone, so a
rerun agrees.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import WORD, stored

BLOCKS = 512


@dataclass(frozen=True)
class SourceMix:
    """How much of one source the mix takes, in words."""

    source: str | None
    weight: float
    size: int
    target: float


def mix_targets(
    sizes: dict[str | None, int], weights: dict[str | None, float], total_share: float, most: float
) -> dict[str | None, float]:
    """Words to take from each source.

    The sources share ``total_share`` of all words by weight. No target exceeds
    ``most`` times the source's size; what is cut off is shared again by weight
    among the others, until none is above.
    """
    targets = dict.fromkeys(sizes, 0.0)
    left, free = total_share * sum(sizes.values()), {s for s in sizes if weights.get(s, 0) > 0}
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * share > most * sizes[s]}
        if not full:
            return targets | {s: weights[s] * share for s in free}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return targets


def draw_blocks(sizes: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Positions of the blocks to take, in the order drawn; whole passes first.

    In the last pass a block that would overshoot the target is passed over for
    later ones that still fit, so the sum comes within the smallest block left out.
    """
    total, drawn = int(sizes.sum()), []
    while total and target >= total:
        drawn.append(rng.permutation(len(sizes)))
        target -= total
    order = rng.permutation(len(sizes))
    taken = np.zeros(len(sizes), bool)
    for i in order:
        if sizes[i] <= target:
            taken[i] = True
            target -= int(sizes[i])
    left = order[~taken[order]]
    if target > 0 and len(left) and (nearest := left[np.argmin(sizes[left])]) is not None:
        taken[nearest] = sizes[nearest] - target < target
    drawn.append(order[taken[order]])
    return np.concatenate(drawn)


def deal(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split the block quotas of all sources among the shards; returns counts [shard, source]."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([deal(part, left, rng), deal(quotas - part, shards - left, rng)])


def _block(doc_id: Column, blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(blocks)).cast("int")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: what each source gives, and the shards that each block goes to."""

    sources: list[SourceMix]
    blocks: DataFrame
    shards: int
    n_blocks: int
    seed: int

    def place(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the column ``_shards``: one entry for each time the mix takes the document."""
        at = self.blocks
        docs = docs.withColumn("_block", _block(F.col("doc_id"), self.n_blocks, self.seed))
        same = docs["source"].eqNullSafe(at["_source"]) & (docs["_block"] == at["_at"])
        return docs.join(at, same, "left").drop("_block", "_source", "_at")

    def materialise(self, docs: DataFrame) -> DataFrame:
        """The mixed rows, with the columns of ``docs``: one partition per shard, shuffled within it."""
        whole = docs.select("doc_id", "source", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
        drawn = self.place(whole).select("doc_id", "row", F.posexplode("_shards").alias("copy", "shard"))
        return (
            drawn.repartitionById(self.shards, "shard")
            .sortWithinPartitions(F.xxhash64("doc_id", "copy", F.lit(self.seed + 1)))
            .select("row.*")
        )


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plan_mix(
    sized: DataFrame,
    weigh,
    *,
    total_share: float = 1.5,
    most: float = 2.0,
    shards: int | None = None,
    blocks: int = BLOCKS,
    seed: int = 17,
) -> MixPlan:
    """Plan a mix over ``sized`` documents (doc_id, source, size in words).

    ``weigh`` turns the list of sources, in code-point order with null last, into one
    weight each. ``shards`` defaults to the session's number of shuffle partitions. An
    empty table gives an empty plan; a source without words gives nothing.
    """
    spark = sized.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = (
        sized.groupBy("source", _block(F.col("doc_id"), blocks, seed).alias("block"))
        .agg(F.sum("size").alias("size"))
        .toPandas()
        .sort_values("block")
    )
    by_source = {
        (None if s is None or s != s else s): part for s, part in table.groupby("source", dropna=False, sort=False)
    }
    sources = sorted(by_source, key=lambda s: (s is None, (s or "").encode()))
    sizes = {s: int(by_source[s]["size"].sum()) for s in sources}
    weights = dict(zip(sources, weigh(sources)))
    targets = mix_targets(sizes, weights, total_share, most)
    drawn = {
        s: by_source[s]["block"].to_numpy()[
            draw_blocks(
                by_source[s]["size"].to_numpy(),
                targets[s],
                np.random.default_rng([seed, s is None, zlib.crc32((s or "").encode())]),
            )
        ]
        for s in sources
    }
    rows: dict[tuple, list[int]] = {}
    if sources:
        quotas = np.array([len(drawn[s]) for s in sources], np.int64)
        counts = deal(quotas, shards, np.random.default_rng(seed))
        for i, s in enumerate(sources):
            for block, shard in zip(drawn[s].tolist(), np.repeat(np.arange(shards), counts[:, i]).tolist()):
                rows.setdefault((s, block), []).append(shard)
    placed = spark.createDataFrame(
        [(s, b, to) for (s, b), to in rows.items()], "_source string, _at int, _shards array<int>"
    )
    return MixPlan([SourceMix(s, weights[s], sizes[s], targets[s]) for s in sources], placed, shards, blocks, seed)


def mix(docs: DataFrame, weigh, **settings) -> DataFrame:
    """One row per document with its part in the mix.

    Columns: doc_id, source, size (words), source_size and target (words of its source,
    and how many the mix takes of them), copies (times the document is taken), taken
    (words taken, repeats counted) and shards (the output shard of each copy). ``docs``
    has doc_id, text and source; a null text has no words, a null source is a source of
    its own. Rows that repeat a doc_id are taken together.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = plan_mix(sized, weigh, **settings)
    totals = docs.sparkSession.createDataFrame(
        [(s.source, s.size, s.target) for s in plan.sources], "_name string, source_size long, target double"
    )
    copies = F.coalesce(F.size("_shards"), F.lit(0))
    return (
        plan.place(sized)
        .join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("_name")), "left")
        .select(
            "doc_id", "source", "size", "source_size", "target",
            copies.cast("int").alias("copies"), (F.col("size") * copies).alias("taken"),
            F.coalesce("_shards", F.array().cast("array<int>")).alias("shards"),
        )
    )


def mixed_documents(docs: DataFrame, weigh, **settings) -> DataFrame:
    """The documents of the mix with the columns of ``docs``, repeated as often as they are taken."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return plan_mix(sized, weigh, **settings).materialise(docs)
