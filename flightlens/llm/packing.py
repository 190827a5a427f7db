"""Packing documents into sequences of fixed capacity by large-item matching and best fit.

A document becomes one piece, or several if it is longer than a sequence. Pieces above a
third of the capacity are large: at most two fit together, so each is matched greedily,
longest first, with the longest other large piece that fits beside it. Smaller pieces
then go, longest first, where they leave the smallest gap.

Pieces of equal length are alike, so the plan is made over lengths: how many pieces of
each length there are decides everything, and that table has one row per length however
large the corpus is. The plan comes back as runs ("pieces of this length, numbers a to b,
go into sequences from s on, k in each"), and every piece finds its place from its length
and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import map_rows, stored
from flightlens.llm.tokens import ID_BYTES, encode_rows

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def plan_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Returns runs (length, first, sequence, each, offset): from number ``first`` on, pieces
    of that length fill sequences from ``sequence`` on, ``each`` per sequence, starting at
    ``offset`` there. A run ends where the next one of its length begins.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    spaces: dict[int, list[tuple[int, int]]] = {}  # gap -> [(first sequence, number of sequences)]
    gaps: list[int] = []
    opened = 0

    def put(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        runs.append((length, placed[length], sequence, each, offset))
        placed[length] += sequences * each
        left[length] -= sequences * each

    def leave(gap: int, sequence: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in spaces:
                spaces[gap] = []
                insort(gaps, gap)
            spaces[gap].append((sequence, sequences))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        fits = bisect_left(large, capacity - length + 1) - 1
        if fits < 0:
            sequences, used = left[length], length
            put(length, opened, sequences, 1, 0)
        elif large[fits] == length:
            sequences, used = left[length] // 2, 2 * length
            if sequences:
                put(length, opened, sequences, 2, 0)
            else:  # a single one is left: match it with the next shorter
                if fits:
                    sequences, used = 1, length + large[fits - 1]
                    put(large[fits - 1], opened, 1, 1, length)
                else:
                    sequences, used = 1, length
                put(length, opened, 1, 1, 0)
        else:
            other = large[fits]
            sequences, used = min(left[length], left[other]), length + other
            put(length, opened, sequences, 1, 0)
            put(other, opened, sequences, 1, length)
        leave(capacity - used, opened, sequences)
        opened += sequences
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, sequence, sequences = capacity, opened, -(-left[length] // (capacity // length))
                opened += sequences
            else:
                gap = gaps[at]
                sequence, sequences = spaces[gap].pop()
                if not spaces[gap]:
                    del spaces[gap], gaps[at]
            each = gap // length
            full = min(sequences, left[length] // each)
            if full:
                put(length, sequence, full, each, capacity - gap)
                leave(gap - each * length, sequence, full)
            if full < sequences:
                sequence, sequences = sequence + full, sequences - full
                if rest := left[length]:
                    put(length, sequence, 1, rest, capacity - gap)
                    leave(gap - rest * length, sequence, 1)
                    sequence, sequences = sequence + 1, sequences - 1
                leave(gap, sequence, sequences)
    return runs


def cut(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, remembered: int = 1_000_000) -> DataFrame:
    """Encode every text, add ``end_id``, and cut documents longer than ``capacity``.

    All pieces of a cut document but the first are full. One row per piece: doc_id, piece,
    start (ids of the document before it), length, and the CRC-32 of its ids.
    """

    def work(rows):
        step = capacity * ID_BYTES
        for doc_id, ids in encode_rows(rows, tokenizer, end_id, remembered):
            ends = range(len(ids) % step or step, len(ids) + 1, step) if len(ids) > step else (len(ids),)
            start = 0
            for piece, stop in enumerate(ends):
                yield doc_id, piece, start // ID_BYTES, (stop - start) // ID_BYTES, zlib.crc32(ids[start:stop])
                start = stop

    return map_rows(docs, ["doc_id", "text"], _PIECE, work)


def number_within_length(pieces: DataFrame, salts: int) -> DataFrame:
    """Number the pieces of each length from 0 (column ``_n``).

    One length may hold most pieces, so each length is dealt into ``salts`` parts that are
    numbered apart; the parts' sizes, a small table, then give where each part begins.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int"))
    sizes = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "_salt", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_begin"))
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    numbered = salted.withColumn("_i", F.row_number().over(within) - 1)
    return numbered.join(begins, ["length", "_salt"]).withColumn("_n", F.col("_begin") + F.col("_i"))


def pack(
    docs: DataFrame, tokenizer: str, *, capacity: int = 2048, end_id: int = 0, remembered: int = 1_000_000
) -> DataFrame:
    """Pack every document (doc_id, text) into sequences of at most ``capacity`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset (its
    place in the sequence). Sequences are filled without gaps from 0. A null or empty text
    is a document with the end id alone; repeated rows are packed each on its own.
    ``remembered`` bounds the word forms each Python process keeps, at up to 200 bytes each.
    """
    spark = docs.sparkSession
    pieces = stored(cut(docs, tokenizer, capacity, end_id, remembered), "packing-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    for length, *run in plan_lengths(counts, capacity):
        runs.setdefault(length, []).append(tuple(run))
    by_length = {n: np.array(r, np.int64) for n, r in runs.items()}

    def work(rows):
        for doc_id, piece, start, length, crc, number in rows:
            table = by_length[length]
            first, sequence, each, offset = table[np.searchsorted(table[:, 0], number, "right") - 1].tolist()
            turn, place = divmod(number - first, each)
            yield doc_id, piece, start, length, crc, sequence + turn, offset + place * length

    numbered = number_within_length(pieces, int(spark.conf.get("spark.sql.shuffle.partitions")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "_n"]
    return map_rows(numbered, columns, f"{_PIECE}, sequence_id long, offset long", work)
