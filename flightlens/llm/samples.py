"""Bounded labelled samples for fitting models, and per-word tables for applying them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
_STEPS = 1 << 20


def labelled_sample(rows: DataFrame, label: str, characters: int, seed: int = 11) -> list[tuple[str, object]]:
    """(text, label) of about ``characters`` bytes of text for each value of ``label``.

    Whole documents are chosen by a hash of doc_id, so a rerun agrees. All of a label's
    documents are taken where there is less text. Rows without a text or label are left out.
    """
    rows = rows.select("doc_id", "text", label).where(F.col("text").isNotNull() & F.col(label).isNotNull())
    there = rows.groupBy(label).agg(F.sum(F.octet_length("text")).alias("n")).collect()
    share = F.lit(0)
    for value, n in there:
        share = F.when(F.col(label) == value, int(min(1, characters / max(n, 1)) * _STEPS)).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_STEPS)) < share)
    return sorted(((r[0], r[1]) for r in chosen.select("text", label).collect()), key=lambda r: (str(r[1]), r[0]))


def sample_with_labels(
    docs: DataFrame, labels: DataFrame, label: str, columns: list[str], characters: int, seed: int = 11
) -> tuple[list[tuple], dict]:
    """A sample of ``columns`` and the label, as ``labelled_sample`` draws it, and the number of documents by label.

    ``docs`` has doc_id and text, ``labels`` doc_id and ``label``. Only ids and sizes are joined to
    the labels. Each text counts for 16 bytes more than it has, so at most ``characters`` / 16 ids a
    label are chosen, and these few are sent to the texts.
    """
    sizes = docs.where("text is not null").select("doc_id", (F.octet_length("text") + 16).alias("size"))
    known = labels.select("doc_id", F.col(label).alias("label")).where("label is not null").distinct()
    sized = sizes.join(known, "doc_id").select("doc_id", "label", "size")
    there = sized.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()
    share = F.lit(0)
    for value, _, size in there:
        share = F.when(F.col("label") == value, int(min(1, characters / size) * _STEPS)).otherwise(share)
    chosen = sized.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_STEPS)) < share)
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("label").alias("_label")).distinct()
    texts = docs.select("doc_id", *columns).where(F.col("text").isNotNull()).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = [tuple(r) for r in texts.select(*columns, "_label").collect()]
    return sorted(rows, key=lambda r: (str(r[-1]), *map(str, r))), {value: n for value, n, _ in there}


class WordTable(dict):
    """Gives each word a row of numbers, computed once per process.

    ``compute`` turns a list of new words into their rows. Beyond ``most`` words the table
    starts afresh, so memory stays bounded on any corpus.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], most: int = 400_000):
        super().__init__()
        self.compute, self.most, self.new = compute, most, []
        self.rows = np.zeros((0, 0), np.float32)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def of(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """For each list of words, their rows."""
        if len(self) > self.most:
            self.clear()
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts]
        if self.new:
            rows, known = self.compute(self.new), len(self) - len(self.new)
            if len(self) > len(self.rows):
                grown = np.zeros((2 * len(self), rows.shape[1]), np.float32)
                if known:
                    grown[:known] = self.rows[:known]
                self.rows = grown
            self.rows[known : len(self)] = rows
            self.new.clear()
        for own in numbers:
            yield self.rows[own]


def in_blocks(rows: Iterable[tuple], characters: int = 1 << 20) -> Iterator[list[tuple]]:
    """Group rows whose last column is a text until they hold ``characters`` characters."""
    block, held = [], 0
    for row in rows:
        block.append(row)
        held += len(row[-1] or "") + 100
        if held >= characters:
            yield block
            block, held = [], 0
    if block:
        yield block
