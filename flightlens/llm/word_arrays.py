"""Words of many texts at once, as Arrow arrays, so that no Python object is made for each word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowered(texts: pa.Array) -> pa.Array:
    """The texts with A-Z lower-cased; a null text becomes empty."""
    return pc.ascii_lower(pc.fill_null(texts, ""))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and the number of words of each text.

    Words are set apart by blank, tab, line feed, vertical tab, form feed and carriage return.
    """
    lists = pc.ascii_split_whitespace(texts)
    words, ends = lists.flatten(), lists.offsets.to_numpy()
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty word
    before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64))
    return words.filter(real), np.diff(before[ends - ends[0]])


def text_blocks(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` at most; a single longer row comes alone."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            if part.num_rows > 1 and part.nbytes > 2 * most_bytes:
                yield from text_blocks(iter([part]), most_bytes)
            else:
                yield part


def count_words(docs: DataFrame, prepare: Callable[[pa.Array], pa.Array] = lowered, shortest: int = 1) -> DataFrame:
    """word and n over all texts, for words of at least ``shortest`` letters.

    ``prepare`` changes the texts before they are split. Words are counted within each batch of
    texts first, so a common word is a few rows in the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, 16 << 20):
            words, _ = split_words(prepare(batch.column(0)))
            if shortest > 1:
                words = words.filter(pc.greater_equal(pc.utf8_length(words), shortest))
            counts = words.value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], names=["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))
