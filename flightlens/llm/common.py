"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.session import stored

# A word is a run of characters other than blank, tab, line feed, vertical tab,
# form feed and carriage return. ``bytes.split()`` splits at the same six.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def map_rows(
    df: DataFrame, columns: list[str], schema: str, work: Callable[[Iterator[tuple]], Iterable[tuple]]
) -> DataFrame:
    """Run ``work`` over the rows of each partition, exchanged with Python as Arrow batches.

    ``work`` gets an iterator of tuples of ``columns`` and yields tuples of ``schema``.
    Rows stream through; only one batch is held at a time.
    """
    df = df.select(*columns)
    names = [f.split()[0] for f in schema.split(", ")]
    types = _arrow_types(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        held: list[tuple] = []
        size = 0
        for row in work(rows()):
            held.append(row)
            size += 64 + sum(len(x) for x in row if isinstance(x, (str, bytes, list)))
            if len(held) >= 10_000 or size >= 16 << 20:
                yield _batch(held, names, types)
                held, size = [], 0
        if held:
            yield _batch(held, names, types)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _arrow_types(spark: SparkSession, schema: str) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in spark.createDataFrame([], schema).schema]


def without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is listed in ``doc_ids``; all columns stay.

    Rows without a doc_id match nothing and stay.
    """
    gone = doc_ids.select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
