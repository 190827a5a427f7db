"""Append-only stored tables that can be updated without deleting anything.

A table at ``path`` holds its data under ``path/run=<id>/<partition folders>``
and a commit log under ``path/_commits`` (a JSON folder, appended to). Each
update writes the partitions it changes into a new ``run=<id>`` folder and
then appends one log row per changed partition. A partition's current data
is the one from its latest logged commit, so:

* readers never see a half-written update (a run without log rows is
  ignored, and a rerun of the update simply writes a new run);
* nothing is ever removed or overwritten; superseded runs stay on storage
  until an operator removes them.

Reading joins the files with the small table of current (run, partition)
pairs on partition columns, which Spark turns into partition pruning.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.session import bounded_broadcast, files_side_by_side, read_stored

RUN = "run"
_WHOLE = "_whole"


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    return read_stored(spark, f"{path.rstrip('/')}/_commits", "json")


def current_runs(spark: SparkSession, path: str, partitions: Sequence[str]) -> DataFrame | None:
    """The latest committed run of every partition, as ``(run, partitions...)``; None if never committed."""
    log = _commits(spark, path)
    if log is None:
        return None
    keys = list(partitions) or [_WHOLE]
    latest = log.groupBy(*keys).agg(F.max(F.struct("seq", RUN)).alias("_c"))
    return latest.select(F.col(f"_c.{RUN}").alias(RUN), *[c for c in keys if c != _WHOLE])


def read_current(
    spark: SparkSession, path: str, partitions: Sequence[str], schema: T.StructType | None = None
) -> DataFrame | None:
    """The table's current rows (without the ``run`` column), or None if nothing is committed."""
    runs = current_runs(spark, path, partitions)
    if runs is None:
        return None
    base = path.rstrip("/")
    reader = spark.read.option("basePath", base)
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(RUN, T.StringType())]))
    data = reader.parquet(f"{base}/{RUN}=*")
    runs = runs.select(RUN, *[F.col(c).cast(data.schema[c].dataType).alias(c) for c in partitions])
    current = data.join(bounded_broadcast(runs), [RUN, *partitions], "left_semi")
    return current.drop(RUN)


def commit(df: DataFrame, path: str, partitions: Sequence[str], arranged: bool = False) -> str:
    """Write ``df`` as a new run holding the given partitions and log it; returns the run id.

    The data is written into a folder that did not exist before; the log
    rows are appended only after that write has committed. ``df`` must hold
    every row of each partition it touches. ``arranged`` rows, of which each task already holds
    few partitions, are written as they are, neither shuffled nor sorted; others are shuffled first.
    """
    spark = df.sparkSession
    base = path.rstrip("/")
    run = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    # Rows of a partition go to few tasks, split only where they are many: few, large files.
    writer = (df.hint("rebalance", *partitions) if partitions and not arranged else df).write.mode("errorifexists")
    if partitions:
        writer = writer.partitionBy(*partitions)
    with files_side_by_side(spark) if arranged else nullcontext():
        writer.parquet(f"{base}/{RUN}={run}")
    # The partitions one update touches are bounded (calendar months, batches).
    written = spark.read.schema(df.schema).parquet(f"{base}/{RUN}={run}") if partitions else None
    touched = [tuple(r) for r in written.select(*partitions).distinct().collect()] if partitions else [()]
    if not touched:
        return run
    seq = time.time_ns()
    if partitions:
        fields = [T.StructField("seq", T.LongType()), T.StructField(RUN, T.StringType())]
        fields += [df.schema[c] for c in partitions]
        log = spark.createDataFrame([(seq, run, *t) for t in touched], T.StructType(fields))
    else:
        log = spark.createDataFrame([(seq, run, 0)], f"seq long, {RUN} string, {_WHOLE} int")
    log.coalesce(1).write.mode("append").json(f"{base}/_commits")
    return run
