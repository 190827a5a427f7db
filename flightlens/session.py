"""Session helpers: where shared scratch data goes, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in bytes, that is broadcast to every task. Above it the join is left to the
# planner (sort-merge or adaptive broadcast).
MAX_BROADCAST_BYTES = 64 << 20

# So many files can a task write side by side, without sorting its rows by file first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared (HDFS/object store) folder there. Only a local
    session without the setting gets a fresh folder of its own; a cluster
    session without it is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="flightlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}flightlens/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used inside iterative graph loops so that a lost executor recomputes one
    step, not the whole loop.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint root and read it back.

    Used for results of costly steps, so that later steps neither repeat the step nor depend on
    the executors that ran it. Columns are compressed and read one by one, unlike a checkpoint's.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def files_side_by_side(spark: SparkSession, most: int = 256) -> Iterator[None]:
    """Within it, tasks that write by partition keep up to ``most`` files open instead of sorting their rows.

    A sort of all that a task writes spills to disk once that is large. Rows of any further files are sorted.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def _planned_bytes(df: DataFrame) -> int | None:
    """The planner's own estimate of the size of ``df``, or None where the session gives none."""
    plan = getattr(df, "_jdf", None)
    return None if plan is None else int(str(plan.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it is small.

    The planner's estimate decides if it is far below the bound; it comes from file sizes, which
    compression makes smaller than the rows, so it must be 16 times below. Otherwise the rows are
    measured as JSON text by a job that reads this table only. Nothing is remembered, so a table
    that has grown since is judged anew. Above ``max_bytes`` the frame is returned unhinted, and
    the planner picks a shuffle join instead.
    """
    planned = _planned_bytes(df)
    if planned is not None and planned <= max_bytes // 16:
        return F.broadcast(df)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table stored at ``path``, or None when nothing has been stored there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
