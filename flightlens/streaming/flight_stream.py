"""Structured Streaming jobs over delivered flight files.

Delivered files land in a folder, one sub-folder per delivered file named
``source_file=<name>`` (the file name becomes the ``source_file`` column).
The stream source reads them oldest first by modification time, so files
delivered in ingest order are processed in ingest order, a bounded number
per micro-batch (``files_per_batch``).

Every job keeps its progress and state in a checkpoint folder under its
output folder; stopping and restarting a job resumes after the last
committed micro-batch. Sinks are append-only versioned tables
(``sources.versioned``) written with ``foreachBatch`` in an idempotent way
(merge by key, or a new version of the batch's own partition), so a
micro-batch replayed after a failure leaves the same result and nothing is
ever deleted. Read results with ``sources.versioned.read_current``. Each job
returns the progress reports of the micro-batches it ran.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions.parse import hhmm_hour, is_bad_int_text
from flightlens.operators.prepare import join_carriers, late, parse_delays
from flightlens.plans.curation import upsert
from flightlens.sources import versioned
from flightlens.sources.tables import DELAY_TEXT_COLUMNS, FLIGHT_COLUMNS, FLIGHT_SCHEMA

# A row is too late for the daily figures when it arrives more than this many
# days after the last day of its flight month.
LATE_AFTER_DAYS = 45

# Upper bound, in days, on how far a row's late-cutoff can lie after its
# ingest time (a month plus LATE_AFTER_DAYS, with a day to spare). Holding
# the watermark back by this much means state is only dropped once every
# further row for it would be late.
CUTOFF_LEAD_DAYS = 31 + LATE_AFTER_DAYS + 1


def delivered_rows(spark: SparkSession, landing: str, files_per_batch: int = 32) -> DataFrame:
    """The landing folder as a stream of delivered rows with the declared schema."""
    return (
        spark.readStream.schema(FLIGHT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
        .select(*FLIGHT_COLUMNS)
    )


def _run(writer, checkpoint: str) -> list[dict]:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``.

    Returns the progress reports of the micro-batches run (row counts,
    state-store sizes, watermark).
    """
    q: StreamingQuery = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return list(q.recentProgress)


def merge_by_key(updates: DataFrame, table: str, keys: Sequence[str], partitions: Sequence[str]) -> None:
    """Replace the rows of ``table`` whose ``keys`` appear in ``updates`` and add the new ones.

    Only the partitions that ``updates`` touches are read and merged; the
    merged partitions are written once, as a new run of the
    append-only table (``sources.versioned``). Merging the same updates
    twice gives the same table.
    """
    spark = updates.sparkSession
    touched = [tuple(r) for r in updates.select(*partitions).distinct().collect()]
    if not touched:
        return
    merged = updates
    current = versioned.read_current(spark, table, partitions)
    if current is not None:
        part = F.struct(*[F.col(c) for c in partitions])
        current = current.where(part.isin(*[F.struct(*[F.lit(v) for v in t]) for t in touched]))
        kept = current.join(updates.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    versioned.commit(merged, table, partitions)


def _batch_sink(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch function so the batch is cached once and released after."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return sink


# --------------------------------------------------------------------------
# Ingest with corrections


def stream_ingest(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 32) -> list[dict]:
    """Continuously merge delivered rows into the stored flight table.

    Each micro-batch is merged into ``<out>/flights`` with ``upsert`` (the
    latest delivered version per natural key wins), and its rows with
    unusable delay text are also committed to ``<out>/quarantine`` under
    their ``batch_id``, so a replayed batch replaces its own rows.
    """
    base = out_dir.rstrip("/")
    table, quarantine = f"{base}/flights", f"{base}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table)
        bad = F.lit(False)
        for c in DELAY_TEXT_COLUMNS:
            bad = bad | is_bad_int_text(c)
        versioned.commit(batch.where(bad).withColumn("batch_id", F.lit(batch_id)), quarantine, ["batch_id"], arranged=True)

    writer = delivered_rows(spark, landing, files_per_batch).writeStream.foreachBatch(_batch_sink(apply))
    return _run(writer, f"{base}/_checkpoints/ingest")


# --------------------------------------------------------------------------
# Running carrier means


def stream_carrier_delay(
    spark: SparkSession, landing: str, carriers: DataFrame, out_dir: str, files_per_batch: int = 32
) -> list[dict]:
    """Running mean late-arrival delay per carrier, kept in the streaming state store.

    The aggregate has one row per carrier, so each micro-batch commits a new
    version of the whole (small) result table at ``<out>/carrier_arr_delay``.
    """
    base = out_dir.rstrip("/")
    rows = parse_delays(delivered_rows(spark, landing, files_per_batch).select("UniqueCarrier", "ArrDelay"), ("ArrDelay",))
    agg = (
        join_carriers(rows, carriers)
        .where(late("ArrDelay"))
        .groupBy("UniqueCarrier", "AirlineName")
        .agg(F.avg("ArrDelay").alias("AverageArrivalDelay"), F.count(F.lit(1)).alias("late_arrivals"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        versioned.commit(batch, f"{base}/carrier_arr_delay", [])

    writer = agg.writeStream.outputMode("complete").foreachBatch(apply)
    return _run(writer, f"{base}/_checkpoints/carrier_arr_delay")


# --------------------------------------------------------------------------
# Daily destination delay with a lateness cut-off


def _month_end(year: str = "Year", month: str = "Month"):
    return F.last_day(F.make_date(F.col(year), F.col(month), F.lit(1)))


def late_cutoff(year: str = "Year", month: str = "Month"):
    """The last instant a row of flight month (year, month) counts: month end plus 45 days, UTC.

    Built from epoch seconds so it does not depend on the session time zone.
    """
    seconds = (F.unix_date(_month_end(year, month)) + F.lit(LATE_AFTER_DAYS)).cast("long") * F.lit(86400)
    return F.timestamp_seconds(seconds)


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def longest_file_days(spark: SparkSession, landing: str) -> int:
    """Days, rounded up, between the first and last ingest time within any one delivered file."""
    files = spark.read.schema(FLIGHT_SCHEMA).parquet(landing).groupBy("source_file")
    spans = files.agg((F.unix_seconds(F.max("ingest_ts")) - F.unix_seconds(F.min("ingest_ts"))).alias("s"))
    return -(-(spans.agg(F.max("s")).first()[0] or 0) // 86400)


def stream_daily_dest_delay(
    spark: SparkSession, landing: str, carriers: DataFrame, out_dir: str, files_per_batch: int = 32
) -> list[dict]:
    """Daily late-arrival delay per destination by flight date, dropping rows that arrive too late.

    A row is late when its ingest time is after ``late_cutoff``. The cut-off
    is also the aggregate's event time: the watermark trails the largest
    cut-off seen by ``CUTOFF_LEAD_DAYS`` and the longest time that one delivered
    file spans (rows of overlapping files come out of order by that much), so a day's
    state is dropped only when every later row for it would be late anyway. Updated days are
    merged into ``<out>/daily_dest_delay`` (partitioned by flight month).
    """
    base = out_dir.rstrip("/")
    rows = delivered_rows(spark, landing, files_per_batch).select(
        "Year", "Month", "DayofMonth", "UniqueCarrier", "Dest", "ArrDelay", "ingest_ts"
    )
    rows = parse_delays(rows, ("ArrDelay",)).withColumn("cutoff", late_cutoff())
    kept = (
        join_carriers(rows, carriers)
        .where((F.col("ingest_ts") <= F.col("cutoff")) & late("ArrDelay") & F.col("Dest").isNotNull())
        .withColumn("flight_date", F.make_date("Year", "Month", "DayofMonth"))
        .withWatermark("cutoff", f"{CUTOFF_LEAD_DAYS + longest_file_days(spark, landing)} days")
    )
    agg = kept.groupBy("Dest", "flight_date", "cutoff").agg(
        F.count(F.lit(1)).alias("late_arrivals"), F.avg("ArrDelay").alias("avg_arr_delay")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "Dest", "flight_date", "late_arrivals", "avg_arr_delay",
            F.date_format("flight_date", "yyyy-MM").alias("flight_month"),
        )
        merge_by_key(updates, f"{base}/daily_dest_delay", ["Dest", "flight_date"], ["flight_month"])

    writer = agg.writeStream.outputMode("update").foreachBatch(apply)
    return _run(writer, f"{base}/_checkpoints/daily_dest_delay")


# --------------------------------------------------------------------------
# Late-row audit per delivered file


def days_late():
    """Whole days between the last day of the flight month and the ingest date."""
    return F.datediff(utc_date("ingest_ts"), _month_end())


def stream_late_row_audit(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 32) -> list[dict]:
    """Per delivered file: its rows, its late rows and the most days late, as rows arrive.

    One row per delivered file, so each micro-batch commits a new version of
    the whole audit table at ``<out>/late_row_audit``.
    """
    base = out_dir.rstrip("/")
    rows = delivered_rows(spark, landing, files_per_batch).select("source_file", "Year", "Month", "ingest_ts")
    agg = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ingest_ts") > late_cutoff(), 1)).alias("late_rows"),
        F.max(days_late()).alias("_max_days"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "source_file", "rows", "late_rows",
            F.greatest(F.coalesce(F.col("_max_days"), F.lit(0)), F.lit(0)).cast("int").alias("max_days_late"),
        )
        versioned.commit(out, f"{base}/late_row_audit", [])

    writer = agg.writeStream.outputMode("complete").foreachBatch(apply)
    return _run(writer, f"{base}/_checkpoints/late_row_audit")


# --------------------------------------------------------------------------
# Hub departures by hour


def stream_hub_departures(
    spark: SparkSession, landing: str, out_dir: str, airport: str = "ORD", files_per_batch: int = 32
) -> list[dict]:
    """Scheduled departures and cancellations per flight date and hour at ``airport``.

    Every delivered row counts (also rows delivered months later), so no
    watermark drops state; the state holds one row per (date, hour).
    Updated hours are merged into ``<out>/hub_departures`` by flight month.
    """
    base = out_dir.rstrip("/")
    rows = delivered_rows(spark, landing, files_per_batch).select(
        "Year", "Month", "DayofMonth", "CRSDepTime", "Origin", "Cancelled"
    )
    agg = (
        rows.where(F.col("Origin") == F.lit(airport))
        .groupBy(F.make_date("Year", "Month", "DayofMonth").alias("flight_date"), hhmm_hour("CRSDepTime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("departures"), F.count(F.when(F.col("Cancelled") == 1, 1)).alias("cancelled"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("flight_month", F.date_format("flight_date", "yyyy-MM"))
        merge_by_key(updates, f"{base}/hub_departures", ["flight_date", "hour"], ["flight_month"])

    writer = agg.writeStream.outputMode("update").foreachBatch(apply)
    return _run(writer, f"{base}/_checkpoints/hub_departures")
