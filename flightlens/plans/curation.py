"""Curating delivered flight rows: typing, validation, duplicates and corrections.

Delivered rows can repeat (a file loaded twice), come again as corrections
(a ``revised_`` file with a later ingest time) and carry codes missing from
the lists. These jobs turn them into a typed, keyed flight table:

* ``ingest``: typed rows partitioned by year, every row kept;
* ``quarantine``: clean rows and failing rows with their reasons;
* ``dedupe``: one copy of each distinct row;
* ``latest_versions`` / ``upsert``: one row per flight, the latest delivered
  version, merged into a stored table partition by partition;
* ``incremental_load``: delivered files applied in batches with a durable
  log of applied files, so a stopped run resumes where it stopped;
* ``late_aircraft_knock_on``: how a late inbound aircraft delays its next
  leg, over the latest version of each flight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.parse import is_bad_int_text
from flightlens.operators.delays import carrier_mean_delay
from flightlens.operators.prepare import carrier_flights, join_carriers, normalize_flights, parse_delays
from flightlens.plans.oracle_sql import CARRIER_FLIGHTS_CTE, parsed
from flightlens.session import bounded_broadcast, cut_lineage, read_stored, run_folder, stored
from flightlens.sources.csv_files import read_flights_csv, write_flights_csv_by_year
from flightlens.sources import versioned
from flightlens.sources.sinks import REPORT_FORMATS, read_report, write_report
from flightlens.sources.tables import DELAY_TEXT_COLUMNS, FLIGHT_COLUMNS, FLIGHT_SCHEMA, load_tables, read_flight_records

# A flight's natural key: one scheduled service on one day.
NATURAL_KEY = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest")

# Partition columns of the stored flight table.
TABLE_PARTITIONS = ("Year", "Month")

# Up to so many repeated flights are sent to every task, as 8-byte hashes.
MOST_REPEATED = 2_000_000


def typed_flight_schema() -> T.StructType:
    """The flight schema with the seven delay columns as int."""
    return T.StructType(
        [T.StructField(f.name, T.IntegerType() if f.name in DELAY_TEXT_COLUMNS else f.dataType) for f in FLIGHT_SCHEMA]
    )


# --------------------------------------------------------------------------
# CSV round trip


def flights_csv_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write flights as one CSV file per year (``NA`` for missing), read the folder back and parse it."""
    path = out_dir or run_folder(spark, "flights-csv")
    write_flights_csv_by_year(read_flight_records(spark, folder), path)
    return read_flights_csv(spark, f"{path.rstrip('/')}/file_year=*/*.csv", coded=True)


def _typed_select(code_na_to_null: bool) -> str:
    cols = []
    for c in FLIGHT_COLUMNS:
        if c in DELAY_TEXT_COLUMNS:
            cols.append(f"{parsed(c)} AS {c}")
        elif code_na_to_null and FLIGHT_SCHEMA[c].dataType == T.StringType():
            cols.append(f"CASE WHEN {c} = 'NA' THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols)


# Every delivered row with its seven delay texts parsed to int.
TYPED_FLIGHTS_SQL = f"SELECT {_typed_select(False)} FROM flight_records"

# The same after a CSV round trip, where a text that reads NA is a missing value.
FLIGHTS_CSV_ROUND_TRIP_SQL = f"SELECT {_typed_select(True)} FROM flight_records"


# --------------------------------------------------------------------------
# Ingest


def unparsable_delay_counts(raw: DataFrame) -> dict[str, int]:
    """Per delay column, the number of unusable texts (NULL, empty or unparsable; ``NA`` is fine).

    One aggregate over the seven text columns only (the scan reads nothing else).
    """
    row = raw.agg(*[F.count(F.when(is_bad_int_text(c), 1)).alias(c) for c in DELAY_TEXT_COLUMNS]).first()
    return {c: int(row[c]) for c in DELAY_TEXT_COLUMNS}


def ingest(raw: DataFrame, table_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Parse delay text and write a Year-partitioned table; every row is kept.

    Returns the stored table (read back, declared column order) and the
    number of unusable delay texts per column. Rows are dealt by year in parts of bounded size,
    as a task sorts what it writes by year.
    """
    spark = raw.sparkSession
    parse_delays(raw.select(*FLIGHT_COLUMNS)).hint("rebalance", "Year").write.mode("errorifexists").partitionBy("Year").parquet(table_path)
    counts = unparsable_delay_counts(raw)
    return spark.read.parquet(table_path).select(*FLIGHT_COLUMNS), counts


def ingest_flight_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load delivered rows into a typed, Year-partitioned flight table and report bad delay text.

    The per-column counts of unusable delay text are stored beside the table
    in ``unparsable_delay_text``.
    """
    base = (out_dir or run_folder(spark, "ingest")).rstrip("/")
    table, counts = ingest(read_flight_records(spark, folder), f"{base}/flights")
    spark.createDataFrame(sorted(counts.items()), "column string, unparsable bigint").write.mode(
        "errorifexists"
    ).parquet(f"{base}/unparsable_delay_text")
    return table


# --------------------------------------------------------------------------
# Validation


def flag_problems(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted failed checks of each row (empty when clean).

    Checks: 'carrier' (no exact Code), 'origin' and 'dest' (no exact iata),
    'delay_text' (a delay text that is NULL, empty or unparsable; ``NA`` is
    fine). Dimension keys are de-duplicated and broadcast after a size
    check, so lookups never multiply rows.
    """
    codes = bounded_broadcast(carriers.select(F.col("Code").alias("_code")).distinct())
    iatas = bounded_broadcast(airports.select(F.col("iata").alias("_iata")).distinct())
    o = iatas.select(F.col("_iata").alias("_o"))
    d = iatas.select(F.col("_iata").alias("_d"))
    j = (
        flights.join(codes, flights["UniqueCarrier"] == codes["_code"], "left")
        .join(o, F.col("Origin") == o["_o"], "left")
        .join(d, F.col("Dest") == d["_d"], "left")
    )
    bad_text = F.lit(False)
    for c in DELAY_TEXT_COLUMNS:
        bad_text = bad_text | is_bad_int_text(c)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_code").isNull(), F.lit("carrier")),
            F.when(bad_text, F.lit("delay_text")),
            F.when(F.col("_d").isNull(), F.lit("dest")),
            F.when(F.col("_o").isNull(), F.lit("origin")),
        )
    )
    return j.withColumn("reasons", reasons).drop("_code", "_o", "_d")


def quarantine(flights: DataFrame, carriers: DataFrame, airports: DataFrame, out_dir: str) -> tuple[str, str]:
    """Split rows into a curated table and a quarantine table.

    Each is written by its own scan, so no rows are sorted by status; the curated table is
    ``<out>/rows/status=clean`` (delays parsed) and the quarantine table
    ``<out>/rows/status=quarantined`` (delivered text kept, plus ``reasons``).
    Both are returned as paths; their counts add up to the input count.
    """
    flagged = flag_problems(flights.select(*FLIGHT_COLUMNS), carriers, airports)
    clean, quarantined = (f"{out_dir.rstrip('/')}/rows/status={status}" for status in ("clean", "quarantined"))
    flagged.where(F.size("reasons") == 0).write.mode("errorifexists").parquet(clean)
    flagged.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(quarantined)
    return clean, quarantined


QUARANTINE_COLUMNS = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest",
                      "source_file", "ingest_ts", "reasons")


def quarantine_bad_flight_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined rows with their reasons; clean rows go to the curated table."""
    t = load_tables(spark, folder)
    _, bad = quarantine(t.flights, t.carriers, t.airports, out_dir or run_folder(spark, "quarantine"))
    stored = read_stored(spark, bad)
    if stored is None:
        schema = T.StructType(
            [FLIGHT_SCHEMA[c] for c in QUARANTINE_COLUMNS[:-1]]
            + [T.StructField("reasons", T.ArrayType(T.StringType()))]
        )
        return spark.createDataFrame([], schema)
    return stored.select(*QUARANTINE_COLUMNS)


def curated_rows(spark: SparkSession, clean_path: str) -> DataFrame:
    """The curated rows of a quarantine run, with delays parsed."""
    return parse_delays(spark.read.parquet(clean_path).select(*FLIGHT_COLUMNS))


_DELAY_CASE = ",\n".join(
    f"CASE WHEN {c} IS NULL OR ({c} <> 'NA' AND {parsed(c)} IS NULL) THEN 1 ELSE 0 END AS bad_{c}"
    for c in DELAY_TEXT_COLUMNS
)

QUARANTINE_BAD_FLIGHT_ROWS_SQL = f"""
WITH f AS (
  SELECT *, {_DELAY_CASE} FROM flight_records),
r AS (
  SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, source_file, ingest_ts,
    list_filter([
      CASE WHEN UniqueCarrier IS NULL OR UniqueCarrier NOT IN (SELECT Code FROM carrier_codes) THEN 'carrier' END,
      CASE WHEN bad_ArrDelay + bad_DepDelay + bad_CarrierDelay + bad_WeatherDelay + bad_NASDelay
                + bad_SecurityDelay + bad_LateAircraftDelay > 0 THEN 'delay_text' END,
      CASE WHEN Dest IS NULL OR Dest NOT IN (SELECT iata FROM airport_list) THEN 'dest' END,
      CASE WHEN Origin IS NULL OR Origin NOT IN (SELECT iata FROM airport_list) THEN 'origin' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM f)
SELECT * FROM r WHERE len(reasons) > 0
"""


# --------------------------------------------------------------------------
# Duplicates and corrections


def dedupe_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct delivered row (all columns equal, NULLs equal).

    Most rows come once, so they are dealt by flight first: copies meet there, and no task has
    to hold the distinct rows of all that it reads.
    """
    return read_flight_records(spark, folder).repartition(*NATURAL_KEY).distinct()


DEDUPE_FLIGHT_ROWS_SQL = "SELECT DISTINCT * FROM flight_records"


def latest_versions(rows: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS, by_date: bool = False) -> DataFrame:
    """One row per natural key: the greatest ingest time, then source file, then ArrDelay text.

    An arg-max written as ``max(struct(ingest_ts, source_file, ArrDelay, row))``
    per key. Exact copies collapse to one. Most flights come once, so rows are dealt by key
    before the aggregate: it then sorts small partitions, not all that a task has read.
    ``columns`` are those returned; columns that decide only ties beyond them are not carried along.
    ``by_date`` deals ranges of keys, so that each task holds few months, ready to be written by month.
    ``rows`` must still hold ArrDelay as delivered text; delays are parsed
    after the choice. Rows that tie on all three are told apart by the other
    columns in declared order, so the choice never depends on row order.
    """
    first = ("ingest_ts", "source_file", "ArrDelay")
    others = [c for c in FLIGHT_COLUMNS if c not in NATURAL_KEY + first]
    while others and others[-1] not in columns:
        others.pop()
    rows = rows.select(*NATURAL_KEY, *first, *others)
    dealt = rows.repartitionByRange(*NATURAL_KEY) if by_date else rows.repartition(*NATURAL_KEY)
    picked = dealt.groupBy(*NATURAL_KEY).agg(F.max(F.struct(*first, *others)).alias("_best"))
    return picked.select(*[F.col(c if c in NATURAL_KEY else f"_best.{c}").alias(c) for c in columns])


def merged_versions(rows: DataFrame) -> DataFrame:
    """What ``latest_versions`` returns for all columns, but only flights that come more than once are shuffled.

    Most flights come once and are their own latest version, so they stay where they are. The others are
    found by a hash of their key, which alone is shuffled for every row; flights whose hashes meet
    by chance are merely compared too. If more than ``MOST_REPEATED`` flights repeat, all rows are dealt.
    """
    rows = rows.select(F.xxhash64(*NATURAL_KEY).alias("_key"), *FLIGHT_COLUMNS)
    repeated = rows.select("_key").repartition("_key").groupBy("_key").count().where("count > 1").select("_key")
    repeated = stored(repeated, "repeated-flights")
    if repeated.count() > MOST_REPEATED:
        return latest_versions(rows, by_date=True)
    once = rows.join(F.broadcast(repeated), "_key", "left_anti").select(*FLIGHT_COLUMNS)
    return once.unionByName(latest_versions(rows.join(F.broadcast(repeated), "_key", "left_semi"), by_date=True))


def upsert_flight_corrections(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge delivered rows into a stored flight table keyed by the natural key; return the table.

    Running the merge again with the same input leaves the table unchanged.
    """
    table = (out_dir or run_folder(spark, "flights-table")).rstrip("/")
    upsert(read_flight_records(spark, folder), table)
    return read_flight_table(spark, table)


# Remaining ties go to the greatest value of each other column in declared order, NULL lowest.
_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in FLIGHT_COLUMNS if c not in NATURAL_KEY)

LATEST_VERSIONS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
      PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest
      ORDER BY ingest_ts DESC, source_file DESC, ArrDelay DESC NULLS LAST, {_TIE_ORDER}) AS rn
  FROM (SELECT DISTINCT * FROM flight_records))
SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime, UniqueCarrier,
       FlightNum, TailNum, ActualElapsedTime, CRSElapsedTime, AirTime,
       {parsed('ArrDelay')} AS ArrDelay, {parsed('DepDelay')} AS DepDelay, Origin, Dest, Distance,
       TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted,
       {parsed('CarrierDelay')} AS CarrierDelay, {parsed('WeatherDelay')} AS WeatherDelay,
       {parsed('NASDelay')} AS NASDelay, {parsed('SecurityDelay')} AS SecurityDelay,
       {parsed('LateAircraftDelay')} AS LateAircraftDelay, source_file, ingest_ts
FROM r WHERE rn = 1
"""


def read_flight_table(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a stored flight table, delays parsed, in declared column order."""
    current = versioned.read_current(spark, table, TABLE_PARTITIONS, FLIGHT_SCHEMA)
    if current is None:
        return spark.createDataFrame([], typed_flight_schema())
    return parse_delays(current.select(*FLIGHT_COLUMNS))


def upsert(rows: DataFrame, table: str) -> None:
    """Merge ``rows`` (delivered text) into the stored table at ``table``.

    The table is partitioned by (Year, Month) and keeps delay text as
    delivered, so a later correction is compared on the same terms. Only
    the partitions that receive rows are read and merged; the merged
    partitions are written once, as a new run of the
    append-only table (``sources.versioned``), so readers switch to them
    at once and nothing is deleted. The merge keeps the latest version per
    natural key, so applying the same rows twice gives the same table.
    """
    spark = rows.sparkSession
    rows = rows.select(*FLIGHT_COLUMNS)
    touched = [tuple(r) for r in rows.select(*TABLE_PARTITIONS).distinct().collect()]
    if not touched:
        return
    merged_input = rows
    current = versioned.read_current(spark, table, TABLE_PARTITIONS, FLIGHT_SCHEMA)
    if current is not None:
        keys = F.struct(*[F.col(c) for c in TABLE_PARTITIONS])
        wanted = [F.struct(*[F.lit(v) for v in t]) for t in touched]
        merged_input = rows.unionByName(current.select(*FLIGHT_COLUMNS).where(keys.isin(*wanted)))
    versioned.commit(merged_versions(merged_input), table, TABLE_PARTITIONS, arranged=True)


# --------------------------------------------------------------------------
# Incremental load of delivered files


def loaded_files(spark: SparkSession, log_path: str) -> DataFrame:
    """The files that an incremental-load log names, one row each (column ``file``)."""
    log = read_stored(spark, log_path, "json")
    return spark.createDataFrame([], "file string") if log is None else log.select("file")


def incremental_load(
    spark: SparkSession,
    landing: str,
    table: str,
    log_path: str,
    files_per_batch: int = 64,
    max_batches: int | None = None,
) -> int:
    """Apply delivered files from ``landing`` to the stored table, oldest ingest first.

    ``landing`` holds one folder per delivered file (``source_file=<name>``).
    Files already named in the log at ``log_path`` are skipped; the rest are
    ordered by their earliest ingest time and applied ``files_per_batch`` at
    a time with ``upsert``. After each batch its file names are appended to
    the log (a JSON folder), so a stopped run resumes at the next file. A
    batch interrupted before its log entry is applied again on restart,
    which the merge makes harmless. ``max_batches`` stops early (for a
    bounded run). Returns the number of batches applied. Only the names of
    one batch at a time come to the driver, however many files there are.
    """
    delivered = spark.read.option("basePath", landing).parquet(landing)
    files = delivered.where(F.col("source_file").isNotNull()).groupBy("source_file")
    files = files.agg(F.min(F.unix_micros("ingest_ts")).alias("_first"))
    pending = cut_lineage(files.join(loaded_files(spark, log_path), F.col("source_file") == F.col("file"), "left_anti"))
    oldest = F.struct("_first", "source_file")
    batches = 0
    while max_batches is None or batches < max_batches:
        batch = pending.orderBy(oldest).limit(files_per_batch).collect()
        if not batch:
            break
        names = [r["source_file"] for r in batch]
        upsert(delivered.where(F.col("source_file").isin(names)), table)
        spark.createDataFrame([(n,) for n in names], "file string").coalesce(1).write.mode("append").json(log_path)
        last = F.struct(F.lit(batch[-1]["_first"]).cast("long"), F.lit(names[-1]))
        pending = pending.where(oldest > last)
        batches += 1
    return batches


# --------------------------------------------------------------------------
# Dimension checks and report export


def dimension_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the carrier and airport lists, one row per (kind, code).

    Duplicate keys count list rows; missing codes count flight rows (a row
    counts once per column, Origin and Dest, that holds the code). Flights
    are counted first per carrier and route in one scan, then per code, and
    anti-joined to the small lists.
    """
    t = load_tables(spark, folder)
    dup_c = (
        t.carriers.groupBy(F.col("Code").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1).select(F.lit("carrier_dup_key").alias("kind"), "code", "rows")
    )
    dup_a = (
        t.airports.groupBy(F.col("iata").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1).select(F.lit("airport_dup_key").alias("kind"), "code", "rows")
    )
    carrier, airport = F.lit("carrier_missing").alias("kind"), F.lit("airport_missing").alias("kind")
    listed = t.carriers.select(carrier, F.col("Code").alias("code")).union(
        t.airports.select(airport, F.col("iata").alias("code"))
    )
    used = F.array(
        F.struct(carrier, F.col("UniqueCarrier").alias("code")),
        F.struct(airport, F.col("Origin").alias("code")),
        F.struct(airport, F.col("Dest").alias("code")),
    )
    flown = (
        t.flights.groupBy("UniqueCarrier", "Origin", "Dest").agg(F.count(F.lit(1)).alias("n"))
        .select("n", F.inline(used))
        .where(F.col("code").isNotNull())
        .groupBy("kind", "code").agg(F.sum("n").alias("rows"))
    )
    missing = flown.join(bounded_broadcast(listed.distinct()), ["kind", "code"], "left_anti")
    return dup_c.unionByName(dup_a).unionByName(missing)


DIMENSION_CHECKS_SQL = """
SELECT 'carrier_dup_key' AS kind, Code AS code, count(*) AS rows FROM carrier_codes GROUP BY Code HAVING count(*) > 1
UNION ALL
SELECT 'airport_dup_key', iata, count(*) FROM airport_list GROUP BY iata HAVING count(*) > 1
UNION ALL
SELECT 'carrier_missing', UniqueCarrier, count(*) FROM flight_records
WHERE UniqueCarrier IS NOT NULL AND UniqueCarrier NOT IN (SELECT Code FROM carrier_codes WHERE Code IS NOT NULL)
GROUP BY UniqueCarrier
UNION ALL
SELECT 'airport_missing', code, count(*) FROM (
  SELECT Origin AS code FROM flight_records UNION ALL SELECT Dest FROM flight_records) e
WHERE code IS NOT NULL AND code NOT IN (SELECT iata FROM airport_list WHERE iata IS NOT NULL)
GROUP BY code
"""


def export_report_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the carrier delay report as Parquet, CSV and JSON folders and read each back.

    Returns ``format`` plus the report columns, one row per (format, report row).
    """
    t = load_tables(spark, folder)
    report = carrier_mean_delay(carrier_flights(t.flights, t.carriers))
    report = cut_lineage(report)
    base = (out_dir or run_folder(spark, "export")).rstrip("/")
    out = None
    for fmt in REPORT_FORMATS:
        path = f"{base}/{fmt}"
        write_report(report, path, fmt)
        back = read_report(spark, path, fmt, report.schema).select(F.lit(fmt).alias("format"), "*")
        out = back if out is None else out.unionByName(back)
    return out


EXPORT_REPORT_TABLES_SQL = f"""
WITH {CARRIER_FLIGHTS_CTE},
r AS (SELECT UniqueCarrier, AirlineName, avg(ArrDelay) AS AverageArrivalDelay
      FROM cf WHERE ArrDelay > 0 GROUP BY UniqueCarrier, AirlineName)
SELECT f.format, r.* FROM (VALUES ('parquet'), ('csv'), ('json')) f(format), r
"""


def normalized_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row with the seven delay columns and Month parsed to int; nothing dropped."""
    return normalize_flights(read_flight_records(spark, folder))


# --------------------------------------------------------------------------
# Aircraft rotations


def valid_tail(c: str = "TailNum"):
    """A registration that can identify one aircraft: 2 to 10 letters and digits, with both.

    Placeholders such as ``0``, ``000000`` or ``UNKNOW`` and overlong junk fail,
    which also keeps them from forming one huge group per day.
    """
    t = F.col(c)
    return (
        t.isNotNull()
        & (F.length(t) >= 2)
        & (F.length(t) <= 10)
        & t.rlike("^[A-Z0-9]+$")
        & t.rlike("[A-Z]")
        & t.rlike("[0-9]")
    )


def late_aircraft_knock_on(spark: SparkSession, folder: str, late_minutes: int = 15) -> DataFrame:
    """How a late inbound aircraft delays its next departure, per carrier.

    Each flight is taken in its latest delivered version. Legs of one
    aircraft (valid TailNum) on one day are ordered by scheduled departure;
    for every leg that leaves from where the one before it landed, that leg's arrival delay decides
    whether it follows a late (``late_minutes`` or more) or an on-time
    arrival. Reported per listed carrier: leg counts and mean departure
    delay after each. The window is partitioned by aircraft and day, so a
    group is one day of one aircraft.
    """
    t = load_tables(spark, folder)
    used = (*NATURAL_KEY, "CRSDepTime", "TailNum", "ArrDelay", "DepDelay", "Cancelled")
    latest = latest_versions(t.flights, used).where(valid_tail() & (F.col("Cancelled") == 0))
    legs = parse_delays(latest, ("ArrDelay", "DepDelay")).select(
        "TailNum", "Year", "Month", "DayofMonth", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest",
        "ArrDelay", "DepDelay",
    )
    day = Window.partitionBy("TailNum", "Year", "Month", "DayofMonth").orderBy(
        "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest"
    )
    legs = legs.withColumn("prev_arr", F.lag("ArrDelay").over(day)).withColumn("prev_dest", F.lag("Dest").over(day))
    legs = legs.where((F.col("prev_dest") == F.col("Origin")) & F.col("prev_arr").isNotNull() & F.col("DepDelay").isNotNull())
    legs = join_carriers(legs.select("UniqueCarrier", "prev_arr", "DepDelay"), t.carriers)
    after_late = F.col("prev_arr") >= late_minutes
    return legs.groupBy("UniqueCarrier").agg(
        F.count(F.when(after_late, 1)).alias("legs_after_late"),
        F.avg(F.when(after_late, F.col("DepDelay"))).alias("dep_delay_after_late"),
        F.count(F.when(~after_late, 1)).alias("legs_after_on_time"),
        F.avg(F.when(~after_late, F.col("DepDelay"))).alias("dep_delay_after_on_time"),
    )


LATE_AIRCRAFT_KNOCK_ON_SQL = f"""
WITH lv AS ({LATEST_VERSIONS_SQL}),
legs AS (
  SELECT *, lag(ArrDelay) OVER day AS prev_arr, lag(Dest) OVER day AS prev_dest
  FROM lv
  WHERE TailNum IS NOT NULL AND length(TailNum) BETWEEN 2 AND 10
    AND regexp_matches(TailNum, '^[A-Z0-9]+$') AND regexp_matches(TailNum, '[A-Z]')
    AND regexp_matches(TailNum, '[0-9]') AND Cancelled = 0
  WINDOW day AS (PARTITION BY TailNum, Year, Month, DayofMonth
                 ORDER BY CRSDepTime NULLS FIRST, UniqueCarrier NULLS FIRST,
                          FlightNum NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST))
SELECT l.UniqueCarrier,
       count(*) FILTER (WHERE prev_arr >= 15) AS legs_after_late,
       avg(DepDelay) FILTER (WHERE prev_arr >= 15) AS dep_delay_after_late,
       count(*) FILTER (WHERE prev_arr < 15) AS legs_after_on_time,
       avg(DepDelay) FILTER (WHERE prev_arr < 15) AS dep_delay_after_on_time
FROM legs l JOIN carrier_codes c ON l.UniqueCarrier = c.Code
WHERE prev_dest = Origin AND prev_arr IS NOT NULL AND DepDelay IS NOT NULL
GROUP BY l.UniqueCarrier
"""
