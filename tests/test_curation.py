"""Curation jobs: CSV round trip, ingest, quarantine, duplicates, corrections, loads, exports."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from flightlens.plans import curation as cu
from flightlens.plans import delay_reports
from flightlens.sources.tables import FLIGHT_COLUMNS, read_flight_records
from tests.conftest import assert_matches_sql, assert_same_rows, duck_rows, rows_of


def test_csv_round_trip_keeps_every_row(spark, odd, tmp_path):
    out = str(tmp_path / "csv")
    back = cu.flights_csv_round_trip(spark, odd, out_dir=out)
    typed = cu.normalized_flights(spark, odd)
    # A code spelled NA is indistinguishable from a missing value in this format.
    na_codes = [c for c in ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode", "source_file")]
    for c in na_codes:
        typed = typed.withColumn(c, F.when(F.col(c) != "NA", F.col(c)))
    assert back.columns == list(FLIGHT_COLUMNS)
    assert_same_rows(rows_of(back), rows_of(typed))
    years = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "file_year=*")))
    for y in years:
        assert len(glob.glob(os.path.join(out, y, "*.csv"))) == 1


def test_ingest_counts_unparsable_text(spark, odd, tmp_path):
    table, counts = cu.ingest(read_flight_records(spark, odd), str(tmp_path / "t"))
    assert table.count() == read_flight_records(spark, odd).count()
    assert os.path.isdir(str(tmp_path / "t" / "Year=2008"))
    for c, n in counts.items():
        _, rows = duck_rows(
            odd,
            f"SELECT count(*) FROM flight_records WHERE {c} IS NULL OR ({c} <> 'NA' AND "
            f"TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER) IS NULL)",
        )
        assert n == rows[0][0], c


def test_quarantine_matches_sql_and_counts_add_up(spark, odd, tmp_path):
    t = cu.load_tables(spark, odd)
    clean, bad = cu.quarantine(t.flights, t.carriers, t.airports, str(tmp_path))
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(bad).count()
    assert n_clean + n_bad == t.flights.count()
    got = spark.read.parquet(bad).select(*cu.QUARANTINE_COLUMNS)
    assert_matches_sql(got, odd, cu.QUARANTINE_BAD_FLIGHT_ROWS_SQL)


def test_dedupe_matches_sql(spark, odd):
    assert_matches_sql(cu.dedupe_flight_rows(spark, odd), odd, cu.DEDUPE_FLIGHT_ROWS_SQL)


def test_upsert_matches_sql_and_is_idempotent(spark, odd, tmp_path):
    table = str(tmp_path / "flights")
    got = cu.upsert_flight_corrections(spark, odd, out_dir=table)
    assert_matches_sql(got, odd, cu.LATEST_VERSIONS_SQL)
    cu.upsert(read_flight_records(spark, odd), table)
    assert_matches_sql(cu.read_flight_table(spark, table), odd, cu.LATEST_VERSIONS_SQL)


def test_incremental_load_resumes_without_doubling(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    read_flight_records(spark, sf0001).write.partitionBy("source_file").parquet(landing)
    table, log = str(tmp_path / "table"), str(tmp_path / "log")
    assert cu.incremental_load(spark, landing, table, log, files_per_batch=20, max_batches=2) == 2
    assert cu.loaded_files(spark, log).distinct().count() == 40
    # The restart skips the 40 logged files and applies the rest.
    cu.incremental_load(spark, landing, table, log, files_per_batch=20)
    files = read_flight_records(spark, sf0001).select("source_file").distinct().count()
    assert cu.loaded_files(spark, log).count() == files
    assert cu.incremental_load(spark, landing, table, log) == 0
    assert_matches_sql(cu.read_flight_table(spark, table), sf0001, cu.LATEST_VERSIONS_SQL)


def test_dimension_checks_match_sql(spark, odd):
    assert_matches_sql(cu.dimension_checks(spark, odd), odd, cu.DIMENSION_CHECKS_SQL)


def test_export_round_trips_each_format(spark, odd, tmp_path):
    out = cu.export_report_tables(spark, odd, out_dir=str(tmp_path))
    report = rows_of(delay_reports.carrier_arr_delay(spark, odd))
    for fmt in ("parquet", "csv", "json"):
        got = [tuple(r)[1:] for r in out.where(F.col("format") == fmt).collect()]
        assert_same_rows(got, report, rel=1e-12)


def test_ingest_and_round_trip_match_sql(spark, odd, tmp_path):
    assert_matches_sql(cu.ingest_flight_files(spark, odd, out_dir=str(tmp_path / "i")), odd, cu.TYPED_FLIGHTS_SQL)
    assert_matches_sql(
        cu.flights_csv_round_trip(spark, odd, out_dir=str(tmp_path / "c")), odd, cu.FLIGHTS_CSV_ROUND_TRIP_SQL
    )


def test_export_matches_sql(spark, odd, tmp_path):
    assert_matches_sql(cu.export_report_tables(spark, odd, out_dir=str(tmp_path)), odd, cu.EXPORT_REPORT_TABLES_SQL)


def test_late_aircraft_knock_on_matches_sql(spark, odd, sf001):
    assert_matches_sql(cu.late_aircraft_knock_on(spark, odd), odd, cu.LATE_AIRCRAFT_KNOCK_ON_SQL)
    assert_matches_sql(cu.late_aircraft_knock_on(spark, sf001), sf001, cu.LATE_AIRCRAFT_KNOCK_ON_SQL)
