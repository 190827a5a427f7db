"""Steps over all delivered flights: what they shuffle, and how they spread what they write."""

import glob

import pytest
from pyspark.sql import functions as F

from flightlens.plans import curation
from flightlens.sources.tables import FLIGHT_SCHEMA, FlightTables


def _rows(spark, n, **columns):
    """``n`` flights in four partitions; every column that is not given is the same in all of them."""
    def value(field):
        if field.name in columns:
            return columns[field.name]
        if field.name == "ingest_ts":
            return F.timestamp_seconds(F.lit(1_200_000_000))
        return F.lit(5)

    ids = spark.range(n, numPartitions=4)
    return ids.select(*[value(f).cast(f.dataType).alias(f.name) for f in FLIGHT_SCHEMA.fields])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_carry_only_what_is_asked_for(spark):
    """The columns asked for come from the same version as in the whole rows, ties included."""
    rows = _rows(spark, 60, FlightNum=F.col("id") % 7, DepTime=F.col("id") % 3, DepDelay=F.col("id") % 5, TaxiIn=F.col("id"))
    columns = ("FlightNum", "DepTime", "DepDelay")
    some = curation.latest_versions(rows, columns)
    assert sorted(some.collect()) == sorted(curation.latest_versions(rows).select(*columns).collect())
    assert sorted(some.collect()) == sorted(curation.latest_versions(rows, columns, by_date=True).collect())
    assert "TaxiIn" not in _plan(some)


def test_flights_are_dealt_before_copies_are_sought(spark, tmp_path):
    _rows(spark, 60, FlightNum=F.col("id") % 7).write.parquet(str(tmp_path / "rows"))
    rows = FlightTables(spark.read.parquet(str(tmp_path / "rows")), None, None)
    for found in (curation.dedupe_flight_rows(spark, rows), curation.latest_versions(rows.flights)):
        assert found.count() == 7
        plan = _plan(found)
        assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_a_year_is_not_written_by_every_task(spark, tmp_path):
    rows = _rows(spark, 80, Year=2003 + F.col("id") % 5)
    table, _ = curation.ingest(rows, str(tmp_path / "flights"))
    assert table.count() == 80
    assert len(glob.glob(str(tmp_path / "flights" / "Year=*" / "*.parquet"))) == 5


def test_only_repeated_flights_are_shuffled_to_merge_them(spark, tmp_path, monkeypatch):
    """Flights that come once reach the stored table as they are; missing key values count as equal."""
    number = F.when(F.col("id") % 50 > 0, F.col("id") % 57)
    made = _rows(spark, 60, FlightNum=number, DepTime=F.col("id") % 3, ArrDelay=F.col("id") % 5)
    made.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    merged = curation.merged_versions(rows)
    once, repeated = _plan(merged).split("Aggregate", 1)
    assert "LeftAnti" in once and once.count("Exchange") == once.count("BroadcastExchange")
    assert repeated.index("Exchange rangepartitioning") < repeated.index("LeftSemi")
    want = sorted(map(str, curation.latest_versions(rows).collect()))
    assert sorted(map(str, merged.collect())) == want
    monkeypatch.setattr(curation, "MOST_REPEATED", 0)
    dealt = curation.merged_versions(rows)
    assert "LeftAnti" not in _plan(dealt) and sorted(map(str, dealt.collect())) == want
