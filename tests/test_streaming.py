"""Streaming jobs over a small landing folder the test builds, with a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flightlens.plans.curation import latest_versions, read_flight_table
from flightlens.sources.tables import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from flightlens.sources import versioned
from flightlens.streaming import flight_stream as fs

UTC = dt.timezone.utc


def _row(year, month, day, carrier, num, origin, dest, arr, dep, src, ts, cancelled=0, crs=830):
    r = dict.fromkeys(FLIGHT_COLUMNS)
    r.update(
        Year=year, Month=month, DayofMonth=day, DayOfWeek=1, CRSDepTime=crs, CRSArrTime=1100,
        UniqueCarrier=carrier, FlightNum=num, Origin=origin, Dest=dest, ArrDelay=arr, DepDelay=dep,
        CRSElapsedTime=150, Distance=700, Cancelled=cancelled, Diverted=0, source_file=src, ingest_ts=ts,
        CarrierDelay="NA", WeatherDelay="NA", NASDelay="NA", SecurityDelay="NA", LateAircraftDelay="NA",
    )
    return tuple(r[c] for c in FLIGHT_COLUMNS)


def _ts(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


# Made-up deliveries for the test: a regular file, a repeat of one row, a correction,
# a row with bad delay text and a row delivered long after its month.
FILES = [
    ("ontime_200801.csv", [
        _row(2008, 1, 5, "AA", 10, "ORD", "SFO", "30", "12", "ontime_200801.csv", _ts(2008, 2, 2)),
        _row(2008, 1, 5, "AA", 10, "ORD", "SFO", "30", "12", "ontime_200801.csv", _ts(2008, 2, 2)),
        _row(2008, 1, 6, "BB", 20, "ORD", "JFK", " 8", "?", "ontime_200801.csv", _ts(2008, 2, 2, 13)),
        _row(2008, 1, 6, "ZZ", 21, "ORD", "JFK", "50", "50", "ontime_200801.csv", _ts(2008, 2, 2, 14)),
    ]),
    ("revised_200801.csv", [
        _row(2008, 1, 5, "AA", 10, "ORD", "SFO", "45.0", "12", "revised_200801.csv", _ts(2008, 2, 20)),
    ]),
    ("ontime_200802.csv", [
        _row(2008, 2, 3, "AA", 11, "SFO", "ORD", "-5", "3", "ontime_200802.csv", _ts(2008, 3, 2), cancelled=1),
        _row(2008, 2, 3, "AA", 12, "SFO", "ORD", "NA", "NA", "ontime_200802.csv", _ts(2008, 3, 2), cancelled=1),
    ]),
    ("late_200801.csv", [
        _row(2008, 1, 7, "AA", 13, "ORD", "SFO", "90", "80", "late_200801.csv", _ts(2008, 6, 1)),
    ]),
]


@pytest.fixture()
def landing(spark, tmp_path):
    """Write each delivered file into its own folder, stamped with its ingest time."""
    staging = tmp_path / "staging"
    for name, rows in FILES:
        folder = staging / f"source_file={name}"
        spark.createDataFrame(rows, FLIGHT_SCHEMA).drop("source_file").coalesce(1).write.parquet(str(folder))
        epoch = min(r[FLIGHT_COLUMNS.index("ingest_ts")] for r in rows).timestamp()
        for f in os.listdir(folder):
            os.utime(folder / f, (epoch, epoch))
    return staging


def _deliver(staging, landing_dir, names):
    import shutil

    os.makedirs(landing_dir, exist_ok=True)
    for n in names:
        shutil.copytree(staging / f"source_file={n}", os.path.join(landing_dir, f"source_file={n}"),
                        copy_function=shutil.copy2)


def _all_rows(spark):
    return spark.createDataFrame([r for _, rows in FILES for r in rows], FLIGHT_SCHEMA)


def _two_runs(staging, tmp_path, job):
    land, out = str(tmp_path / "landing"), str(tmp_path / "out")
    names = [n for n, _ in FILES]
    _deliver(staging, land, names[:2])
    job(land, out)
    _deliver(staging, land, names[2:])
    job(land, out)
    return out


def test_stream_ingest_keeps_latest_version(spark, landing, tmp_path):
    out = _two_runs(landing, tmp_path, lambda l, o: fs.stream_ingest(spark, l, o, files_per_batch=1))
    got = sorted(tuple(r) for r in read_flight_table(spark, f"{out}/flights").collect())
    from flightlens.operators.prepare import parse_delays

    want = sorted(tuple(r) for r in parse_delays(latest_versions(_all_rows(spark))).collect())
    assert got == want
    aa10 = [r for r in got if r[9] == 10]
    assert len(aa10) == 1 and aa10[0][14] == 45
    bad = versioned.read_current(spark, f"{out}/quarantine", ["batch_id"])
    assert sorted(r["FlightNum"] for r in bad.collect()) == [20]


def test_carrier_means_survive_restart(spark, landing, tmp_path):
    carriers = spark.createDataFrame([("AA", "Alpha Air"), ("BB", "Beta Air")], "Code string, Description string")
    out = _two_runs(landing, tmp_path, lambda l, o: fs.stream_carrier_delay(spark, l, carriers, o, 1))
    got = {r["UniqueCarrier"]: (r["AverageArrivalDelay"], r["late_arrivals"]) for r in versioned.read_current(spark, f"{out}/carrier_arr_delay", []).collect()}
    # AA late arrivals: 30, 30 (a repeat counts), 45 (the correction), 90 (the late row).
    assert got == {"AA": (pytest.approx(195 / 4), 4), "BB": (8.0, 1)}


def test_daily_dest_delay_drops_late_rows(spark, landing, tmp_path):
    carriers = spark.createDataFrame([("AA", "Alpha Air"), ("BB", "Beta Air")], "Code string, Description string")
    out = _two_runs(landing, tmp_path, lambda l, o: fs.stream_daily_dest_delay(spark, l, carriers, o, 1))
    got = {(r["Dest"], r["flight_date"]): (r["late_arrivals"], r["avg_arr_delay"]) for r in versioned.read_current(spark, f"{out}/daily_dest_delay", ["flight_month"]).collect()}
    assert got == {
        ("SFO", dt.date(2008, 1, 5)): (3, pytest.approx(35.0)),
        ("JFK", dt.date(2008, 1, 6)): (1, 8.0),
    }


def test_late_row_audit(spark, landing, tmp_path):
    out = _two_runs(landing, tmp_path, lambda l, o: fs.stream_late_row_audit(spark, l, o, 1))
    got = {r["source_file"]: (r["rows"], r["late_rows"], r["max_days_late"]) for r in versioned.read_current(spark, f"{out}/late_row_audit", []).collect()}
    assert got == {
        "ontime_200801.csv": (4, 0, 2),
        "revised_200801.csv": (1, 0, 20),
        "ontime_200802.csv": (2, 0, 2),
        "late_200801.csv": (1, 1, 122),
    }


def test_hub_departures(spark, landing, tmp_path):
    out = _two_runs(landing, tmp_path, lambda l, o: fs.stream_hub_departures(spark, l, o, "SFO", 1))
    got = [tuple(r) for r in versioned.read_current(spark, f"{out}/hub_departures", ["flight_month"]).select("flight_date", "hour", "departures", "cancelled").collect()]
    assert got == [(dt.date(2008, 2, 3), 8, 2, 2)]


def test_late_cutoff_is_month_end_plus_45_days(spark):
    df = spark.createDataFrame([(2008, 2), (2008, 12)], "Year int, Month int")
    got = [r[0] for r in df.select(F.unix_seconds(fs.late_cutoff())).collect()]
    assert got == [
        int(dt.datetime(2008, 4, 14, tzinfo=UTC).timestamp()),
        int(dt.datetime(2009, 2, 14, tzinfo=UTC).timestamp()),
    ]
