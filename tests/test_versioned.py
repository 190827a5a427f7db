"""Append-only versioned tables: commits replace partitions without deleting files."""

from __future__ import annotations

import glob
import os

from flightlens.sources import versioned


def test_commits_replace_partitions_and_keep_old_files(spark, tmp_path):
    path = str(tmp_path / "t")
    assert versioned.read_current(spark, path, ["p"]) is None
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "p int, v string")
    versioned.commit(first, path, ["p"])
    second = spark.createDataFrame([(2, "z")], "p int, v string")
    versioned.commit(second, path, ["p"])
    got = sorted(tuple(r) for r in versioned.read_current(spark, path, ["p"]).select("p", "v").collect())
    assert got == [(1, "a"), (1, "b"), (2, "z")]
    # Both runs are still on storage; only the log decides what is current.
    assert len(glob.glob(os.path.join(path, "run=*"))) == 2
    # An uncommitted run (data without a log row) is never read.
    spark.createDataFrame([(1, "ghost")], "p int, v string").write.partitionBy("p").parquet(
        os.path.join(path, "run=00000000T000000-uncommitted")
    )
    again = sorted(tuple(r) for r in versioned.read_current(spark, path, ["p"]).select("p", "v").collect())
    assert again == got


def test_whole_table_versions(spark, tmp_path):
    path = str(tmp_path / "w")
    versioned.commit(spark.createDataFrame([("x", 1)], "k string, n int"), path, [])
    versioned.commit(spark.createDataFrame([("x", 2), ("y", 3)], "k string, n int"), path, [])
    assert sorted(tuple(r) for r in versioned.read_current(spark, path, []).collect()) == [("x", 2), ("y", 3)]
