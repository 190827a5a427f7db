"""Properties of parsing and ordering, and plan checks on the reports."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.functions.parse import parse_int_text
from flightlens.plans import delay_reports as dr
from flightlens.plans import network_reports as nr
from tests.conftest import assert_same_rows, rows_of

_INT_TEXT = re.compile(r"^([+-]?[0-9]+)(\.[0-9]*)?$")


def python_parse(text):
    """Plain-Python statement of the delay-text rule."""
    if text is None:
        return None
    m = _INT_TEXT.match(text.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


delay_texts = st.one_of(
    st.none(),
    st.sampled_from(["NA", "", "?", " ", ".5", "-", "12.", " 7", "7 ", "+3", "-0", "1e3", "99999999999"]),
    st.from_regex(r"\A ?[+-]?[0-9]{1,4}(\.[0-9]{0,2})? ?\Z"),
    st.text(alphabet="0123456789 .-+NA?", max_size=6),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(delay_texts, min_size=1, max_size=60))
def test_parse_matches_the_stated_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_text("t")).collect()]
    assert got == [python_parse(t) for t in texts]


def test_reports_do_not_depend_on_partitioning(spark, odd):
    a = rows_of(dr.city_pair_arr_delay(spark, odd))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of(dr.city_pair_arr_delay(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(a, b)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = [
    dr.sfo_monthly_arr_delay, dr.sfo_weekday_arr_delay, dr.carrier_arr_delay, dr.sfo_carrier_ranking,
    dr.city_pair_arr_delay, dr.east_coast_arr_delay, dr.airport_delay_profile, dr.worst_routes_per_origin,
    nr.sfo_worst_routes, nr.flight_edges,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_report_plans_stay_in_the_jvm_and_prune_columns(spark, sf001, report):
    plan = _plan(report(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    flight_scans = [
        block for block in plan.split("\n\n") if "Scan parquet" in block and "flight_records" in block
    ]
    assert flight_scans
    for block in flight_scans:
        schema = re.search(r"ReadSchema: struct<(.*)>", block).group(1)
        assert schema.count(":") <= 8, schema


def test_dimension_joins_are_broadcast(spark, sf001):
    plan = _plan(dr.city_pair_arr_delay(spark, sf001))
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 3
    assert "SortMergeJoin" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(dr.sfo_monthly_arr_delay(spark, sf001))
    assert "EqualTo(Dest,SFO)" in plan
    plan = _plan(nr.sfo_worst_routes(spark, sf001))
    assert "EqualTo(Origin,SFO)" in plan
    edges = _plan(nr.flight_edge_frame(nr.load_tables(spark, sf001), year=2008).select("src"))
    assert "EqualTo(Year,2008)" in edges


def test_broadcast_only_below_the_size_bound(spark):
    from flightlens.session import bounded_broadcast

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = _plan(big.join(bounded_broadcast(small, max_bytes=100), "k"))
        unhinted = _plan(big.join(bounded_broadcast(small, max_bytes=50), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in unhinted and "SortMergeJoin" in unhinted


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=25))
def test_pagerank_ranks_sum_to_vertex_count(spark, pairs):
    from flightlens.operators.graph import pagerank, weighted_routes

    v = spark.createDataFrame([(f"v{i}",) for i in range(9)], "id string")
    e = spark.createDataFrame([(f"v{a}", f"v{b}") for a, b in pairs], "src string, dst string")
    ranks = [r["pagerank"] for r in pagerank(v, weighted_routes(e)).collect()]
    assert len(ranks) == 9
    assert sum(ranks) == pytest.approx(9.0)
    assert min(ranks) > 0
