"""Spark SQL over views and the pandas-UDF labels agree with the DataFrame reports."""

from __future__ import annotations

from flightlens.plans import delay_reports as dr
from flightlens.plans import sql_views
from tests.conftest import assert_same_rows, rows_of


def test_sql_over_views_equals_dataframe_report(spark, odd):
    assert_same_rows(rows_of(sql_views.sql_over_views(spark, odd)), rows_of(dr.sfo_monthly_arr_delay(spark, odd)))
    assert_same_rows(
        rows_of(sql_views.weekday_sql_over_views(spark, odd)), rows_of(dr.sfo_weekday_arr_delay(spark, odd))
    )
    dep = sql_views.monthly_late_mean_sql(spark, "ORD", "dep", "AvgDepDelay")
    assert_same_rows(rows_of(dep), rows_of(dr.ord_monthly_dep_delay(spark, odd)))


def test_udf_labels_equal_native_labels(spark, odd):
    assert_same_rows(rows_of(dr.udf_calendar_labels(spark, odd)), rows_of(dr.calendar_labels(spark, odd)))
    df = spark.createDataFrame([(0,), (1,), (12,), (13,), (None,)], "m int")
    from flightlens.functions.label_udfs import month_name_udf, weekday_name_udf

    got = [tuple(r) for r in df.select(month_name_udf("m"), weekday_name_udf("m")).collect()]
    assert got == [(None, None), ("Jan", "Monday"), ("Dec", None), (None, None), (None, None)]
