"""Delay reports against the SQL that restates them, over the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from flightlens.plans import delay_reports as dr
from tests.conftest import assert_matches_sql

CASES = [
    (dr.sfo_monthly_arr_delay, dr.SFO_MONTHLY_ARR_DELAY_SQL),
    (dr.sfo_monthly_dep_delay, dr.SFO_MONTHLY_DEP_DELAY_SQL),
    (dr.ord_monthly_dep_delay, dr.ORD_MONTHLY_DEP_DELAY_SQL),
    (dr.sfo_monthly_dep_delay_leaving, dr.SFO_MONTHLY_DEP_DELAY_LEAVING_SQL),
    (dr.sfo_weekday_arr_delay, dr.SFO_WEEKDAY_ARR_DELAY_SQL),
    (dr.carrier_arr_delay, dr.CARRIER_ARR_DELAY_SQL),
    (dr.sfo_carrier_ranking, dr.SFO_CARRIER_RANKING_SQL),
    (dr.sfo_carrier_ranking_late_arrivals, dr.SFO_CARRIER_RANKING_LATE_ARRIVALS_SQL),
    (dr.sfo_carrier_ranking_zero_fill, dr.SFO_CARRIER_RANKING_ZERO_FILL_SQL),
    (dr.carrier_monthly_arr_delay, dr.CARRIER_MONTHLY_ARR_DELAY_SQL),
    (dr.carrier_route_arr_delay, dr.CARRIER_ROUTE_ARR_DELAY_SQL),
    (dr.cancellation_rate_by_carrier_month, dr.CANCELLATION_RATE_BY_CARRIER_MONTH_SQL),
    (dr.delay_cause_minutes_by_carrier, dr.DELAY_CAUSE_MINUTES_BY_CARRIER_SQL),
    (dr.city_joined_flights, dr.CITY_JOINED_FLIGHTS_SQL),
    (dr.city_pair_arr_delay, dr.CITY_PAIR_ARR_DELAY_SQL),
    (dr.city_pair_best_five, dr.CITY_PAIR_BEST_FIVE_SQL),
    (dr.east_coast_dep_delay, dr.EAST_COAST_DEP_DELAY_SQL),
    (dr.east_coast_arr_delay, dr.EAST_COAST_ARR_DELAY_SQL),
    (dr.east_coast_best_month, dr.EAST_COAST_BEST_MONTH_SQL),
    (dr.carrier_joined_flights, dr.CARRIER_JOINED_FLIGHTS_SQL),
    (dr.calendar_labels, dr.CALENDAR_LABELS_SQL),
    (dr.airport_monthly_arr_delay, dr.AIRPORT_MONTHLY_ARR_DELAY_SQL),
    (dr.airport_weekday_arr_delay, dr.AIRPORT_WEEKDAY_ARR_DELAY_SQL),
    (dr.year_month_delay_trend, dr.YEAR_MONTH_DELAY_TREND_SQL),
    (dr.departure_hour_delay, dr.DEPARTURE_HOUR_DELAY_SQL),
    (dr.airport_delay_profile, dr.AIRPORT_DELAY_PROFILE_SQL),
    (dr.worst_routes_per_origin, dr.WORST_ROUTES_PER_ORIGIN_SQL),
    (dr.carrier_on_time_rate, dr.CARRIER_ON_TIME_RATE_SQL),
    (dr.route_reliability, dr.ROUTE_RELIABILITY_SQL),
    (dr.airport_taxi_times, dr.AIRPORT_TAXI_TIMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_sf001(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_odd(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), odd, sql)


def test_reports_over_a_curated_table_skip_parsing(spark, odd, tmp_path):
    from flightlens.operators.delays import carrier_mean_delay
    from flightlens.operators.prepare import carrier_flights
    from flightlens.plans.curation import ingest
    from flightlens.sources.tables import load_tables, read_flight_records

    ingest(read_flight_records(spark, odd), str(tmp_path / "curated"))
    t = load_tables(spark, odd, flights_path=str(tmp_path / "curated"))
    assert dict(t.flights.dtypes)["ArrDelay"] == "int"
    report = carrier_mean_delay(carrier_flights(t.flights, t.carriers))
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        report.explain("formatted")
    assert "regexp_extract" not in buf.getvalue()
    assert_matches_sql(report, odd, dr.CARRIER_ARR_DELAY_SQL)


def test_tables_missing_columns_read_as_null(spark, tmp_path):
    from flightlens.sources.tables import conform, FLIGHT_SCHEMA

    # Made-up rows for the test: an older layout without the cause columns, plus an extra column.
    df = spark.createDataFrame([(2008, 1, "AA", " 7", "x")], "Year int, Month int, UniqueCarrier string, ArrDelay string, extra string")
    out = conform(df, FLIGHT_SCHEMA)
    assert out.columns == [f.name for f in FLIGHT_SCHEMA.fields]
    row = out.first()
    assert row["ArrDelay"] == " 7" and row["CarrierDelay"] is None and row["Year"] == 2008
