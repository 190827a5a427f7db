"""Reports that count each flight once, against their SQL."""

from __future__ import annotations

import pytest

from flightlens.plans import latest_flights as lf
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize(
    "report, sql",
    [
        (lf.carrier_month_restatements, lf.CARRIER_MONTH_RESTATEMENTS_SQL),
        (lf.airport_day_against_normal, lf.AIRPORT_DAY_AGAINST_NORMAL_SQL),
        (lf.missed_connections, lf.MISSED_CONNECTIONS_SQL),
    ],
)
def test_report_matches_sql(spark, request, folder, report, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(report(spark, path), path, sql)
