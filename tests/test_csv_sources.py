"""CSV files keep every value, show their column types, and feed all reports."""

from __future__ import annotations

import pytest

from flightlens.operators.intervals import bootstrap_interval
from flightlens.sources import sinks
from flightlens.sources.tables import load_tables
from tests.conftest import rows_of

# Made-up names that are hard to keep in a CSV file.
NAMES = [
    ("NA", 'Air "Alpha" Co'), ('"q"', "two\nlines, and\r\na comma "), (" b ", ""), ("n", None), ("\\", "ends \\"),
    ("é", '\\"x'), ("x", "NA"), (None, '"'), ("a,b", "\n"), ("'", "  "), ("%", "%4EA"),
]


@pytest.mark.parametrize("fmt", sinks.REPORT_FORMATS)
def test_reports_keep_every_value(spark, tmp_path, fmt):
    df = spark.createDataFrame([(*names, 1.5) for names in NAMES], "a string, b string, v double")
    sinks.write_report(df, str(tmp_path / "report"), fmt)
    assert set(rows_of(sinks.read_report(spark, str(tmp_path / "report"), fmt, df.schema))) == {(*names, 1.5) for names in NAMES}


@pytest.mark.parametrize("n", [2, 30, 500, 300_000])
def test_intervals_match_drawn_resamples(n):
    import numpy as np

    rng = np.random.default_rng(n)
    values, counts = np.unique(rng.gamma(0.7, 40, n).astype(int) + 1, return_counts=True)
    low, high = bootstrap_interval(values, counts)
    means = rng.multinomial(n, counts / n, size=20_000) @ values / n
    assert (means < low).mean() <= 0.03 and (means > high).mean() <= 0.03
    if n >= 30:
        assert (means < low).mean() >= 0.02 and (means > high).mean() >= 0.02
    assert bootstrap_interval(np.array([7]), np.array([n])) == (7, 7)
