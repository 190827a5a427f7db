"""Calendar labels as vectorised pandas UDFs.

The reports use the native expressions in ``flightlens.functions.parse``;
these Arrow-batched versions exist for callers that register Python
functions in SQL, and are checked to agree with the native ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from flightlens.functions.parse import MONTH_ABBREVIATIONS, WEEKDAY_NAMES

_MONTH_MAP = {i + 1: m for i, m in enumerate(MONTH_ABBREVIATIONS)}
_DAY_MAP = {i + 1: d for i, d in enumerate(WEEKDAY_NAMES)}


@F.pandas_udf("string")
def month_name_udf(month: pd.Series) -> pd.Series:
    """``'Jan'`` .. ``'Dec'`` for 1..12, NULL otherwise."""
    return month.map(_MONTH_MAP).astype("object").where(month.map(_MONTH_MAP).notna(), None)


@F.pandas_udf("string")
def weekday_name_udf(day: pd.Series) -> pd.Series:
    """``'Monday'`` for 1 .. ``'Sunday'`` for 7, NULL otherwise."""
    return day.map(_DAY_MAP).astype("object").where(day.map(_DAY_MAP).notna(), None)
