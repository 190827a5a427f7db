"""Shared SQL fragments for the check SQL kept beside each analysis.

The analyses are Spark DataFrame code; the SQL beside them restates what they
return in plain SQL over the tables ``flight_records``, ``carrier_codes`` and
``airport_list`` (DuckDB dialect), so tests can check one against the other.
"""

from __future__ import annotations

# Optional sign and digits, then an optional '.' with digits that is dropped.
INT_TEXT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?$"


def parsed(col: str) -> str:
    """SQL for the integer value of delivered delay text, NULL when unusable."""
    return f"TRY_CAST(regexp_extract(trim({col}), '{INT_TEXT_PATTERN}', 1) AS INTEGER)"


def month_label(col: str) -> str:
    return (
        f"CASE WHEN {col} BETWEEN 1 AND 12 THEN "
        f"['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][{col}] END"
    )


def weekday_label(col: str) -> str:
    return (
        f"CASE WHEN {col} BETWEEN 1 AND 7 THEN "
        f"['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][{col}] END"
    )


# Carrier-joined flights with parsed delays: the view under every delay report.
CARRIER_FLIGHTS_CTE = f"""
cf AS (
  SELECT f.Year, f.Month, f.DayOfWeek, f.UniqueCarrier, f.Origin, f.Dest,
         {parsed('f.ArrDelay')} AS ArrDelay,
         {parsed('f.DepDelay')} AS DepDelay,
         c.Description AS AirlineName
  FROM flight_records f JOIN carrier_codes c ON f.UniqueCarrier = c.Code
)"""
