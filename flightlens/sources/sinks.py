"""Storing report tables as Parquet, CSV or JSON folders and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_FORMATS = ("parquet", "csv", "json")


# Standard quoting: quotes are doubled and line breaks may stand inside quotes. Missing values are
# left empty and an empty text is written as two quotes.
_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MISSING = "\x00missing\x00"  # stands for an empty field while reading; no report holds it


def write_report(report: DataFrame, path: str, fmt: str) -> None:
    """Write ``report`` to the folder ``path`` in ``fmt`` (CSV with a header row)."""
    w = report.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        w = w.options(**_CSV, nullValue="", emptyValue='""')
    elif fmt == "json":
        w = w.option("ignoreNullFields", "false")
    w.save(path)


def read_report(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a stored report back with its known schema, columns in schema order."""
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.options(**_CSV, multiLine="true", enforceSchema="false", nullValue=_MISSING, emptyValue="")
    if fmt != "parquet":
        r = r.schema(schema)
    return r.load(path).select(*schema.fieldNames())
