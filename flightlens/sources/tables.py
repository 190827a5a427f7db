"""Declared schemas and readers for the three input tables.

Flight rows arrive as delivered: the seven delay columns are still text
(``"NA"``, ``" 12"``, ``"12.0"``, ``"?"``). Readers select columns by name so
extra or reordered columns in the files do not matter, and Catalyst prunes the
scan to the columns a query actually uses.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven delay columns, delivered as text and parsed to whole minutes.
DELAY_TEXT_COLUMNS = (
    "ArrDelay",
    "DepDelay",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)

Source = DataFrame | Callable[[], DataFrame]

_I = T.IntegerType()
_S = T.StringType()

# Flight rows as delivered, in file order.
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("Year", _I),
        T.StructField("Month", _I),
        T.StructField("DayofMonth", _I),
        T.StructField("DayOfWeek", _I),
        T.StructField("DepTime", _I),
        T.StructField("CRSDepTime", _I),
        T.StructField("ArrTime", _I),
        T.StructField("CRSArrTime", _I),
        T.StructField("UniqueCarrier", _S),
        T.StructField("FlightNum", _I),
        T.StructField("TailNum", _S),
        T.StructField("ActualElapsedTime", _I),
        T.StructField("CRSElapsedTime", _I),
        T.StructField("AirTime", _I),
        T.StructField("ArrDelay", _S),
        T.StructField("DepDelay", _S),
        T.StructField("Origin", _S),
        T.StructField("Dest", _S),
        T.StructField("Distance", _I),
        T.StructField("TaxiIn", _I),
        T.StructField("TaxiOut", _I),
        T.StructField("Cancelled", _I),
        T.StructField("CancellationCode", _S),
        T.StructField("Diverted", _I),
        T.StructField("CarrierDelay", _S),
        T.StructField("WeatherDelay", _S),
        T.StructField("NASDelay", _S),
        T.StructField("SecurityDelay", _S),
        T.StructField("LateAircraftDelay", _S),
        T.StructField("source_file", _S),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

FLIGHT_COLUMNS = tuple(f.name for f in FLIGHT_SCHEMA.fields)
CARRIER_COLUMNS = ("Code", "Description")
AIRPORT_COLUMNS = ("iata", "airport", "city", "state", "country", "lat", "long")


class FlightTables:
    """The flights and the two lists, each opened when first used.

    Each argument is a DataFrame or a function that returns one. Every report takes a
    ``FlightTables`` in place of a folder, so one can run on frames that are already there.
    """

    def __init__(self, flights: Source, carriers: Source, airports: Source):
        self._flights, self._carriers, self._airports = flights, carriers, airports

    @cached_property
    def flights(self) -> DataFrame:
        return self._flights() if callable(self._flights) else self._flights

    @cached_property
    def carriers(self) -> DataFrame:
        return self._carriers() if callable(self._carriers) else self._carriers

    @cached_property
    def airports(self) -> DataFrame:
        return self._airports() if callable(self._airports) else self._airports


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Delay columns that are already stored as integers (a curated table
    written by the ingest job) stay integers, so reports over curated data
    skip text parsing altogether. A declared column the data lacks reads as
    NULL; extra columns are ignored.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in stored:
            # Files from before a column existed read it as missing.
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name in DELAY_TEXT_COLUMNS and isinstance(stored.get(f.name), T.IntegralType):
            cols.append(F.col(f.name).cast("int").alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_flight_records(spark: SparkSession, folder: str | FlightTables, name: str = "flight_records") -> DataFrame:
    """Read delivered flight rows from ``folder/<name>.parquet`` by column name."""
    if isinstance(folder, FlightTables):
        return conform(folder.flights, FLIGHT_SCHEMA)
    return conform(spark.read.parquet(_table_path(folder, name)), FLIGHT_SCHEMA)


def read_carriers(spark: SparkSession, folder: str, name: str = "carrier_codes") -> DataFrame:
    """Read the carrier list (``Code``, ``Description``)."""
    return spark.read.parquet(_table_path(folder, name)).select(*CARRIER_COLUMNS)


def read_airports(spark: SparkSession, folder: str, name: str = "airport_list") -> DataFrame:
    """Read the airport list (``iata``, ``airport``, ``city``, ``state``, ...)."""
    return spark.read.parquet(_table_path(folder, name)).select(*AIRPORT_COLUMNS)


def read_flight_table_at(spark: SparkSession, path: str) -> DataFrame:
    """Read flight rows from any Parquet path (for example a Year-partitioned curated table)."""
    return conform(spark.read.parquet(path), FLIGHT_SCHEMA)


def load_tables(spark: SparkSession, folder: str | FlightTables, flights_path: str | None = None) -> FlightTables:
    """The tables of one folder; ``flights_path`` points at another flight table.

    A ``FlightTables`` given as ``folder`` is returned as it is.
    """
    if isinstance(folder, FlightTables):
        return folder
    return FlightTables(
        lambda: read_flight_table_at(spark, flights_path) if flights_path else read_flight_records(spark, folder),
        lambda: read_carriers(spark, folder),
        lambda: read_airports(spark, folder),
    )
