"""Readers and writers: flight, carrier and airport tables, CSV files, report sinks."""

from flightlens.sources.tables import (
    AIRPORT_COLUMNS,
    CARRIER_COLUMNS,
    DELAY_TEXT_COLUMNS,
    FLIGHT_SCHEMA,
    FlightTables,
    load_tables,
    read_airports,
    read_carriers,
    read_flight_records,
)

__all__ = [
    "AIRPORT_COLUMNS",
    "CARRIER_COLUMNS",
    "DELAY_TEXT_COLUMNS",
    "FLIGHT_SCHEMA",
    "FlightTables",
    "load_tables",
    "read_airports",
    "read_carriers",
    "read_flight_records",
]
