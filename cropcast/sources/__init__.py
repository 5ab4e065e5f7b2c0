"""Readers and writers of the raw and stage tables."""

from cropcast.sources.files import scan_csv, scan_csv_locale
from cropcast.sources.sinks import read_stage, write_partitioned, write_table
from cropcast.sources.tables import RAW_SCHEMAS, RawTables, read_raw

__all__ = [
    "RAW_SCHEMAS", "RawTables", "read_raw", "read_stage", "scan_csv",
    "scan_csv_locale", "write_partitioned", "write_table",
]
