"""Typed scans of raw extracts, and sinks for curated tables and marts."""

from staylens.sources.tables import (RawTables, load_raw, quarantine_malformed,
                                      read_csv_checked, read_table)

__all__ = ["read_table", "read_csv_checked", "quarantine_malformed", "RawTables", "load_raw",
           ]
