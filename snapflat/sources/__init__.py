"""Scans: Parquet entity tables, snapshot line files and file listings."""

from snapflat.sources.tables import read_table

__all__ = [
    "read_table",
]
