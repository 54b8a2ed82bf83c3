"""Readers and writers for the Parquet extracts the jobs consume."""

from memberlens.sources.parquet import (
    read_declared,
    read_nanos,
    read_parts,
    read_source,
    read_table,
    write_table,
)
from memberlens.sources.inventory import duplicate_report, preview, source_inventory

__all__ = [
    "duplicate_report",
    "preview",
    "read_declared",
    "read_nanos",
    "read_parts",
    "read_source",
    "read_table",
    "source_inventory",
    "write_table",
]
