"""Readers and writers: tables, CSV twins, versioned releases and the JSON feed."""

from tabassure.sources.tables import read_table, table

__all__ = ["read_table", "table"]
