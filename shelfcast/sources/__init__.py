"""Readers and writers for the retail tables."""

from shelfcast.sources.schemas import TABLE_SCHEMAS
from shelfcast.sources.tables import nan_to_null, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "nan_to_null", "read_table", "table_path"]
