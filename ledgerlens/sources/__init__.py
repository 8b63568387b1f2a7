"""Typed readers for the study tables."""

from ledgerlens.sources.tables import SCHEMAS, read_table, read_table_in_order, read_tables
from ledgerlens.sources.text import read_csv_in_order, read_csv_table, write_csv_table

__all__ = ["SCHEMAS", "read_table", "read_table_in_order", "read_tables", "read_csv_in_order",
           "read_csv_table", "write_csv_table"]
