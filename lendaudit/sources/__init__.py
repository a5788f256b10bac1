"""Table schemas and readers."""

from lendaudit.sources.tables import LedgerTables, load_tables, read_table

__all__ = ["LedgerTables", "load_tables", "read_table"]
