"""Table readers and file sinks."""

from paygl.sources.tables import SCHEMAS, TABLE_NAMES, PayrollTables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "PayrollTables", "read_table"]
