"""Reading and writing tables."""

from boxcast.sources.tables import read_table, write_table, table_path, load

__all__ = ["read_table", "write_table", "table_path", "load"]
