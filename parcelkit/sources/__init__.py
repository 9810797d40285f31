"""Table readers, writers and declared input schemas."""

from parcelkit.sources.schemas import SCHEMAS
from parcelkit.sources.tables import read_csv, read_table, table_path, write_csv, write_table

__all__ = ["SCHEMAS", "read_csv", "read_table", "table_path", "write_csv", "write_table"]
