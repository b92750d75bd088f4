"""Table schemas, readers and writers."""

from tillroll.sources.tables import SCHEMAS, SalesTables, read_table, stream_table
from tillroll.sources.sinks import replace_table

__all__ = ["SCHEMAS", "SalesTables", "read_table", "replace_table", "stream_table"]
