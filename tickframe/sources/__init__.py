"""Sources and sinks: stored tables, uploads, predictions, the model store."""

from tickframe.sources.tables import TABLES, read_table, table_path, table_stamp

__all__ = ["TABLES", "read_table", "table_path", "table_stamp"]
