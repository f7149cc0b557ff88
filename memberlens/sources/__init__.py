"""Sources and sinks: declared table schemas, scans, stored tables and export files."""

from memberlens.sources.tables import (
    PROFILE_SOURCES,
    SCHEMAS,
    conform,
    load_table,
    load_tables,
    read_search_log,
    table_path,
)

__all__ = [
    "PROFILE_SOURCES",
    "SCHEMAS",
    "conform",
    "load_table",
    "load_tables",
    "read_search_log",
    "table_path",
]
