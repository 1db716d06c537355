"""Sources: stored tables and the CSV landing folder."""

from orderflow.sources.tables import (
    CHANGE_COLUMNS,
    CHANGE_SCHEMA,
    LANDED_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    read_landing_lines,
    read_order_events,
    read_stored_state,
    read_table,
    table_path,
)

__all__ = [
    "CHANGE_COLUMNS",
    "CHANGE_SCHEMA",
    "LANDED_COLUMNS",
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "read_landing_lines",
    "read_order_events",
    "read_stored_state",
    "read_table",
    "table_path",
]
