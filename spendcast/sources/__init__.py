"""Reading the input tables and writing result tables."""

from spendcast.sources.tables import read_table, table_path
from spendcast.sources.sinks import (
    append_attempt, append_table, publish_version, read_version, table_exists, write_new, write_version,
)

__all__ = [
    "read_table", "table_path", "append_attempt", "append_table", "publish_version", "read_version", "table_exists",
    "write_new", "write_version",
]
