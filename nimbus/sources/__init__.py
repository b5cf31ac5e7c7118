"""Sources and sinks: Parquet tables, landed files, streams and databases."""

from nimbus.sources.cities import DEFAULT_CITIES, default_cities
from nimbus.sources.tables import (
    append_table,
    read_cities,
    read_landed,
    read_landed_lines,
    read_landed_lines_stream,
    read_raw,
    read_stream,
    read_table,
    table_exists,
    table_path,
)
from nimbus.sources.workspace import new_workdir, shared_dir

__all__ = [
    "DEFAULT_CITIES",
    "default_cities",
    "append_table",
    "new_workdir",
    "read_cities",
    "read_landed",
    "read_landed_lines",
    "read_landed_lines_stream",
    "read_raw",
    "read_stream",
    "read_table",
    "shared_dir",
    "table_exists",
    "table_path",
]
