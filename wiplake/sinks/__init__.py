"""Parquet writers: compacted and monthly-partitioned outputs, overwrite and publish modes."""

from wiplake.sinks.writers import (
    ROW_GROUP_BYTES,
    read_output,
    recover,
    write_compacted,
    write_partitioned,
    write_published,
)

__all__ = [
    "ROW_GROUP_BYTES",
    "read_output",
    "recover",
    "write_compacted",
    "write_partitioned",
    "write_published",
]
