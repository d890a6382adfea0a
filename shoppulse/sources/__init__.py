"""Readers and writers: raw tables, change and log streams, partitioned sinks."""

from shoppulse.sources.tables import read_table, table_path
from shoppulse.sources.sinks import overwrite_partitions, read_partitioned, add_rows

__all__ = ["read_table", "table_path", "overwrite_partitions", "read_partitioned", "add_rows"]
