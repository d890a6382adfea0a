"""Batch reads of the raw tables with fixed schemas (no inference, pruned columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.schemas import RAW_TABLES
from shoppulse.sources.sinks import exists


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of table ``name`` under ``base``, a path or URL: '<name>.parquet' when present, else '<name>'."""
    single = f"{base.rstrip('/')}/{name}.parquet"
    return single if exists(spark, single) else f"{base.rstrip('/')}/{name}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw table by name with its declared schema.

    ``fmt`` may be any batch source that accepts a schema (parquet, orc, json).
    For a database table use ``spark.read.jdbc`` and pass the DataFrame on.
    """
    return spark.read.schema(RAW_TABLES[name]).format(fmt).load(table_path(spark, base, name))
