"""Partitioned table writes: dynamic partition overwrite, and keyed tables that only grow.

A batch appends its rows to a keyed table and touches no stored one. Readers
apply the table's winner rule (latest version, earliest launch) to what they
read. So a job that dies loses nothing, and a batch written twice changes
nothing. To compact a table, add its merged rows to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoppulse.settings import job_dir, state_root


def located(spark: SparkSession, path: str):
    """The file system of a path or URL, and the path as that system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    store, place = located(spark, path)
    return store.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    store, place = located(spark, path)
    return store.exists(place) and store.getFileStatus(place).isFile()


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by this package; an absent table reads as empty."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).option("basePath", path).load(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace the partitions present in ``df`` and leave all others untouched. Lines of text are compressed."""
    writer = df.write.option("compression", "gzip") if fmt in ("json", "text") else df.write
    (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage."""
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` worked out once and written to the shared state folder, for results that read it several times.

    Takes less room than ``cut_lineage``, and each reader gets only the columns that it needs.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values a batch touches (days or hours: bounded by the calendar)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def add_rows(rows: DataFrame, path: str, partition_col: str) -> None:
    """Append rows to a keyed table. Readers reduce it to one row per key, so repeating this changes nothing."""
    rows.write.mode("append").partitionBy(partition_col).parquet(path)


def table_dir(spark: SparkSession, name: str) -> str:
    """Default location of a job-owned table under the shared state folder."""
    return f"{state_root(spark)}/tables/{name}"
