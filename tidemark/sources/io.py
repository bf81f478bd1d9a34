"""Sinks and small sources used by the jobs.

Writes always go to a location the plan does not read: Spark rejects
overwriting a table that the same plan scans, and a fresh location keeps a
failed job from leaving a half-written table behind.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str | StructType) -> DataFrame:
    """A small table from literal rows with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def range_table(spark: SparkSession, start: int, end: int, step: int = 1, parts: int | None = None) -> DataFrame:
    """A distributed integer sequence ``[start, end)`` in column ``id``."""
    return spark.range(start, end, step, parts)


def read_lookup(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a lookup table: a headed UTF-8 CSV seed, or Parquet for any other extension."""
    if path.lower().endswith(".csv"):
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    return spark.read.schema(schema).parquet(path)


def write_overwrite(df: DataFrame, dest: str) -> None:
    """Full refresh that also replaces the schema."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(dest)


def write_partitioned(df: DataFrame, dest: str, cols: Sequence[str], mode: str = "overwrite") -> None:
    """Write partitioned by ``cols``. Overwriting replaces the whole table, partitions without new rows included.

    Rows are clustered by the partition columns with a ``rebalance`` hint:
    adaptive execution then merges small partition values into one task and
    splits an oversized value over several tasks, so each task writes few,
    reasonably sized files and no single task writes a whole huge partition.
    """
    (
        df.hint("rebalance", *cols)
        .write.mode(mode)
        .partitionBy(*cols)
        .option("partitionOverwriteMode", "static")
        .option("compression", "zstd")
        .parquet(dest)
    )


def write_append(df: DataFrame, dest: str) -> None:
    """Append, allowing new columns; read back with :func:`read_merged`."""
    df.write.mode("append").option("compression", "zstd").parquet(dest)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read an appended table whose files may carry different column sets."""
    return spark.read.option("mergeSchema", True).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def partition_folder(spark: SparkSession, col: str, value: str | None) -> str:
    """Name of the folder in which Spark keeps the rows with ``value`` in partition column ``col``."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(col, value)


def land_raw(df: DataFrame, offset: str, ts: str, payload: str) -> DataFrame:
    """Keep messages unparsed (offset, ingest time, payload) so drift cannot break ingest."""
    return df.select(
        F.col(offset).cast("string").alias("kafka_offset"),
        F.col(ts).alias("ingest_timestamp"),
        F.col(payload).cast("string").alias("raw_payload"),
    )
