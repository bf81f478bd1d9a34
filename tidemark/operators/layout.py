"""File layout: repartitioning, compaction, Z-order clustering and table profiles.

Compaction sizes output files from the stored bytes: each partition value
gets ``ceil(bytes / target)`` files, each written by a task of its own, and
rows are spread over them by a hash. Z-ordering
interleaves the bits of per-column range buckets; the buckets come from
Spark's range partitioner (sampled bounds), which works for text as well as
numbers and never collects the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
#: Rows from which the bounds of ranges are taken.
SAMPLE_ROWS = 50_000


def rebalance(df: DataFrame, n: int, keys: Sequence[str] | None = None, shuffle: bool = True) -> DataFrame:
    """Round-robin or hash repartition into ``n`` partitions, or merge partitions without a shuffle."""
    if not shuffle:
        return df.coalesce(n)
    return df.repartition(n, *[F.col(k) for k in keys]) if keys else df.repartition(n)


def file_sizes(df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """One row per stored file of a file-based DataFrame: path, bytes and partition values."""
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        *[F.col(c) for c in partition_cols],
    ).distinct()


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, file_size`` of the files below ``path``, from the listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("file_path"), F.col("length").alias("file_size"))


def files_for(spark: SparkSession, path: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """Number of files of about ``target_bytes`` that hold as much as the table at ``path``."""
    total = stored_files(spark, path).agg(F.sum("file_size")).first()[0] or 0
    return max(1, math.ceil(total / target_bytes))


def table_profile(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Format, partition columns, number of files and total bytes of a stored table.

    Partition columns are read from the ``name=value`` folders below the table.
    """
    files = stored_files(spark, path)
    below = F.substring_index("file_path", f"/{path.rstrip('/').rpartition('/')[2]}/", -1)
    names = F.regexp_extract_all(F.concat(F.lit("/"), below), F.lit(r"/([^/=]+)=[^/]*(?=/)"), 1)
    return files.agg(
        F.count(F.lit(1)).alias("num_files"),
        F.sum("file_size").cast("bigint").alias("total_bytes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(names)))).alias("partition_columns"),
    ).select(F.lit(fmt).alias("format"), "partition_columns", "num_files", "total_bytes")


def compact(spark: SparkSession, src: str, dest: str, schema: str, partition_cols: Sequence[str] = (),
            target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
    """Rewrite a stored table as files of about ``target_bytes``, keeping its partitioning.

    ``dest`` must differ from ``src``; the rows are unchanged.
    """
    if dest.rstrip("/") == src.rstrip("/"):
        raise ValueError("compaction writes to a new location, never over the table it reads")
    df = spark.read.schema(schema).parquet(src)
    parts = list(partition_cols)
    sizes = file_sizes(df, parts).groupBy(*parts).agg(F.sum("file_size").alias("_bytes"))
    files = sizes.select(*parts, F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(target_bytes))).alias("_files"))
    # One row per partition value: its files are numbered after those of the values before it.
    files = files.withColumn("_last", F.sum("_files").over(Window.orderBy(*parts, "_files").rowsBetween(Window.unboundedPreceding, 0)))
    total = files.agg(F.max("_last")).first()[0] or 1
    files = files.withColumnsRenamed({c: f"_of_{c}" for c in parts})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in parts] or [F.lit(True)]
    rows = df.join(F.broadcast(files), reduce(and_, same))
    bucket = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    spread = rows.select(*df.columns, (F.col("_last") - F.col("_files") + bucket).cast("int").alias("_file"))
    out = spread.repartitionById(int(total), "_file").drop("_file")
    writer = out.write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(dest)


def _bits(k: int) -> int:
    return max(1, math.ceil(math.log2(max(2, k))))


def zorder_key(cols: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each (non-negative integer) column into one Z-value."""
    z = F.lit(0).cast("long")
    n = len(cols)
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(c.cast("long"), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * n + (n - 1 - i)))
    return z


def range_bounds(df: DataFrame, cols: Sequence[str], buckets: int) -> list[list]:
    """For each column, up to ``buckets - 1`` ascending values that cut its rows into about equal parts.

    Taken from a sample of about ``SAMPLE_ROWS`` rows, chosen by their hash. A frequent value is a bound once.
    """
    share = min(1.0, SAMPLE_ROWS / max(df.count(), 1))
    drawn = F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000)) < F.lit(int(share * 1_000_000) + 1)
    sample = df.where(drawn).select(*cols).collect()
    bounds = []
    for c in cols:
        values = sorted(r[c] for r in sample if r[c] is not None)
        bounds.append(sorted({values[len(values) * i // buckets] for i in range(1, buckets)}) if values else [])
    return bounds


def range_bucket(col: str, bounds: Sequence, kind: DataType) -> Column:
    """How many ``bounds`` are not above the value, by binary search; 0 for NULL."""
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return F.lit(0)
    held = F.array(*[F.lit(v).cast(kind) for v in bounds])
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: at + F.when(F.get(held, at + step - 1) <= F.col(col), step).otherwise(0))


def cluster_zorder(df: DataFrame, cols: Sequence[str], n_files: int, buckets: int = 256) -> DataFrame:
    """Order rows so that each output partition (file) covers narrow ranges of every column.

    Rows are shuffled once, by their Z-value and then by the columns themselves, so
    the rows of a frequent value are cut by the other columns. With a single column this is a range sort.
    """
    cols = list(cols)
    if len(cols) == 1:
        return df.repartitionByRange(n_files, F.col(cols[0])).sortWithinPartitions(cols[0])
    places = [range_bucket(c, bounds, df.schema[c].dataType) for c, bounds in zip(cols, range_bounds(df, cols, buckets))]
    keyed = df.withColumns({f"_zb{i}": place for i, place in enumerate(places)})
    keyed = keyed.withColumn("_z", zorder_key([F.col(f"_zb{i}") for i in range(len(cols))], _bits(buckets)))
    return (
        keyed.repartitionByRange(n_files, "_z", *cols)
        .sortWithinPartitions("_z", *cols)
        .drop("_z", *[f"_zb{i}" for i in range(len(cols))])
    )


def file_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per stored file: min and max of each column, to judge how well files can be skipped."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"), *aggs)


def stored_partitions(df: DataFrame, col: str) -> DataFrame:
    """Rows, data files and bytes per value of the partition column of a stored table."""
    files = df.groupBy(col, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"))
    return files.groupBy(col).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes"))


def compaction_report(before: DataFrame, after: DataFrame, col: str) -> DataFrame:
    """Files and bytes per partition value before and after a compaction."""
    old, new = stored_partitions(before, col).alias("b"), stored_partitions(after, col).alias("a")
    both = old.join(new, F.col(f"b.{col}").eqNullSafe(F.col(f"a.{col}")))
    return both.select(f"b.{col}", "b.row_count", *[F.col(f"{t}.{m}").alias(f"{m}_{n}") for t, n in (("b", "before"), ("a", "after"))
                                                    for m in ("files", "bytes")])


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per engine partition, with each partition's share of all rows."""
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.select("partition_id", F.col("rows").cast("bigint"), (F.col("rows") / total).alias("share"))
