"""Table operators that expand rows by a count and number them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_counts(df: DataFrame, count_col: str, pos: str = "pos") -> DataFrame:
    """Turn a row with count n into n rows numbered 0..n-1 in ``pos``; n <= 0 or NULL gives none."""
    n = F.coalesce(F.col(count_col), F.lit(0))
    return df.select("*", F.posexplode(F.array_repeat(F.lit(True), F.greatest(n, F.lit(0)))).alias(pos, "_x")).drop("_x")


def stable_row_number(df: DataFrame, key: Sequence[str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Consecutive numbers 1..n in key order, computed without sending all rows to one task.

    Rows are range-partitioned on the key into ordered slices (checkpointed
    so both uses below see the same slices); each slice numbers its rows, and
    adds the number of rows in all earlier slices, taken from a table with one
    row per slice.
    """
    from pyspark.sql import Window

    from tidemark.session import ensure_checkpoint_dir

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(k) for k in key]
    sliced = df.repartitionByRange(n, *cols).withColumn("_slice", F.spark_partition_id()).checkpoint()
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_slice",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_slice").orderBy(*cols))
    numbered = sliced.withColumn("_local", local).join(F.broadcast(offsets), "_slice")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local")).drop("_slice", "_local", "_offset")


def assign_ids(df: DataFrame, key: Sequence[str], prefix: str, width: int = 16, name: str = "id") -> DataFrame:
    """Unique zero-padded ids such as ``SHP_0000000000000042`` from a stable row number.

    The number follows the key order, so it does not depend on partitioning.
    Use keys that identify rows.
    """
    numbered = stable_row_number(df, key, "_n")
    return numbered.withColumn(name, F.concat(F.lit(prefix), F.lpad(F.col("_n").cast("string"), width, "0"))).drop("_n")
