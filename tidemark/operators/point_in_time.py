"""Point-in-time joins: each row with the version that was valid at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def as_of_join(rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str, name: str = "version") -> DataFrame:
    """Adds ``name`` to ``rows``: the struct of all columns of the key's newest version with ``since <= at``, or NULL.

    Both tables are merged by key and time, and each row takes the last version
    before it. No row meets more than one version, however many its key has. Rows are
    cut into ordered slices, so a key with a large share of all rows is spread over
    several tasks; a slice takes over the last version of those before it, from a
    table with one row per slice. Versions must be unique per key and time. Rows
    without a key or time get NULL.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    names = [f"_k{i}" for i in range(len(keys))]
    same = [F.col(k).alias(n) for k, n in zip(keys, names)]
    known = versions.where(" and ".join(f"`{c}` is not null" for c in [*keys, since]))
    left = rows.select(*same, F.col(at).alias("_t"), F.lit(1).alias("_side"), F.struct(*rows.columns).alias("_row"))
    right = known.select(*same, F.col(since).alias("_t"), F.lit(0).alias("_side"), F.struct(*versions.columns).alias("_version"))
    merged = left.unionByName(right, allowMissingColumns=True)
    slices = merged.repartitionByRange(*names, "_t", "_side", F.xxhash64("_row")).withColumn("_slice", F.spark_partition_id())
    slices = slices.checkpoint()  # sampled range bounds may differ between two evaluations
    here = Window.partitionBy("_slice", *names).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_version = F.col("_side") == 0
    last = F.max_by(F.struct(*names, "_version"), F.when(is_version, F.struct(*names, "_t")))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.groupBy("_slice").agg(last.alias("_last")).select("_slice", F.last("_last", ignorenulls=True).over(before).alias("_before"))
    joined = slices.withColumn("_own", F.last("_version", ignorenulls=True).over(here)).join(F.broadcast(carried), "_slice")
    same_key = F.lit(True)
    for n in names:
        same_key = same_key & (F.col(f"_before.{n}") == F.col(n))
    version = F.when(F.col("_t").isNotNull(), F.coalesce("_own", F.when(same_key, F.col("_before._version"))))
    return joined.where(~is_version).select("_row.*", version.alias(name))
