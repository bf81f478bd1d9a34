"""Per-key survivors and validity intervals.

``latest_per_key`` / ``first_per_key`` keep the row numbered 1 in a window
per key ordered by the given columns (NULL lowest), then by every remaining
column, so the survivor is repeatable when all ordering columns tie. Spark
plans ``row_number() == 1`` with a partial ``WindowGroupLimit`` before the
shuffle: each map task keeps only its best row per key, so a key holding a
third of all rows is reduced inside the map tasks, like a partial aggregate,
instead of being shipped whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import col_of


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], greatest: bool) -> DataFrame:
    keys = list(keys)
    named = {o for o in order if isinstance(o, str)}
    rest = [F.col(c) for c in df.columns if c not in keys and c not in named]
    ranked = [col_of(o) for o in order] + rest
    sort = [c.desc_nulls_last() if greatest else c.asc_nulls_first() for c in ranked]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*sort)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The greatest row per key by ``order`` (NULL lowest), then by the whole row."""
    return _pick(df, keys, order, greatest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The least row per key by ``order`` (NULL lowest), then by the whole row."""
    return _pick(df, keys, order, greatest=False)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; the survivor is the greatest row, so reruns agree."""
    return latest_per_key(df, keys, [])


def next_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same key in ``order``; NULL for a key's last row.

    Equivalent to ``lead(value)`` over a window per key, but a key holding a
    large share of all rows is not sent to one task: rows are range-partitioned
    on (keys, order) with sampled bounds, so a hot key is split into ordered
    slices; each slice computes its own ``lead``, and the last row of a slice
    takes the first row of the next non-empty slice when it has the same key.
    The boundary table has one row per partition, so broadcasting it is safe.

    The slices are checkpointed: the range bounds come from a sample whose
    rows depend on the order rows arrive in, so the two uses of the slices
    (the per-slice window and the boundary table) must read one stored copy.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c) for c in [*keys, *order]]
    from tidemark.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    sliced = df.repartitionByRange(n, *sort_cols).withColumn("_slice", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_slice", *keys).orderBy(*[F.col(c) for c in order])
    within = sliced.withColumn(name, F.lead(F.col(value)).over(w)).withColumn(
        "_last", F.lead(F.lit(1)).over(w).isNull()
    )
    firsts = sliced.groupBy("_slice").agg(
        F.min(F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate([*keys, *order])],
                       F.col(value).alias("_v"))).alias("_first")
    )
    following = firsts.select(
        "_slice", F.lead("_first").over(Window.orderBy("_slice")).alias("_next")
    )
    fixed = within.join(F.broadcast(following), "_slice", "left")
    same_key = F.lit(True)
    for i, k in enumerate(keys):
        same_key = same_key & F.col(f"_next._k{i}").eqNullSafe(F.col(k))
    carried = F.when(F.col("_next").isNotNull() & same_key, F.col("_next._v"))
    return fixed.withColumn(name, F.when(F.col("_last"), carried).otherwise(F.col(name))).drop(
        "_slice", "_last", "_next"
    )
