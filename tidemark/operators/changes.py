"""Change feeds and point-in-time queries over an ordinary table.

A change feed holds row images with ``_change_type`` (insert,
update_preimage, update_postimage, delete), ``_commit_version`` and
``_commit_timestamp``. Stored partitioned by version, a version-range read
only touches the partitions it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit
from tidemark.operators.windows import latest_per_key, next_in_key

CHANGE_COLS = ["_change_type", "_commit_version", "_commit_timestamp"]


def diff_snapshots(before: DataFrame, after: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Change rows between two snapshots: insert, delete, update_preimage and update_postimage.

    Unchanged keys emit nothing; compared columns treat NULL as equal to NULL.
    Output: the row columns plus ``_change_type``.
    """
    cols = list(keys) + [c for c in before.columns if c not in keys]
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in cols]).withColumn("_b", F.lit(True))
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in cols]).withColumn("_a", F.lit(True))
    on = [F.col(f"b_{k}") == F.col(f"a_{k}") for k in keys]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    j = b.join(a, cond, "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    changed = j.where(F.col("_b").isNull() | F.col("_a").isNull() | ~same)

    def image(prefix: str, kind: str):
        return F.struct(*[F.col(f"{prefix}_{c}").alias(c) for c in cols], F.lit(kind).alias("_change_type"))

    images = (
        F.when(F.col("_b").isNull(), F.array(image("a", "insert")))
        .when(F.col("_a").isNull(), F.array(image("b", "delete")))
        .otherwise(F.array(image("b", "update_preimage"), image("a", "update_postimage")))
    )
    return changed.select(F.inline(images))


def store_feed(feed: DataFrame, path: str) -> None:
    """Write a change feed partitioned by ``_commit_version`` so version ranges prune partitions."""
    (
        feed.hint("rebalance", "_commit_version")
        .write.mode("overwrite")
        .partitionBy("_commit_version")
        .parquet(path)
    )


def read_stored_feed(spark, path: str, schema: str) -> DataFrame:
    """Read a feed written by :func:`store_feed`, columns in ``schema`` order."""
    from tidemark.sources.tables import read_stored

    return read_stored(spark, path, schema)


def read_changes(feed: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Changes with ``start <= _commit_version <= end`` (no end: all from ``start``)."""
    cond = F.col("_commit_version") >= F.lit(start)
    if end is not None:
        cond = cond & (F.col("_commit_version") <= F.lit(end))
    return feed.where(cond)


def as_of_version(feed: DataFrame, keys: Sequence[str], version: int | None = None) -> DataFrame:
    """Table state at ``version`` (None: current): per key the newest non-preimage row, unless a delete."""
    rows = feed if version is None else feed.where(F.col("_commit_version") <= F.lit(version))
    images = rows.where(F.col("_change_type") != "update_preimage")
    newest = latest_per_key(images, keys, ["_commit_version"])
    return newest.where(F.col("_change_type") != "delete").drop(*CHANGE_COLS)


def as_of_time(feed: DataFrame, keys: Sequence[str], at: datetime) -> DataFrame:
    """Table state at the newest commit made at or before ``at``; empty when none is that early.

    The version is found with a scalar subquery, so nothing is collected.
    """
    version = feed.where(F.col("_commit_timestamp") <= ts_lit(at)).select(F.max("_commit_version")).scalar()
    rows = feed.where(F.col("_commit_version") <= version)
    images = rows.where(F.col("_change_type") != "update_preimage")
    newest = latest_per_key(images, keys, ["_commit_version"])
    return newest.where(F.col("_change_type") != "delete").drop(*CHANGE_COLS)


def change_history(feed: DataFrame) -> DataFrame:
    """Per version: commit time and the numbers of rows inserted, updated and deleted."""
    kind = F.col("_change_type")
    return feed.groupBy("_commit_version").agg(
        F.max("_commit_timestamp").alias("_commit_timestamp"),
        F.count_if(kind == "insert").cast("bigint").alias("rows_inserted"),
        F.count_if(kind == "update_postimage").cast("bigint").alias("rows_updated"),
        F.count_if(kind == "delete").cast("bigint").alias("rows_deleted"),
    )


def update_audit(feed: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Before and after values side by side for each updated key and version.

    One grouped pass: the pre- and post-image of a (key, version) meet in the
    same group, so no self-join is needed.
    """
    kind = F.col("_change_type")
    pre = F.max(F.when(kind == "update_preimage", F.struct(*[F.col(c) for c in cols])))
    post = F.max(F.when(kind == "update_postimage", F.struct(*[F.col(c) for c in cols])))
    grouped = (
        feed.where(kind.isin("update_preimage", "update_postimage"))
        .groupBy(*keys, "_commit_version")
        .agg(F.max("_commit_timestamp").alias("_commit_timestamp"), pre.alias("_pre"), post.alias("_post"))
        .where(F.col("_pre").isNotNull() & F.col("_post").isNotNull())
    )
    out = [*keys, "_commit_version", "_commit_timestamp"]
    for c in cols:
        out += [F.col(f"_pre.{c}").alias(f"{c}_before"), F.col(f"_post.{c}").alias(f"{c}_after")]
    return grouped.select(*out)


def changes_to_scd2(feed: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Validity intervals from a change feed: drop pre-images, take the next commit time, then drop deletes."""
    rows = feed.where(F.col("_change_type") != "update_preimage")
    chained = next_in_key(rows, keys, ["_commit_version"], "_commit_timestamp", "valid_to")
    return chained.where(F.col("_change_type") != "delete").select(
        *keys, *attrs, F.col("_commit_timestamp").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def expire_changes(feed: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Retention: the state at ``horizon`` as one insert per live key, plus every later change.

    As-of reads at or after the horizon are unchanged.
    """
    base = as_of_version(feed, keys, horizon)
    stamp = feed.where(F.col("_commit_version") <= F.lit(horizon)).select(F.max("_commit_timestamp")).scalar()
    base_rows = base.select(
        *base.columns,
        F.lit("insert").alias("_change_type"),
        F.lit(horizon).cast("bigint").alias("_commit_version"),
        stamp.alias("_commit_timestamp"),
    )
    later = feed.where(F.col("_commit_version") > F.lit(horizon))
    return base_rows.unionByName(later.select(*base_rows.columns))
