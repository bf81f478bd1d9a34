"""Totals per group after every commit of a table, kept current from its change feed.

A change takes the row's previous values out of the totals of its old group and puts the
new ones into those of the new group. Only changed rows are read, and the totals
after the last commit carry over to the next run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sums are kept as decimals, so that adding and removing a value leaves nothing behind.
AMOUNT = "decimal(38,6)"


def signed_changes(state: DataFrame | None, images: DataFrame, keys: Sequence[str], group: str, amount: str) -> DataFrame:
    """``_commit_version, group, members, total``: what each commit adds to and takes from each group.

    ``images`` holds the new rows of changed keys and their deletes; ``state`` the
    newest image of each key before them, deletes included. Both have
    ``_change_type`` and ``_commit_version``.
    """
    cols = [*keys, group, amount, "_change_type", "_commit_version"]
    new = images.select(*cols, F.lit(True).alias("_new"))
    rows = new
    if state is not None:
        rows = new.unionByName(state.join(images.select(*keys).distinct(), list(keys), "left_semi").select(*cols, F.lit(False).alias("_new")))
    held = F.when(F.col("_change_type") != "delete", F.struct(F.col(group), F.col(amount).cast(AMOUNT).alias(amount)))
    before = F.lag("_held").over(Window.partitionBy(*keys).orderBy("_commit_version"))
    rows = rows.withColumn("_held", held).withColumn("_before", before).where("_new")
    moves = F.array(F.struct(F.lit(-1).alias("sign"), F.col("_before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("_held").alias("row")))
    moved = rows.select("_commit_version", F.inline(moves)).where("row is not null")
    return moved.groupBy("_commit_version", F.col(f"row.{group}").alias(group)).agg(
        F.sum("sign").cast("bigint").alias("members"), F.sum((F.col("sign") * F.coalesce(f"row.{amount}", F.lit(0))).cast(AMOUNT)).cast(AMOUNT).alias("total"))


def totals_per_commit(changes: DataFrame, versions: DataFrame, base: DataFrame | None, group: str) -> DataFrame:
    """``_commit_version, group, members, total`` after each of ``versions``, for every group that has members then.

    ``changes`` come from :func:`signed_changes`, ``base`` holds ``group, members, total``
    before the first version. A group keeps its totals through versions that do not touch it.
    """
    numbered = versions.select("_commit_version").distinct().withColumn("_n", F.row_number().over(Window.orderBy("_commit_version")))  # one row a commit
    rows = changes.join(numbered, "_commit_version").select("_n", group, "members", "total")
    if base is not None:
        rows = rows.unionByName(base.select(F.lit(0).alias("_n"), group, "members", "total"))
    along = Window.partitionBy(group).orderBy("_n")
    last = numbered.select(F.max("_n")).scalar()
    running = rows.select(
        group, F.greatest("_n", F.lit(1)).alias("_from"), (F.coalesce(F.lead("_n").over(along), last + 1) - 1).alias("_to"),
        F.sum("members").over(along).alias("members"), F.sum("total").over(along).cast(AMOUNT).alias("total"))
    running = running.where("members > 0 and _from <= _to").withColumn("_n", F.explode(F.sequence("_from", "_to")))
    return running.join(numbered, "_n").select("_commit_version", group, "members", "total")
