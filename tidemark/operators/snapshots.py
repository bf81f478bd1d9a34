"""History and change feeds from successive full extracts.

An extract lists every live row on its date. Comparing each extract with the
previous one on the key yields inserts, deletes and update images; the
same comparison drives a snapshot history (SCD2) whose versions open, close
on a change of a checked column (NULL equal to NULL) and close when a key
disappears. All extracts are handled in one pass: each extract is paired
with its predecessor by re-keying the predecessor to the next version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import midnight_utc
from tidemark.operators.changes import diff_snapshots


def number_extracts(extracts: DataFrame, date_col: str) -> tuple[DataFrame, DataFrame]:
    """Attach version numbers 0, 1, ... to extract dates in ascending order.

    Returns (extract rows with ``_commit_version``, one row per version with its date).
    The version table has one row per extract date, so it is tiny.
    """
    dates = extracts.select(date_col).distinct()
    versions = dates.select(
        date_col, (F.dense_rank().over(Window.orderBy(date_col)) - 1).cast("bigint").alias("_commit_version")
    )
    return extracts.join(F.broadcast(versions), date_col), versions


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return same


def extracts_to_feed(extracts: DataFrame, keys: Sequence[str], compare: Sequence[str], date_col: str) -> DataFrame:
    """Change feed of a series of extracts: version k compares extract k-1 with extract k."""
    numbered, versions = number_extracts(extracts, date_col)
    row_cols = [c for c in extracts.columns if c != date_col]
    last = versions.agg(F.max("_commit_version")).scalar()
    after = numbered.select(*row_cols, "_commit_version")
    before = numbered.select(*row_cols, (F.col("_commit_version") + 1).alias("_commit_version")).where(
        F.col("_commit_version") <= last
    )
    feed = diff_snapshots(before, after, [*keys, "_commit_version"], compare)
    stamps = versions.select("_commit_version", midnight_utc(date_col).alias("_commit_timestamp"))
    return feed.join(F.broadcast(stamps), "_commit_version").select(
        *row_cols, "_change_type", "_commit_version", "_commit_timestamp"
    )


def extracts_to_scd2(extracts: DataFrame, keys: Sequence[str], compare: Sequence[str], date_col: str) -> DataFrame:
    """Snapshot history of a series of extracts (a backfill of one run per extract date).

    A version starts where the key was absent from the previous extract or a
    checked column changed; it ends at the first later extract where the key
    is absent or changed, and stays open after the newest extract.
    """
    numbered, versions = number_extracts(extracts, date_col)
    w = Window.partitionBy(*keys).orderBy("_commit_version")
    prev = numbered.select(
        "*",
        F.lag("_commit_version").over(w).alias("_prev_v"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in compare],
    )
    starts = prev.withColumn(
        "_start",
        (F.col("_prev_v").isNull() | (F.col("_prev_v") != F.col("_commit_version") - 1) | ~_same(compare, "", "_prev_"))
        .cast("int"),
    ).withColumn("_vid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = starts.groupBy(*keys, "_vid").agg(
        F.min("_commit_version").alias("_from_v"),
        F.max("_commit_version").alias("_to_v"),
        F.min_by(F.struct(*[F.col(c) for c in compare]), "_commit_version").alias("_vals"),
    )
    stamps = versions.select("_commit_version", midnight_utc(date_col).alias("_ts"))
    start_ts = stamps.select(F.col("_commit_version").alias("_from_v"), F.col("_ts").alias("valid_from"))
    end_ts = stamps.select((F.col("_commit_version") - 1).alias("_to_v"), F.col("_ts").alias("valid_to"))
    return (
        spans.join(F.broadcast(start_ts), "_from_v")
        .join(F.broadcast(end_ts), "_to_v", "left")
        .select(
            *keys, *[F.col(f"_vals.{c}").alias(c) for c in compare], "valid_from", "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def snapshot_scd2(history: DataFrame | None, extract: DataFrame, keys: Sequence[str], compare: Sequence[str],
                  as_of: Column) -> DataFrame:
    """One snapshot run: apply the full extract taken at ``as_of`` to a history table.

    New keys open a version; a changed checked column closes the open version
    and opens a new one; open keys missing from the extract are closed.
    Re-running the same extract and time changes nothing.
    """
    current = extract.select(*keys, *compare)
    if history is None:
        return current.select(*keys, *compare, as_of.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                              F.lit(True).alias("is_current"))
    open_rows = history.where(F.col("valid_to").isNull())
    closed_rows = history.where(F.col("valid_to").isNotNull())
    o = open_rows.select(*[F.col(c).alias(f"o_{c}") for c in open_rows.columns]).withColumn("_o", F.lit(True))
    n = current.select(*[F.col(c).alias(f"n_{c}") for c in current.columns]).withColumn("_n", F.lit(True))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"o_{k}") == F.col(f"n_{k}"))
    j = o.join(n, cond, "full_outer")
    same = _same(compare, "o_", "n_")
    rerun = F.col("_o").isNotNull() & (F.col("o_valid_from") == as_of)
    keep_open = F.col("_o").isNotNull() & (rerun | (F.col("_n").isNotNull() & same))
    close = F.col("_o").isNotNull() & ~keep_open
    open_new = F.col("_n").isNotNull() & (F.col("_o").isNull() | (~same & ~rerun))
    hist_cols = history.columns
    kept = j.where(keep_open).select(*[F.col(f"o_{c}").alias(c) for c in hist_cols])
    ended = j.where(close).select(
        *[F.col(f"o_{c}").alias(c) for c in hist_cols if c not in ("valid_to", "is_current")],
        as_of.alias("valid_to"), F.lit(False).alias("is_current"),
    ).select(*hist_cols)
    opened = j.where(open_new).select(
        *[F.col(f"n_{c}").alias(c) for c in [*keys, *compare]], as_of.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
    ).select(*hist_cols)
    return closed_rows.unionByName(kept).unionByName(ended).unionByName(opened)
