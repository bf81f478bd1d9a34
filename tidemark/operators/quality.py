"""Data-quality checks and audits.

A check returns its violating rows and passes when there are none. Audits
count several rules in one pass over the data; ``filter_valid`` returns the
clean rows and publishes the counters of the same pass through
``DataFrame.observe``, which Spark reports once per query execution, so
retried tasks and re-evaluated rows are not counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows), from a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL key values that occur more than once, with their number of occurrences."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_relationship(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Non-NULL child values absent from the parent key, with the number of child rows carrying each.

    The child is reduced to one row per value before the anti join, so a hot
    value costs one row in the shuffle rather than all of its rows.
    """
    values = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    keys = parent.select(F.col(parent_col).alias("key_value"))
    return values.join(keys, "key_value", "left_anti")


def check_revenue_and_weight(fact: DataFrame) -> DataFrame:
    """Revenue rows with negative revenue or non-positive weight; zero revenue and NULLs alone pass."""
    bad = F.coalesce(F.col("revenue_amount") < 0, F.lit(False)) | F.coalesce(F.col("weight_kg") <= 0, F.lit(False))
    return fact.where(bad).select("shipment_id", "revenue_amount", "weight_kg")


def check_fee_within_revenue(delivery: DataFrame, revenue: DataFrame) -> DataFrame:
    """Shipments whose delivery fee exceeds their revenue, with the loss; equality and NULLs pass."""
    joined = delivery.select("shipment_id", "delivery_fee").join(
        revenue.select("shipment_id", "revenue_amount"), "shipment_id", "inner"
    )
    return joined.where(F.col("delivery_fee") > F.col("revenue_amount")).select(
        "shipment_id", "revenue_amount", "delivery_fee",
        (F.col("delivery_fee") - F.col("revenue_amount")).cast("decimal(18,2)").alias("loss_amount"),
    )


def audit_counters(rules: Mapping[str, Column]) -> list[Column]:
    """Aggregates for ``audit_rules`` and ``filter_valid``: total, one count per broken rule, clean."""
    broken = [F.coalesce(cond, F.lit(True)) for cond in rules.values()]
    any_broken = broken[0]
    for b in broken[1:]:
        any_broken = any_broken | b
    return [
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(b).alias(name) for name, b in zip(rules, broken)],
        F.count_if(~any_broken).alias("clean_rows"),
    ]


def audit_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One pass counting rows that break each rule (a rule holds when its condition is true) and clean rows."""
    return df.agg(*audit_counters(rules)).select(*[F.col(c).cast("bigint") for c in ["total_rows", *rules, "clean_rows"]])


def filter_valid(df: DataFrame, rules: Mapping[str, Column], name: str = "audit") -> tuple[DataFrame, Observation]:
    """Clean rows (breaking no rule) plus an ``Observation`` holding the counters of the same pass."""
    obs = Observation(name)
    observed = df.observe(obs, *audit_counters(rules))
    broken = F.lit(False)
    for cond in rules.values():
        broken = broken | F.coalesce(cond, F.lit(True))
    return observed.where(~broken), obs


#: Groups of rows whose sums are compared first.
REPLAY_GROUPS = 4096


def _told(cols: Sequence[str]) -> list[Column]:
    """What to hash: hashes alone skip NULLs, and so miss a value that moves to another column."""
    return [c for name in cols for c in (F.col(name), F.col(name).isNull())]


def _group(cols: Sequence[str], groups: int) -> Column:
    return F.pmod(F.xxhash64(*_told(cols)), F.lit(groups))


def row_sums(df: DataFrame, groups: int = REPLAY_GROUPS) -> DataFrame:
    """``group, rows, total``: for each group of rows their number and a sum of their hashes, which no order of rows changes."""
    hashed = df.select(_group(df.columns, groups).alias("group"), F.xxhash64(F.lit(1), *_told(df.columns)).cast("decimal(38,0)").alias("row"))
    return hashed.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.sum("row").alias("total"))


def check_replay(before: DataFrame, after: DataFrame, table: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows that differ between two versions of a table as bags: side 'lost' or 'added'.

    Rows are grouped by their hash, so equal rows of both versions are in one group.
    Each version is summed in one pass without moving its rows; only the groups
    whose sums differ are compared row by row.
    """
    cols = [c for c in before.columns if c not in ignore]
    b, a = before.select(*cols), after.select(*cols)
    both = row_sums(b).alias("b").join(row_sums(a).alias("a"), "group", "full_outer")
    differ = [r.group for r in both.where(~(F.col("b.rows").eqNullSafe(F.col("a.rows")) & F.col("b.total").eqNullSafe(F.col("a.total")))).select("group").collect()]
    b, a = (df.where(_group(cols, REPLAY_GROUPS).isin(differ)) for df in (b, a))
    text = F.to_json(F.struct(*[F.col(c) for c in cols]))
    lost = b.exceptAll(a).select(F.lit(table).alias("table_name"), F.lit("lost").alias("side"), text.alias("row_text"))
    added = a.exceptAll(b).select(F.lit(table).alias("table_name"), F.lit("added").alias("side"), text.alias("row_text"))
    return lost.unionByName(added)
