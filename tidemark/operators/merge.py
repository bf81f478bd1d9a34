"""Merges and row-level changes over ordinary tables.

Each operator returns the **new contents** of the target; callers write it to
a new location. Merge rules: clauses are tried in order and the first true one
wins; a NULL condition counts as false; a target row matching no clause is
kept and a source row matching none is ignored; NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Clause:
    """One WHEN clause. ``action`` is 'delete', 'update' or 'insert'.

    ``cond`` and the ``values`` expressions address target columns as
    ``t.<col>`` and source columns as ``s.<col>``. An update with no values
    replaces every target column with the source column of the same name; an
    insert with no values takes every target column from the source.
    """

    action: str
    cond: Column | None = None
    values: Mapping[str, Column] = field(default_factory=dict)


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    matched: Sequence[Clause] = (),
    not_matched: Sequence[Clause] = (),
    extra_match: Column | None = None,
) -> DataFrame:
    """General conditional merge: delete, partial update and insert in one full outer join.

    Several source rows matching one target row make the job fail at run time
    (through ``raise_error``) instead of silently picking one. Repeated source
    keys are found with a partially aggregated count, so a hot key never
    lands whole in one task. With ``extra_match``, the matches of each target row are
    counted after the whole condition, for the keys that repeat.
    """
    cols = target.columns
    key_match = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in on]
    cond = key_match[0]
    for c in key_match[1:]:
        cond = cond & c
    if extra_match is not None:
        cond = cond & extra_match
    repeated = (
        source.groupBy(*on).agg(F.count(F.lit(1)).alias("_s_matches")).where(F.col("_s_matches") > 1)
    )
    if extra_match is not None:
        rows = target.join(repeated, list(on), "left_semi").distinct().alias("t")
        found = rows.join(source.join(repeated, list(on), "left_semi").alias("s"), cond).groupBy([F.col(f"t.{c}") for c in cols])
        repeated = found.agg(F.count(F.lit(1)).alias("_s_matches")).where("_s_matches > 1").select(*on, "_s_matches").dropDuplicates(list(on))
    t = target.withColumn("_t_present", F.lit(True)).alias("t")
    counted = source.withColumn("_s_present", F.lit(True)).join(repeated, list(on), "left")
    s = counted.alias("s")
    joined = t.join(s, cond, "full_outer")
    t_in = F.col("t._t_present").isNotNull()
    s_in = F.col("s._s_present").isNotNull()
    is_matched = t_in & s_in

    def first_true(clauses: Sequence[Clause]) -> Column:
        action = F.lit(None).cast("int")
        for i in reversed(range(len(clauses))):
            c = clauses[i].cond
            hit = F.lit(True) if c is None else F.coalesce(c, F.lit(False))
            action = F.when(hit, F.lit(i)).otherwise(action)
        return action

    m_action = first_true(matched)
    n_action = first_true(not_matched)
    ambiguous = is_matched & F.col("s._s_matches").isNotNull()
    checked = joined.where(
        F.when(ambiguous, F.raise_error(F.lit("merge: several source rows match one target row")))
        .otherwise(F.lit(True))
    )
    staged = checked.withColumn("_m", F.when(is_matched, m_action)).withColumn(
        "_n", F.when(s_in & ~t_in, n_action)
    ).withColumn("_matched", is_matched).withColumn("_t_only", t_in & ~s_in).withColumn("_s_only", s_in & ~t_in)

    keep = F.col("_t_only") | (F.col("_matched") & (F.col("_m").isNull()))
    for i, c in enumerate(matched):
        if c.action == "update":
            keep = keep | (F.col("_matched") & (F.col("_m") == i))
    for i, c in enumerate(not_matched):
        if c.action == "insert":
            keep = keep | (F.col("_s_only") & (F.col("_n") == i))

    out = []
    for col in cols:
        value = F.col(f"t.{col}")
        for i, c in enumerate(matched):
            if c.action == "update":
                new = c.values.get(col, F.col(f"s.{col}") if not c.values else F.col(f"t.{col}"))
                value = F.when(F.col("_matched") & (F.col("_m") == i), new).otherwise(value)
        for i, c in enumerate(not_matched):
            if c.action == "insert":
                new = c.values.get(col, F.col(f"s.{col}") if not c.values else F.lit(None))
                value = F.when(F.col("_s_only") & (F.col("_n") == i), new).otherwise(value)
        out.append(value.cast(target.schema[col].dataType).alias(col))
    return staged.where(keep).select(*out)


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching target rows by the source row in every column and insert the rest.

    With no target (first load) the source becomes the table. Source keys must
    be unique, or the job fails; reduce the batch with ``latest_per_key`` first.
    Rows with a NULL key match nothing and are all inserted.
    """
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    again = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    unique = source.where(known).withColumn("_repeated", again).where(
        F.when(F.col("_repeated"), F.raise_error(F.lit("upsert: several source rows have the same key"))).otherwise(F.lit(True))
    ).drop("_repeated")
    source = unique.unionByName(source.where(~known))  # rows without a key never meet in one task
    if target is None:
        return source
    source = source.select(*target.columns)
    untouched = target.join(source.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(source)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: add source rows whose key is not in the target; safe to replay."""
    new_rows = source.select(*target.columns).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows)


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO ... VALUES``: a bag union by column name."""
    return target.unionByName(rows.select(*target.columns))


def update_where(df: DataFrame, cond: Column, sets: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE``; every right-hand side sees the old row; NULL conditions leave rows alone."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(
        *[
            (F.when(hit, sets[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c) if c in sets else F.col(c))
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE ... WHERE``; rows where the condition is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))
