"""Join operators: lookups with fallbacks, size-checked broadcasts, salting, semi/anti filters.

Broadcasting is only done behind a size check or for tables with a proven
bound: ``bounded_broadcast`` counts at most ``max_rows + 1`` rows and falls
back to a shuffled join beyond that. Everywhere else the plans leave the
choice to adaptive execution, which turns a sort-merge join into a broadcast
join once it has seen the real size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def inner_join(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    return fact.join(dim, list(on), "inner")


def left_lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str], defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Left equi-join; looked-up columns missing on the right get ``defaults``."""
    joined = fact.join(dim, list(on), "left")
    if defaults:
        joined = joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    return joined


def join_with_residual(a: DataFrame, b: DataFrame, on: Sequence[str], cond: Column, how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` plus a non-equi residual condition over columns of both sides.

    Columns are addressed through the aliases ``a`` and ``b`` inside ``cond``.
    """
    a2, b2 = a.alias("a"), b.alias("b")
    equi = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in on]
    full = equi[0]
    for e in equi[1:]:
        full = full & e
    return a2.join(b2, full & cond, how)


def broadcast_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join without shuffling the fact when the dimension is proven small."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("only the fact side can be preserved when the dimension is broadcast")
    return fact.join(bounded_broadcast(dim, max_rows), list(on), how)


def sort_merge_join(a: DataFrame, b: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Force a shuffled sort-merge join."""
    return a.hint("merge").join(b, list(on), how)


def heavy_keys(df: DataFrame, key: str, fraction: float) -> dict:
    """Keys with more than ``fraction`` of all rows, and their share; NULL is left out.

    One pass: every task sketches its most frequent keys in bounded memory, and the
    sketches are merged. Their counts may be too high by a small part of the
    rows, so a key near the limit may be included.
    """
    most = max(1, math.ceil(1 / fraction))
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(`{key}`, {most}, {min(1_000_000, 100 * most)})").alias("top")).first()
    return {t["item"]: t["count"] / found["rows"] for t in found["top"] or [] if t["item"] is not None and t["count"] > fraction * found["rows"]}


def salted_join(big: DataFrame, small: DataFrame, on: str, salts: int = 100, how: str = "inner", spread_by: Sequence[str] | None = None) -> DataFrame:
    """Equi-join that spreads hot keys of ``big`` over several tasks. Same rows as a plain join.

    All rows together would make ``salts`` pieces. A key with more rows than one piece is cut
    in proportion to its share, by a hash of ``spread_by`` (default: all columns),
    and the matching rows of ``small`` are repeated once per piece. Other keys stay
    whole. NULL keys never match.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    heavy = heavy_keys(big, on, 1 / salts)
    if not heavy:
        return big.join(small, on, how)
    kind = big.schema[on].dataType
    pieces = F.create_map(*[c for key, share in heavy.items() for c in (F.lit(key).cast(kind), F.lit(math.ceil(share * salts)))])
    n = F.coalesce(pieces[F.col(on)], F.lit(1))
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*(spread_by or big.columns)), n).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1)))
    return salted_big.join(salted_small, [on, "_salt"], how).drop("_salt")


def match_keys(df: DataFrame, other: DataFrame, keys: Sequence[str], keep: bool = True) -> DataFrame:
    """Rows whose key is (``keep``) or is not (``not keep``) in ``other``."""
    return df.join(other.select(*keys), list(keys), "left_semi" if keep else "left_anti")


def filter_by_scalar(df: DataFrame, col: str, scalar_df: DataFrame, op: str = ">=") -> DataFrame:
    """Compare a column with the value of a one-column DataFrame used as a scalar subquery.

    Spark evaluates the uncorrelated subquery once; nothing passes through the driver.
    """
    value = scalar_df.select(F.max(F.col(scalar_df.columns[0]))).scalar()
    ops = {
        ">=": lambda a, b: a >= b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b,
        "<": lambda a, b: a < b, "==": lambda a, b: a == b,
    }
    return df.where(ops[op](F.col(col), value))


def pruned_star_join(fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str, dim_filter: Column) -> DataFrame:
    """Join a partitioned fact to a filtered dimension on the partition column.

    The filter uses null-safe equality where it compares with a constant so
    dynamic partition pruning applies; only matching fact partitions are read.
    """
    selected = dim.where(dim_filter)
    return fact.join(selected, fact[fact_col] == selected[dim_col], "inner")
