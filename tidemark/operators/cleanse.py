"""Projections, filters and cleansing of raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import norm_code, norm_text
from tidemark.operators.windows import latest_per_key


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (key or event time)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def normalize_strings(df: DataFrame, upper: Sequence[str] = (), trim: Sequence[str] = ()) -> DataFrame:
    """Codes get ``upper(trim(x))``; names get ``trim(x)`` only."""
    changes: dict[str, Column] = {c: norm_code(c) for c in upper}
    changes.update({c: norm_text(c) for c in trim})
    return df.withColumns(changes) if changes else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast with ``try_cast`` so a bad raw value becomes NULL instead of failing the job."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()}) if types else df


def clean_dimension(
    df: DataFrame,
    key: str,
    upper: Sequence[str] = (),
    trim: Sequence[str] = (),
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Drop NULL keys, normalise, keep one row per key.

    The survivor is the greatest row by ``order`` (default: the non-key
    columns in table order), NULL lowest, text by code point.
    """
    cleaned = normalize_strings(require_not_null(df, [key]), upper=[key, *upper], trim=trim)
    order = list(order) if order is not None else [c for c in df.columns if c != key]
    return latest_per_key(cleaned, [key], order)


def clean_fact(
    df: DataFrame,
    key: str,
    ts: str,
    upper: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Drop NULL keys and times, normalise codes, cast, keep the newest row per key.

    Newest means the latest ``ts``, then the greatest ``tie_breakers`` in order
    (NULL lowest), so exact and near copies collapse and later corrections win.
    """
    cleaned = cast_columns(
        normalize_strings(require_not_null(df, [key, ts]), upper=[key, *upper]), dict(types or {})
    )
    return latest_per_key(cleaned, [key], [ts, *tie_breakers])


def add_month_partition(df: DataFrame, ts: str, name: str = "partition_ym") -> DataFrame:
    """Add ``yyyy-MM`` of ``ts`` (UTC) as a partition column."""
    from tidemark.functions.columns import utc_date

    return df.withColumn(name, F.date_format(utc_date(ts), "yyyy-MM"))


def after_offset(df: DataFrame, col: str, offset) -> DataFrame:
    """Landed messages at or after ``offset``, compared as numbers."""
    from tidemark.functions.columns import offset_number

    return df.where(offset_number(col) >= F.lit(offset).cast("decimal(38,0)"))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Serving view that fills NULL (drifted or missing) fields with fixed defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def active_rows(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Serving view that hides soft-deleted rows."""
    return df.where(~F.coalesce(F.col(flag), F.lit(False)))
