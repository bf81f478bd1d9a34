"""Column expressions shared by the operators.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """Codes and ids: trimmed of spaces and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col_of(c)))


def norm_text(c: str | Column) -> Column:
    """Names and labels: trimmed only, case and non-ASCII letters kept."""
    return F.trim(col_of(c))


def norm_op(c: str | Column) -> Column:
    """Change operation codes compared without regard to case or padding."""
    return F.upper(F.trim(col_of(c)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def date_key(d: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def md5_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a string."""
    return F.md5(col_of(c).cast("string"))


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """An aware UTC datetime, for literal window bounds and cutoffs."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal. Naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def date_lit(value: date | str) -> Column:
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value).cast("date")


def midnight_utc(d: str | Column) -> Column:
    """Midnight UTC of a date as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(col_of(d)).cast("long") * 86400)


def offset_number(c: str | Column) -> Column:
    """Message offsets arrive as decimal text; compare them as numbers, never as text."""
    return F.trim(col_of(c)).try_cast("decimal(38,0)")
