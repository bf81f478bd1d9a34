"""Jobs over the change feed of the loyalty-tier table (``tier_feed``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.columns import utc
from tidemark.operators import changes
from tidemark.session import new_workspace
from tidemark.sources.tables import RAW_SCHEMAS, read_table

KEYS = ["customer_id"]
ROW_COLS = ["customer_id", "customer_name", "tier", "city", "credit_limit", "created_at"]
ATTRS = ["customer_name", "tier", "city", "credit_limit"]


def _feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, "tier_feed")


def change_feed_range(spark: SparkSession, raw_dir: str, start: int = 10, end: int | None = 20) -> DataFrame:
    """Tier changes with commit versions in ``[start, end]``.

    The feed is stored partitioned by version first, so the range read only
    opens the partitions of the requested versions.
    """
    path = f"{new_workspace(spark, 'change_feed_range')}/tier_feed"
    changes.store_feed(_feed(spark, raw_dir), path)
    return changes.read_changes(changes.read_stored_feed(spark, path, RAW_SCHEMAS["tier_feed"]), start, end)


def update_audit_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Before and after tier, city and credit limit for each updated customer and version."""
    return changes.update_audit(_feed(spark, raw_dir), KEYS, ["tier", "city", "credit_limit"])


def table_as_of_version(spark: SparkSession, raw_dir: str, version: int = 20) -> DataFrame:
    """The tier table as it was at commit ``version``."""
    return changes.as_of_version(_feed(spark, raw_dir), KEYS, version).select(*ROW_COLS)


def table_as_of_time(spark: SparkSession, raw_dir: str, at: datetime = utc(2026, 2, 4, 12)) -> DataFrame:
    """The tier table as it was at time ``at``."""
    return changes.as_of_time(_feed(spark, raw_dir), KEYS, at).select(*ROW_COLS)


def change_history_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per commit: time and rows inserted, updated and deleted."""
    return changes.change_history(_feed(spark, raw_dir))


def feed_to_scd2(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validity-interval history of the tier table from its change feed."""
    return changes.changes_to_scd2(_feed(spark, raw_dir), KEYS, ATTRS)


def expire_feed_history(spark: SparkSession, raw_dir: str, horizon: int = 24) -> DataFrame:
    """The feed with history up to ``horizon`` collapsed into one base row per live customer."""
    feed = _feed(spark, raw_dir)
    return changes.expire_changes(feed, KEYS, horizon).select(*feed.columns)
