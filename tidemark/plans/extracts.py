"""Jobs over the full customer extracts (``customer_extracts``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, midnight_utc, norm_code, norm_text
from tidemark.operators.changes import read_stored_feed, store_feed
from tidemark.operators.snapshots import extracts_to_feed, snapshot_scd2
from tidemark.operators.steps import StepLog
from tidemark.session import new_workspace
from tidemark.operators.windows import dedupe_by_key
from tidemark.sources.io import write_overwrite
from tidemark.sources.tables import read_stored, read_table

KEYS = ["customer_id"]
CHECKED = ["customer_name", "customer_type"]
HISTORY_SCHEMA = "customer_id string, customer_name string, customer_type string, valid_from timestamp, valid_to timestamp, is_current boolean"


def clean_extracts(extracts: DataFrame) -> DataFrame:
    """NULL ids dropped, id and type trimmed and upper-cased, name trimmed, copies collapsed."""
    cleaned = extracts.where(F.col("customer_id").isNotNull()).select(
        "extract_date",
        norm_code("customer_id").alias("customer_id"),
        norm_text("customer_name").alias("customer_name"),
        norm_code("customer_type").alias("customer_type"),
    )
    return dedupe_by_key(cleaned, ["extract_date", "customer_id"])


def _extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_extracts(read_table(spark, raw_dir, "customer_extracts"))


FEED_SCHEMA = (
    "customer_id string, customer_name string, customer_type string, _change_type string, "
    "_commit_version bigint, _commit_timestamp timestamp"
)


def snapshot_diff_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change feed built from successive full customer extracts, one version per extract,
    stored partitioned by version."""
    path = f"{new_workspace(spark, 'snapshot_diff_feed')}/customer_feed"
    store_feed(extracts_to_feed(_extracts(spark, raw_dir), KEYS, CHECKED, "extract_date"), path)
    return read_stored_feed(spark, path, FEED_SCHEMA)


def customer_snapshot_scd2(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer snapshot history, kept by one run per full extract."""
    history = SnapshotHistory(spark, new_workspace(spark, "customer_snapshot_scd2"))
    extracts = _extracts(spark, raw_dir)
    for row in extracts.select("extract_date").distinct().sort("extract_date").collect():  # one row an extract
        history.run(extracts, row.extract_date)
    return history.table()


class SnapshotHistory:
    """The stored customer history under ``workspace``. Each run applies one extract and writes the next version of the table."""

    def __init__(self, spark: SparkSession, workspace: str):
        self.spark, self.ws, self.steps = spark, workspace, StepLog(spark, f"{workspace}/_steps", "snapshots")

    def run(self, extracts: DataFrame, day: date) -> None:
        """Apply the extract of ``day``. A day that is not after the last one applied changes nothing."""
        last = self.steps.last()
        if last is not None and day.isoformat() <= last:
            return
        extract = extracts.where(F.col("extract_date") == date_lit(day))
        before = None if last is None else self.table()
        new = snapshot_scd2(before, extract, KEYS, CHECKED, midnight_utc(date_lit(day)))
        self.steps.once(day.isoformat(), lambda: write_overwrite(new, f"{self.ws}/history/{day.isoformat()}"))

    def table(self) -> DataFrame:
        return read_stored(self.spark, f"{self.ws}/history/{self.steps.last()}", HISTORY_SCHEMA)
