"""Streaming audit of the tier change feed into an append-only table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_workspace
from tidemark.sources.tables import RAW_SCHEMAS, read_stored
from tidemark.sources.io import path_exists
from tidemark.streaming.common import run_available, stream_table


class FeedAudit:
    """Appends each micro-batch of the feed (from ``start`` version on) to an audit table.

    Every batch writes the folder ``batch_id=<id>`` with overwrite, so a
    retried batch replaces its own output instead of appending it twice; the
    checkpoint records committed batches so a restart resumes after them.
    """

    def __init__(self, spark: SparkSession, workspace: str, start: int = 0):
        self.spark, self.ws, self.start = spark, workspace, start
        self.audit_path = f"{workspace}/audit"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.audit_path}/batch_id={batch_id}")

    def run(self, raw_dir: str, max_files: int | None = None) -> None:
        feed = stream_table(self.spark, raw_dir, "tier_feed", max_files)
        rows = feed.where(F.col("_commit_version") >= F.lit(self.start))
        run_available(rows.writeStream.foreachBatch(self.write_batch), f"{self.ws}/_checkpoint")

    def audit(self) -> DataFrame:
        ddl = RAW_SCHEMAS["tier_feed"]
        if not path_exists(self.spark, self.audit_path):
            return self.spark.createDataFrame([], ddl)
        return read_stored(self.spark, self.audit_path, ddl)


def stream_feed_audit(spark: SparkSession, raw_dir: str, start: int = 0) -> DataFrame:
    """Streams the tier change feed from ``start`` into the audit table and returns it."""
    job = FeedAudit(spark, new_workspace(spark, "stream_feed_audit"), start)
    job.run(raw_dir)
    return job.audit()
