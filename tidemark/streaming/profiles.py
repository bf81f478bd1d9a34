"""Streaming, drift-tolerant ingest of customer-profile messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import offset_number
from tidemark.operators.windows import first_per_key, latest_per_key
from tidemark.plans.messages import PROFILE_COLS, PROFILE_TOPIC, split_profiles
from tidemark.session import new_workspace
from tidemark.sources.io import land_raw
from tidemark.streaming.common import BatchDeltas, run_available, stream_table

SILVER_SCHEMA = (
    "customer_id string, customer_name string, city string, tax_code string, loyalty_points bigint, "
    "kafka_offset string, ingest_timestamp timestamp"
)
QUARANTINE_SCHEMA = "kafka_offset string, raw_payload string, ingest_timestamp timestamp"


def _newest_profile(rows: DataFrame) -> DataFrame:
    """Per customer the row with the greatest offset, the earliest copy of that offset first."""
    order = [offset_number("kafka_offset"), F.negative(F.unix_micros("ingest_timestamp"))]
    return latest_per_key(rows, ["customer_id"], order)


def _first_bad_copy(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["kafka_offset"], ["ingest_timestamp"])


class ProfileIngest:
    """Per micro-batch: land, validate, quarantine bad messages once per offset, upsert silver.

    Silver keeps, per customer, the message with the greatest offset (as a
    number) with the ingest time of its earliest copy; quarantine keeps each
    bad offset once with its earliest copy. Each micro-batch writes only its
    own reduced rows as deltas; both rules are associative, so the current
    tables are the same reductions over all deltas. Every ``compact_every``
    batches the deltas are folded into a base.
    """

    def __init__(self, spark: SparkSession, workspace: str, compact_every: int | None = 100):
        self.spark, self.ws, self.compact_every = spark, workspace, compact_every
        self.silver = BatchDeltas(spark, f"{workspace}/silver", SILVER_SCHEMA, _newest_profile)
        self.quarantine = BatchDeltas(spark, f"{workspace}/quarantine", QUARANTINE_SCHEMA, _first_bad_copy)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        landed = land_raw(batch.where(F.col("topic") == PROFILE_TOPIC), "kafka_offset", "ingest_timestamp", "raw_payload")
        valid, invalid = split_profiles(landed)
        rows = valid.select(*PROFILE_COLS, "kafka_offset", "ingest_timestamp")
        self.silver.write_delta(_newest_profile(rows), batch_id)
        bad = invalid.select("kafka_offset", "raw_payload", "ingest_timestamp")
        self.quarantine.write_delta(_first_bad_copy(bad), batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        self.silver.compact()
        self.quarantine.compact()

    def run(self, raw_dir: str, max_files: int | None = None) -> None:
        messages = stream_table(self.spark, raw_dir, "raw_messages", max_files)
        run_available(messages.writeStream.foreachBatch(self.apply_batch), f"{self.ws}/_checkpoint")

    def current_silver(self) -> DataFrame:
        s = self.silver.current()
        return s if s is not None else self.spark.createDataFrame([], SILVER_SCHEMA)

    def current_quarantine(self) -> DataFrame:
        q = self.quarantine.current()
        return q if q is not None else self.spark.createDataFrame([], QUARANTINE_SCHEMA)


def stream_profile_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Streams landed messages and returns the silver profile table after all input is read."""
    job = ProfileIngest(spark, new_workspace(spark, "stream_profile_ingest"))
    job.run(raw_dir)
    return job.current_silver()
