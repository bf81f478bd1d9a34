"""Streaming change-data sync of the current customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.cdc import apply_scd1, current_rows
from tidemark.operators.windows import latest_per_key
from tidemark.plans.customers import ATTRS, KEYS, STATE_SCHEMA
from tidemark.session import new_workspace
from tidemark.streaming.common import BatchDeltas, run_available, stream_table


class CdcStream:
    """Keeps the current customer table up to date from the change log as it lands.

    Each micro-batch writes its net effect per key (live rows and tombstones,
    with the event time and sequence) as its own delta; the current table is
    the newest row per key over all deltas, so late events never override
    newer ones, replays change nothing, and a retried batch rewrites only its
    own delta. Every ``compact_every`` batches the deltas are folded into a
    base, so reads stay bounded; :meth:`compact` does it on demand.
    """

    def __init__(self, spark: SparkSession, workspace: str, compact_every: int | None = 100):
        self.spark, self.ws, self.compact_every = spark, workspace, compact_every
        self.state = BatchDeltas(
            spark, f"{workspace}/state", STATE_SCHEMA, lambda df: latest_per_key(df, KEYS, ["updated_at", "_seq"])
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.state.write_delta(apply_scd1(None, batch, KEYS, ATTRS), batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.state.compact()

    def compact(self) -> None:
        self.state.compact()

    def run(self, raw_dir: str, max_files: int | None = None) -> None:
        events = stream_table(self.spark, raw_dir, "customer_cdc", max_files)
        run_available(events.writeStream.foreachBatch(self.apply_batch), f"{self.ws}/_checkpoint")

    def current(self) -> DataFrame:
        state = self.state.current()
        if state is None:
            return self.spark.createDataFrame([], STATE_SCHEMA).select(*KEYS, *ATTRS, "updated_at")
        return current_rows(state, KEYS, ATTRS)


def stream_cdc_current_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Streams the change log and returns the current customer table after all input is read."""
    job = CdcStream(spark, new_workspace(spark, "stream_cdc_current_state"))
    job.run(raw_dir)
    return job.current()
