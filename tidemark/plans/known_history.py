"""Customer history that takes in late events, and keeps what was known before them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit, utc
from tidemark.operators.bitemporal import known_history
from tidemark.operators.incremental import EPOCH, LoadControl, apply_staged, extract_window, stage_upsert
from tidemark.operators.steps import StepLog
from tidemark.session import new_workspace
from tidemark.sources.io import write_overwrite, write_partitioned
from tidemark.sources.tables import read_stored, read_table

CUTOFFS = (utc(2026, 4, 1), utc(2027, 1, 1))
#: Folders of the stored history. A run rewrites only those that hold changed customers.
BUCKETS = 64
ATTRS = ["customer_name", "address", "credit_limit"]
COLS = ["customer_id", *ATTRS, "valid_from", "valid_to", "known_from", "known_to"]
HISTORY_SCHEMA = ("customer_id string, customer_name string, address string, credit_limit double, valid_from timestamp, valid_to timestamp, "
                  "known_from timestamp, known_to timestamp, span string, bucket int")


class KnownHistory:
    """The history under ``workspace``. Runs add rows and fill in ``known_to``; nothing else changes in what is stored."""

    def __init__(self, spark: SparkSession, workspace: str):
        self.spark, self.ws = spark, workspace
        self.control = LoadControl(spark, f"{workspace}/_control", pipeline="known_history")

    def table(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.ws}/history")

    def run(self, events: DataFrame, cutoff: datetime) -> None:
        """Take in the events ingested since the last run, up to ``cutoff``. Only their customers' events are read again."""
        start = self.control.last_success("history")
        if cutoff <= start:
            return
        name, path = cutoff.strftime("%Y%m%dT%H%M%S.%f"), f"{self.ws}/history"
        steps, staged = StepLog(self.spark, f"{self.ws}/_steps", name), f"{self.ws}/_staging/{name}"
        seen = events.where((F.col("ingested_at") <= ts_lit(cutoff)) & F.col("customer_id").isNotNull())
        if start > EPOCH:
            touched = extract_window(events, "ingested_at", start, cutoff).select("customer_id").distinct()
            seen = seen.join(touched, "customer_id", "left_semi")
        rows = known_history(seen, "customer_id", ATTRS)
        rows = rows.withColumns({"span": F.concat_ws("@", "customer_id", F.unix_micros("valid_from"), F.unix_micros("known_from")),
                                 "bucket": F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")})
        if start == EPOCH:
            steps.once("history", lambda: write_partitioned(rows, path, ["bucket"]))
        else:
            changed = rows.where((F.col("known_from") > ts_lit(start)) | (F.col("known_to") > ts_lit(start)))
            steps.once("changes", lambda: write_overwrite(changed, f"{staged}/changes"))
            changes = read_stored(self.spark, f"{staged}/changes", HISTORY_SCHEMA)
            steps.once("staged", lambda: stage_upsert(self.spark, path, HISTORY_SCHEMA, changes, "span", "bucket", staged))
            steps.once("history", lambda: apply_staged(self.spark, path, HISTORY_SCHEMA, "bucket", staged))
        self.control.advance(["history"], cutoff, datetime.now(timezone.utc))


def bitemporal_customer_history(spark: SparkSession, raw_dir: str, cutoffs: tuple[datetime, ...] = CUTOFFS) -> DataFrame:
    """What was valid when, and what was known when, for every customer, after one run up to each of ``cutoffs``."""
    history = KnownHistory(spark, new_workspace(spark, "bitemporal_customer_history"))
    for cutoff in cutoffs:
        history.run(read_table(spark, raw_dir, "customer_cdc"), cutoff)
    return history.table().select(*COLS)
