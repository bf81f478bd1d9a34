"""Customers and credit per loyalty tier after every commit of the tier table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.exposure import AMOUNT, signed_changes, totals_per_commit
from tidemark.operators.incremental import apply_staged, stage_upsert
from tidemark.operators.steps import StepLog
from tidemark.operators.windows import latest_per_key
from tidemark.session import new_workspace
from tidemark.sources.io import write_overwrite, write_partitioned
from tidemark.sources.tables import read_table, schema_columns

STATE_SCHEMA = "customer_id string, tier string, credit_limit double, _change_type string, _commit_version bigint, bucket int"
TOTALS_SCHEMA = f"_commit_version bigint, tier string, members bigint, total {AMOUNT}"
#: Folders of the stored state. A run rewrites only those that hold changed customers.
BUCKETS = 64
#: The last version that was loaded before the first run.
NONE_LOADED = -1


class TierExposure:
    """The totals under ``workspace``, extended by each run with the commits that came since.

    A run first notes up to which version it goes, then writes its totals to a
    folder of their own, and only then brings the stored customers up to date. A
    stopped run is finished as it was begun before another one starts.
    """

    def __init__(self, spark: SparkSession, workspace: str):
        self.spark, self.ws = spark, workspace
        self.log = f"{workspace}/_steps"

    def _runs(self, step: str) -> set[int]:
        return {int(run) for run in StepLog.runs(self.spark, self.log, step)}

    def loaded(self) -> int:
        """The newest version in the totals."""
        return max(self._runs("state"), default=NONE_LOADED)

    def run(self, feed: DataFrame, end: int | None = None) -> None:
        """Load the commits after the last loaded one, up to ``end`` or the newest."""
        for begun in sorted(self._runs("begun") - self._runs("state")):
            self._load(feed, begun)
        last = self.loaded()
        newest = feed.where(F.col("_commit_version") > last).agg(F.max("_commit_version")).first()[0]
        if newest is not None and (end is None or end > last):
            self._load(feed, newest if end is None else min(end, newest))

    def _load(self, feed: DataFrame, end: int) -> None:
        steps, last = StepLog(self.spark, self.log, str(end)), self.loaded()
        steps.once("begun", lambda: None)
        window = feed.where((F.col("_commit_version") > last) & (F.col("_commit_version") <= end))
        images = window.where("_change_type != 'update_preimage'")
        state_path = f"{self.ws}/customers"
        state = None if last == NONE_LOADED else self.spark.read.schema(STATE_SCHEMA).parquet(state_path)

        def totals() -> None:
            base = None if last == NONE_LOADED else self._stored(last).where(F.col("_commit_version") == last)
            changes = signed_changes(state, images, ["customer_id"], "tier", "credit_limit")
            write_overwrite(totals_per_commit(changes, window, base, "tier"), f"{self.ws}/totals/loaded={end}")

        newest = latest_per_key(images, ["customer_id"], ["_commit_version"]).withColumn(
            "bucket", F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")).select(*schema_columns(STATE_SCHEMA))
        steps.once("totals", totals)
        if state is None:
            steps.once("state", lambda: write_partitioned(newest, state_path, ["bucket"]))
        else:
            staging = f"{self.ws}/_staging/{end}"
            steps.once("staged", lambda: stage_upsert(self.spark, state_path, STATE_SCHEMA, newest, "customer_id", "bucket", staging))
            steps.once("state", lambda: apply_staged(self.spark, state_path, STATE_SCHEMA, "bucket", staging))

    def _stored(self, end: int) -> DataFrame:
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{self.ws}/totals/loaded={end}")

    def totals(self) -> DataFrame:
        """``_commit_version, tier, customers, total_credit_limit``: one row per commit and tier with customers."""
        return self.spark.read.schema(f"{TOTALS_SCHEMA}, loaded bigint").parquet(f"{self.ws}/totals").select(
            "_commit_version", "tier", F.col("members").alias("customers"), F.col("total").cast("double").alias("total_credit_limit"))


def tier_exposure_history(spark: SparkSession, raw_dir: str, ends: tuple[int | None, ...] = (23, None)) -> DataFrame:
    """Customers and credit per tier after every commit, from one run up to each of ``ends``."""
    exposure = TierExposure(spark, new_workspace(spark, "tier_exposure_history"))
    feed = read_table(spark, raw_dir, "tier_feed")
    for end in ends:
        exposure.run(feed, end)
    return exposure.totals()
