"""Order star with customer history: every order carries the customer profile that was valid when it was placed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_key, md5_key, norm_op, utc, utc_date
from tidemark.operators.cdc import valid_events
from tidemark.operators.incremental import EPOCH, LoadControl, apply_staged, extract_window, stage_upsert
from tidemark.operators.point_in_time import as_of_join
from tidemark.operators.steps import StepLog
from tidemark.operators.windows import latest_per_key
from tidemark.plans.star import UNKNOWN_MEMBER
from tidemark.session import new_workspace
from tidemark.sources.io import write_overwrite, write_partitioned
from tidemark.sources.tables import read_stored, read_table

CUTOFFS = (utc(2026, 4, 1), utc(2027, 1, 1))
#: Folders of each stored table. A run rewrites only those that hold changed rows.
BUCKETS = 64
ATTRS = ["customer_name", "address", "credit_limit"]
#: One row per customer and change time, deletes included; ``change`` is its key.
CHANGES_SCHEMA = ("change string, customer_id string, customer_name string, address string, credit_limit double, valid_from timestamp, "
                  "scn bigint, deleted boolean, bucket int")
FACT_SCHEMA = ("order_id string, customer_dim_key string, date_key int, order_amount double, order_status string, order_timestamp timestamp, "
               "version_from timestamp, customer_name string, address string, credit_limit double, customer_id string, bucket int")
ORDER_COLS = ["order_id", "customer_id", "order_amount", "order_status", "order_timestamp"]
FACT_COLS = ["order_id", "customer_dim_key", "date_key", "order_amount", "order_status", "order_timestamp", "version_from", *ATTRS]


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


class OrderHistoryStar:
    """Customer changes and order fact under ``workspace``, carried from run to run.

    A run adds the window's customer changes first. It then rates the window's
    orders, and once more the stored orders of customers with new changes, against the
    changes known by then, so that late changes reach orders loaded before.
    """

    def __init__(self, spark: SparkSession, workspace: str):
        self.spark, self.ws = spark, workspace
        self.control = LoadControl(spark, f"{workspace}/_control", pipeline="order_history_star")

    def changes(self) -> DataFrame:
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(f"{self.ws}/customer_changes")

    def fact(self) -> DataFrame:
        return self.spark.read.schema(FACT_SCHEMA).parquet(f"{self.ws}/fact_orders")

    def run(self, events: DataFrame, orders: DataFrame, cutoff: datetime) -> None:
        """Load the rows ingested after the last run up to ``cutoff``; both watermarks advance when both tables are written."""
        start = self.control.last_success("fact_orders")
        if cutoff <= start:
            return
        name = cutoff.strftime("%Y%m%dT%H%M%S.%f")
        steps, staging, first = StepLog(self.spark, f"{self.ws}/_steps", name), f"{self.ws}/_staging/{name}", start == EPOCH
        steps.once("new changes", lambda: write_overwrite(self._new_changes(extract_window(events, "ingested_at", start, cutoff), first), f"{staging}/changes"))
        new = read_stored(self.spark, f"{staging}/changes", CHANGES_SCHEMA)
        self._upsert(steps, "customer_changes", CHANGES_SCHEMA, new, "change", staging, first)
        window = latest_per_key(extract_window(orders, "ingested_at", start, cutoff), ["order_id"],
                                ["ingested_at", "order_status", "order_amount", "order_timestamp", "customer_id"]).select(*ORDER_COLS)
        steps.once("rated orders", lambda: write_overwrite(self._rated(window, new, first), f"{staging}/orders"))
        self._upsert(steps, "fact_orders", FACT_SCHEMA, read_stored(self.spark, f"{staging}/orders", FACT_SCHEMA), "order_id", staging, first)
        self.control.advance(["customer_changes", "fact_orders"], cutoff, datetime.now(timezone.utc))

    def _new_changes(self, events: DataFrame, first: bool) -> DataFrame:
        """Of several changes of a customer at one time the greatest sequence number counts, stored ones included."""
        rows = valid_events(events).select(
            F.concat_ws("@", "customer_id", F.unix_micros("cdc_timestamp")).alias("change"), "customer_id", *ATTRS,
            F.col("cdc_timestamp").alias("valid_from"), F.col("cdc_scn").alias("scn"), (norm_op("cdc_op") == "D").alias("deleted"), _bucket("customer_id"))
        newest = latest_per_key(rows.where("customer_id is not null and valid_from is not null"), ["change"], ["scn"])
        if first:
            return newest
        stored = self.changes().select("change", F.col("scn").alias("_stored"))
        return newest.join(stored, "change", "left").where("_stored is null or scn >= _stored").drop("_stored")

    def _rated(self, window: DataFrame, new: DataFrame, first: bool) -> DataFrame:
        orders = window
        if not first:
            touched = self.fact().select(*ORDER_COLS).join(new.select("customer_id"), "customer_id", "left_semi").select(*ORDER_COLS)
            orders = window.unionByName(touched.join(window.select("order_id"), "order_id", "left_anti"))
        found = as_of_join(orders, self.changes().drop("bucket", "change"), ["customer_id"], "order_timestamp", "valid_from")
        found = found.withColumn("version", F.when(~F.col("version.deleted"), F.col("version")))
        member = F.when(F.col("version").isNotNull(), F.col("customer_id")).otherwise(F.lit(UNKNOWN_MEMBER))
        return found.select("order_id", md5_key(member).alias("customer_dim_key"), date_key(utc_date("order_timestamp")).alias("date_key"),
                            "order_amount", "order_status", "order_timestamp", F.col("version.valid_from").alias("version_from"),
                            *[F.col(f"version.{c}").alias(c) for c in ATTRS], "customer_id", _bucket("order_id"))

    def _upsert(self, steps: StepLog, table: str, schema: str, rows: DataFrame, key: str, staging: str, first: bool) -> None:
        path, staged = f"{self.ws}/{table}", f"{staging}/{table}"
        if first:
            steps.once(table, lambda: write_partitioned(rows, path, ["bucket"]))
            return
        steps.once(f"{table} staged", lambda: stage_upsert(self.spark, path, schema, rows, key, "bucket", staged))
        steps.once(table, lambda: apply_staged(self.spark, path, schema, "bucket", staged))


def order_history_star(spark: SparkSession, raw_dir: str, cutoffs: tuple[datetime, ...] = CUTOFFS) -> DataFrame:
    """The order fact with customer history after one run up to each of ``cutoffs``."""
    star = OrderHistoryStar(spark, new_workspace(spark, "order_history_star"))
    for cutoff in cutoffs:
        star.run(read_table(spark, raw_dir, "customer_cdc"), read_table(spark, raw_dir, "customer_orders"), cutoff)
    return star.fact().select(*FACT_COLS)
