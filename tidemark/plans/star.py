"""Incremental order star: a customer dimension on MD5 surrogate keys and an order fact.

Each run takes the rows ingested in its window ``(last watermark, cutoff]``,
upserts the dimension first and the fact second, and only then advances the
watermarks of both targets. Facts whose customer is not (yet) a dimension
member point to the MD5 of 'UNKNOWN'; no member row is created for it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_key, md5_key, norm_op, utc, utc_date
from tidemark.operators.cdc import VALID_OPS
from tidemark.operators.incremental import EPOCH, LoadControl, extract_window
from tidemark.operators.merge import upsert
from tidemark.operators.quality import check_replay
from tidemark.operators.windows import latest_per_key
from tidemark.session import new_workspace
from tidemark.sources.io import write_append, write_overwrite
from tidemark.sources.run_reports import flatten_run_results
from tidemark.sources.tables import read_stored, read_table

CUTOFFS = (utc(2026, 4, 1), utc(2027, 1, 1))
UNKNOWN_MEMBER = "UNKNOWN"
DIM_SCHEMA = (
    "customer_dim_key string, customer_id string, customer_name string, address string, credit_limit double, "
    "effective_date timestamp, _gold_inserted_at timestamp"
)
FACT_SCHEMA = (
    "order_id string, customer_dim_key string, date_key int, order_amount double, order_status string, "
    "order_timestamp timestamp, _gold_inserted_at timestamp"
)
DIM_COLS = ["customer_dim_key", "customer_id", "customer_name", "address", "credit_limit", "effective_date"]
FACT_COLS = ["order_id", "customer_dim_key", "date_key", "order_amount", "order_status", "order_timestamp"]


def surrogate_dimension(customers: DataFrame, key: str, loaded_at: datetime) -> DataFrame:
    """Dimension rows keyed by ``md5(key)``; ``effective_date`` is the ingest time of the row."""
    return customers.select(
        md5_key(key).alias("customer_dim_key"), key, "customer_name", "address", "credit_limit",
        F.col("ingested_at").alias("effective_date"), F.lit(loaded_at).cast("timestamp").alias("_gold_inserted_at"),
    )


def resolve_dimension_key(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Surrogate key of each fact's member, or the MD5 of 'UNKNOWN' when it has none (also for NULL)."""
    members = dim.select(F.col(key).alias("_member"), F.col("customer_dim_key").alias("_dim_key"))
    joined = facts.join(members, facts[key] == members["_member"], "left")
    return joined.withColumn(
        "customer_dim_key", F.coalesce(F.col("_dim_key"), md5_key(F.lit(UNKNOWN_MEMBER)))
    ).drop("_member", "_dim_key")


class OrderStar:
    """The incremental star with its control table, all stored under ``workspace``."""

    def __init__(self, spark: SparkSession, workspace: str):
        self.spark, self.ws = spark, workspace
        self.control = LoadControl(spark, f"{workspace}/_control", pipeline="order_star")

    def path(self, table: str, cutoff: datetime) -> str:
        return f"{self.ws}/{table}/v={int(cutoff.timestamp())}"

    def table(self, name: str, schema: str, at: datetime | None = None) -> DataFrame | None:
        at = at or self.control.last_success(name)
        if at == EPOCH:
            return None
        return read_stored(self.spark, self.path(name, at), schema)

    def apply(self, customers: DataFrame, orders: DataFrame, start: datetime, cutoff: datetime,
              dim: DataFrame | None, fact: DataFrame | None, dim_dest: str, fact_dest: str,
              loaded_at: datetime) -> tuple[DataFrame, DataFrame]:
        """Upsert one window into the given dimension and fact; the dimension is written first."""
        window_rows = extract_window(customers.where(norm_op("cdc_op").isin("I", "U")), "ingested_at", start, cutoff)
        newest = latest_per_key(window_rows, ["customer_id"], ["cdc_timestamp", "cdc_scn"])
        write_overwrite(upsert(dim, surrogate_dimension(newest, "customer_id", loaded_at), ["customer_id"]), dim_dest)
        stored_dim = read_stored(self.spark, dim_dest, DIM_SCHEMA)

        order_rows = extract_window(orders, "ingested_at", start, cutoff)
        latest = latest_per_key(order_rows, ["order_id"], ["ingested_at", "order_status"])
        keyed = resolve_dimension_key(latest, stored_dim, "customer_id")
        fact_rows = keyed.select(
            "order_id", "customer_dim_key", date_key(utc_date("order_timestamp")).alias("date_key"),
            "order_amount", "order_status", "order_timestamp",
            F.lit(loaded_at).cast("timestamp").alias("_gold_inserted_at"),
        )
        write_overwrite(upsert(fact, fact_rows, ["order_id"]), fact_dest)
        return stored_dim, read_stored(self.spark, fact_dest, FACT_SCHEMA)

    def run(self, customers: DataFrame, orders: DataFrame, cutoff: datetime, loaded_at: datetime | None = None) -> None:
        """Load the window after the last watermark up to ``cutoff``, then advance both watermarks.

        A window that is loaded already is left as it is.
        """
        loaded_at = loaded_at or datetime.now(tz=cutoff.tzinfo)
        start = self.control.last_success("fact_orders")
        if cutoff <= start:
            return
        self.apply(
            customers, orders, start, cutoff,
            self.table("dim_customer", DIM_SCHEMA), self.table("fact_orders", FACT_SCHEMA),
            self.path("dim_customer", cutoff), self.path("fact_orders", cutoff), loaded_at,
        )
        self.control.advance(["dim_customer", "fact_orders"], cutoff, loaded_at)


def _star(spark: SparkSession, raw_dir: str, name: str) -> tuple[OrderStar, DataFrame, DataFrame]:
    star = OrderStar(spark, new_workspace(spark, name))
    customers = read_table(spark, raw_dir, "customer_cdc").where(norm_op("cdc_op").isin(*VALID_OPS))
    orders = read_table(spark, raw_dir, "customer_orders")
    for cutoff in CUTOFFS:
        star.run(customers, orders, cutoff)
    return star, customers, orders


def customer_dimension_md5(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer dimension of the order star after both load windows."""
    star, _, _ = _star(spark, raw_dir, "customer_dimension_md5")
    return star.table("dim_customer", DIM_SCHEMA).select(*DIM_COLS)


def incremental_order_star(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order fact of the star after both load windows."""
    star, _, _ = _star(spark, raw_dir, "incremental_order_star")
    return star.table("fact_orders", FACT_SCHEMA).select(*FACT_COLS)


def replay_idempotence_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Differences left by replaying the second load window; empty when loads are idempotent."""
    star, customers, orders = _star(spark, raw_dir, "replay_idempotence_check")
    first, second = CUTOFFS
    dim_before = star.table("dim_customer", DIM_SCHEMA, second)
    fact_before = star.table("fact_orders", FACT_SCHEMA, second)
    dim_after, fact_after = star.apply(
        customers, orders, first, second,
        star.table("dim_customer", DIM_SCHEMA, first), star.table("fact_orders", FACT_SCHEMA, first),
        f"{star.ws}/replay/dim_customer", f"{star.ws}/replay/fact_orders", datetime.now(tz=second.tzinfo),
    )
    return check_replay(dim_before, dim_after, "dim_customer", ["_gold_inserted_at"]).unionByName(
        check_replay(fact_before, fact_after, "fact_orders", ["_gold_inserted_at"])
    )


def run_results_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run reports flattened to one log row per step result and appended to the run log."""
    log_path = f"{new_workspace(spark, 'run_results_log')}/run_log"
    write_append(flatten_run_results(read_table(spark, raw_dir, "run_reports")), log_path)
    return spark.read.option("mergeSchema", True).parquet(log_path)
