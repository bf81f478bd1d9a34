"""The daily refresh: raw tables to silver, silver to the gold star schema, then data tests.

Every stage writes its tables before the next one reads them, so each stage
reads stored tables instead of recomputing its inputs, and a lost executor
only repeats the stage it was running. There is no cross-table transaction:
a failed refresh is simply run again and produces identical tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit, utc
from tidemark.operators.incremental import lookback_bound, upsert_partitions
from tidemark.operators.quality import (
    check_fee_within_revenue,
    check_relationship,
    check_revenue_and_weight,
    check_unique,
    null_counts,
)
from tidemark.plans.gold import GOLD_TABLES, Gold, build_gold, fact_delivery_remuneration, fact_revenue
from tidemark.plans.silver import Silver, clean_delivery, clean_revenue, run_bronze_to_silver, silver_from_raw
from tidemark.session import new_workspace
from tidemark.sources.io import write_overwrite, write_partitioned
from tidemark.sources.tables import read_stored, read_table, read_tables

# The declared not-null tests of the gold layer: (table, column).
NOT_NULL_TESTS = [
    ("dim_customer", "customer_id"),
    ("dim_service", "service_id"),
    ("dim_pos_location", "pos_id"),
    ("dim_date", "date_id"),
    ("fact_revenue", "shipment_id"),
    ("fact_revenue", "customer_id"),
    ("fact_revenue", "service_id"),
    ("fact_revenue", "revenue_amount"),
    ("fact_delivery_remuneration", "shipment_id"),
    ("fact_delivery_remuneration", "delivery_pos_id"),
    ("fact_delivery_remuneration", "delivery_fee"),
]
# The declared unique-key tests: (dimension, key column).
UNIQUE_TESTS = [
    ("dim_customer", "customer_id"),
    ("dim_service", "service_id"),
    ("dim_pos_location", "pos_id"),
    ("dim_date", "date_id"),
]
# Foreign keys of the facts: (child table, child column, parent table, parent column).
RELATIONS = [
    ("fact_revenue", "customer_id", "dim_customer", "customer_id"),
    ("fact_revenue", "service_id", "dim_service", "service_id"),
    ("fact_revenue", "origin_pos_id", "dim_pos_location", "pos_id"),
    ("fact_revenue", "dest_pos_id", "dim_pos_location", "pos_id"),
    ("fact_delivery_remuneration", "delivery_pos_id", "dim_pos_location", "pos_id"),
    ("fact_delivery_remuneration", "shipment_id", "fact_revenue", "shipment_id"),
]

FACT_REVENUE_SCHEMA = (
    "shipment_id string, customer_id string, service_id string, origin_pos_id string, dest_pos_id string, "
    "revenue_amount decimal(18,2), weight_kg double, created_date date"
)
FACT_DELIVERY_SCHEMA = (
    "shipment_id string, delivery_pos_id string, service_id string, delivery_fee decimal(18,2), delivered_date date"
)


def lazy_gold(spark: SparkSession, raw_dir: str) -> Gold:
    """Gold tables as lazy plans over the raw tables (no writes)."""
    return build_gold(silver_from_raw(spark, raw_dir), *read_tables(spark, raw_dir, "service_sla", "shipments"))


def write_gold(gold: Gold, gold_dir: str) -> None:
    """Write the six gold tables, replacing previous contents.

    Facts are stored unpartitioned with files sized by adaptive execution;
    jobs that prune by day (the holiday report, look-back loads) keep their
    own day-partitioned copies.
    """
    for name in GOLD_TABLES:
        write_overwrite(getattr(gold, name), f"{gold_dir}/{name}")


def read_gold(spark: SparkSession, gold_dir: str, like: Gold) -> Gold:
    frames = {}
    for name in GOLD_TABLES:
        schema = getattr(like, name).schema
        frames[name] = spark.read.schema(schema).parquet(f"{gold_dir}/{name}").select(*schema.names)
    return Gold(**frames)


def not_null_report(gold: Gold) -> DataFrame:
    """The declared not-null tests: (table_name, column_name, null_rows), one scan per table."""
    by_table: dict[str, list[str]] = {}
    for table, col in NOT_NULL_TESTS:
        by_table.setdefault(table, []).append(col)
    parts = [null_counts(getattr(gold, t), t, cols) for t, cols in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_report(gold: Gold) -> DataFrame:
    """Dimension key values occurring more than once: (table_name, key_value, occurrences)."""
    parts = []
    for table, col in UNIQUE_TESTS:
        dups = check_unique(getattr(gold, table), [col])
        text = F.date_format(col, "yyyy-MM-dd") if col == "date_id" else F.col(col).cast("string")
        parts.append(dups.select(F.lit(table).alias("table_name"), text.alias("key_value"),
                                 F.col("occurrences").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_report(gold: Gold) -> DataFrame:
    """Fact foreign-key values without a parent row: (relation, key_value, child_rows)."""
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        orphans = check_relationship(getattr(gold, child), getattr(gold, parent), ccol, pcol)
        parts.append(orphans.select(F.lit(f"{child}.{ccol}").alias("relation"), "key_value",
                                    F.col("child_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_test_results(gold: Gold) -> DataFrame:
    """One pass/fail row per declared and hand-written test: (test_name, failures, status)."""
    nn = not_null_report(gold).select(
        F.concat(F.lit("not_null_"), F.col("table_name"), F.lit("_"), F.col("column_name")).alias("test_name"),
        F.col("null_rows").alias("failures"),
    )
    uniq_counts = []
    for table, col in UNIQUE_TESTS:
        dups = check_unique(getattr(gold, table), [col])
        uniq_counts.append(dups.agg(F.count(F.lit(1)).alias("failures"))
                           .select(F.lit(f"unique_{table}_{col}").alias("test_name"), "failures"))
    revenue_weight = check_revenue_and_weight(gold.fact_revenue).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("assert_positive_revenue_and_weight").alias("test_name"), "failures")
    fee = check_fee_within_revenue(gold.fact_delivery_remuneration, gold.fact_revenue).agg(
        F.count(F.lit(1)).alias("failures")).select(F.lit("assert_delivery_fee_less_than_revenue").alias("test_name"),
                                                    "failures")
    out = nn
    for p in [*uniq_counts, revenue_weight, fee]:
        out = out.unionByName(p)
    return out.select("test_name", F.col("failures").cast("bigint"),
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def run_refresh(spark: SparkSession, raw_dir: str, out_dir: str, sla_path: str | None = None) -> Gold:
    """Raw to silver (written), silver to gold (written), then the data tests (written, never raising)."""
    silver: Silver = run_bronze_to_silver(spark, raw_dir, f"{out_dir}/silver")
    sla = read_table(spark, raw_dir, "service_sla") if sla_path is None else _read_sla(spark, sla_path)
    gold = build_gold(silver, sla, read_table(spark, raw_dir, "shipments"))
    write_gold(gold, f"{out_dir}/gold")
    stored = read_gold(spark, f"{out_dir}/gold", gold)
    write_overwrite(data_test_results(stored).coalesce(1), f"{out_dir}/data_tests")
    return stored


def _read_sla(spark: SparkSession, path: str) -> DataFrame:
    from tidemark.sources.io import read_lookup
    from tidemark.sources.tables import RAW_SCHEMAS

    return read_lookup(spark, path, RAW_SCHEMAS["service_sla"])


def bronze_to_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily cleaning job; returns the written silver revenue table."""
    return run_bronze_to_silver(spark, raw_dir, f"{new_workspace(spark, 'bronze_to_silver')}/silver").revenue


def medallion_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole refresh; returns the written gold revenue fact."""
    return run_refresh(spark, raw_dir, new_workspace(spark, "medallion_refresh")).fact_revenue


def gold_data_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole refresh; returns the recorded data-test results."""
    out = new_workspace(spark, "gold_data_tests")
    run_refresh(spark, raw_dir, out)
    return spark.read.schema("test_name string, failures bigint, status string").parquet(f"{out}/data_tests")


def cash_flow(gold: Gold) -> DataFrame:
    """Revenue booked and delivery fees paid per month, region and service category, each in the month it arises.

    Both facts are summed per office and service before the dimensions are looked up.
    """
    keys = ["month", "pos_id", "service_id"]

    def summed(fact: DataFrame, day: str, office: str, amount: str, names: tuple[str, str]) -> DataFrame:
        rows = fact.select(F.date_format(day, "yyyy-MM").alias("month"), F.col(office).alias("pos_id"), "service_id", amount)
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(names[0]), F.sum(amount).alias(names[1]))

    booked = summed(gold.fact_revenue, "created_date", "dest_pos_id", "revenue_amount", ("shipments", "revenue"))
    paid = summed(gold.fact_delivery_remuneration, "delivered_date", "delivery_pos_id", "delivery_fee", ("deliveries", "fees"))
    both = booked.unionByName(paid, allowMissingColumns=True)
    both = both.join(gold.dim_pos_location.select("pos_id", "region"), "pos_id", "left")
    both = both.join(gold.dim_service.select("service_id", "service_category"), "service_id", "left")

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    out = both.groupBy("month", "region", "service_category").agg(
        total("shipments", "bigint"), total("revenue", "decimal(28,2)"), total("deliveries", "bigint"), total("fees", "decimal(28,2)"))
    return out.withColumn("net_cash", (F.col("revenue") - F.col("fees")).cast("decimal(28,2)"))


def gold_cash_flow_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cash-flow report over the gold tables that a refresh has stored."""
    return cash_flow(run_refresh(spark, raw_dir, new_workspace(spark, "gold_cash_flow_report")))


def not_null_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null rows of each declared not-null column of the gold tables."""
    return not_null_report(lazy_gold(spark, raw_dir))


def unique_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold dimension keys that occur more than once."""
    return unique_report(lazy_gold(spark, raw_dir))


def orphan_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact foreign-key values without a matching dimension or parent row."""
    return orphan_report(lazy_gold(spark, raw_dir))


def revenue_weight_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue fact rows with negative revenue or non-positive weight."""
    return check_revenue_and_weight(fact_revenue(clean_revenue(read_table(spark, raw_dir, "shipments"))))


def fee_above_revenue_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments whose delivery fee exceeds their revenue, with the loss amount."""
    revenue = clean_revenue(read_table(spark, raw_dir, "shipments"))
    delivery = clean_delivery(read_table(spark, raw_dir, "deliveries"))
    return check_fee_within_revenue(delivery, revenue)


def _lookback_job(spark, raw_dir, name, table, ts_col, date_col, clean, to_fact, schema, split, days):
    ws = new_workspace(spark, name)
    fact_path = f"{ws}/{name}"
    raw = read_table(spark, raw_dir, table)
    first = to_fact(clean(raw.where(F.col(ts_col) < ts_lit(split))))
    write_partitioned(first, fact_path, [date_col])
    target = spark.read.schema(schema).parquet(fact_path)
    bound = lookback_bound(target, date_col, days)
    recent = to_fact(clean(raw)).where(F.col(date_col) >= bound)
    upsert_partitions(spark, fact_path, schema, recent, "shipment_id", date_col, f"{ws}/_staging")
    return read_stored(spark, fact_path, schema)


def fact_revenue_lookback(spark: SparkSession, raw_dir: str, split: datetime = utc(2026, 1, 1), days: int = 2) -> DataFrame:
    """Revenue fact loaded in full up to ``split``, then incrementally with a ``days`` look-back."""
    return _lookback_job(spark, raw_dir, "fact_revenue_lookback", "shipments", "created_at", "created_date",
                         clean_revenue, fact_revenue, FACT_REVENUE_SCHEMA, split, days)


def fact_delivery_lookback(spark: SparkSession, raw_dir: str, split: datetime = utc(2026, 1, 1), days: int = 2) -> DataFrame:
    """Delivery fact loaded in full up to ``split``, then incrementally with a ``days`` look-back."""
    return _lookback_job(spark, raw_dir, "fact_delivery_lookback", "deliveries", "delivered_at", "delivered_date",
                         clean_delivery, fact_delivery_remuneration, FACT_DELIVERY_SCHEMA, split, days)
