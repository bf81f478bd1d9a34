"""Report jobs over the parcel network: each takes a session and the raw-table folder.

The plans are declared end to end (raw scan, cleaning, joins, aggregation)
so Catalyst prunes columns, pushes filters into the Parquet scans and lets
adaptive execution choose join strategies from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reports
from tidemark.operators.cleanse import add_month_partition
from tidemark.operators.enrich import hours_between, rate_delivery_fee, rate_revenue
from tidemark.operators.joins import salted_join
from tidemark.plans.gold import SLA_DEFAULTS, dim_service, fact_delivery_remuneration, fact_revenue
from tidemark.plans.silver import (
    clean_customers,
    clean_delivery,
    clean_pos_locations,
    clean_revenue,
    clean_services,
)
from tidemark.sources.tables import read_table


def _revenue(spark, raw_dir):
    return clean_revenue(read_table(spark, raw_dir, "shipments"))


def _delivery(spark, raw_dir):
    return clean_delivery(read_table(spark, raw_dir, "deliveries"))


def _services(spark, raw_dir):
    return clean_services(read_table(spark, raw_dir, "parcel_services"))


def _offices(spark, raw_dir):
    return clean_pos_locations(read_table(spark, raw_dir, "post_offices"))


def _customers(spark, raw_dir):
    return clean_customers(read_table(spark, raw_dir, "customer_accounts"))


def _dim_service(spark, raw_dir):
    return dim_service(_services(spark, raw_dir), read_table(spark, raw_dir, "service_sla"))


def silver_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned shipment revenue rows: one per normalised shipment id, newest record wins."""
    return _revenue(spark, raw_dir)


def silver_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned deliveries: one per shipment with its delivering office, fee and time."""
    return _delivery(spark, raw_dir)


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned customer list: one row per normalised customer id."""
    return _customers(spark, raw_dir)


def silver_services(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned service list: one row per normalised service id."""
    return _services(spark, raw_dir)


def silver_pos_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned post-office list: one row per normalised office id."""
    return _offices(spark, raw_dir)


def dim_service_sla(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold service dimension with service level, defaulted when the lookup has no entry."""
    return _dim_service(spark, raw_dir)


def fact_revenue_full(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold revenue fact, full load."""
    return fact_revenue(_revenue(spark, raw_dir))


def fact_delivery_full(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold delivery remuneration fact, full load."""
    return fact_delivery_remuneration(_delivery(spark, raw_dir))


def profitability_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments, losses, revenue, cost, profit and margin per service and destination office."""
    return reports.profitability_matrix(
        _revenue(spark, raw_dir), _delivery(spark, raw_dir), _services(spark, raw_dir), _offices(spark, raw_dir)
    )


def profit_leakage_routes(spark: SparkSession, raw_dir: str, threshold: float = 0.05) -> DataFrame:
    """Route and service groups whose margin after delivery fees is below ``threshold``."""
    return reports.profit_leakage(_revenue(spark, raw_dir), _delivery(spark, raw_dir), threshold)


def pos_delivery_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery volume, total fee and fee per delivery for each delivering office."""
    return reports.pos_efficiency(_delivery(spark, raw_dir), _offices(spark, raw_dir))


def segment_profitability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profit and margin by service and customer type."""
    return reports.segment_profitability(_revenue(spark, raw_dir), _delivery(spark, raw_dir), _customers(spark, raw_dir))


def top_customers_by_profit(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers bringing the most profit after delivery fees."""
    return reports.top_customers(_revenue(spark, raw_dir), _delivery(spark, raw_dir), n)


def revenue_by_service(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments, revenue and average weight per service name and category."""
    return reports.revenue_by_service(fact_revenue(_revenue(spark, raw_dir)), _dim_service(spark, raw_dir))


def monthly_revenue_by_service(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue report by calendar month and service."""
    return reports.revenue_by_service(fact_revenue(_revenue(spark, raw_dir)), _dim_service(spark, raw_dir), by_month=True)


def rate_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Re-rate each cleaned shipment with the published tariff and report the gap to the booked amount."""
    rev = _revenue(spark, raw_dir).select("shipment_id", "service_id", "dest_pos_id", "weight_kg", "revenue_amount")
    rated = rate_delivery_fee(rate_revenue(rev))
    gap = (F.col("revenue_amount") - F.col("rated_revenue")).cast("decimal(18,2)")
    return rated.withColumn("revenue_gap", gap)


def sla_breach_penalties(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments delivered later than their service level allows, with the penalty owed."""
    rev = _revenue(spark, raw_dir).select("shipment_id", "service_id", "revenue_amount", "created_at")
    dlv = _delivery(spark, raw_dir).select("shipment_id", "delivered_at")
    levels = _dim_service(spark, raw_dir).select("service_id", "max_delivery_hours", "penalty_rate")
    joined = rev.join(dlv, "shipment_id", "inner").join(levels, "service_id", "left")
    filled = joined.withColumns(
        {
            "max_delivery_hours": F.coalesce("max_delivery_hours", F.lit(SLA_DEFAULTS["max_delivery_hours"])).cast("int"),
            "penalty_rate": F.coalesce("penalty_rate", F.lit(SLA_DEFAULTS["penalty_rate"])),
            "delivery_hours": hours_between("created_at", "delivered_at"),
        }
    )
    return filled.where(F.col("delivery_hours") > F.col("max_delivery_hours")).select(
        "shipment_id", "service_id", "delivery_hours", "max_delivery_hours",
        (F.col("revenue_amount").cast("double") * F.col("penalty_rate")).alias("penalty_amount"),
    )


def skewed_customer_join(spark: SparkSession, raw_dir: str, salts: int = 64) -> DataFrame:
    """Shipments joined to their customers with the rows of hot customers spread over several tasks."""
    rev = _revenue(spark, raw_dir).select("shipment_id", "customer_id", "revenue_amount")
    cust = _customers(spark, raw_dir).select("customer_id", "customer_type")
    joined = salted_join(rev, cust, "customer_id", salts=salts, spread_by=["shipment_id"])
    return joined.select("shipment_id", "customer_id", "customer_type", "revenue_amount")


def late_delivery_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of deliveries that breach their service level, per destination region and delivery month.

    Rows are first reduced to one per (destination office, month) with the
    late flag computed against the service dimension, then regions are
    attached and the counts summed again.
    """
    rev = _revenue(spark, raw_dir).select("shipment_id", "service_id", "dest_pos_id", "created_at")
    dlv = _delivery(spark, raw_dir).select("shipment_id", "delivered_at")
    levels = _dim_service(spark, raw_dir).select("service_id", "max_delivery_hours")
    joined = rev.join(dlv, "shipment_id", "inner").join(levels, "service_id", "left")
    limit = F.coalesce(F.col("max_delivery_hours"), F.lit(SLA_DEFAULTS["max_delivery_hours"]))
    flagged = add_month_partition(joined, "delivered_at", "month").select(
        "dest_pos_id", "month",
        (hours_between("created_at", "delivered_at") > limit).alias("_late"),
    )
    per_office = flagged.groupBy("dest_pos_id", "month").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if("_late").alias("late_deliveries")
    )
    regions = _offices(spark, raw_dir).select(F.col("pos_id").alias("dest_pos_id"), "region")
    per_region = per_office.join(regions, "dest_pos_id", "left").groupBy("region", "month").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.sum("late_deliveries").cast("bigint").alias("late_deliveries"),
    )
    return per_region.withColumn("late_share", F.col("late_deliveries") / F.col("deliveries"))


def sla_compliance_by_service(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per service: delivered shipments, service-level breaches, breach rate and penalties owed.

    Built on the same rows as the breach report; services without a level in
    the lookup use the default 48 hours and no penalty. Penalties are summed
    as exact decimals and reported as a double.
    """
    rev = _revenue(spark, raw_dir).select("shipment_id", "service_id", "revenue_amount", "created_at")
    dlv = _delivery(spark, raw_dir).select("shipment_id", "delivered_at")
    levels = _dim_service(spark, raw_dir).select("service_id", "service_name", "max_delivery_hours", "penalty_rate")
    joined = rev.join(dlv, "shipment_id", "inner")
    limit = F.coalesce(F.col("max_delivery_hours"), F.lit(SLA_DEFAULTS["max_delivery_hours"]))
    rate = F.coalesce(F.col("penalty_rate"), F.lit(SLA_DEFAULTS["penalty_rate"]))
    late = hours_between("created_at", "delivered_at") > limit
    rated = joined.join(levels, "service_id", "left").select(
        "service_id", "service_name", late.alias("_late"),
        F.when(late, F.col("revenue_amount") * rate.cast("decimal(12,6)")).alias("_penalty"),
    )
    return rated.groupBy("service_id", "service_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_if("_late").cast("bigint").alias("breaches"),
        (F.count_if("_late") / F.count(F.lit(1))).alias("breach_rate"),
        F.sum("_penalty").cast("double").alias("penalty_total"),
    )
