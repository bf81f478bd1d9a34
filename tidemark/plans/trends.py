"""Reports over time: the backlog of destination offices and the profit of customer cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.operators.reports import MONEY, profit_rows
from tidemark.plans.gold import SLA_DEFAULTS, dim_service
from tidemark.plans.silver import clean_delivery, clean_revenue, clean_services
from tidemark.sources.tables import read_tables


def daily_backlog(revenue: DataFrame, delivery: DataFrame, levels: DataFrame) -> DataFrame:
    """Parcels booked, delivered, open and overdue per destination office at the end of each day with a booking or delivery.

    Each parcel adds to its office's counts on the day it is booked, becomes overdue and is
    delivered. Those steps are summed per office and day, so the running totals go over days, not parcels.
    """
    limits = levels.select("service_id", "max_delivery_hours")
    rows = revenue.join(delivery.select("shipment_id", "delivered_at"), "shipment_id", "left").join(limits, "service_id", "left")
    hours = F.coalesce("max_delivery_hours", F.lit(SLA_DEFAULTS["max_delivery_hours"]))
    due = F.timestamp_micros(F.unix_micros("created_at") + hours * 3_600_000_000)
    booked = utc_date("created_at")
    rows = rows.select("dest_pos_id", booked.alias("booked"), F.greatest(booked, utc_date(due)).alias("overdue"),
                       F.when(F.col("delivered_at").isNotNull(), F.greatest(booked, utc_date("delivered_at"))).alias("delivered"))
    late = F.col("delivered").isNull() | (F.col("overdue") < F.col("delivered"))

    def step(day: Column, *counts: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(n).alias(name) for name, n in zip(("booked", "delivered", "overdue"), counts)])

    steps = F.array(step(F.col("booked"), 1, 0, 0), step(F.col("delivered"), 0, 1, 0), step(F.when(late, F.col("overdue")), 0, 0, 1),
                    step(F.when(late, F.col("delivered")), 0, 0, -1))
    days = rows.select("dest_pos_id", F.inline(steps)).where("day is not null").groupBy("dest_pos_id", "day").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in ("booked", "delivered", "overdue")])
    so_far = Window.partitionBy("dest_pos_id").orderBy("day")
    open_now = F.sum(F.col("booked") - F.col("delivered")).over(so_far)
    return days.select("dest_pos_id", "day", "booked", "delivered", open_now.alias("open_shipments"),
                       F.sum("overdue").over(so_far).alias("overdue_shipments")).where("booked + delivered > 0")


def office_backlog_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily backlog per destination office, to find offices that fall behind."""
    shipments, deliveries, services, sla = read_tables(spark, raw_dir, "shipments", "deliveries", "parcel_services", "service_sla")
    return daily_backlog(clean_revenue(shipments), clean_delivery(deliveries), dim_service(clean_services(services), sla))


def cohort_profit(revenue: DataFrame, delivery: DataFrame) -> DataFrame:
    """Activity and profit, month by month, of customers who began in the same month with the same service.

    Shipments are summed per customer and month before customers meet their cohorts.
    """
    day = utc_date("created_at")
    rows = profit_rows(revenue, delivery).where("customer_id is not null").withColumn("month", F.year(day) * 12 + F.month(day))
    first = rows.groupBy("customer_id").agg(F.min(F.struct("created_at", "shipment_id", "service_id", "month")).alias("first"))
    months = rows.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("revenue_amount").alias("revenue"), F.sum("profit").alias("profit"))
    cohort = [F.date_format(utc_date("first.created_at"), "yyyy-MM").alias("cohort_month"), F.col("first.service_id").alias("first_service_id")]

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name)

    found = months.join(first, "customer_id").groupBy(*cohort, (F.col("month") - F.col("first.month")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("shipments").alias("shipments"), total("revenue"), total("profit"))
    whole = Window.partitionBy("cohort_month", "first_service_id")
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(whole)  # all are active in their first month
    return found.select("cohort_month", "first_service_id", "months_since", everyone.alias("cohort_customers"), "active_customers", "shipments", "revenue",
                        "profit", F.sum("profit").over(whole.orderBy("months_since")).cast(MONEY).alias("cumulative_profit"))


def customer_cohort_profit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which first service brings customers who stay and earn money after delivery fees."""
    shipments, deliveries = read_tables(spark, raw_dir, "shipments", "deliveries")
    return cohort_profit(clean_revenue(shipments), clean_delivery(deliveries))
