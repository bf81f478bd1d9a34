"""Silver to gold: the star schema of the parcel network.

Dimensions are rebuilt on every run; the two facts carry a calendar date in
place of their timestamps and can be loaded in full or incrementally with a
look-back (see :mod:`tidemark.operators.incremental`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, utc_date
from tidemark.operators.joins import left_lookup

# Fallback service level for services the lookup does not list:
# category 'Khac' ("other"), 48 hours, no penalty.
SLA_DEFAULTS = {"service_category": "Khac", "max_delivery_hours": 48, "penalty_rate": 0.0}

CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2026, 12, 31)
# Public holidays: New Year, Reunification Day, Labour Day and National Day.
HOLIDAYS = (
    date(2025, 1, 1), date(2025, 4, 30), date(2025, 5, 1), date(2025, 9, 2),
    date(2026, 1, 1), date(2026, 4, 30), date(2026, 5, 1),
)


def dim_service(services: DataFrame, sla: DataFrame) -> DataFrame:
    """Each cleaned service with its service level, defaulted when the lookup has no entry.

    The lookup is joined on the exact id; entries matching no service are not output.
    """
    levels = sla.select("service_id", "service_category", "max_delivery_hours", "penalty_rate")
    return left_lookup(services, levels, ["service_id"], SLA_DEFAULTS).select(
        "service_id", "service_name", "service_group", "service_category",
        F.col("max_delivery_hours").cast("int").alias("max_delivery_hours"),
        F.col("penalty_rate").cast("double").alias("penalty_rate"),
    )


def _with_fields(days: DataFrame) -> DataFrame:
    return days.select(
        "date_id",
        F.year("date_id").alias("year"),
        F.month("date_id").alias("month"),
        F.dayofmonth("date_id").alias("day"),
        F.quarter("date_id").alias("quarter"),
        F.dayofweek("date_id").alias("day_of_week"),
    )


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Inclusive calendar from ``start`` to ``end``; ``day_of_week`` counts Sunday as 1."""
    d = F.date_add(date_lit(start), F.col("id").cast("int"))
    return _with_fields(spark.range(0, (end - start).days + 1).select(d.alias("date_id")))


def booking_calendar(shipments: DataFrame, holidays: Sequence[date] = HOLIDAYS) -> DataFrame:
    """Every day of the years in which shipments were booked, with an ``is_holiday`` flag."""
    first, last = (f(utc_date("created_at")) for f in (F.min, F.max))
    span = shipments.agg(F.sequence(F.make_date(F.year(first), F.lit(1), F.lit(1)), F.make_date(F.year(last), F.lit(12), F.lit(31))).alias("days"))
    flag = F.col("date_id").isin([date_lit(h) for h in holidays]) if holidays else F.lit(False)
    return _with_fields(span.select(F.explode("days").alias("date_id"))).withColumn("is_holiday", flag)


REVENUE_FACT_COLS = [
    "shipment_id", "customer_id", "service_id", "origin_pos_id", "dest_pos_id", "revenue_amount", "weight_kg",
]
DELIVERY_FACT_COLS = ["shipment_id", "delivery_pos_id", "service_id", "delivery_fee"]


def fact_revenue(silver_revenue: DataFrame) -> DataFrame:
    """One row per cleaned shipment with the UTC calendar date of creation."""
    return silver_revenue.select(*REVENUE_FACT_COLS, utc_date("created_at").alias("created_date"))


def fact_delivery_remuneration(silver_delivery: DataFrame) -> DataFrame:
    """One row per cleaned delivery with the UTC calendar date of delivery."""
    return silver_delivery.select(*DELIVERY_FACT_COLS, utc_date("delivered_at").alias("delivered_date"))


@dataclass
class Gold:
    dim_customer: DataFrame
    dim_pos_location: DataFrame
    dim_service: DataFrame
    dim_date: DataFrame
    fact_revenue: DataFrame
    fact_delivery_remuneration: DataFrame


def build_gold(silver, sla: DataFrame, shipments: DataFrame) -> Gold:
    """Full-load gold tables from the silver tables, the service-level lookup and the raw bookings, whose years the calendar covers."""
    return Gold(
        dim_customer=silver.customers,
        dim_pos_location=silver.pos_locations,
        dim_service=dim_service(silver.services, sla),
        dim_date=booking_calendar(shipments),
        fact_revenue=fact_revenue(silver.revenue),
        fact_delivery_remuneration=fact_delivery_remuneration(silver.delivery),
    )


GOLD_TABLES = [
    "dim_customer", "dim_pos_location", "dim_service", "dim_date", "fact_revenue", "fact_delivery_remuneration",
]
