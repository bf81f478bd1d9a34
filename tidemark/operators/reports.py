"""Profitability measures over shipments and their delivery fees.

Every report starts from P: silver revenue left-joined to silver delivery on
``shipment_id``. The fee is the delivery fee, or 0 when there is no delivery
or the fee is NULL; profit is revenue minus fee and NULL when revenue is NULL.
Both silver tables are produced by an aggregate keyed on ``shipment_id``, so
the join reuses that hash partitioning instead of shuffling again.

Money stays decimal: sums widen to ``decimal(28,2)``; only the margin ratio is
a double, NULL when revenue is zero or NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"
WEIGHT_SUM = "decimal(24,6)"


def profit_rows(revenue: DataFrame, delivery: DataFrame) -> DataFrame:
    """P: each revenue row with its fee and profit."""
    fees = delivery.select("shipment_id", "delivery_fee")
    fee = F.coalesce(F.col("delivery_fee"), F.lit(0).cast("decimal(18,2)"))
    return (
        revenue.join(fees, "shipment_id", "left")
        .withColumn("fee", fee.cast("decimal(18,2)"))
        .withColumn("profit", F.col("revenue_amount") - F.col("fee"))
    )


def profit_measures() -> list[Column]:
    """Additive partial measures; they can be summed again after a join."""
    return [
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("profit") < 0).alias("loss_shipments"),
        F.sum("revenue_amount").alias("revenue"),
        F.sum("fee").alias("cost"),
        F.sum("profit").alias("profit"),
    ]


def remeasure() -> list[Column]:
    """Sum partial measures produced by :func:`profit_measures`."""
    return [
        F.sum("shipments").alias("shipments"),
        F.sum("loss_shipments").alias("loss_shipments"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"),
    ]


def finish_measures(df: DataFrame) -> DataFrame:
    """Cast totals to the report types and add the margin."""
    revenue = F.col("revenue").cast("double")
    return df.withColumns(
        {
            "shipments": F.col("shipments").cast("bigint"),
            "loss_shipments": F.col("loss_shipments").cast("bigint"),
            "revenue": F.col("revenue").cast(MONEY),
            "cost": F.col("cost").cast(MONEY),
            "profit": F.col("profit").cast(MONEY),
        }
    ).withColumn(
        "margin",
        F.when(F.col("revenue") != 0, F.col("profit").cast("double") / revenue),
    )


def profit_by(p: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shipments, loss-making shipments, revenue, cost, profit and margin per group; NULL is a group."""
    return finish_measures(p.groupBy(*keys).agg(*profit_measures()))


def profitability_matrix(revenue: DataFrame, delivery: DataFrame, services: DataFrame, offices: DataFrame) -> DataFrame:
    """Profitability for every service and destination office, with names attached after aggregation."""
    cells = profit_by(profit_rows(revenue, delivery), ["service_id", "dest_pos_id"])
    names = services.select("service_id", "service_name")
    provinces = offices.select(F.col("pos_id").alias("dest_pos_id"), "province")
    return cells.join(names, "service_id", "left").join(provinces, "dest_pos_id", "left").select(
        "service_id", "service_name", "dest_pos_id", "province",
        "shipments", "loss_shipments", "revenue", "cost", "profit", "margin",
    )


def profit_leakage(revenue: DataFrame, delivery: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Route and service groups whose margin is below ``threshold``; NULL margins are left out."""
    groups = profit_by(profit_rows(revenue, delivery), ["origin_pos_id", "dest_pos_id", "service_id"])
    return groups.where(F.col("margin") < F.lit(threshold)).select(
        "origin_pos_id", "dest_pos_id", "service_id",
        "shipments", "loss_shipments", "revenue", "cost", "profit", "margin",
    )


def segment_profitability(revenue: DataFrame, delivery: DataFrame, customers: DataFrame) -> DataFrame:
    """Profit by service and customer type.

    Rows are first reduced to one per (service, customer), so the hot customer
    collapses inside the map tasks before the customer join; the customer list
    grows with the business and is never broadcast unchecked.
    """
    per_customer = profit_rows(revenue, delivery).groupBy("service_id", "customer_id").agg(*profit_measures())
    types = customers.select("customer_id", "customer_type")
    with_type = per_customer.join(types, "customer_id", "left")
    return finish_measures(with_type.groupBy("service_id", "customer_type").agg(*remeasure())).select(
        "service_id", "customer_type", "shipments", "loss_shipments", "revenue", "cost", "profit", "margin",
    )


def pos_efficiency(delivery: DataFrame, offices: DataFrame) -> DataFrame:
    """Volume, total fee and fee per delivery for each delivering office; NULL office is a group."""
    per_office = delivery.groupBy("delivery_pos_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("delivery_fee").cast(MONEY).alias("total_fee"),
        F.count("delivery_fee").alias("_fees"),
    )
    names = offices.select(F.col("pos_id").alias("delivery_pos_id"), "pos_name", "province")
    return per_office.join(names, "delivery_pos_id", "left").select(
        "delivery_pos_id", "pos_name", "province", F.col("deliveries").cast("bigint").alias("deliveries"), "total_fee",
        F.when(F.col("_fees") > 0, F.col("total_fee").cast("double") / F.col("_fees")).alias("fee_per_delivery"),
    )


def top_customers(revenue: DataFrame, delivery: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most profit; NULL totals last, ties by id."""
    from pyspark.sql import Window

    per_customer = (
        profit_rows(revenue, delivery)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("shipments"),
            F.sum("revenue_amount").cast(MONEY).alias("revenue"),
            F.sum("profit").cast(MONEY).alias("profit"),
        )
    )
    order = [F.col("profit").desc_nulls_last(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "customer_id", "shipments", "revenue", "profit"
    )


def revenue_by_service(fact: DataFrame, services: DataFrame, by_month: bool = False) -> DataFrame:
    """Shipments, revenue and average weight per service name and category, highest revenue first.

    The fact is reduced to one row per service id (and month) before the
    inner join to the service dimension, so the join touches a handful of rows.
    Weights are summed as exact decimals, so the average does not depend on
    the order in which partial sums arrive.
    """
    keys = ["service_id"]
    fact_cols = fact
    if by_month:
        fact_cols = fact.withColumn("month", F.date_format("created_date", "yyyy-MM"))
        keys = ["month", "service_id"]
    partial = fact_cols.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("revenue_amount").alias("rev"),
        F.sum(F.col("weight_kg").cast(WEIGHT_SUM)).alias("wsum"),
        F.count("weight_kg").alias("wcnt"),
    )
    dims = services.select("service_id", "service_name", "service_category")
    out_keys = (["month"] if by_month else []) + ["service_name", "service_category"]
    report = (
        partial.join(dims, "service_id", "inner")
        .groupBy(*out_keys)
        .agg(
            F.sum("n").cast("bigint").alias("total_shipments"),
            F.sum("rev").cast(MONEY).alias("total_revenue_vnd"),
            F.when(F.sum("wcnt") > 0, F.sum("wsum").cast("double") / F.sum("wcnt")).alias("avg_weight_kg"),
        )
    )
    order = ([F.col("month").asc()] if by_month else []) + [F.col("total_revenue_vnd").desc()]
    return report.orderBy(*order).select(*out_keys, "total_shipments", "total_revenue_vnd", "avg_weight_kg")
