"""Revenue as known at every month-end close, and how later corrections changed it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, norm_code, utc_date
from tidemark.operators.exposure import signed_changes
from tidemark.operators.reports import MONEY
from tidemark.operators.windows import latest_per_key
from tidemark.session import new_workspace
from tidemark.sources.io import path_exists
from tidemark.sources.tables import read_table

FIRST_CLOSE, LAST_CLOSE = date(2024, 8, 1), date(2026, 10, 1)
REPORT_SCHEMA = f"close_date date, booking_month string, shipments bigint, revenue {MONEY}, restated {MONEY}"


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def books_at_closes(shipments: DataFrame, first: date, last: date) -> DataFrame:
    """``close_date, booking_month, shipments, revenue, restated`` for every monthly close from ``first`` to ``last``.

    The books at a close hold each shipment's newest record made before it. Of a
    shipment's records between two closes only the newest counts; it takes the former one out of
    its month and adds itself. Every close is then a running total of such changes.
    """
    day = utc_date("created_at")
    close = F.greatest(_months(day) + 1 - (first.year * 12 + first.month), F.lit(0))
    rows = shipments.where("shipment_id is not null and created_at is not null").select(
        norm_code("shipment_id").alias("shipment_id"), "created_at", "revenue_amount", F.date_format(day, "yyyy-MM").alias("booking_month"),
        close.cast("long").alias("_commit_version"), F.lit("insert").alias("_change_type"))
    end = (last.year - first.year) * 12 + last.month - first.month
    newest = latest_per_key(rows.where(F.col("_commit_version") <= end), ["shipment_id", "_commit_version"], ["created_at", "revenue_amount"])
    changes = signed_changes(None, newest, ["shipment_id"], "booking_month", "revenue_amount")
    months = changes.groupBy("booking_month").agg(F.min("_commit_version").alias("since"))
    closes = months.select("booking_month", F.explode(F.sequence("since", F.lit(end).cast("long"))).alias("_commit_version"))
    along = Window.partitionBy("booking_month").orderBy("_commit_version")
    books = closes.join(changes, ["booking_month", "_commit_version"], "left").select(
        F.add_months(date_lit(first), F.col("_commit_version").cast("int")).alias("close_date"), "booking_month", "_commit_version",
        F.sum(F.coalesce("members", F.lit(0))).over(along).cast("bigint").alias("shipments"), F.sum(F.coalesce("total", F.lit(0))).over(along).cast(MONEY).alias("revenue"))
    return books.withColumn("restated", (F.col("revenue") - F.lag("revenue").over(along)).cast(MONEY)).drop("_commit_version")


class CloseReport:
    """The stored report under ``workspace``. A run adds the closes that it lacks; stored ones never change."""

    def __init__(self, spark: SparkSession, workspace: str):
        self.spark, self.path = spark, f"{workspace}/close_report"

    def table(self) -> DataFrame:
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self.path).select("close_date", "booking_month", "shipments", "revenue", "restated")

    def run(self, shipments: DataFrame, last: date, first: date = FIRST_CLOSE) -> None:
        rows = books_at_closes(shipments, first, last)
        if path_exists(self.spark, self.path):
            rows = rows.join(F.broadcast(self.table().select("close_date").distinct()), "close_date", "left_anti")  # one row a close
        rows.repartition("close_date").write.mode("append").partitionBy("close_date").parquet(self.path)


def monthly_close_restatement(spark: SparkSession, raw_dir: str, lasts: tuple[date, ...] = (date(2026, 1, 1), LAST_CLOSE)) -> DataFrame:
    """Revenue of each booking month as known at every close, from one run up to each of ``lasts``."""
    report = CloseReport(spark, new_workspace(spark, "monthly_close_restatement"))
    for last in lasts:
        report.run(read_table(spark, raw_dir, "shipments"), last)
    return report.table()
