"""Layout jobs over the shipment tables: clustering, skew and file profiles, pruned reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import pruned_star_join
from tidemark.operators.layout import DEFAULT_TARGET_BYTES, cluster_zorder, files_for, partition_profile, rebalance, table_profile
from tidemark.plans.gold import HOLIDAYS, booking_calendar, fact_revenue
from tidemark.plans.medallion import FACT_REVENUE_SCHEMA
from tidemark.plans.silver import clean_revenue
from tidemark.session import new_workspace
from tidemark.sources.io import write_overwrite, write_partitioned
from tidemark.sources.tables import read_stored, read_table, table_path

CALENDAR_SCHEMA = (
    "date_id date, year int, month int, day int, quarter int, day_of_week int, is_holiday boolean"
)


def holiday_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Shipments and revenue per holiday from a fact partitioned by ``created_date``.

    The calendar filter uses null-safe equality, which Spark recognises as
    selective, so dynamic partition pruning limits the fact scan to holiday
    partitions chosen at run time.
    """
    days = calendar.select("date_id", "is_holiday")
    joined = pruned_star_join(fact, days, "created_date", "date_id", F.col("is_holiday").eqNullSafe(True))
    return joined.groupBy("created_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.sum("revenue_amount").cast("decimal(28,2)").alias("revenue"),
    )


def holiday_pruned_revenue(spark: SparkSession, raw_dir: str, holidays=HOLIDAYS) -> DataFrame:
    """Revenue on holidays, reading only the fact partitions of holiday dates."""
    ws = new_workspace(spark, "holiday_pruned_revenue")
    fact_path, cal_path = f"{ws}/fact_revenue", f"{ws}/dim_date"
    write_partitioned(fact_revenue(clean_revenue(read_table(spark, raw_dir, "shipments"))), fact_path, ["created_date"])
    write_overwrite(booking_calendar(read_table(spark, raw_dir, "shipments"), holidays), cal_path)
    fact = spark.read.schema(FACT_REVENUE_SCHEMA).parquet(fact_path)
    calendar = read_stored(spark, cal_path, CALENDAR_SCHEMA)
    return holiday_revenue(fact, calendar)


def zorder_cluster_shipments(spark: SparkSession, raw_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """The revenue fact rewritten so files cover narrow ranges of customer and creation date."""
    ws = new_workspace(spark, "zorder_cluster_shipments")
    fact = fact_revenue(clean_revenue(read_table(spark, raw_dir, "shipments")))
    n_files = files_for(spark, table_path(raw_dir, "shipments"), target_bytes)
    write_overwrite(cluster_zorder(fact, ["customer_id", "created_date"], n_files), f"{ws}/fact_revenue")
    return read_stored(spark, f"{ws}/fact_revenue", FACT_REVENUE_SCHEMA)


def dim_date_calendar(spark: SparkSession, raw_dir: str, holidays=HOLIDAYS) -> DataFrame:
    """Every day of the years in which shipments were booked, with calendar fields and holidays."""
    return booking_calendar(read_table(spark, raw_dir, "shipments"), holidays)


def partition_skew_profile(spark: SparkSession, raw_dir: str, partitions: int | None = None) -> DataFrame:
    """Rows per engine partition of the revenue rows hash-partitioned by customer."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    revenue = clean_revenue(read_table(spark, raw_dir, "shipments"))
    return partition_profile(rebalance(revenue, n, ["customer_id"]))


def table_file_profile(spark: SparkSession, raw_dir: str, table: str = "shipments") -> DataFrame:
    """Format, partition columns, file count and bytes of a stored raw table."""
    return table_profile(spark, table_path(raw_dir, table))
