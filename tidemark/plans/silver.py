"""Bronze to silver: clean, normalise and deduplicate the five raw parcel tables.

Each silver table keeps one row per normalised key. Ids and codes are trimmed
and upper-cased, names only trimmed. Facts keep the newest record per key, so
exact and near copies collapse and later corrections win; dimensions keep the
greatest row, which makes the survivor independent of file order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleanse import clean_dimension, clean_fact
from tidemark.operators.incremental import stage_upsert
from tidemark.sources.io import write_overwrite, write_partitioned
from tidemark.sources.tables import RAW_SCHEMAS, read_stored, read_tables

REVENUE_TYPES = {"revenue_amount": "decimal(18,2)", "weight_kg": "double"}
DELIVERY_TYPES = {"delivery_fee": "decimal(18,2)"}


def clean_revenue(shipments: DataFrame) -> DataFrame:
    """Silver revenue: one row per normalised shipment id, newest record first."""
    return clean_fact(
        shipments,
        key="shipment_id",
        ts="created_at",
        upper=["customer_id", "service_id", "origin_pos_id", "dest_pos_id"],
        types=REVENUE_TYPES,
        tie_breakers=[
            "revenue_amount",
            "customer_id",
            "service_id",
            "origin_pos_id",
            "dest_pos_id",
            "weight_kg",
            "partition_ym",
        ],
    )


def clean_delivery(deliveries: DataFrame) -> DataFrame:
    """Silver delivery: one row per normalised shipment id, latest delivery first.

    Deliveries of shipments that have no booking are kept, as are NULL and
    negative fees; the data tests report them.
    """
    return clean_fact(
        deliveries,
        key="shipment_id",
        ts="delivered_at",
        upper=["delivery_pos_id", "service_id"],
        types=DELIVERY_TYPES,
        tie_breakers=["delivery_fee", "delivery_pos_id", "service_id", "partition_ym"],
    )


def clean_customers(accounts: DataFrame) -> DataFrame:
    """Silver customers: one row per normalised id; the type is normalised like a code."""
    return clean_dimension(
        accounts,
        key="customer_id",
        upper=["customer_type"],
        trim=["customer_name"],
        order=["customer_name", "customer_type"],
    )


def clean_services(services: DataFrame) -> DataFrame:
    return clean_dimension(
        services, key="service_id", trim=["service_name", "service_group"], order=["service_name", "service_group"]
    )


def clean_pos_locations(offices: DataFrame) -> DataFrame:
    return clean_dimension(
        offices,
        key="pos_id",
        trim=["pos_name", "province", "region"],
        order=["pos_name", "province", "region"],
    )


@dataclass
class Silver:
    revenue: DataFrame
    delivery: DataFrame
    customers: DataFrame
    services: DataFrame
    pos_locations: DataFrame


def silver_from_tables(shipments: DataFrame, deliveries: DataFrame, accounts: DataFrame, services: DataFrame, offices: DataFrame) -> Silver:
    """All five silver tables as lazy plans over the given raw tables."""
    return Silver(
        revenue=clean_revenue(shipments),
        delivery=clean_delivery(deliveries),
        customers=clean_customers(accounts),
        services=clean_services(services),
        pos_locations=clean_pos_locations(offices),
    )


def silver_from_raw(spark: SparkSession, raw_dir: str) -> Silver:
    """All five silver tables as lazy plans over the raw tables."""
    return silver_from_tables(*read_tables(spark, raw_dir, "shipments", "deliveries", "customer_accounts", "parcel_services", "post_offices"))


SILVER_SCHEMAS = {
    "revenue": RAW_SCHEMAS["shipments"],
    "delivery": RAW_SCHEMAS["deliveries"],
    "customers": RAW_SCHEMAS["customer_accounts"],
    "services": RAW_SCHEMAS["parcel_services"],
    "pos_locations": RAW_SCHEMAS["post_offices"],
}
PARTITIONED = {"revenue": ["partition_ym"], "delivery": ["partition_ym"]}


def write_silver(silver: Silver, silver_dir: str, names: Iterable[str] = tuple(SILVER_SCHEMAS)) -> None:
    """Write the silver tables (all five, if not told which), replacing table and schema; facts by month."""
    for name in names:
        df = getattr(silver, name)
        dest = f"{silver_dir}/{name}"
        if name in PARTITIONED:
            write_partitioned(df, dest, PARTITIONED[name])
        else:
            write_overwrite(df, dest)


def stage_arrived(spark: SparkSession, silver_dir: str, name: str, clean: Callable[[DataFrame], DataFrame], arrived: DataFrame, staging: str) -> None:
    """Stage the months of a stored silver fact that change when raw rows ``arrived`` are taken in.

    The newest record of a key is the newest of its stored one and those that arrived, so
    only rows with these keys are cleaned again. Each part is stored before it is joined:
    Spark then knows that it is small and leaves the stored fact in place.
    """
    path, ddl = f"{silver_dir}/{name}", SILVER_SCHEMAS[name]
    write_overwrite(clean(arrived), f"{staging}/arrived")
    new = read_stored(spark, f"{staging}/arrived", ddl)
    known = read_stored(spark, path, ddl).join(new.select("shipment_id"), "shipment_id", "left_semi")
    # An empty month is stored as no month at all.
    write_overwrite(clean(known.unionByName(new)).withColumn("partition_ym", F.nullif("partition_ym", F.lit(""))), f"{staging}/changes")
    stage_upsert(spark, path, ddl, read_stored(spark, f"{staging}/changes", ddl), "shipment_id", "partition_ym", staging)


def read_silver(spark: SparkSession, silver_dir: str) -> Silver:
    """Read written silver tables back with their declared schemas and column order."""
    return Silver(**{name: read_stored(spark, f"{silver_dir}/{name}", ddl) for name, ddl in SILVER_SCHEMAS.items()})


def run_bronze_to_silver(spark: SparkSession, raw_dir: str, silver_dir: str) -> Silver:
    """The daily cleaning job: raw tables in, five silver tables written and read back."""
    write_silver(silver_from_raw(spark, raw_dir), silver_dir)
    return read_silver(spark, silver_dir)
