"""Declared schemas of the raw parcel-network tables and a reader for them.

Raw tables are stored as ``<raw_dir>/<name>.parquet``. Every read names its
schema, so a producer that adds columns or changes their order cannot change
what the jobs see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS: dict[str, str] = {
    "shipments": (
        "shipment_id string, customer_id string, service_id string, origin_pos_id string, "
        "dest_pos_id string, revenue_amount decimal(18,2), weight_kg double, created_at timestamp, "
        "partition_ym string"
    ),
    "deliveries": (
        "shipment_id string, delivery_pos_id string, service_id string, delivery_fee decimal(18,2), "
        "delivered_at timestamp, partition_ym string"
    ),
    "customer_accounts": "customer_id string, customer_name string, customer_type string",
    "parcel_services": "service_id string, service_name string, service_group string",
    "post_offices": "pos_id string, pos_name string, province string, region string",
    "service_sla": "service_id string, service_category string, max_delivery_hours int, penalty_rate double",
    "customer_cdc": (
        "customer_id string, customer_name string, address string, credit_limit double, "
        "cdc_timestamp timestamp, cdc_op string, cdc_scn bigint, ingested_at timestamp"
    ),
    "raw_messages": "kafka_offset string, topic string, ingest_timestamp timestamp, raw_payload string",
    "customer_orders": (
        "order_id string, customer_id string, order_amount double, currency string, order_status string, "
        "order_timestamp timestamp, ingested_at timestamp, contact_email string, shipping_fee double, "
        "pos_code string"
    ),
    "customer_extracts": "extract_date date, customer_id string, customer_name string, customer_type string",
    "tier_feed": (
        "customer_id string, customer_name string, tier string, city string, credit_limit double, "
        "created_at timestamp, _change_type string, _commit_version bigint, _commit_timestamp timestamp"
    ),
    "run_reports": (
        "metadata struct<invocation_id: string, generated_at: string>, "
        "args struct<full_refresh: boolean>, "
        "results array<struct<unique_id: string, status: string, message: string, execution_time: double, "
        "adapter_response: struct<rows_affected: bigint>>>"
    ),
}


def table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(raw_dir, name))


def read_tables(spark: SparkSession, raw_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, raw_dir, name) for name in names]


def schema_columns(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order (commas inside types are skipped)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            part = ddl[start:i].strip()
            if part:
                names.append(part.split()[0].strip("`").rstrip(":"))
            start = i + 1
    return names


def read_stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a stored table with a declared schema, columns in schema order."""
    return spark.read.schema(ddl).parquet(path).select(*schema_columns(ddl))
