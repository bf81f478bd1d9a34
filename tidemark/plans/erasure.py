"""The right-to-be-forgotten job: erases customers deleted at the source from every table with their personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import norm_code
from tidemark.operators.cdc import apply_scd1
from tidemark.operators.erase import clear_column, ids_in_text, rows_of, without_rows_of
from tidemark.operators.steps import StepLog
from tidemark.session import new_workspace
from tidemark.sources.io import write_overwrite
from tidemark.sources.tables import RAW_SCHEMAS, read_stored, read_table

#: Tables that lose all rows of an erased customer, by their customer id.
PERSONAL = ["customer_cdc", "customer_accounts", "customer_extracts", "tier_feed"]
RECORD_SCHEMA = "customer_id string, table_name string, rows_erased bigint"


def deleted_customers(events: DataFrame) -> DataFrame:
    """``id`` of every customer whose last change is a delete, trimmed and upper-cased."""
    state = apply_scd1(None, events.withColumn("customer_id", norm_code("customer_id")), ["customer_id"], [])
    return state.where("_deleted and customer_id is not null").select(F.col("customer_id").alias("id"))


def _record(found: DataFrame, table: str) -> DataFrame:
    return found.where("rows > 0").select(F.col("id").alias("customer_id"), F.lit(table).alias("table_name"), F.col("rows").cast("bigint").alias("rows_erased"))


def run_erasure(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Writes the six cleaned tables and the erasure record under ``out_dir``; returns the record.

    The list of deleted customers is stored first and the record before any
    cleaned table, so a run that was stopped goes on with the same customers when it is
    repeated with the same ``out_dir``, even if some tables have been cleaned meanwhile.
    The raw tables stay as they are; the caller puts the cleaned ones in their place.
    """
    steps = StepLog(spark, f"{out_dir}/_steps", "erase")
    raw = {name: read_table(spark, raw_dir, name) for name in [*PERSONAL, "raw_messages", "customer_orders"]}
    steps.once("deleted_customers", lambda: write_overwrite(deleted_customers(raw["customer_cdc"]), f"{out_dir}/deleted_customers"))
    ids = read_stored(spark, f"{out_dir}/deleted_customers", "id string")

    # Whether a message goes depends on its payload alone, so equal payloads share a key.
    messages = raw["raw_messages"].withColumn("_key", F.sha2("raw_payload", 256))
    steps.once("named_in_messages", lambda: write_overwrite(
        ids_in_text(messages.select("_key", "raw_payload"), "raw_payload", ids).select("_key", "id"), f"{out_dir}/named_in_messages"))
    named = read_stored(spark, f"{out_dir}/named_in_messages", "_key string, id string")

    def record() -> None:
        found = [_record(rows_of(raw[name], "customer_id", ids), name) for name in PERSONAL]
        found.append(_record(named.groupBy("id").agg(F.count(F.lit(1)).alias("rows")), "raw_messages"))
        found.append(_record(rows_of(raw["customer_orders"].where("contact_email is not null"), "customer_id", ids), "customer_orders"))
        out = found[0]
        for part in found[1:]:
            out = out.unionByName(part)
        write_overwrite(out, f"{out_dir}/erasure_record")

    steps.once("erasure_record", record)
    cleaned = {name: without_rows_of(raw[name], "customer_id", ids) for name in PERSONAL}
    cleaned["raw_messages"] = messages.join(named, "_key", "left_anti").drop("_key")
    cleaned["customer_orders"] = clear_column(raw["customer_orders"], "customer_id", "contact_email", ids)
    for name, table in cleaned.items():
        steps.once(name, lambda: write_overwrite(table.select(*raw[name].columns), f"{out_dir}/{name}.parquet"))
    return read_stored(spark, f"{out_dir}/erasure_record", RECORD_SCHEMA)


def cleaned_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of the six tables as the erasure left it."""
    return read_stored(spark, f"{out_dir}/{name}.parquet", RAW_SCHEMAS[name])


def erase_deleted_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Erases customers deleted at the source; returns the rows erased per customer and table."""
    return run_erasure(spark, raw_dir, new_workspace(spark, "erase_deleted_customers"))
