"""Order jobs over the order status records (``customer_orders``).

An order is sent again at each status change with a later ingest time. The
jobs keep the current state per order, merge new records into it, apply
row-level updates and deletes, convert and label currencies, flag blocked
customers and audit record quality in one pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit, utc
from tidemark.operators.enrich import (
    CURRENCY_NAMES,
    blocked_customers,
    convert_currency,
    flag_blocklist,
    lookup_label,
)
from tidemark.operators.incremental import LoadControl, extract_window
from tidemark.operators.merge import Clause, delete_where, insert_if_absent, merge, update_where, upsert
from tidemark.operators.quality import audit_rules, filter_valid
from tidemark.operators.windows import first_per_key, latest_per_key
from tidemark.session import new_workspace
from tidemark.sources.io import write_overwrite
from tidemark.sources.tables import RAW_SCHEMAS, read_stored, read_table

SPLIT = utc(2026, 4, 1)
STALE_BEFORE = utc(2026, 6, 1)


def _orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, "customer_orders")


def latest_status(records: DataFrame) -> DataFrame:
    """Current state per order: greatest ingest time, then greater status, then greater amount."""
    return latest_per_key(records, ["order_id"], ["ingested_at", "order_status", "order_amount"])


def order_rules() -> dict[str, Column]:
    """Quality rules of an order record; each condition is true when the rule is broken."""
    email, fee, pos = F.col("contact_email"), F.col("shipping_fee"), F.col("pos_code")
    return {
        "bad_email": email.isNull() | ~email.contains("@"),
        "bad_fee": fee.isNull() | (fee < 0),
        "bad_pos": pos.isNull() | (F.trim(pos) == ""),
    }


def _split(spark, raw_dir, at: datetime = SPLIT):
    orders = _orders(spark, raw_dir)
    before = orders.where(F.col("ingested_at") <= ts_lit(at))
    after = orders.where(F.col("ingested_at") > ts_lit(at))
    return before, after


def latest_order_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The most recently ingested status record of each order."""
    return latest_status(_orders(spark, raw_dir))


def general_merge_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge newer order records: delete on cancellation, partial update when newer, insert new ones."""
    before, after = _split(spark, raw_dir)
    target, source = latest_status(before), latest_status(after)
    return merge(
        target,
        source,
        ["order_id"],
        matched=[
            Clause("delete", F.col("s.order_status") == "CANCELLED"),
            Clause(
                "update",
                F.col("s.ingested_at") > F.col("t.ingested_at"),
                {"order_status": F.col("s.order_status"), "ingested_at": F.col("s.ingested_at")},
            ),
        ],
        not_matched=[Clause("insert", F.col("s.order_status") != "CANCELLED")],
    )


def upsert_latest_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert newer order states by order id, replacing all columns; creates the table on first load."""
    before, after = _split(spark, raw_dir)
    return upsert(latest_status(before), latest_status(after), ["order_id"])


def insert_new_orders_only(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Add orders not yet in the table, each with its first later record; existing orders stay."""
    before, after = _split(spark, raw_dir)
    first_seen = first_per_key(after, ["order_id"], ["ingested_at", "order_status"])
    return insert_if_absent(latest_status(before), first_seen, ["order_id"])


def cancel_stale_pending_orders(spark: SparkSession, raw_dir: str, before: datetime = STALE_BEFORE) -> DataFrame:
    """Orders still pending before ``before`` become cancelled with a zero shipping fee."""
    state = latest_status(_orders(spark, raw_dir))
    cond = (F.col("order_status") == "PENDING") & (F.col("ingested_at") < ts_lit(before))
    return update_where(state, cond, {"order_status": F.lit("CANCELLED"), "shipping_fee": F.lit(0.0)})


def purge_cancelled_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Remove cancelled orders carrying no positive shipping fee; unknown conditions stay."""
    state = latest_status(_orders(spark, raw_dir))
    return delete_where(state, (F.col("order_status") == "CANCELLED") & (F.col("shipping_fee") <= 0))


def convert_order_currency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order record's amount in VND at fixed rates."""
    rows = _orders(spark, raw_dir).select("order_id", "ingested_at", "currency", "order_amount")
    return convert_currency(rows, "order_amount", "currency")


def currency_name_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Display name of each order record's currency, 'Unknown' outside the mapping."""
    rows = _orders(spark, raw_dir).select("order_id", "ingested_at", "currency")
    return lookup_label(rows, "currency", CURRENCY_NAMES, name="currency_name")


def flag_blocked_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flag order records whose customer is on the block list derived from the customer list."""
    rows = _orders(spark, raw_dir).select("order_id", "ingested_at", "customer_id")
    blocked = blocked_customers(read_table(spark, raw_dir, "customer_accounts"))
    return flag_blocklist(rows, "customer_id", blocked)


def audit_order_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts of order records breaking each quality rule, and of clean records, in one pass."""
    return audit_rules(_orders(spark, raw_dir), order_rules())


def valid_orders_and_counters(spark: SparkSession, raw_dir: str):
    """(clean order records, observation): the observation's ``get`` returns the rule counters
    (total_rows, bad_email, bad_fee, bad_pos, clean_rows) of the pass that produced the rows."""
    return filter_valid(_orders(spark, raw_dir), order_rules(), name="order_audit")


def filter_valid_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order records that pass every rule, stored together with the rule counters of the same pass."""
    return store_valid_orders(spark, raw_dir, new_workspace(spark, "filter_valid_orders"))


def store_valid_orders(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Writes the clean records to ``orders`` and the counters of that write to ``order_audit``; returns the records."""
    clean, counters = valid_orders_and_counters(spark, raw_dir)
    write_overwrite(clean, f"{out_dir}/orders")
    counted = {name: int(n) for name, n in counters.get.items()}
    write_overwrite(spark.createDataFrame([tuple(counted.values())], ", ".join(f"{name} bigint" for name in counted)).coalesce(1), f"{out_dir}/order_audit")
    return read_stored(spark, f"{out_dir}/orders", RAW_SCHEMAS["customer_orders"])


def extract_load_window(
    spark: SparkSession,
    raw_dir: str,
    last_success: datetime = utc(2026, 3, 1),
    cutoff: datetime = utc(2026, 3, 8),
) -> DataFrame:
    """Records ingested in ``(last_success, cutoff]``, with the bounds kept in a control table.

    The lower bound is read from the control table before the load; the
    window is written; only then is the cutoff recorded as the new last
    success. Returns the written window.
    """
    ws = new_workspace(spark, "extract_load_window")
    control = LoadControl(spark, f"{ws}/_control", pipeline="orders")
    if control.last_success("customer_orders_window") < last_success:
        control.advance(["customer_orders_window"], last_success, last_success)
    start = control.last_success("customer_orders_window")
    window = extract_window(_orders(spark, raw_dir), "ingested_at", start, cutoff)
    dest = f"{ws}/customer_orders_window"
    write_overwrite(window, dest)
    control.advance(["customer_orders_window"], cutoff, datetime.now(tz=cutoff.tzinfo))
    return spark.read.schema(_orders(spark, raw_dir).schema).parquet(dest)


def order_status_durations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long each order stayed in each status.

    Status records are reduced to one per (order, ingest time), the newest
    status winning a tie; each record's status lasts until the order's next
    record (``left_at``), and the current status stays open (NULL).
    """
    from tidemark.functions.columns import col_of
    from tidemark.operators.enrich import hours_between
    from tidemark.operators.windows import next_in_key

    records = latest_per_key(
        _orders(spark, raw_dir).select("order_id", "ingested_at", "order_status"), ["order_id", "ingested_at"],
        ["order_status"],
    )
    chained = next_in_key(records, ["order_id"], ["ingested_at"], "ingested_at", "left_at")
    return chained.select(
        "order_id", "order_status", col_of("ingested_at").alias("entered_at"), "left_at",
        hours_between("ingested_at", "left_at").alias("hours"),
    )
