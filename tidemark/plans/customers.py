"""Customer change-data jobs over the customer change log.

The log (``customer_cdc``) holds row images with an operation code, the
change time, a sequence number (SCN) and the time the row was ingested. Loads
read windows ``(last success, cutoff]`` on ingest time with the cutoff frozen
at job start, write their tables, and only then advance the load watermark.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import utc
from tidemark.operators.cdc import (
    apply_cdc_strict as strict_apply,
    apply_scd1,
    apply_scd2,
    current_rows,
    hard_delete,
    open_deletes,
    scd2_from_events,
    soft_delete,
    valid_events,
)
from tidemark.operators.cleanse import active_rows
from tidemark.operators.incremental import EPOCH, LoadControl, extract_window
from tidemark.operators.windows import latest_per_key
from tidemark.session import new_workspace
from tidemark.sources.io import write_overwrite
from tidemark.sources.tables import RAW_SCHEMAS, read_table, schema_columns

KEYS = ["customer_id"]
ATTRS = ["customer_name", "address", "credit_limit"]
CDC_COLS = schema_columns(RAW_SCHEMAS["customer_cdc"])
STATE_SCHEMA = (
    "customer_id string, customer_name string, address string, credit_limit double, updated_at timestamp, "
    "_seq bigint, _deleted boolean"
)
HISTORY_SCHEMA = (
    "customer_id string, customer_name string, address string, credit_limit double, valid_from timestamp, "
    "valid_to timestamp, is_current boolean"
)

SPLIT_CUTOFF = utc(2026, 4, 1)
FINAL_CUTOFF = utc(2027, 1, 1)


def _events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, "customer_cdc")


def _version(base: str, cutoff: datetime) -> str:
    return f"{base}/v={int(cutoff.timestamp())}"


class CustomerSync:
    """Windowed sync of the current customer table, its history and late-event rejects.

    Every run writes new versions of the tables under ``workspace`` and only
    then appends its control rows, so a failed run leaves the watermark
    where it was and a retry recomputes the same window.
    """

    def __init__(self, spark: SparkSession, workspace: str, with_history: bool = True):
        self.spark, self.ws, self.with_history = spark, workspace, with_history
        self.control = LoadControl(spark, f"{workspace}/_control", pipeline="customer_sync")

    def _read(self, name: str, schema: str) -> DataFrame | None:
        last = self.control.last_success(name)
        if last == EPOCH:
            return None
        return self.spark.read.schema(schema).parquet(_version(f"{self.ws}/{name}", last))

    def state(self) -> DataFrame | None:
        return self._read("customer_current", STATE_SCHEMA)

    def history(self) -> DataFrame | None:
        return self._read("customer_history", HISTORY_SCHEMA)

    def rejects(self) -> DataFrame | None:
        return self._read("customer_rejects", RAW_SCHEMAS["customer_cdc"])

    def run(self, events: DataFrame, cutoff: datetime, run_time: datetime | None = None) -> None:
        start = self.control.last_success("customer_current")
        if cutoff <= start:  # loaded already; its folder is the one that would be read
            return
        window = extract_window(events, "ingested_at", start, cutoff)
        tables = ["customer_current"]
        write_overwrite(apply_scd1(self.state(), window, KEYS, ATTRS), _version(f"{self.ws}/customer_current", cutoff))
        if self.with_history:
            deletes = self._read("customer_deletes", RAW_SCHEMAS["customer_cdc"])
            batch = window.select(*CDC_COLS) if deletes is None else window.select(*CDC_COLS).unionByName(deletes)
            history, rejected = apply_scd2(self.history(), batch, KEYS, ATTRS)
            path = _version(f"{self.ws}/customer_history", cutoff)
            write_overwrite(history, path)
            stored = self.spark.read.schema(HISTORY_SCHEMA).parquet(path)
            write_overwrite(open_deletes(stored, batch, KEYS), _version(f"{self.ws}/customer_deletes", cutoff))
            old = self.rejects()
            if old is not None:
                rejected = old.unionByName(rejected.join(old.select("cdc_scn"), "cdc_scn", "left_anti"))
            write_overwrite(rejected.select(*CDC_COLS), _version(f"{self.ws}/customer_rejects", cutoff))
            tables += ["customer_history", "customer_rejects", "customer_deletes"]
        self.control.advance(tables, cutoff, run_time or datetime.now(tz=cutoff.tzinfo))


def scd1_current_state(spark: SparkSession, raw_dir: str, cutoff: datetime = FINAL_CUTOFF) -> DataFrame:
    """Current customer profiles: the net effect of every change ingested up to ``cutoff``."""
    sync = CustomerSync(spark, new_workspace(spark, "scd1_current_state"), with_history=False)
    sync.run(_events(spark, raw_dir), cutoff)
    return current_rows(sync.state(), KEYS, ATTRS)


def scd2_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer profile history: one validity interval per version, from the whole change log."""
    return scd2_from_events(_events(spark, raw_dir), KEYS, ATTRS)


def _synced(spark: SparkSession, raw_dir: str, name: str) -> CustomerSync:
    sync = CustomerSync(spark, new_workspace(spark, name))
    events = _events(spark, raw_dir)
    for cutoff in (SPLIT_CUTOFF, FINAL_CUTOFF):
        sync.run(events, cutoff)
    return sync


def cdc_sync_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Two windowed runs keeping the current table and the history in step; returns the current table."""
    return current_rows(_synced(spark, raw_dir, "cdc_sync_batches").state(), KEYS, ATTRS)


def scd2_late_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change events that arrived after newer history of the same customer was stored."""
    return _synced(spark, raw_dir, "scd2_late_rejects").rejects().select(*CDC_COLS)


def scd2_windowed_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer history after two windowed runs: the one-pass history without the events that came too late."""
    return _synced(spark, raw_dir, "scd2_windowed_history").history()


def _state_at(spark: SparkSession, raw_dir: str, cutoff: datetime) -> DataFrame:
    window = extract_window(_events(spark, raw_dir), "ingested_at", utc(1900, 1, 1), cutoff)
    return current_rows(apply_scd1(None, window, KEYS, ATTRS), KEYS, ATTRS)


def apply_cdc_strict(spark: SparkSession, raw_dir: str, cutoff: datetime = SPLIT_CUTOFF,
                     batch_length: timedelta = timedelta(days=1)) -> DataFrame:
    """One day of changes applied with strict rules to the current table at ``cutoff``."""
    target = _state_at(spark, raw_dir, cutoff)
    window = valid_events(extract_window(_events(spark, raw_dir), "ingested_at", cutoff, cutoff + batch_length))
    batch = latest_per_key(window, KEYS, ["cdc_timestamp", "cdc_scn"])
    return strict_apply(target, batch, KEYS, ATTRS)


def _soft_target(spark, raw_dir, cutoff):
    return _state_at(spark, raw_dir, cutoff).select(
        *KEYS, *ATTRS, F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("deleted_at")
    )


def soft_delete_sync(spark: SparkSession, raw_dir: str, cutoff: datetime = SPLIT_CUTOFF) -> DataFrame:
    """Changes after ``cutoff``: deletes only flag customers; updates overwrite and clear the flag."""
    batch = valid_events(_events(spark, raw_dir).where(F.col("ingested_at") > F.lit(cutoff)))
    return soft_delete(_soft_target(spark, raw_dir, cutoff), batch, KEYS, ATTRS, ["cdc_timestamp", "cdc_scn"])


def active_customers_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Serving view of the soft-deleted customer table without deleted customers."""
    return active_rows(soft_delete_sync(spark, raw_dir)).select(*KEYS, *ATTRS)


def hard_delete_sync(spark: SparkSession, raw_dir: str, cutoff: datetime = SPLIT_CUTOFF) -> DataFrame:
    """Removes customers that received a delete event after ``cutoff``."""
    batch = _events(spark, raw_dir).where(F.col("ingested_at") > F.lit(cutoff))
    return hard_delete(_state_at(spark, raw_dir, cutoff), batch, KEYS)


def customer_change_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: inserts, updates and deletes in the change log and the time of the last change.

    Exact replays (same SCN) count once; operation codes are compared without
    regard to case, and rows with other codes are left out.
    """
    events = valid_events(_events(spark, raw_dir)).dropDuplicates(["cdc_scn"])
    code = F.upper(F.trim("cdc_op"))
    return events.groupBy("customer_id").agg(
        F.count_if(code == "I").cast("bigint").alias("inserts"),
        F.count_if(code == "U").cast("bigint").alias("updates"),
        F.count_if(code == "D").cast("bigint").alias("deletes"),
        F.max("cdc_timestamp").alias("last_change_at"),
    )
