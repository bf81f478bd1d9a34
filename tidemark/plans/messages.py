"""Jobs over messages landed unparsed from two topics (``raw_messages``).

Messages are landed as (offset, topic, ingest time, raw text) so producer
drift can never break ingest. Profile messages are validated against a
widened schema, bad ones quarantined once per offset, and good ones upserted
into a silver profile table in offset order (offsets compared as numbers).
Change-data messages, flat or enveloped, become typed change events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import offset_number, utc
from tidemark.operators.cdc import soft_delete
from tidemark.operators.cleanse import after_offset, fill_defaults
from tidemark.operators.drift import field, parse_once, split_valid
from tidemark.operators.windows import first_per_key, latest_per_key
from tidemark.sources.io import land_raw
from tidemark.sources.tables import read_table

PROFILE_TOPIC = "customer_profile"
CDC_TOPIC = "customer_cdc"

# Profile payload fields after the drift: tax_code and loyalty_points were added.
PROFILE_FIELDS = {
    "customer_id": "string",
    "customer_name": "string",
    "city": "string",
    "tax_code": "string",
    "loyalty_points": "bigint",
}
PROFILE_COLS = list(PROFILE_FIELDS)

# Serving defaults for fields missing after the drift:
# city 'Chưa cập nhật' ("not updated yet"), tax_code 'Không có' ("none"), loyalty_points 0.
PROFILE_DEFAULTS = {"city": "Chưa cập nhật", "tax_code": "Không có", "loyalty_points": 0}

CDC_ATTRS = ["customer_name", "address", "credit_limit"]


def topic_messages(spark: SparkSession, raw_dir: str, topic: str) -> DataFrame:
    raw = read_table(spark, raw_dir, "raw_messages").where(F.col("topic") == topic)
    return land_raw(raw, "kafka_offset", "ingest_timestamp", "raw_payload")


def split_profiles(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid profile rows, invalid messages) from landed profile messages."""
    return split_valid(
        messages, "raw_payload", PROFILE_FIELDS, required=["customer_id"], keep=["kafka_offset", "ingest_timestamp"]
    )


def quarantine_rows(invalid: DataFrame) -> DataFrame:
    """One quarantine row per offset: raw text and the earliest ingest time of its copies."""
    return first_per_key(
        invalid.select("kafka_offset", "ingest_timestamp", "raw_payload"), ["kafka_offset"], ["ingest_timestamp"]
    ).select("kafka_offset", "raw_payload", "ingest_timestamp")


def latest_profiles(valid: DataFrame) -> DataFrame:
    """Per customer the fields of its valid message with the greatest offset (as a number);
    the ingest time is that of the message's earliest copy."""
    first_copy = first_per_key(valid, ["kafka_offset"], ["ingest_timestamp"])
    latest = latest_per_key(
        first_copy.withColumn("_offset", offset_number("kafka_offset")), ["customer_id"], ["_offset"]
    )
    return latest.select(*PROFILE_COLS, "kafka_offset", "ingest_timestamp")


def parse_profile_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid customer-profile messages parsed with the widened schema, repeats included."""
    valid, _ = split_profiles(topic_messages(spark, raw_dir, PROFILE_TOPIC))
    return valid.select("kafka_offset", "ingest_timestamp", *PROFILE_COLS)


def quarantine_bad_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile messages that cannot be parsed: offset, raw text and first ingest time, once per offset."""
    _, invalid = split_profiles(topic_messages(spark, raw_dir, PROFILE_TOPIC))
    return quarantine_rows(invalid)


def profile_drift_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver profiles: each customer's latest valid message, widened when new fields appear.

    The batch form of :class:`tidemark.streaming.profiles.ProfileIngest`, which
    runs the same steps per micro-batch with a quarantine side output.
    """
    valid, _ = split_profiles(topic_messages(spark, raw_dir, PROFILE_TOPIC))
    return latest_profiles(valid)


def profile_serving_defaults(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver profiles with fields missing after the drift filled with fixed defaults."""
    return fill_defaults(profile_drift_ingest(spark, raw_dir), PROFILE_DEFAULTS).select(
        "customer_id", "customer_name", "city", "tax_code", F.col("loyalty_points").cast("bigint")
    )


def parse_cdc_payloads(messages: DataFrame) -> DataFrame:
    """Typed change events from flat or enveloped change messages, once per offset.

    Flat: op, customer_id, attributes and ``cdc_time`` ('yyyy-MM-dd HH:mm:ss', UTC).
    Envelope: before, after, op, ts_ms (epoch ms); the image is ``after``, or
    ``before`` when ``after`` is null. Messages without a customer id or time
    give no row.
    """
    first_copy = first_per_key(messages, ["kafka_offset"], ["ingest_timestamp"])
    staged = parse_once(first_copy.select("kafka_offset", "raw_payload"), "raw_payload")
    after, before = field(F.col("_v"), "after"), field(F.col("_v"), "before")
    enveloped = field(F.col("_v"), "ts_ms").isNotNull() | after.isNotNull() | before.isNotNull()
    after_missing = after.isNull() | F.is_variant_null(after)
    image = F.when(enveloped, F.when(after_missing, before).otherwise(after)).otherwise(F.col("_v"))
    flat_time = F.try_to_timestamp(
        F.concat(field(F.col("_v"), "cdc_time", "string"), F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")
    )
    env_time = F.timestamp_millis(field(F.col("_v"), "ts_ms", "bigint"))
    events = staged.select(
        "kafka_offset",
        F.lower(field(F.col("_v"), "op", "string")).alias("op"),
        F.try_variant_get(image, "$.customer_id", "string").alias("customer_id"),
        F.try_variant_get(image, "$.customer_name", "string").alias("customer_name"),
        F.try_variant_get(image, "$.address", "string").alias("address"),
        F.try_variant_get(image, "$.credit_limit", "double").alias("credit_limit"),
        F.when(enveloped, env_time).otherwise(flat_time).alias("cdc_timestamp"),
    )
    return events.where(F.col("customer_id").isNotNull() & F.col("cdc_timestamp").isNotNull())


def parse_cdc_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change-data messages parsed into typed change events with operation and time."""
    return parse_cdc_payloads(topic_messages(spark, raw_dir, CDC_TOPIC))


def cdc_messages_soft_delete(spark: SparkSession, raw_dir: str, cutoff: datetime = utc(2026, 4, 1)) -> DataFrame:
    """Soft-delete sync driven by landed change messages.

    Target: each customer's last event before ``cutoff`` unless it is a delete.
    Batch: events at or after ``cutoff``, ordered by time then offset number.
    """
    events = parse_cdc_messages(spark, raw_dir).withColumn("_offset", offset_number("kafka_offset"))
    order = ["cdc_timestamp", "_offset"]
    before = events.where(F.col("cdc_timestamp") < F.lit(cutoff))
    last = latest_per_key(before, ["customer_id"], order)
    target = last.where(F.coalesce(F.col("op"), F.lit("")) != "d").select(
        "customer_id", *CDC_ATTRS, F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("deleted_at")
    )
    batch = events.where(F.col("cdc_timestamp") >= F.lit(cutoff))
    return soft_delete(target, batch, ["customer_id"], CDC_ATTRS, order, op="op", delete_code="d",
                       upsert_codes=("i", "u"))


OFFSET_CONTROL_SCHEMA = "topic string, last_offset decimal(38,0), run bigint, updated_at timestamp"


class ProfileLoad:
    """Batch, run-by-run form of the drift-tolerant profile ingest.

    Each run reads only messages whose offset (as a number) is above the last
    processed one, quarantines invalid payloads once per offset, upserts each
    customer's newest valid message into the silver table (adding any new
    payload fields as columns, NULL for older rows) and records the highest
    offset it processed only after both tables are written. ``keep_existing``
    keeps stored values where a newer message omits a field.
    """

    def __init__(self, spark: SparkSession, workspace: str, fields: dict[str, str] | None = None,
                 keep_existing: bool = False):
        self.spark, self.ws = spark, workspace
        self.fields = dict(fields or PROFILE_FIELDS)
        self.keep_existing = keep_existing

    def _control(self) -> DataFrame | None:
        from tidemark.sources.io import path_exists

        path = f"{self.ws}/_offsets"
        return self.spark.read.schema(OFFSET_CONTROL_SCHEMA).parquet(path) if path_exists(self.spark, path) else None

    def last_offset(self):
        control = self._control()
        return None if control is None else control.agg(F.max("last_offset")).first()[0]

    def last_run(self) -> int:
        """Number of the last finished run, whose tables are the current ones; 0 before the first."""
        control = self._control()
        return 0 if control is None else control.agg(F.max("run")).first()[0] or 0

    def _latest(self, name: str) -> DataFrame | None:
        from tidemark.sources.io import path_exists

        path = f"{self.ws}/{name}/run={self.last_run()}"
        return self.spark.read.option("mergeSchema", True).parquet(path) if path_exists(self.spark, path) else None

    def run(self, landed: DataFrame, fields: dict[str, str] | None = None) -> None:
        from tidemark.operators.drift import evolve_upsert
        from tidemark.operators.merge import insert_if_absent
        from tidemark.sources.io import write_append, write_overwrite

        if fields:
            self.fields = dict(fields)
        last, number = self.last_offset(), self.last_run() + 1
        batch = landed if last is None else after_offset(landed, "kafka_offset", last + 1)
        valid, invalid = split_valid(batch, "raw_payload", self.fields, required=["customer_id"],
                                     keep=["kafka_offset", "ingest_timestamp"])
        first_copy = first_per_key(valid, ["kafka_offset"], ["ingest_timestamp"])
        newest = latest_per_key(first_copy.withColumn("_offset", offset_number("kafka_offset")),
                                ["customer_id"], ["_offset"]).drop("_offset")
        silver = evolve_upsert(self._latest("silver"), newest, ["customer_id"], self.keep_existing)
        bad = quarantine_rows(invalid)
        old_bad = self._latest("quarantine")
        quarantine = bad if old_bad is None else insert_if_absent(old_bad, bad, ["kafka_offset"])
        high = batch.agg(F.max(offset_number("kafka_offset"))).first()[0]
        write_overwrite(silver, f"{self.ws}/silver/run={number}")
        write_overwrite(quarantine, f"{self.ws}/quarantine/run={number}")
        stamp = self.spark.range(1).select(
            F.lit(PROFILE_TOPIC).alias("topic"), F.lit(high).cast("decimal(38,0)").alias("last_offset"),
            F.lit(number).cast("bigint").alias("run"), F.current_timestamp().alias("updated_at"))
        write_append(stamp, f"{self.ws}/_offsets")

    def silver(self) -> DataFrame:
        return self._latest("silver")

    def quarantine(self) -> DataFrame:
        return self._latest("quarantine")


def cdc_messages_hard_delete(spark: SparkSession, raw_dir: str, cutoff: datetime = utc(2026, 4, 1)) -> DataFrame:
    """Hard-delete variant of the message-driven sync: keys with a delete message at or after
    ``cutoff`` are removed from the target; other rows are unchanged."""
    from tidemark.operators.cdc import hard_delete

    events = parse_cdc_messages(spark, raw_dir).withColumn("_offset", offset_number("kafka_offset"))
    before = events.where(F.col("cdc_timestamp") < F.lit(cutoff))
    last = latest_per_key(before, ["customer_id"], ["cdc_timestamp", "_offset"])
    target = last.where(F.coalesce(F.col("op"), F.lit("")) != "d").select("customer_id", *CDC_ATTRS)
    batch = events.where(F.col("cdc_timestamp") >= F.lit(cutoff))
    return hard_delete(target, batch, ["customer_id"], op="op", delete_code="d")


def land_messages(batch: DataFrame, landing: str) -> None:
    """Append the messages of ``batch`` that the landing table lacks, unparsed and unchanged.

    Messages are told apart by topic and offset. Of several deliveries the
    earliest lands, on ties the one with the lowest payload; a later one never
    changes a landed row, so a run can be repeated or cut short.
    """
    from tidemark.sources.io import path_exists, write_append

    key = ["topic", "kafka_offset"]
    first = batch.groupBy(*key).agg(F.min(F.struct("ingest_timestamp", "raw_payload")).alias("m")).select(*key, "m.*")
    if path_exists(batch.sparkSession, landing):  # a run that was cut short may have left files, but no marker
        landed = batch.sparkSession.read.schema(first.schema).parquet(landing).select(*key)
        first = first.join(landed, key, "left_anti")
    write_append(first, landing)


def landing_batches(spark: SparkSession, raw_dir: str, cutoff: datetime) -> list[DataFrame]:
    """All messages, as they arrive in two runs: before ``cutoff`` and after."""
    sent = read_table(spark, raw_dir, "raw_messages").select("topic", "kafka_offset", "ingest_timestamp", "raw_payload")
    early = F.col("ingest_timestamp") < F.lit(cutoff)
    return [sent.where(early), sent.where(~F.coalesce(early, F.lit(False)))]


def land_raw_messages(spark: SparkSession, raw_dir: str, cutoff: datetime = utc(2026, 3, 1)) -> DataFrame:
    """The landing table of all topics after two runs, the first up to ``cutoff``."""
    from tidemark.session import new_workspace

    landing = new_workspace(spark, "land_raw_messages")
    for batch in landing_batches(spark, raw_dir, cutoff):
        land_messages(batch, landing)
    return spark.read.schema(batch.schema).parquet(landing)
