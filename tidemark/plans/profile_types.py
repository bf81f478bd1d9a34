"""Profile ingest that survives changed field types: columns widen, and old and new values stay readable in one table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import offset_number, utc
from tidemark.operators.cleanse import after_offset
from tidemark.operators.drift import as_type, evolve_upsert, field, is_object, kind, parse_json, parse_once, plain_number
from tidemark.operators.steps import StepLog
from tidemark.operators.windows import latest_per_key
from tidemark.plans.messages import PROFILE_TOPIC, land_messages, landing_batches
from tidemark.session import new_workspace
from tidemark.sources.io import write_overwrite

FIELDS = ["customer_name", "city", "tax_code", "loyalty_points"]
#: Types a field may have, narrowest first.
TYPES = ["bigint", "decimal(38,18)", "string"]
CHANGES_SCHEMA = "field string, old_type string, new_type string, first_offset string"
QUARANTINE_SCHEMA = "kafka_offset string, raw_payload string, ingest_timestamp timestamp"


def _is_number(k: Column) -> Column:
    return k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | k.startswith("DECIMAL")


def read_profiles(messages: DataFrame) -> DataFrame:
    """Adds ``valid``, ``customer_id`` and, for each field, its value as text and the place in ``TYPES`` of the narrowest type for it.

    Text stays as sent, numbers become plain digits. A number with a fraction and more than 38 digits is read as the nearest double.
    """
    parsed = parse_once(messages, "raw_payload")
    v, valid = F.col("_v"), is_object(F.col("_v")) & F.coalesce(kind(F.col("_v"), "customer_id") == "STRING", F.lit(False))
    for name in FIELDS:
        k = kind(v, name)
        valid = valid & (k.isNull() | k.isin("VOID", "STRING") | _is_number(k))
    kinds = {f"_kind_{name}": kind(v, name) for name in FIELDS}
    values = {f"_{name}": field(v, name, "string") for name in FIELDS}
    read = parsed.withColumns({"valid": valid, "customer_id": field(v, "customer_id", "string"), **kinds, **values}).drop("_v")
    read = parse_json(read, "raw_payload", ", ".join(f"{name} string" for name in FIELDS), keep=read.columns)
    for name in FIELDS:  # integers too long for a decimal come from the text itself
        k, sent = F.col(f"_kind_{name}"), F.when(F.col(f"_kind_{name}") == "DOUBLE", F.col(name)).otherwise(F.col(f"_{name}"))
        read = read.withColumn(name, F.when(_is_number(k), plain_number(sent)).otherwise(F.col(f"_{name}")))
        fits = F.when(k == "STRING", 2).when(F.col(name).try_cast("bigint").isNotNull() & ~F.col(name).contains("."), 0)
        fits = fits.when(F.col(name).rlike(r"^-?\d{1,20}(\.\d{1,18})?$"), 1).otherwise(2)
        read = read.withColumn(f"{name}_type", F.when(F.col(name).isNotNull(), fits))
    return read.drop(*kinds, *values)


class TypedProfiles:
    """Silver profiles, quarantine and type changes under ``workspace``. Each run reads the messages landed after the last one."""

    def __init__(self, spark: SparkSession, workspace: str):
        self.spark, self.ws, self.log = spark, workspace, f"{workspace}/_steps"

    def finished(self) -> list[int]:
        """The greatest offset of each finished run, in order."""
        return sorted(int(run) for run in StepLog.runs(self.spark, self.log, "silver"))

    def silver(self) -> DataFrame | None:
        runs = self.finished()
        return self.spark.read.parquet(f"{self.ws}/silver/{runs[-1]}") if runs else None

    def _all(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.ws}/{name}/{run}" for run in self.finished()])

    def quarantine(self) -> DataFrame:
        return self._all("quarantine", QUARANTINE_SCHEMA)

    def type_changes(self) -> DataFrame:
        return self._all("type_changes", CHANGES_SCHEMA)

    def run(self, landed: DataFrame) -> None:
        runs, before = self.finished(), self.silver()
        new = after_offset(landed, "kafka_offset", runs[-1] + 1) if runs else landed
        offset = offset_number("kafka_offset")
        read = read_profiles(new)
        firsts = {f"{name} {place}": F.min(F.when(F.col("valid") & (F.col(f"{name}_type") == place), offset)) for name in FIELDS for place in range(len(TYPES))}
        found = read.agg(F.max(offset).alias("end"), *[c.alias(name) for name, c in firsts.items()]).first()
        if found["end"] is None:
            return
        types, changes = {}, []
        for name in FIELDS:
            held = None if before is None or before.where(F.col(name).isNotNull()).isEmpty() else TYPES.index(before.schema[name].dataType.simpleString())
            for first, place in sorted((found[f"{name} {place}"], place) for place in range(len(TYPES)) if found[f"{name} {place}"] is not None):
                if held is not None and place > held:
                    changes.append((name, TYPES[held], TYPES[place], str(first)))
                held = place if held is None else max(held, place)
            types[name] = TYPES[held or 0]
        typed = latest_per_key(read.where("valid").withColumn("_offset", offset), ["customer_id"], ["_offset"]).select(
            "customer_id", *[F.col(name).cast(types[name]).alias(name) for name in FIELDS], "kafka_offset", "ingest_timestamp")
        end = int(found["end"])
        steps = StepLog(self.spark, self.log, str(end))
        steps.once("quarantine", lambda: write_overwrite(
            read.where("not valid").select("kafka_offset", "raw_payload", "ingest_timestamp"), f"{self.ws}/quarantine/{end}"))
        steps.once("type_changes", lambda: write_overwrite(self.spark.createDataFrame(changes, CHANGES_SCHEMA).coalesce(1), f"{self.ws}/type_changes/{end}"))
        steps.once("silver", lambda: write_overwrite(evolve_upsert(before, typed, ["customer_id"], types=True), f"{self.ws}/silver/{end}"))


def profile_type_drift_ingest(spark: SparkSession, raw_dir: str, cutoff: datetime = utc(2026, 3, 1)) -> DataFrame:
    """Each customer's latest profile after two landing runs, all fields as text whatever type they are stored in."""
    workspace = new_workspace(spark, "profile_type_drift_ingest")
    profiles = TypedProfiles(spark, workspace)
    for batch in landing_batches(spark, raw_dir, cutoff):
        land_messages(batch, f"{workspace}/landing")
        profiles.run(spark.read.schema(batch.schema).parquet(f"{workspace}/landing").where(F.col("topic") == PROFILE_TOPIC))
    stored = profiles.silver()
    return stored.select("customer_id", *[as_type(stored, name, "string") for name in FIELDS], "kafka_offset", "ingest_timestamp")
