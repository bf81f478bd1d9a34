"""The scheduled daily build: what has arrived by each morning, cleaned and loaded into one gold star schema.

Tables are carried from run to run. Silver facts are cleaned whole once and then take in
what has arrived since. Dimensions are replaced, gold facts are loaded in full once and
then from two days before their newest date on. Every step is recorded
when it is done, so a stopped run goes on from there when it is started again.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit
from tidemark.operators.incremental import FILE_SCHEMA, apply_staged, lookback_bound, rows_since, source_files, stage_upsert
from tidemark.operators.snapshots import snapshot_scd2
from tidemark.operators.steps import StepLog
from tidemark.plans.extracts import CHECKED, HISTORY_SCHEMA, KEYS
from tidemark.plans.gold import GOLD_TABLES, Gold, build_gold
from tidemark.plans.medallion import FACT_DELIVERY_SCHEMA, FACT_REVENUE_SCHEMA, data_test_results
from tidemark.plans.silver import PARTITIONED, SILVER_SCHEMAS, Silver, clean_delivery, clean_revenue, read_silver, silver_from_tables, stage_arrived, write_silver
from tidemark.session import new_workspace
from tidemark.sources.io import path_exists, write_overwrite, write_partitioned
from tidemark.sources.tables import read_stored, read_tables

ZONE, HOUR = ZoneInfo("Asia/Ho_Chi_Minh"), time(5)
FIRST_DAY, DAYS = date(2026, 4, 1), 3
LOOKBACK_DAYS = 2
#: Schema and date column, by which it is partitioned, of each fact.
FACTS = {"fact_revenue": (FACT_REVENUE_SCHEMA, "created_date"), "fact_delivery_remuneration": (FACT_DELIVERY_SCHEMA, "delivered_date")}
#: Time column and cleaning of each silver fact.
CLEANED = {"revenue": ("created_at", clean_revenue), "delivery": ("delivered_at", clean_delivery)}
RUN_NAME = "%Y%m%dT%H%M%S"
LOG_SCHEMA = "run_start timestamp, table_name string, rows_affected bigint, total_rows bigint"


def morning_runs(first: date = FIRST_DAY, days: int = DAYS) -> list[datetime]:
    """UTC start times of the daily runs, at 05:00 in Ho Chi Minh City."""
    return [datetime.combine(first + timedelta(days=n), HOUR, ZONE).astimezone(timezone.utc) for n in range(days)]


class DailyBuild:
    """The tables under ``workspace``: ``silver``, ``silver_files``, ``gold``, ``customer_history``, ``data_tests`` and ``run_log``."""

    def __init__(self, spark: SparkSession, workspace: str):
        self.spark, self.ws, self.steps_path = spark, workspace, f"{workspace}/_steps"

    def finished(self) -> list[str]:
        """Start times of the finished runs, oldest first."""
        return sorted(StepLog.runs(self.spark, self.steps_path, "run_log"))

    def gold(self, like: Gold) -> Gold:
        return Gold(**{name: self.spark.read.schema(getattr(like, name).schema).parquet(f"{self.ws}/gold/{name}") for name in GOLD_TABLES})

    def run(self, raw_dir: str, start: datetime) -> None:
        """One morning's build over what had arrived at ``start``. A finished run is not repeated.

        Silver is stored before gold and dimensions before facts; then come the
        data tests, whose failures are only recorded, and the log.
        """
        name, earlier = start.strftime(RUN_NAME), self.finished()
        if earlier and name < earlier[-1]:
            raise ValueError(f"run {name} is older than the last finished run {earlier[-1]}")
        steps, staging = StepLog(self.spark, self.steps_path, name), f"{self.ws}/_staging/{name}"
        names = ("shipments", "deliveries", "customer_accounts", "parcel_services", "post_offices", "service_sla")
        shipments, deliveries, accounts, services, offices, sla = read_tables(self.spark, raw_dir, *names)
        shipments, deliveries = shipments.where(F.col("created_at") <= ts_lit(start)), deliveries.where(F.col("delivered_at") <= ts_lit(start))
        cleaned = silver_from_tables(shipments, deliveries, accounts, services, offices)
        steps.once("silver", lambda: self._clean(steps, cleaned, {"revenue": shipments, "delivery": deliveries}, name, f"{staging}/silver"))
        silver = read_silver(self.spark, f"{self.ws}/silver")
        new = build_gold(silver, sla, shipments)
        for table in GOLD_TABLES:
            if table not in FACTS:
                steps.once(table, lambda: write_overwrite(getattr(new, table), f"{self.ws}/gold/{table}"))
        steps.once("customer_history", lambda: self._snapshot(silver.customers, start, name, earlier))
        for table in FACTS:
            self._load_fact(steps, table, getattr(new, table), staging, first=not [r for r in earlier if r != name])
        gold = self.gold(new)
        steps.once("data_tests", lambda: write_overwrite(data_test_results(gold).coalesce(1), f"{self.ws}/data_tests/run={name}"))
        steps.once("run_log", lambda: self._log(gold, start, f"{self.ws}/run_log/run={name}", staging))

    def _clean(self, steps: StepLog, cleaned: Silver, raw: dict[str, DataFrame], name: str, staging: str) -> None:
        """Store silver as ``cleaned`` gives it, moving only the fact rows that the last cleaning has not seen.

        Facts are written whole in the first run, and if the last cleaning was stopped halfway, was for a
        later time or read a file that has changed since.
        """
        path, last = f"{self.ws}/silver", steps.newest("silver", "silver begun", "silver staged")
        if last != (name, "silver staged"):
            arrived = self._arrived(raw, last[0]) if last and last[1] == "silver" and last[0] < name else {}
            for fact, rows in raw.items():
                write_overwrite(source_files(rows).coalesce(1), f"{self.ws}/silver_files/run={name}/{fact}")
            if None in arrived.values() or not arrived:
                steps.note("silver begun")
                write_silver(cleaned, path)
                return
            for fact, rows in arrived.items():
                stage_arrived(self.spark, path, fact, CLEANED[fact][1], rows, f"{staging}/{fact}")
            steps.note("silver staged")
        for fact in raw:
            apply_staged(self.spark, f"{path}/{fact}", SILVER_SCHEMAS[fact], *PARTITIONED[fact], f"{staging}/{fact}")
        write_silver(cleaned, path, [table for table in SILVER_SCHEMAS if table not in raw])

    def _arrived(self, raw: dict[str, DataFrame], last: str) -> dict[str, DataFrame | None]:
        """Per fact the raw rows that run ``last`` has not seen, or None if that can't be told."""
        since, files = datetime.strptime(last, RUN_NAME).replace(tzinfo=timezone.utc), f"{self.ws}/silver_files/run={last}"
        return {fact: rows_since(rows, CLEANED[fact][0], since, read_stored(self.spark, f"{files}/{fact}", FILE_SCHEMA)) for fact, rows in raw.items()}

    def _snapshot(self, customers: DataFrame, start: datetime, name: str, earlier: list[str]) -> None:
        before = read_stored(self.spark, f"{self.ws}/customer_history/run={earlier[-1]}", HISTORY_SCHEMA) if earlier else None
        history = snapshot_scd2(before, customers, KEYS, CHECKED, ts_lit(start))
        write_overwrite(history, f"{self.ws}/customer_history/run={name}")

    def _load_fact(self, steps: StepLog, table: str, source: DataFrame, staging: str, first: bool) -> None:
        """The rows to load are stored before the fact changes, as the look-back bound comes from the fact itself."""
        schema, day = FACTS[table]
        path, staged = f"{self.ws}/gold/{table}", f"{staging}/{table}"
        if first:
            steps.once(table, lambda: write_partitioned(source, path, [day]))
            return
        bound = lookback_bound(self.spark.read.schema(schema).parquet(path), day, LOOKBACK_DAYS)
        steps.once(f"{table} rows", lambda: write_overwrite(source.where(F.col(day) >= bound), f"{staged}/loaded"))
        loaded = read_stored(self.spark, f"{staged}/loaded", schema)
        steps.once(f"{table} staged", lambda: stage_upsert(self.spark, path, schema, loaded, "shipment_id", day, staged))
        steps.once(table, lambda: apply_staged(self.spark, path, schema, day, staged))

    def _log(self, gold: Gold, start: datetime, path: str, staging: str) -> None:
        """Row counts come from the files' footers."""
        entries = []
        for table in GOLD_TABLES:
            total = getattr(gold, table).count()
            loaded = f"{staging}/{table}/loaded"
            changed = read_stored(self.spark, loaded, FACTS[table][0]).count() if table in FACTS and path_exists(self.spark, loaded) else total
            entries.append((start, table, changed, total))
        write_overwrite(self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1), path)

    def log(self) -> DataFrame:
        """``run_start, table_name, rows_affected, total_rows``: one row per run and gold table."""
        return self.spark.read.schema(f"{LOG_SCHEMA}, run string").parquet(f"{self.ws}/run_log").drop("run")


def daily_gold_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Three mornings' builds into one gold schema; returns the rows written per run and table."""
    build = DailyBuild(spark, new_workspace(spark, "daily_gold_build"))
    for start in morning_runs():
        build.run(raw_dir, start)
    return build.log()
