"""A record of finished steps, from which a stopped run goes on."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit
from tidemark.sources.io import path_exists, write_append

STEPS_SCHEMA = "run string, step string, finished_at timestamp"


class StepLog:
    """Steps that ``run`` has finished, kept as an append-only Parquet log with one row per run and step.

    A step counts as finished only when its work is done, so work may be repeated
    and has to give the same tables again.
    """

    def __init__(self, spark: SparkSession, path: str, run: str):
        self.spark, self.path, self.run = spark, path, run
        self._done = {r.step for r in self._rows(spark, path) if r.run == run}

    def last(self) -> str | None:
        """The greatest name among this run's finished steps."""
        return max(self._done, default=None)

    @staticmethod
    def _rows(spark: SparkSession, path: str) -> list[Row]:
        return spark.read.schema(STEPS_SCHEMA).parquet(path).collect() if path_exists(spark, path) else []

    @classmethod
    def runs(cls, spark: SparkSession, path: str, step: str) -> set[str]:
        """All runs that have finished ``step``."""
        return {r.run for r in cls._rows(spark, path) if r.step == step}

    def newest(self, *steps: str) -> tuple[str, str] | None:
        """Run and name of the last entry of any run for one of ``steps``."""
        rows = [r for r in self._rows(self.spark, self.path) if r.step in steps]
        last = max(rows, key=lambda r: r.finished_at.timestamp(), default=None)
        return last and (last.run, last.step)

    def once(self, step: str, work: Callable[[], object]) -> None:
        """Do ``work`` unless this run has finished ``step`` before."""
        if step in self._done:
            return
        work()
        self.note(step)

    def note(self, step: str) -> None:
        """Record that this run has come past ``step``, also if it did so before."""
        row = self.spark.range(1).select(F.lit(self.run).alias("run"), F.lit(step).alias("step"), ts_lit(datetime.now(timezone.utc)).alias("finished_at"))
        write_append(row.coalesce(1), self.path)
        self._done.add(step)
