"""Job run reports: JSON documents with run metadata, arguments and one result per step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import RAW_SCHEMAS


def read_run_reports(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read many multi-line JSON run reports in one pass with the declared report schema."""
    return spark.read.schema(RAW_SCHEMAS["run_reports"]).option("multiLine", True).json(paths)


def flatten_run_results(reports: DataFrame, logged_at: Column | None = None) -> DataFrame:
    """One log row per step result of each report.

    ``load_type`` is FULL when the run was a full refresh, else INCREMENTAL.
    Missing durations and row counts become 0; missing ids, statuses and
    messages become ''. Reports with no results give no rows.
    """
    logged_at = F.current_timestamp() if logged_at is None else logged_at
    steps = reports.select("metadata", "args", F.explode("results").alias("r"))
    return steps.select(
        F.col("metadata.invocation_id").alias("invocation_id"),
        F.col("metadata.generated_at").alias("generated_at"),
        F.when(F.coalesce(F.col("args.full_refresh"), F.lit(False)), "FULL").otherwise("INCREMENTAL").alias("load_type"),
        F.coalesce(F.col("r.unique_id"), F.lit("")).alias("unique_id"),
        F.coalesce(F.col("r.status"), F.lit("")).alias("status"),
        F.coalesce(F.col("r.message"), F.lit("")).alias("message"),
        F.coalesce(F.col("r.execution_time"), F.lit(0.0)).alias("execution_time_seconds"),
        F.coalesce(F.col("r.adapter_response.rows_affected"), F.lit(0)).cast("bigint").alias("rows_affected"),
        logged_at.alias("logged_at"),
    )
