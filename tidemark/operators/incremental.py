"""Incremental loads: frozen extract windows, a load-control table and look-back upserts.

The control table is an append-only log of load records (one row per target
and run). The last successful cutoff of a target is the load's lower bound;
a record is appended only after every target of the run is written, so a
failed run is simply retried on the same window.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, ts_lit, utc
from tidemark.operators.merge import upsert
from tidemark.sources.io import partition_folder, path_exists, write_append
from tidemark.sources.tables import schema_columns

EPOCH = utc(1900, 1, 1)
CONTROL_SCHEMA = (
    "pipeline_name string, table_name string, last_success_ts timestamp, current_cutoff_ts timestamp, "
    "status string, updated_at timestamp"
)


def extract_window(df: DataFrame, ts: str, start: datetime, cutoff: datetime) -> DataFrame:
    """Rows with ``start < ts <= cutoff``. Both bounds are literals fixed at job start,
    so consecutive windows partition the rows and the filter reaches the Parquet scan."""
    return df.where((F.col(ts) > ts_lit(start)) & (F.col(ts) <= ts_lit(cutoff)))


#: What tells a file from any other, and from itself after a change.
FILE_SCHEMA = "file struct<path: string, size: bigint, modified: timestamp>"


def _file() -> Column:
    meta = F.col("_metadata")
    return F.struct(meta["file_path"].alias("path"), meta["file_size"].alias("size"), meta["file_modification_time"].alias("modified"))


def source_files(table: DataFrame) -> DataFrame:
    """The files (``FILE_SCHEMA``) that rows of ``table``, a plain read of files, come from."""
    return table.select(_file().alias("file")).distinct()


def rows_since(table: DataFrame, ts: str, since: datetime, seen: DataFrame) -> DataFrame | None:
    """Rows that a load of the files ``seen``, up to ``since``, has not read: newer ones and all rows of other files.

    So records that land late with an older time are found. None if a file that was read has changed or is gone:
    what it gave can't be told from the rest any more.
    """
    if not seen.join(source_files(table), "file", "left_anti").isEmpty():
        return None
    read = F.broadcast(seen.select(F.col("file").alias("_file"), F.lit(True).alias("_read")))  # one row per file
    marked = table.select("*", _file().alias("_file")).join(read, "_file", "left")
    return marked.where(F.col("_read").isNull() | (F.col(ts) > ts_lit(since))).select(*table.columns)


class LoadControl:
    """Load watermarks kept as an append-only Parquet log at ``path``.

    The log holds one row per target and run, so it stays tiny; all
    watermarks of a pipeline are read with one grouped query and cached until
    the next :meth:`advance`.
    """

    def __init__(self, spark: SparkSession, path: str, pipeline: str = "default"):
        self.spark, self.path, self.pipeline = spark, path, pipeline
        self._marks: dict[str, datetime] | None = None

    def records(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], CONTROL_SCHEMA)
        return self.spark.read.schema(CONTROL_SCHEMA).parquet(self.path)

    def watermarks(self) -> dict[str, datetime]:
        """Newest successful cutoff per target, as aware UTC datetimes.

        Values travel as epoch microseconds so they do not depend on the
        session time zone.
        """
        if self._marks is None and not path_exists(self.spark, self.path):
            self._marks = {}
        if self._marks is None:
            rows = (
                self.records()
                .where((F.col("pipeline_name") == self.pipeline) & (F.col("status") == "SUCCESS"))
                .groupBy("table_name")
                .agg(F.unix_micros(F.max("current_cutoff_ts")).alias("last"))
                .collect()
            )
            origin = datetime.fromtimestamp(0, tz=timezone.utc)
            self._marks = {r["table_name"]: origin + timedelta(microseconds=r["last"]) for r in rows}
        return self._marks

    def last_success(self, table: str, default: datetime = EPOCH) -> datetime:
        return self.watermarks().get(table, default)

    def advance(self, tables: list[str], cutoff: datetime, run_time: datetime, status: str = "SUCCESS") -> None:
        """Record ``cutoff`` for every table of the run, after all of them are written."""
        one = self.spark.range(1)
        rows = [
            one.select(
                F.lit(self.pipeline).alias("pipeline_name"), F.lit(t).alias("table_name"),
                ts_lit(self.last_success(t)).alias("last_success_ts"), ts_lit(cutoff).alias("current_cutoff_ts"),
                F.lit(status).alias("status"), ts_lit(run_time).alias("updated_at"),
            )
            for t in tables
        ]
        batch = rows[0]
        for r in rows[1:]:
            batch = batch.unionByName(r)
        write_append(batch.coalesce(1), self.path)
        marks = self.watermarks()
        if status == "SUCCESS":
            for t in tables:
                marks[t] = max(cutoff, marks.get(t, cutoff))


def lookback_bound(target: DataFrame | None, date_col: str, days: int = 2) -> Column:
    """Lower bound of a look-back load: newest target date minus ``days``; 1900-01-01 when empty.

    Returned as a scalar subquery so the bound is computed by Spark from the
    target before the load, never collected to the driver.
    """
    if target is None:
        return date_lit(date(1900, 1, 1))
    newest = target.select(F.date_sub(F.max(date_col), days).alias("b")).scalar()
    return F.coalesce(newest, date_lit(date(1900, 1, 1)))


def incremental_lookback(target: DataFrame | None, source: DataFrame, key: str, date_col: str, days: int = 2) -> DataFrame:
    """Upsert source rows dated on or after the look-back bound; older rows keep their values."""
    bound = lookback_bound(target, date_col, days)
    recent = source.where(F.col(date_col) >= bound)
    return upsert(target, recent, [key])


def stage_upsert(spark: SparkSession, table_path: str, schema: str, changes: DataFrame, key: str, part_col: str, staging_path: str) -> None:
    """Write the new contents of the partitions that an upsert of ``changes`` touches to ``staging_path``.

    These are the partitions receiving a changed row and those holding an older
    version of a changed key. The table itself is only read. Their names, few beside
    the rows, are broadcast, so rows of other partitions are dropped where they are read.
    """
    target = spark.read.schema(schema).parquet(table_path)
    keys = changes.select(key)
    replaced = target.join(keys, key, "left_semi")
    part = F.col(part_col).alias("_part")
    affected = changes.select(part).union(replaced.select(part)).distinct()
    kept = target.join(F.broadcast(affected), F.col(part_col).eqNullSafe(F.col("_part")), "left_semi").join(keys, key, "left_anti")
    kept.unionByName(changes.select(*target.columns)).write.mode("overwrite").parquet(f"{staging_path}/rows")
    staged = spark.read.schema(schema).parquet(f"{staging_path}/rows")
    filled = F.broadcast(staged.select(part).distinct())
    emptied = replaced.join(filled, F.col(part_col).eqNullSafe(F.col("_part")), "left_anti").select(F.col(part_col).cast("string")).distinct()
    emptied.write.mode("overwrite").parquet(f"{staging_path}/emptied")


def apply_staged(spark: SparkSession, table_path: str, schema: str, part_col: str, staging_path: str) -> None:
    """Put staged partitions in place of the table's own. Stopped halfway, it can be repeated from the staged copy."""
    staged = spark.read.schema(schema).parquet(f"{staging_path}/rows").select(*schema_columns(schema))
    (
        staged.hint("rebalance", part_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(table_path)
    )
    # Dynamic overwrite leaves partitions alone that get no rows: those whose last row moved away are emptied here.
    for row in spark.read.schema(f"{part_col} string").parquet(f"{staging_path}/emptied").collect():
        folder = f"{table_path}/{partition_folder(spark, part_col, row[0])}"
        staged.drop(part_col).limit(0).coalesce(1).write.mode("overwrite").parquet(folder)


def upsert_partitions(
    spark: SparkSession,
    table_path: str,
    schema: str,
    changes: DataFrame,
    key: str,
    part_col: str,
    staging_path: str,
) -> None:
    """Upsert ``changes`` by ``key`` into a table partitioned by ``part_col``, rewriting only
    the partitions that change (see :func:`stage_upsert`)."""
    stage_upsert(spark, table_path, schema, changes, key, part_col, staging_path)
    apply_staged(spark, table_path, schema, part_col, staging_path)
