"""Shared pieces of the streaming jobs: sources, per-batch versioned tables and triggers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.io import path_exists
from tidemark.sources.tables import RAW_SCHEMAS


def stream_table(spark: SparkSession, raw_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one raw table as they land in ``raw_dir``.

    The table is ``<name>.parquet``, a file or a folder of part files, or lands
    as files ``<name>-<part>.parquet``. A table that does not exist raises an
    error. ``max_files`` bounds the files per micro-batch.
    """
    path = f"{raw_dir}/{name}{{.parquet,-*.parquet}}"
    spark.read.schema(RAW_SCHEMAS[name]).parquet(path)  # raises if nothing is there
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


class BatchDeltas:
    """A table kept as one delta folder per micro-batch plus an optional compacted base.

    Layout: ``<base>/delta/batch_id=<id>`` and ``<base>/base/upto=<id>``.
    ``merge`` reduces any union of deltas (and the base) to the current rows;
    it must be associative, as "newest row per key wins" is, so each
    micro-batch writes only its own reduced rows, a retried batch replaces its
    own folder, and the work per batch grows with the batch, not with the
    table. :meth:`compact` folds finished deltas into a new base.
    """

    def __init__(self, spark: SparkSession, base: str, schema: str, merge):
        self.spark, self.base, self.schema, self.merge = spark, base.rstrip("/"), schema, merge

    def _ids(self, sub: str, prefix: str) -> list[int]:
        folder = f"{self.base}/{sub}"
        if not path_exists(self.spark, folder):
            return []
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(folder)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        ids = []
        for status in fs.listStatus(root):
            m = re.fullmatch(prefix + r"=(\d+)", status.getPath().getName())
            if m and path_exists(self.spark, f"{folder}/{status.getPath().getName()}/_SUCCESS"):
                ids.append(int(m.group(1)))
        return sorted(ids)

    def batch_ids(self) -> list[int]:
        """Ids of the micro-batches whose deltas finished writing."""
        return self._ids("delta", "batch_id")

    def write_delta(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.base}/delta/batch_id={batch_id}")

    def current(self) -> DataFrame | None:
        """The merged table: the newest base plus every later finished delta."""
        bases = self._ids("base", "upto")
        upto = bases[-1] if bases else None
        paths = [f"{self.base}/base/upto={upto}"] if upto is not None else []
        paths += [f"{self.base}/delta/batch_id={i}" for i in self.batch_ids() if upto is None or i > upto]
        if not paths:
            return None
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def compact(self) -> None:
        """Write the merged table as a base covering every finished delta."""
        ids = self.batch_ids()
        merged = self.current()
        if ids and merged is not None:
            merged.write.mode("overwrite").parquet(f"{self.base}/base/upto={ids[-1]}")


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes all available input, then stops; waits for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def drain_to_memory(stream: DataFrame, name: str, checkpoint: str):
    """Run the available input of a stream into an in-memory table ``name``, then stop.

    For small results only: the memory sink keeps every row on the driver.
    """
    return run_available(stream.writeStream.format("memory").queryName(name).outputMode("append"), checkpoint)
