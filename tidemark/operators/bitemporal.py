"""History on two time axes: when a version was valid, and since when that has been known.

Events may arrive in any order. When one becomes known, it only touches the version
before it, which from then on ends earlier, and adds its own. So each event needs two
neighbours in time: the nearest earlier one known by then, and for its own first end the
nearest later one. A single pass in time order finds both with a stack.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import norm_op
from tidemark.operators.cdc import valid_events


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, at, known, until``: from ``known`` on, what began at ``at`` ends at ``until``. Rows come by key, time and arrival."""
    key, stack = None, []
    for batch in batches:
        out = []
        for k, at, known in zip(*(batch.column(c).to_pylist() for c in ("key", "at", "known"))):
            if k != key:
                key, stack = k, []
            elif stack[-1][0] == at:  # this time has been known since before
                continue
            before = None
            while stack and stack[-1][1] >= known:  # known later than this one, which is thus their first end
                before = stack.pop()
                out.append((k, before[0], before[1], at))
            if stack and (before is None or before[1] > known):
                out.append((k, stack[-1][0], known, at))
            stack.append((at, known))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["key", "at", "known", "until"])


def known_history(events: DataFrame, key: str, attrs: Sequence[str], ts: str = "cdc_timestamp", seq: str = "cdc_scn",
                  op: str = "cdc_op", known: str = "ingested_at") -> DataFrame:
    """``key, attrs, valid_from, valid_to, known_from, known_to`` from change events in any order of arrival.

    The history known at a time k has a version for each insert or update known by
    then, until the key's next change known by then. There is one row per version and
    unbroken span of k in which that history holds it unchanged. Of several events at one time the
    greatest sequence number known counts. Only keys and times pass through Python.

    Whole events are moved and sorted once, by key and time: all that is asked of them
    follows that order, so a task holds its share of the events a single time.
    """
    rows = valid_events(events, op).select(
        F.col(key).cast("string").alias("key"), F.unix_micros(ts).alias("at"), F.unix_micros(known).alias("known"),
        F.when(F.col(seq).isNotNull(), F.struct(F.col(seq), -F.unix_micros(known))).alias("rank"),  # a repeated event counts from its first arrival
        F.struct(*attrs, (norm_op(op) == "D").alias("deleted")).alias("row"))
    # Dealt by a hash of the key: after a join by the key itself Spark leaves this shuffle out, and may then still split the join's partitions.
    times = rows.select("key", "at", "known").repartition(F.xxhash64("key")).sortWithinPartitions("key", "at", "known")
    points = rows.unionByName(times.mapInArrow(_ends, "key string, at long, known long, until long"), allowMissingColumns=True)
    along = Window.partitionBy("key", "at").orderBy("known")
    so_far = along.rangeBetween(Window.unboundedPreceding, Window.currentRow)  # all that became known together
    state = points.select("key", "at", "known", F.struct(F.max_by("row", "rank").over(so_far).alias("row"), F.min("until").over(so_far).alias("until")).alias("state"))
    state = state.withColumns({"before": F.lag("state").over(along), "nth": F.row_number().over(along)}).where(~F.col("state").eqNullSafe(F.col("before")) | (F.col("nth") == 1))
    state = state.withColumn("known_to", F.lead("known").over(along)).where("not state.row.deleted")
    return state.select(F.col("key").alias(key), *[F.col(f"state.row.{c}").alias(c) for c in attrs], F.timestamp_micros("at").alias("valid_from"),
                        F.timestamp_micros("state.until").alias("valid_to"), F.timestamp_micros("known").alias("known_from"), F.timestamp_micros("known_to").alias("known_to"))
