"""Change-data capture: current state (SCD1), history (SCD2), strict apply, soft and hard deletes.

Events carry a key, an operation code (I, U, D in any case), an event time
and a sequence number that orders events at the same instant. The current
state keeps deleted keys as tombstones, so a late event older than a delete
cannot bring a key back and results do not depend on how events are split
into load windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import norm_op
from tidemark.operators.merge import Clause, merge
from tidemark.operators.windows import latest_per_key, next_in_key

VALID_OPS = ("I", "U", "D")


def valid_events(events: DataFrame, op: str = "cdc_op") -> DataFrame:
    """Events whose operation, trimmed and upper-cased, is I, U or D; others are ignored."""
    return events.where(norm_op(op).isin(*VALID_OPS))


def apply_scd1(
    state: DataFrame | None,
    events: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    ts: str = "cdc_timestamp",
    seq: str = "cdc_scn",
    op: str = "cdc_op",
) -> DataFrame:
    """Net effect of change events on a current-state table with tombstones.

    State columns: keys, attrs, ``updated_at``, ``_seq``, ``_deleted``. Per key
    the event with the greatest (time, sequence) wins, whether it is already in
    the state or in the batch; a final delete leaves a tombstone. Applying the
    same events again, or in other windows, gives the same state.
    """
    batch = valid_events(events, op).select(
        *keys,
        *attrs,
        F.col(ts).alias("updated_at"),
        F.col(seq).alias("_seq"),
        (norm_op(op) == "D").alias("_deleted"),
    )
    merged = batch if state is None else state.select(*batch.columns).unionByName(batch)
    return latest_per_key(merged, keys, ["updated_at", "_seq"])


def current_rows(state: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """The serving form of an SCD1 state: live keys only, without bookkeeping columns."""
    return state.where(~F.col("_deleted")).select(*keys, *attrs, "updated_at")


def scd2_from_events(
    events: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    ts: str = "cdc_timestamp",
    seq: str = "cdc_scn",
    op: str = "cdc_op",
) -> DataFrame:
    """Validity intervals from a whole event log.

    Exact replays count once; at one instant only the greatest sequence counts.
    Each counted I or U opens a version; ``valid_to`` is the time of the key's
    next counted event of any kind, so a delete closes without opening.
    """
    counted = latest_per_key(valid_events(events, op).select(*keys, *attrs, ts, seq, op), [*keys, ts], [seq])
    return _chain(counted, keys, attrs, ts, seq, op)


def _chain(counted: DataFrame, keys, attrs, ts, seq, op) -> DataFrame:
    chained = next_in_key(counted, keys, [ts, seq], ts, "valid_to")
    return chained.where(norm_op(op) != "D").select(
        *keys,
        *attrs,
        F.col(ts).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def scd2_boundaries(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored boundaries of each key: every ``valid_from`` and non-NULL ``valid_to``."""
    starts = history.select(*keys, F.col("valid_from").alias("boundary"))
    ends = history.where(F.col("valid_to").isNotNull()).select(*keys, F.col("valid_to").alias("boundary"))
    return starts.unionByName(ends).distinct()


def classify_late(
    history: DataFrame | None, events: DataFrame, keys: Sequence[str], ts: str = "cdc_timestamp"
) -> DataFrame:
    """Tag batch events against stored history: ``_replay`` when the time is a stored boundary
    of the key, ``_late`` when it is older than the key's newest boundary otherwise."""
    if history is None:
        return events.withColumn("_replay", F.lit(False)).withColumn("_late", F.lit(False))
    bounds = scd2_boundaries(history, keys)
    newest = bounds.groupBy(*keys).agg(F.max("boundary").alias("_newest"))
    on_bound = bounds.select(*keys, F.col("boundary").alias(ts), F.lit(True).alias("_replay"))
    tagged = events.join(on_bound, [*keys, ts], "left").join(newest, list(keys), "left")
    replay = F.coalesce(F.col("_replay"), F.lit(False))
    late = ~replay & F.coalesce(F.col(ts) < F.col("_newest"), F.lit(False))
    return tagged.withColumn("_replay", replay).withColumn("_late", late).drop("_newest")


def apply_scd2(
    history: DataFrame | None,
    events: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    ts: str = "cdc_timestamp",
    seq: str = "cdc_scn",
    op: str = "cdc_op",
) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of events to an SCD2 history. Returns (new history, rejected events).

    Replays (time equal to a stored boundary) are skipped; events older than
    the key's newest stored boundary are rejected; the rest close the key's open
    version at the first new event and chain every version in the batch.
    """
    valid = valid_events(events, op).dropDuplicates([seq]) if seq else valid_events(events, op)
    tagged = classify_late(history, valid, keys, ts)
    rejects = tagged.where(F.col("_late")).select(*events.columns)
    accepted = tagged.where(~F.col("_replay") & ~F.col("_late")).select(*keys, *attrs, ts, seq, op)
    counted = latest_per_key(accepted, [*keys, ts], [seq])
    new_versions = _chain(counted, keys, attrs, ts, seq, op)
    if history is None:
        return new_versions, rejects
    first_new = counted.groupBy(*keys).agg(F.min(ts).alias("_first_new"))
    closed = history.join(first_new, list(keys), "left").withColumn(
        "valid_to",
        F.when(F.col("valid_to").isNull() & F.col("_first_new").isNotNull(), F.col("_first_new")).otherwise(
            F.col("valid_to")
        ),
    )
    closed = closed.withColumn("is_current", F.col("valid_to").isNull()).select(*history.columns)
    return closed.unionByName(new_versions.select(*history.columns)), rejects


def open_deletes(history: DataFrame, events: DataFrame, keys: Sequence[str], ts: str = "cdc_timestamp", op: str = "cdc_op") -> DataFrame:
    """Deletes after their key's newest stored boundary. They left no trace in ``history``, but close older versions that arrive later."""
    tagged = classify_late(history, events.where(norm_op(op) == "D"), keys, ts)
    return tagged.where(~F.col("_replay") & ~F.col("_late")).select(*events.columns)


def apply_cdc_strict(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], attrs: Sequence[str],
    ts: str = "cdc_timestamp", op: str = "cdc_op",
) -> DataFrame:
    """Strict apply of one event per key: matched D deletes, matched U updates, unmatched I inserts.

    Anything else (I on an existing key, U or D on a missing one) changes nothing.
    """
    o = norm_op(f"s.{op}")
    sets = {a: F.col(f"s.{a}") for a in attrs}
    sets["updated_at"] = F.col(f"s.{ts}")
    inserts = {**{k: F.col(f"s.{k}") for k in keys}, **sets}
    return merge(
        target,
        batch,
        keys,
        matched=[Clause("delete", o == "D"), Clause("update", o == "U", sets)],
        not_matched=[Clause("insert", o == "I", inserts)],
    )


def soft_delete(
    target: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    order: Sequence[str | Column],
    op: str = "cdc_op",
    delete_code: str = "D",
    upsert_codes: Sequence[str] = ("I", "U"),
    ts: str = "cdc_timestamp",
) -> DataFrame:
    """Deletes flag keys (``is_deleted``, ``deleted_at``) and keep attributes; updates overwrite and clear.

    Only keys already in the target change; nothing is inserted. Per key the
    last event decides the flag and the last insert or update supplies the
    attributes (NULLs included). One grouped pass computes both.
    """
    from tidemark.functions.columns import col_of

    code = norm_op(op)
    order_cols = [col_of(o) for o in order]
    last_any = F.max(F.struct(*order_cols, F.coalesce(code == delete_code.upper(), F.lit(False)).alias("_is_del"), F.col(ts).alias("_ts")))
    last_upd = F.max(
        F.when(code.isin(*[c.upper() for c in upsert_codes]), F.struct(*order_cols, *[F.col(a) for a in attrs]))
    )
    per_key = events.groupBy(*keys).agg(last_any.alias("_last"), last_upd.alias("_upd"))
    joined = target.join(per_key, list(keys), "left")
    has_events = F.col("_last").isNotNull()
    out = [F.col(k) for k in keys]
    for a in attrs:
        out.append(F.when(F.col("_upd").isNotNull(), F.col(f"_upd.{a}")).otherwise(F.col(a)).alias(a))
    out.append(F.when(has_events, F.col("_last._is_del")).otherwise(F.col("is_deleted")).alias("is_deleted"))
    out.append(
        F.when(has_events, F.when(F.col("_last._is_del"), F.col("_last._ts"))).otherwise(F.col("deleted_at"))
        .cast("timestamp").alias("deleted_at")
    )
    return joined.select(*out)


def hard_delete(target: DataFrame, events: DataFrame, keys: Sequence[str], op: str = "cdc_op",
                delete_code: str = "D") -> DataFrame:
    """Remove keys that have at least one delete event, whatever follows it."""
    deleted = events.where(norm_op(op) == delete_code.upper()).select(*keys)
    return target.join(deleted, list(keys), "left_anti")
