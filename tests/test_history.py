"""Point-in-time joins and histories that take in late events, against plain definitions. All rows are made up."""

import random
import re
from datetime import timedelta

import pytest

from tests.test_resumed_runs import Stopped, at, bag, stop_before
from tidemark.operators import bitemporal
from tidemark.operators.cdc import scd2_from_events
from tidemark.operators.point_in_time import as_of_join
from tidemark.plans import known_history, order_history

EVENTS = "customer_id string, customer_name string, address string, credit_limit double, cdc_timestamp timestamp, cdc_op string, cdc_scn bigint, ingested_at timestamp"
ORDERS = "order_id string, customer_id string, order_amount double, order_status string, order_timestamp timestamp, ingested_at timestamp"


def test_each_row_gets_the_version_before_it(spark):
    rng = random.Random(1)
    versions = [(k, t, f"{k}{t}") for k in ("hot", "a", "b") for t in rng.sample(range(1000), 400 if k == "hot" else 5)]
    versions += [(None, 5, "x"), ("a", None, "y"), ("alone", 3, "z")]
    rows = [(n, rng.choice(["hot"] * 8 + ["a", "b", "none", None]), rng.choice([*range(1001), None])) for n in range(3000)]
    rows.append(rows[0])
    found = as_of_join(spark.createDataFrame(rows, "n int, id string, t int").repartition(5),
                       spark.createDataFrame(versions, "id string, since int, value string"), ["id"], "t", "since")
    expected = []
    for n, k, t in rows:
        before = [v for v in versions if k is not None and v[0] == k and t is not None and v[1] is not None and v[1] <= t]
        expected.append((n, k, t, max(before, key=lambda v: v[1], default=None)))
    assert sorted(((r.n, r.id, r.t, r.version and tuple(r.version)) for r in found.collect()), key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def late_events(spark):
    """Changes that arrive in any order, some at the same time, some replayed, some for one instant."""
    rng = random.Random(7)
    rows = []
    for n in range(300):
        when = at(1) + timedelta(hours=rng.randrange(90))
        rows.append((f"C{rng.randrange(12)}", rng.choice(["A", "B", None]), None, float(rng.randrange(2)), when, rng.choice("IUUDX"), n,
                     at(10) + timedelta(hours=rng.randrange(60))))
    return spark.createDataFrame(rows + rows[:20], EVENTS).cache()


def test_history_does_not_depend_on_arrival_or_cuts(spark, late_events, tmp_path, monkeypatch):
    whole = known_history.KnownHistory(spark, str(tmp_path / "whole"))
    whole.run(late_events, at(20))
    cut = known_history.KnownHistory(spark, str(tmp_path / "cut"))
    cut.run(late_events, at(11))
    before = bag(cut.table().where("known_to is not null").select(*known_history.COLS))
    stop_before(monkeypatch, "history")
    with pytest.raises(Stopped):
        cut.run(late_events, at(12))
    monkeypatch.undo()
    for cutoff in (at(12), at(11), at(20), at(20)):
        cut.run(late_events, cutoff)
    rows = bag(whole.table().select(*known_history.COLS))
    assert bag(cut.table().select(*known_history.COLS)) == rows and set(before) <= set(rows)
    for hours in (0, 1, 17, 40, 80):
        k = at(10) + timedelta(hours=hours)
        plain = scd2_from_events(late_events.where(late_events.ingested_at <= k), ["customer_id"], known_history.ATTRS).drop("is_current")
        zoneless = k.replace(tzinfo=None)
        known = whole.table().where(f"known_from <= timestamp'{zoneless}' and (known_to is null or known_to > timestamp'{zoneless}')")
        assert bag(known.select(*plain.columns)) == bag(plain), hours


def test_whole_events_are_moved_and_sorted_once(spark, late_events):
    """Each further sort in the same task would hold all its events again."""
    plan = bitemporal.known_history(late_events, "customer_id", known_history.ATTRS)._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if re.search(r"\bSort(Aggregate)?\b", line)]
    assert len(sorts) == plan.count("Exchange hashpartitioning") == 2, plan  # the other one is for keys and times only


def test_history_of_joined_events_keeps_keys_together(spark, late_events):
    """The join is planned with a shuffle by key and becomes a broadcast while it runs, which reads that shuffle in other portions."""
    whole = bag(bitemporal.known_history(late_events, "customer_id", known_history.ATTRS))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = late_events.join(late_events.select("customer_id").distinct(), "customer_id", "left_semi")
        assert bag(bitemporal.known_history(joined, "customer_id", known_history.ATTRS)) == whole
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_late_changes_reach_orders_loaded_before(spark, late_events, tmp_path, monkeypatch):
    rng = random.Random(8)
    rows = [(f"O{rng.randrange(80)}", rng.choice([None, *[f"C{c}" for c in range(14)]]), 1.0, str(n), at(1) + timedelta(hours=rng.randrange(100)),
             at(10) + timedelta(hours=rng.randrange(60))) for n in range(200)]
    orders = spark.createDataFrame(rows, ORDERS)
    whole, cut = (order_history.OrderHistoryStar(spark, str(tmp_path / name)) for name in ("whole", "cut"))
    whole.run(late_events, orders, at(20))
    cut.run(late_events, orders, at(11))
    stop_before(monkeypatch, "customer_changes")
    with pytest.raises(Stopped):
        cut.run(late_events, orders, at(12))
    monkeypatch.undo()
    for cutoff in (at(12, 5), at(11), at(20), at(20)):  # the stopped run is followed by one with another cutoff
        cut.run(late_events, orders, cutoff)
    fact = whole.fact().select(*order_history.FACT_COLS)
    assert fact.where("version_from is not null").count() > 20
    assert bag(cut.fact().select(*order_history.FACT_COLS)) == bag(fact)
