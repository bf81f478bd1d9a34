"""Loads on inputs that the given tables do not hold. All rows are made up."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.test_resumed_runs import at, bag, store
from tidemark.operators.drift import parse_once
from tidemark.operators.merge import Clause, merge, upsert
from tidemark.plans import extracts, messages, orders
from tidemark.sources.tables import read_table


def test_a_payload_is_one_json_document(spark):
    good = ['{"a": 1}', ' {"a": [1, {"b": "}"}]} ', "null", "7", '"x"', "[1, 2]"]
    bad = ['{"a": 1},"y":5', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1}],[1', '{"a": 1},1] x', '{"a": 1},"end":1} x', '{"a": 1}],"end":1} x',
           '{"a": 1', "", " ", ",", '{"a": 1},', None]
    df = spark.createDataFrame([(t, n < len(good)) for n, t in enumerate(good + bad)], "text string, good boolean")
    wrong = parse_once(df, "text").where(F.col("_v").isNotNull() != F.col("good"))
    assert wrong.select("text").collect() == []


def test_landing_goes_on_without_a_marker(spark, tmp_path):
    sent = spark.createDataFrame([("t", "1", at(1), "a"), ("t", "2", at(2), "b")], "topic string, kafka_offset string, ingest_timestamp timestamp, raw_payload string")
    landing = str(tmp_path / "landing")
    messages.land_messages(sent, landing)
    os.remove(f"{landing}/_SUCCESS")
    messages.land_messages(sent, landing)
    assert bag(spark.read.parquet(landing).select("kafka_offset", "raw_payload")) == [("1", "a"), ("2", "b")]


def test_merge_counts_matches_after_the_whole_condition(spark):
    target = spark.createDataFrame([("k", 1, "old"), ("k", 1, "old"), ("m", 3, "old")], "id string, n int, v string")
    source = spark.createDataFrame([("k", 1, "new"), ("k", 2, "other"), ("k", 2, "other")], "id string, n int, v string")
    same = F.col("t.n") == F.col("s.n")
    merged = merge(target, source, ["id"], matched=[Clause("update")], extra_match=same)
    assert bag(merged) == [("k", 1, "new"), ("k", 1, "new"), ("m", 3, "old")]
    with pytest.raises(PySparkException, match="several source rows match"):
        merge(target, source.union(source), ["id"], matched=[Clause("update")], extra_match=same).collect()


def test_upsert_inserts_every_row_without_a_key(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), ("a", 2)], "id string, n int")
    assert bag(upsert(rows, rows, ["id"])) == sorted([(None, 1)] * 4 + [("a", 2)], key=str)
    with pytest.raises(PySparkException, match="same key"):
        upsert(rows, rows.union(rows), ["id"]).collect()


def test_valid_orders_are_stored_with_their_counters(spark, raw_small, tmp_path):
    clean = orders.store_valid_orders(spark, raw_small, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/order_audit").first().asDict()
    assert stored == orders.audit_order_rules(spark, raw_small).first().asDict() and stored["clean_rows"] == clean.count()


def test_snapshot_runs_for_a_past_date_change_nothing(spark, tmp_path):
    days = [at(1).date(), at(15).date(), at(29).date()]
    store(spark, tmp_path, customer_extracts=[{"extract_date": d, "customer_id": "c1", "customer_type": t} for d, t in zip(days, ["A", "B", "B"])])
    rows, history = extracts.clean_extracts(read_table(spark, str(tmp_path), "customer_extracts")), extracts.SnapshotHistory(spark, str(tmp_path / "out"))
    for day in [days[0], days[1], days[1], days[0], days[2]]:
        history.run(rows, day)
    assert bag(history.table().select("customer_type", F.to_date("valid_from"), "is_current")) == [("A", days[0], False), ("B", days[1], True)]
    assert len(os.listdir(tmp_path / "out" / "history")) == 3
