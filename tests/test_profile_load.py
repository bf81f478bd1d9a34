"""Run-by-run profile ingest: offset watermark, schema widening and quarantine without repeats."""

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators.drift import plain_number
from tidemark.plans import messages, messages_sql
from tidemark.plans.profile_types import TypedProfiles
from tests.oracle import assert_same_bag

V1 = {"customer_id": "string", "customer_name": "string", "city": "string"}


def test_two_runs_widen_the_table_and_equal_one_pass(spark, raw_odd, tmp_path):
    landed = messages.topic_messages(spark, raw_odd, messages.PROFILE_TOPIC)
    split = landed.where(F.col("ingest_timestamp") < F.lit("2026-03-01").cast("timestamp")).agg(
        F.max(F.col("kafka_offset").cast("decimal(38,0)"))).first()[0]
    job = messages.ProfileLoad(spark, str(tmp_path / "ws"), fields=messages.PROFILE_FIELDS)
    job.run(landed.where(F.col("kafka_offset").cast("decimal(38,0)") <= split))
    assert job.last_offset() == split
    job.run(landed)
    cols = ["customer_id", "customer_name", "city", "tax_code", "loyalty_points", "kafka_offset", "ingest_timestamp"]
    assert_same_bag(job.silver().select(*cols), messages_sql.PROFILE_DRIFT_INGEST_SQL, raw_odd)
    assert_same_bag(job.quarantine(), messages_sql.QUARANTINE_BAD_MESSAGES_SQL, raw_odd)
    job.run(landed)
    assert_same_bag(job.silver().select(*cols), messages_sql.PROFILE_DRIFT_INGEST_SQL, raw_odd)


def test_new_fields_become_columns_and_old_rows_get_null(spark, raw_odd, tmp_path):
    landed = messages.topic_messages(spark, raw_odd, messages.PROFILE_TOPIC)
    early = landed.where(F.col("ingest_timestamp") < F.lit("2026-03-01").cast("timestamp"))
    job = messages.ProfileLoad(spark, str(tmp_path / "ws"), fields=V1)
    job.run(early)
    assert "tax_code" not in job.silver().columns
    job.run(landed, fields=messages.PROFILE_FIELDS)
    widened = job.silver()
    assert {"tax_code", "loyalty_points"} <= set(widened.columns)
    assert widened.where("tax_code IS NULL AND loyalty_points IS NULL").count() > 0


def test_numbers_in_plain_digits(spark):
    sent = {"0": "0", "-0": "0", "-0.0": "0", "7": "7", "2.50": "2.5", "100": "100", "1.0": "1", "1e3": "1000", "1.25E+1": "12.5", "-1.0E-7": "-0.0000001",
            "12.5e-1": "1.25", "0.00": "0", "1200.0E-2": "12", "1E25": "1" + "0" * 25, "Infinity": "Infinity"}
    df = spark.createDataFrame(list(sent.items()), "text string, plain string")
    assert df.where(plain_number(F.col("text")) != F.col("plain")).select("text", plain_number(F.col("text"))).collect() == []


def test_fields_widen_whatever_is_sent(spark, tmp_path):
    """Made-up profiles whose points turn from integers into decimals and text."""
    sent = ['{"customer_id": "A", "loyalty_points": 7, "tax_code": "007"}', '{"customer_id": "B", "loyalty_points": 2.50}', '{"customer_id": 5}',
            '{"customer_id": "C", "loyalty_points": "1,200"}', '{"customer_id": "A", "loyalty_points": 12345678901234567890123, "x": [1]}', '{"customer_id": "D", "city": true}']
    rows = spark.createDataFrame([(str(n + 8), datetime(2026, 1, 1), t) for n, t in enumerate(sent)], "kafka_offset string, ingest_timestamp timestamp, raw_payload string")
    results = []
    for name, ends in (("one", [99]), ("three", [9, 10, 99]), ("repeated", [8, 8, 11, 11, 99, 99])):
        job = TypedProfiles(spark, str(tmp_path / name))
        for end in ends:
            job.run(rows.where(F.col("kafka_offset").cast("int") <= end))
        results.append((sorted(map(tuple, job.silver().select("customer_id", "loyalty_points", "tax_code", "kafka_offset").collect())),
                        sorted(map(tuple, job.type_changes().collect())), sorted(r.kafka_offset for r in job.quarantine().collect())))
    points = [("bigint", "decimal(38,18)", "9"), ("decimal(38,18)", "string", "11")]
    assert results[0] == ([("A", "12345678901234567890123", None, "12"), ("B", "2.5", None, "9"), ("C", "1,200", None, "11")],
                          [("loyalty_points", *p) for p in points], ["10", "13"])
    assert results[1] == results[0] == results[2]
