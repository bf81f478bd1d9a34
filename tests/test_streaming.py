"""Streaming jobs over input that lands in several files: micro-batches, restarts and retries."""

import os

import pyarrow.parquet as pq
import pytest

from tidemark.plans import customers_sql, messages_sql
from tidemark.streaming.cdc import CdcStream
from tidemark.streaming.feed_audit import FeedAudit
from tidemark.streaming.profiles import ProfileIngest
from tests.oracle import assert_same_bag


def land_in_parts(src_dir: str, name: str, dest_dir: str, order_col: str, parts: int) -> list[str]:
    """Copy one raw table into ``parts`` files ordered by ``order_col``, as if it landed over time."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_col)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(dest_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture()
def landing(tmp_path):
    d = tmp_path / "landing"
    d.mkdir()
    return str(d)


def test_cdc_stream_in_micro_batches_equals_batch_state(spark, raw_small, landing, tmp_path):
    land_in_parts(raw_small, "customer_cdc", landing, "ingested_at", 4)
    job = CdcStream(spark, str(tmp_path / "ws"))
    job.run(landing, max_files=1)
    assert job.state.batch_ids() == [0, 1, 2, 3]
    assert_same_bag(job.current(), customers_sql.SCD1_CURRENT_STATE_SQL, raw_small)


def test_cdc_stream_restart_resumes_and_retry_changes_nothing(spark, raw_small, landing, tmp_path):
    paths = land_in_parts(raw_small, "customer_cdc", landing, "ingested_at", 4)
    hidden = [p + ".later" for p in paths[2:]]
    for p, h in zip(paths[2:], hidden):
        os.rename(p, h)
    job = CdcStream(spark, str(tmp_path / "ws"))
    job.run(landing, max_files=1)
    for p, h in zip(paths[2:], hidden):
        os.rename(h, p)
    job.run(landing, max_files=1)
    before = job.current().collect()
    last = job.state.batch_ids()[-1]
    replayed = spark.read.schema("customer_id string, customer_name string, address string, credit_limit double, "
                                 "cdc_timestamp timestamp, cdc_op string, cdc_scn bigint, ingested_at timestamp"
                                 ).parquet(paths[-1])
    job.apply_batch(replayed, last)
    assert sorted(map(tuple, job.current().collect())) == sorted(map(tuple, before))
    assert_same_bag(job.current(), customers_sql.SCD1_CURRENT_STATE_SQL, raw_small)


def test_feed_audit_is_exactly_once_across_restart_and_retry(spark, raw_small, landing, tmp_path):
    paths = land_in_parts(raw_small, "tier_feed", landing, "_commit_version", 3)
    job = FeedAudit(spark, str(tmp_path / "ws"), start=0)
    job.run(landing, max_files=1)
    job.run(landing, max_files=1)
    first_input = spark.read.schema(job.audit().schema).parquet(paths[0])
    job.write_batch(first_input, 0)
    assert_same_bag(job.audit(), "SELECT * FROM tier_feed", raw_small)


def test_feed_audit_from_a_later_version(spark, raw_small, landing, tmp_path):
    land_in_parts(raw_small, "tier_feed", landing, "_commit_version", 2)
    job = FeedAudit(spark, str(tmp_path / "ws"), start=10)
    job.run(landing)
    assert_same_bag(job.audit(), "SELECT * FROM tier_feed WHERE _commit_version >= 10", raw_small)


def test_profile_stream_matches_batch_ingest_and_quarantine(spark, raw_odd, landing, tmp_path):
    land_in_parts(raw_odd, "raw_messages", landing, "ingest_timestamp", 3)
    job = ProfileIngest(spark, str(tmp_path / "ws"))
    job.run(landing, max_files=1)
    assert_same_bag(job.current_silver(), messages_sql.PROFILE_DRIFT_INGEST_SQL, raw_odd)
    assert_same_bag(job.current_quarantine(), messages_sql.QUARANTINE_BAD_MESSAGES_SQL, raw_odd)


def test_cdc_stream_compaction_keeps_the_table(spark, raw_small, landing, tmp_path):
    paths = land_in_parts(raw_small, "customer_cdc", landing, "ingested_at", 4)
    hidden = [p + ".later" for p in paths[2:]]
    for p, h in zip(paths[2:], hidden):
        os.rename(p, h)
    job = CdcStream(spark, str(tmp_path / "ws"))
    job.run(landing, max_files=1)
    job.compact()
    for p, h in zip(paths[2:], hidden):
        os.rename(h, p)
    job.run(landing, max_files=1)
    assert_same_bag(job.current(), customers_sql.SCD1_CURRENT_STATE_SQL, raw_small)
    job.compact()
    assert_same_bag(job.current(), customers_sql.SCD1_CURRENT_STATE_SQL, raw_small)


def test_streams_compact_on_a_schedule(spark, raw_odd, landing, tmp_path):
    land_in_parts(raw_odd, "raw_messages", landing, "ingest_timestamp", 4)
    job = ProfileIngest(spark, str(tmp_path / "ws"), compact_every=2)
    job.run(landing, max_files=1)
    assert job.silver._ids("base", "upto") == [1, 3]
    assert_same_bag(job.current_silver(), messages_sql.PROFILE_DRIFT_INGEST_SQL, raw_odd)
    assert_same_bag(job.current_quarantine(), messages_sql.QUARANTINE_BAD_MESSAGES_SQL, raw_odd)
