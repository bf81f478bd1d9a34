"""Operational steps of the jobs: pruned reads, lookup files, report files, reruns and the command line."""

import json
import os

from pyspark.sql import functions as F

from tidemark.__main__ import main
from tidemark.operators.changes import read_changes, read_stored_feed, store_feed
from tidemark.plans import medallion, medallion_sql, tier_feed, tier_feed_sql
from tidemark.plans.gold import dim_service
from tidemark.plans.silver import clean_services
from tidemark.sources.io import read_lookup, read_merged, write_append
from tidemark.sources.run_reports import flatten_run_results, read_run_reports
from tidemark.sources.tables import RAW_SCHEMAS, read_table
from tests.oracle import assert_same_bag


def test_feed_range_reads_only_requested_version_partitions(spark, raw_small, tmp_path):
    path = str(tmp_path / "feed")
    store_feed(read_table(spark, raw_small, "tier_feed"), path)
    df = read_changes(read_stored_feed(spark, path, RAW_SCHEMAS["tier_feed"]), 10, 20)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_commit_version" in plan
    assert_same_bag(df, tier_feed_sql.CHANGE_FEED_RANGE_SQL, raw_small)
    assert_same_bag(tier_feed.change_feed_range(spark, raw_small), tier_feed_sql.CHANGE_FEED_RANGE_SQL, raw_small)


def test_service_level_lookup_from_a_headed_utf8_csv(spark, raw_small, tmp_path):
    path = tmp_path / "service_sla.csv"
    # Made-up lookup rows; the categories carry Vietnamese letters on purpose.
    path.write_text("service_id,service_category,max_delivery_hours,penalty_rate\n"
                    "SRV_EMS,Chuyển phát nhanh,24,0.15\nSRV_STD,Tiêu Chuẩn,72,0.05\n", encoding="utf-8")
    sla = read_lookup(spark, str(path), RAW_SCHEMAS["service_sla"])
    dim = dim_service(clean_services(read_table(spark, raw_small, "parcel_services")), sla)
    got = {r.service_id: (r.service_category, r.max_delivery_hours) for r in dim.collect()}
    assert got["SRV_EMS"] == ("Chuyển phát nhanh", 24) and got["SRV_STD"] == ("Tiêu Chuẩn", 72)
    assert all(v == ("Khac", 48) for k, v in got.items() if k not in ("SRV_EMS", "SRV_STD"))


def test_run_reports_from_many_json_files_appended_to_a_widening_log(spark, tmp_path):
    folder = tmp_path / "reports"
    folder.mkdir()
    # Made-up run reports.
    reports = [
        {"metadata": {"invocation_id": "a", "generated_at": "2026-01-01T00:00:00Z"}, "args": {"full_refresh": True},
         "results": [{"unique_id": "model.x", "status": "success", "message": None, "execution_time": 1.5,
                      "adapter_response": {"rows_affected": 10}},
                     {"unique_id": None, "status": "error", "execution_time": None, "adapter_response": None}]},
        {"metadata": {"invocation_id": "b", "generated_at": "2026-01-02T00:00:00Z"}, "args": {}, "results": []},
    ]
    for i, r in enumerate(reports):
        (folder / f"run_{i}.json").write_text(json.dumps(r, indent=2))
    log = flatten_run_results(read_run_reports(spark, str(folder)))
    rows = sorted((r.invocation_id, r.load_type, r.unique_id, r.message, r.execution_time_seconds, r.rows_affected)
                  for r in log.collect())
    assert rows == [("a", "FULL", "", "", 0.0, 0), ("a", "FULL", "model.x", "", 1.5, 10)]
    dest = str(tmp_path / "run_log")
    write_append(log, dest)
    write_append(log.withColumn("target", F.lit("gold")), dest)
    merged = read_merged(spark, dest)
    assert "target" in merged.columns and merged.count() == 4 and merged.where("target IS NULL").count() == 2


def test_lookback_load_is_idempotent(spark, raw_small):
    first = medallion.fact_revenue_lookback(spark, raw_small)
    assert_same_bag(first, medallion_sql.FACT_REVENUE_LOOKBACK_SQL, raw_small)
    from tidemark.operators.incremental import upsert_partitions
    from tidemark.plans.gold import fact_revenue
    from tidemark.plans.silver import clean_revenue

    path = first.inputFiles()[0].split("/created_date=")[0]
    again = fact_revenue(clean_revenue(read_table(spark, raw_small, "shipments")))
    bound = first.agg(F.max("created_date")).first()[0]
    recent = again.where(F.col("created_date") >= F.date_sub(F.lit(bound), 2))
    before = sorted(map(tuple, first.collect()), key=str)
    upsert_partitions(spark, path, medallion.FACT_REVENUE_SCHEMA, recent, "shipment_id", "created_date",
                      path + "_staging_again")
    after = sorted(map(tuple, spark.read.schema(medallion.FACT_REVENUE_SCHEMA).parquet(path)
                       .select(*first.columns).collect()), key=str)
    assert before == after


def test_command_line_refresh_writes_every_layer(spark, raw_small, tmp_path):
    out = str(tmp_path / "refresh")
    assert main(["refresh", "--raw", raw_small, "--out", out]) == 0
    for sub in ["silver/revenue", "silver/delivery", "silver/customers", "gold/fact_revenue", "gold/dim_date",
                "data_tests"]:
        assert os.path.isdir(os.path.join(out, sub)), sub
    tests = spark.read.parquet(os.path.join(out, "data_tests"))
    assert tests.count() == 17


def test_window_bounds_and_topic_filters_reach_the_parquet_scan(spark, raw_small):
    from tidemark.functions.columns import utc
    from tidemark.operators.incremental import extract_window
    from tidemark.plans.messages import topic_messages

    window = extract_window(read_table(spark, raw_small, "customer_orders"), "ingested_at",
                            utc(2026, 3, 1), utc(2026, 3, 8))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = window._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThan(ingested_at," in plan
    assert "LessThanOrEqual(ingested_at," in plan
    landed = topic_messages(spark, raw_small, "customer_profile")
    assert "EqualTo(topic,customer_profile)" in landed._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_columns_they_need(spark, raw_small):
    from tidemark.plans import reporting

    plan = reporting.pos_delivery_efficiency(spark, raw_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    offices = [s for s in scans if "post_offices" in s]
    assert offices and all("region" in s for s in offices)
    audit = reporting.rate_shipments(spark, raw_small)._jdf.queryExecution().executedPlan().toString()
    assert "deliveries.parquet" not in audit


def test_valid_orders_come_with_counters_of_the_same_pass(spark, raw_small):
    from tidemark.plans import orders

    clean, obs = orders.valid_orders_and_counters(spark, raw_small)
    rows = clean.count()
    counters = obs.get
    audit = orders.audit_order_rules(spark, raw_small).first().asDict()
    assert counters["clean_rows"] == rows == audit["clean_rows"]
    assert {k: counters[k] for k in audit} == audit


def test_command_line_lists_and_runs_a_job(spark, raw_small, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "profitability_matrix" in listed and "scd2_history" in listed
    out = str(tmp_path / "services")
    assert main(["run", "silver_services", "--raw", raw_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 6
    assert main(["run", "no_such_job", "--raw", raw_small, "--out", out]) == 2
