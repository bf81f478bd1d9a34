"""Change-data, order, change-feed and extract jobs against their reference SQL."""

import importlib

import pytest

from tests.oracle import assert_same_bag

JOBS = {
    "customers": ["scd1_current_state", "scd2_history", "apply_cdc_strict", "cdc_sync_batches", "soft_delete_sync",
                  "hard_delete_sync", "active_customers_view", "scd2_late_rejects", "scd2_windowed_history", "customer_change_activity"],
    "orders": ["latest_order_status", "general_merge_orders", "upsert_latest_orders", "insert_new_orders_only",
               "cancel_stale_pending_orders", "purge_cancelled_orders", "convert_order_currency",
               "currency_name_lookup", "flag_blocked_customers", "audit_order_rules", "filter_valid_orders",
               "extract_load_window", "order_status_durations"],
    "tier_feed": ["change_feed_range", "update_audit_pairs", "table_as_of_version", "table_as_of_time",
                  "change_history_summary", "feed_to_scd2", "expire_feed_history"],
    "erasure": ["erase_deleted_customers"],
    "exposure": ["tier_exposure_history"],
    "daily": ["daily_gold_build"],
    "closes": ["monthly_close_restatement"],
    "trends": ["office_backlog_daily", "customer_cohort_profit"],
    "profile_types": ["profile_type_drift_ingest"],
    "order_history": ["order_history_star"],
    "known_history": ["bitemporal_customer_history"],
    "extracts": ["snapshot_diff_feed", "customer_snapshot_scd2"],
    "medallion": ["bronze_to_silver", "medallion_refresh", "gold_data_tests", "not_null_check", "unique_key_check",
                  "orphan_key_check", "revenue_weight_check", "fee_above_revenue_check", "fact_revenue_lookback",
                  "fact_delivery_lookback", "gold_cash_flow_report"],
    "messages": ["parse_profile_messages", "quarantine_bad_messages", "profile_drift_ingest",
                 "profile_serving_defaults", "parse_cdc_messages", "cdc_messages_soft_delete", "cdc_messages_hard_delete"],
}
CASES = [(m, n) for m, names in JOBS.items() for n in names]


@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_reference_sql(spark, raw_small, module, name):
    jobs = importlib.import_module(f"tidemark.plans.{module}")
    sql = importlib.import_module(f"tidemark.plans.{module}_sql")
    assert_same_bag(getattr(jobs, name)(spark, raw_small), getattr(sql, name.upper() + "_SQL"), raw_small)


@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, raw_odd, module, name):
    jobs = importlib.import_module(f"tidemark.plans.{module}")
    sql = importlib.import_module(f"tidemark.plans.{module}_sql")
    assert_same_bag(getattr(jobs, name)(spark, raw_odd), getattr(sql, name.upper() + "_SQL"), raw_odd)
