"""Jobs give the same rows whatever the session time zone: dates and windows are computed in UTC."""

import pytest

from tidemark.plans import (
    customers, customers_sql, extracts, extracts_sql, messages, messages_sql, orders, orders_sql, reporting,
    reporting_sql, star, star_sql,
)
from tests.oracle import assert_same_bag

CASES = [
    (reporting.fact_revenue_full, reporting_sql.FACT_REVENUE_FULL_SQL),
    (reporting.monthly_revenue_by_service, reporting_sql.MONTHLY_REVENUE_BY_SERVICE_SQL),
    (customers.apply_cdc_strict, customers_sql.APPLY_CDC_STRICT_SQL),
    (messages.parse_cdc_messages, messages_sql.PARSE_CDC_MESSAGES_SQL),
    (orders.extract_load_window, orders_sql.EXTRACT_LOAD_WINDOW_SQL),
    (star.incremental_order_star, star_sql.INCREMENTAL_ORDER_STAR_SQL),
    (extracts.customer_snapshot_scd2, extracts_sql.CUSTOMER_SNAPSHOT_SCD2_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_the_session_time_zone(spark, raw_small, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        assert_same_bag(job(spark, raw_small), sql, raw_small)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
