"""Silver, gold and report jobs against their reference SQL on the sample and odd tables."""

import pytest

from tidemark.plans import reporting, reporting_sql
from tests.oracle import assert_same_bag

JOBS = [
    "silver_revenue", "silver_delivery", "silver_customers", "silver_services", "silver_pos_locations",
    "dim_service_sla", "fact_revenue_full", "fact_delivery_full", "profitability_matrix",
    "profit_leakage_routes", "segment_profitability", "pos_delivery_efficiency", "top_customers_by_profit",
    "revenue_by_service", "monthly_revenue_by_service", "rate_shipments", "sla_breach_penalties",
    "skewed_customer_join", "late_delivery_by_region", "sla_compliance_by_service",
]
ORDERED = {"top_customers_by_profit", "revenue_by_service", "monthly_revenue_by_service"}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, raw_small, name):
    df = getattr(reporting, name)(spark, raw_small)
    assert_same_bag(df, getattr(reporting_sql, name.upper() + "_SQL"), raw_small, ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["silver_revenue", "profitability_matrix", "segment_profitability", "skewed_customer_join"])
def test_job_matches_reference_sql_on_odd_rows(spark, raw_odd, name):
    df = getattr(reporting, name)(spark, raw_odd)
    assert_same_bag(df, getattr(reporting_sql, name.upper() + "_SQL"), raw_odd)


def test_flagship_totals_are_consistent(spark, raw_small):
    m = reporting.profitability_matrix(spark, raw_small)
    silver = reporting.silver_revenue(spark, raw_small)
    assert m.groupBy().sum("shipments").first()[0] == silver.count()
    assert m.where("shipments < loss_shipments").count() == 0
