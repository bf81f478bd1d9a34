"""Reference SQL (DuckDB) for the layout jobs whose rows are fixed."""

from tidemark.plans.reporting_sql import FACT_REVENUE_FULL_SQL, SILVER_REVENUE_SQL

HOLIDAY_PRUNED_REVENUE_SQL = f"""
SELECT created_date, count(*)::BIGINT AS shipments, CAST(sum(revenue_amount) AS DECIMAL(28,2)) AS revenue
FROM ({FACT_REVENUE_FULL_SQL})
WHERE created_date IN (DATE '2025-01-01', DATE '2025-04-30', DATE '2025-05-01', DATE '2025-09-02',
                       DATE '2026-01-01', DATE '2026-04-30', DATE '2026-05-01')
GROUP BY created_date
"""

ZORDER_CLUSTER_SHIPMENTS_SQL = FACT_REVENUE_FULL_SQL
COMPACTED_SILVER_REVENUE_SQL = SILVER_REVENUE_SQL
