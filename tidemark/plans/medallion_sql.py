"""Reference SQL (DuckDB) for the refresh, the gold data tests and the look-back facts."""

from tidemark.plans.reporting_sql import FACT_DELIVERY_FULL_SQL, FACT_REVENUE_FULL_SQL, SILVER_CTES, SILVER_REVENUE_SQL

GOLD = "WITH " + SILVER_CTES.strip() + """,
dim_date AS (SELECT CAST(d AS DATE) AS date_id FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
dim_customer AS (SELECT * FROM silver_customers),
dim_pos_location AS (SELECT * FROM silver_pos_locations),
fact_delivery_remuneration AS (SELECT * FROM fact_delivery)
"""

BRONZE_TO_SILVER_SQL = SILVER_REVENUE_SQL
MEDALLION_REFRESH_SQL = FACT_REVENUE_FULL_SQL

REVENUE_WEIGHT_CHECK_SQL = GOLD + """
SELECT shipment_id, revenue_amount, weight_kg FROM fact_revenue WHERE revenue_amount < 0 OR weight_kg <= 0
"""

FEE_ABOVE_REVENUE_CHECK_SQL = GOLD + """
SELECT d.shipment_id, r.revenue_amount, d.delivery_fee, CAST(d.delivery_fee - r.revenue_amount AS DECIMAL(18,2)) AS loss_amount
FROM silver_delivery d JOIN silver_revenue r ON d.shipment_id = r.shipment_id WHERE d.delivery_fee > r.revenue_amount
"""

_NN = [
    ("dim_customer", "customer_id"), ("dim_service", "service_id"), ("dim_pos_location", "pos_id"),
    ("dim_date", "date_id"), ("fact_revenue", "shipment_id"), ("fact_revenue", "customer_id"),
    ("fact_revenue", "service_id"), ("fact_revenue", "revenue_amount"), ("fact_delivery_remuneration", "shipment_id"),
    ("fact_delivery_remuneration", "delivery_pos_id"), ("fact_delivery_remuneration", "delivery_fee"),
]
_UQ = [("dim_customer", "customer_id"), ("dim_service", "service_id"), ("dim_pos_location", "pos_id"),
       ("dim_date", "date_id")]

NOT_NULL_CHECK_SQL = GOLD + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM {t}"
    for t, c in _NN
)

UNIQUE_KEY_CHECK_SQL = GOLD + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({c} AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in _UQ
)

_REL = [
    ("fact_revenue", "customer_id", "dim_customer", "customer_id"),
    ("fact_revenue", "service_id", "dim_service", "service_id"),
    ("fact_revenue", "origin_pos_id", "dim_pos_location", "pos_id"),
    ("fact_revenue", "dest_pos_id", "dim_pos_location", "pos_id"),
    ("fact_delivery_remuneration", "delivery_pos_id", "dim_pos_location", "pos_id"),
    ("fact_delivery_remuneration", "shipment_id", "fact_revenue", "shipment_id"),
]

ORPHAN_KEY_CHECK_SQL = GOLD + "\nUNION ALL\n".join(
    f"SELECT '{ct}.{cc}' AS relation, {cc} AS key_value, count(*)::BIGINT AS child_rows FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in _REL
)

GOLD_DATA_TESTS_SQL = GOLD + "\nUNION ALL\n".join(
    [f"SELECT 'not_null_{t}_{c}' AS test_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS failures FROM {t}"
     for t, c in _NN]
    + [f"SELECT 'unique_{t}_{c}', (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} "
       f"HAVING count(*) > 1))::BIGINT" for t, c in _UQ]
    + ["SELECT 'assert_positive_revenue_and_weight', count(*)::BIGINT FROM fact_revenue "
       "WHERE revenue_amount < 0 OR weight_kg <= 0",
       "SELECT 'assert_delivery_fee_less_than_revenue', count(*)::BIGINT FROM silver_delivery d "
       "JOIN silver_revenue r ON d.shipment_id = r.shipment_id WHERE d.delivery_fee > r.revenue_amount"]
).replace("SELECT 'not_null_dim_customer_customer_id'", "SELECT * , CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (SELECT 'not_null_dim_customer_customer_id'", 1) + ")"


def _lookback(fact_sql: str, table: str, ts: str, date_col: str) -> str:
    early_sql = fact_sql.replace(f"FROM {table} WHERE", f"FROM (SELECT * FROM {table} WHERE {ts} < "
                                 f"TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE")
    return f"""
WITH load1 AS ({early_sql}),
full_fact AS ({fact_sql}),
bound AS (SELECT coalesce(max({date_col}) - INTERVAL 2 DAY, DATE '1900-01-01') AS b FROM load1),
recent AS (SELECT * FROM full_fact WHERE {date_col} >= (SELECT CAST(b AS DATE) FROM bound))
SELECT * FROM load1 WHERE shipment_id NOT IN (SELECT shipment_id FROM recent)
UNION ALL SELECT * FROM recent
"""


FACT_REVENUE_LOOKBACK_SQL = _lookback(FACT_REVENUE_FULL_SQL, "shipments", "created_at", "created_date")
FACT_DELIVERY_LOOKBACK_SQL = _lookback(FACT_DELIVERY_FULL_SQL, "deliveries", "delivered_at", "delivered_date")

GOLD_CASH_FLOW_REPORT_SQL = GOLD + """,
flows AS (
  SELECT strftime(created_date, '%Y-%m') AS month, dest_pos_id AS pos_id, service_id, 1 AS s, revenue_amount AS r, 0 AS d, NULL AS f
  FROM fact_revenue
  UNION ALL
  SELECT strftime(delivered_date, '%Y-%m'), delivery_pos_id, service_id, 0, NULL, 1, delivery_fee FROM fact_delivery_remuneration)
SELECT month, region, service_category, sum(s)::BIGINT AS shipments, coalesce(sum(r), 0)::DECIMAL(28,2) AS revenue,
       sum(d)::BIGINT AS deliveries, coalesce(sum(f), 0)::DECIMAL(28,2) AS fees,
       (coalesce(sum(r), 0) - coalesce(sum(f), 0))::DECIMAL(28,2) AS net_cash
FROM flows LEFT JOIN dim_pos_location USING (pos_id) LEFT JOIN dim_service USING (service_id)
GROUP BY ALL
"""
