"""Reference SQL (DuckDB) for the incremental order star and the run log."""

C1 = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
C2 = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"


def _dim_window(cond: str) -> str:
    return f"""SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, cdc_scn DESC,
    customer_name DESC NULLS LAST, address DESC NULLS LAST, credit_limit DESC NULLS LAST, cdc_op DESC,
    ingested_at DESC) AS rn
  FROM customer_cdc WHERE upper(trim(cdc_op)) IN ('I', 'U') AND {cond}) WHERE rn = 1"""


def _orders_window(cond: str) -> str:
    return f"""SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_status DESC,
    customer_id DESC NULLS LAST, order_amount DESC NULLS LAST, currency DESC NULLS LAST, order_timestamp DESC,
    contact_email DESC NULLS LAST, shipping_fee DESC NULLS LAST, pos_code DESC NULLS LAST) AS rn
  FROM customer_orders WHERE {cond}) WHERE rn = 1"""


STAR = f"""
WITH w1 AS ({_dim_window(f"ingested_at <= {C1}")}),
w2 AS ({_dim_window(f"ingested_at > {C1} AND ingested_at <= {C2}")}),
dim AS (SELECT * FROM w1 WHERE customer_id NOT IN (SELECT customer_id FROM w2) UNION ALL SELECT * FROM w2),
o1 AS ({_orders_window(f"ingested_at <= {C1}")}),
o2 AS ({_orders_window(f"ingested_at > {C1} AND ingested_at <= {C2}")}),
f1 AS (SELECT o1.*, CASE WHEN o1.customer_id IN (SELECT customer_id FROM w1) THEN md5(o1.customer_id)
                         ELSE md5('UNKNOWN') END AS customer_dim_key FROM o1),
f2 AS (SELECT o2.*, CASE WHEN o2.customer_id IN (SELECT customer_id FROM dim) THEN md5(o2.customer_id)
                         ELSE md5('UNKNOWN') END AS customer_dim_key FROM o2),
fact AS (SELECT * FROM f1 WHERE order_id NOT IN (SELECT order_id FROM f2) UNION ALL SELECT * FROM f2)
"""

CUSTOMER_DIMENSION_MD5_SQL = STAR + """
SELECT md5(customer_id) AS customer_dim_key, customer_id, customer_name, address, credit_limit,
       ingested_at AS effective_date
FROM dim
"""

INCREMENTAL_ORDER_STAR_SQL = STAR + """
SELECT order_id, customer_dim_key, CAST(strftime(timezone('UTC', order_timestamp), '%Y%m%d') AS INTEGER) AS date_key,
       order_amount, order_status, order_timestamp
FROM fact
"""

REPLAY_IDEMPOTENCE_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS row_text
WHERE false
"""

RUN_RESULTS_LOG_ROWS_SQL = """
SELECT metadata.invocation_id AS invocation_id, metadata.generated_at AS generated_at,
       CASE WHEN coalesce(args.full_refresh, false) THEN 'FULL' ELSE 'INCREMENTAL' END AS load_type,
       coalesce(r.unique_id, '') AS unique_id, coalesce(r.status, '') AS status, coalesce(r.message, '') AS message,
       coalesce(r.execution_time, 0.0) AS execution_time_seconds,
       CAST(coalesce(r.adapter_response.rows_affected, 0) AS BIGINT) AS rows_affected
FROM (SELECT metadata, args, unnest(results) AS r FROM run_reports)
"""
