"""Reference SQL for the order star with customer history, run by the tests."""

ORDER_HISTORY_STAR_SQL = """
WITH counted AS (
  SELECT *, lead(cdc_timestamp) OVER (PARTITION BY customer_id ORDER BY cdc_timestamp) AS valid_to FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, cdc_timestamp ORDER BY cdc_scn DESC) AS n
    FROM customer_cdc WHERE upper(trim(cdc_op)) IN ('I', 'U', 'D')) WHERE n = 1
),
orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_status DESC, order_amount DESC NULLS LAST,
                                 order_timestamp DESC, customer_id DESC NULLS LAST) AS n
    FROM customer_orders) WHERE n = 1
)
SELECT order_id, md5(CASE WHEN v.customer_id IS NULL THEN 'UNKNOWN' ELSE v.customer_id END) AS customer_dim_key,
       CAST(strftime(order_timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key, order_amount, order_status, order_timestamp,
       cdc_timestamp AS version_from, customer_name, address, credit_limit
FROM orders o LEFT JOIN counted v ON o.customer_id = v.customer_id AND upper(trim(cdc_op)) <> 'D'
  AND cdc_timestamp <= order_timestamp AND (valid_to IS NULL OR order_timestamp < valid_to)
"""
