"""Reference SQL for the erasure job, run by the tests."""

ERASE_DELETED_CUSTOMERS_SQL = r"""
WITH latest AS (
  SELECT upper(trim(customer_id)) AS id, upper(trim(cdc_op)) AS op,
         row_number() OVER (PARTITION BY upper(trim(customer_id)) ORDER BY cdc_timestamp DESC, cdc_scn DESC) AS n
  FROM customer_cdc WHERE upper(trim(cdc_op)) IN ('I', 'U', 'D')
),
gone AS (SELECT id FROM latest WHERE n = 1 AND op = 'D' AND id IS NOT NULL),
words AS (
  SELECT unnest(list_distinct(regexp_extract_all(upper(raw_payload), '[\p{L}\p{Nd}_]+'))) AS id FROM raw_messages
),
rows_of AS (
  SELECT upper(trim(customer_id)) AS id, 'customer_cdc' AS table_name FROM customer_cdc
  UNION ALL SELECT upper(trim(customer_id)), 'customer_accounts' FROM customer_accounts
  UNION ALL SELECT upper(trim(customer_id)), 'customer_extracts' FROM customer_extracts
  UNION ALL SELECT upper(trim(customer_id)), 'tier_feed' FROM tier_feed
  UNION ALL SELECT id, 'raw_messages' FROM words
  UNION ALL SELECT upper(trim(customer_id)), 'customer_orders' FROM customer_orders WHERE contact_email IS NOT NULL
)
SELECT id AS customer_id, table_name, count(*) AS rows_erased
FROM rows_of SEMI JOIN gone USING (id) GROUP BY ALL
"""
