"""Reference SQL for the history on two time axes, run by the tests: the whole history is derived anew for every time of arrival."""

BITEMPORAL_CUSTOMER_HISTORY_SQL = """
WITH events AS (SELECT * FROM customer_cdc WHERE upper(trim(cdc_op)) IN ('I', 'U', 'D')),
arrivals AS (
  SELECT customer_id, k, row_number() OVER w AS n, lead(k) OVER w AS next_k
  FROM (SELECT DISTINCT customer_id, ingested_at AS k FROM events) WINDOW w AS (PARTITION BY customer_id ORDER BY k)
),
counted AS (
  SELECT e.*, n, k, next_k, row_number() OVER (PARTITION BY customer_id, n, cdc_timestamp ORDER BY cdc_scn DESC) AS place
  FROM events e JOIN arrivals a USING (customer_id) WHERE ingested_at <= k
),
versions AS (
  SELECT *, lead(cdc_timestamp) OVER (PARTITION BY customer_id, n ORDER BY cdc_timestamp) AS valid_to FROM counted WHERE place = 1
),
spans AS (
  SELECT *, n - row_number() OVER (PARTITION BY customer_id, cdc_timestamp, customer_name, address, credit_limit, valid_to ORDER BY n) AS span
  FROM versions WHERE upper(trim(cdc_op)) <> 'D'
)
SELECT customer_id, customer_name, address, credit_limit, cdc_timestamp AS valid_from, valid_to, min(k) AS known_from, max_by(coalesce(next_k, 'infinity'), n) AS known_to
FROM spans GROUP BY customer_id, customer_name, address, credit_limit, cdc_timestamp, valid_to, span
"""
BITEMPORAL_CUSTOMER_HISTORY_SQL = f"SELECT * REPLACE (nullif(known_to, 'infinity') AS known_to) FROM ({BITEMPORAL_CUSTOMER_HISTORY_SQL})"
