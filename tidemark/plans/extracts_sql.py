"""Reference SQL (DuckDB) for the extract jobs, over a view ``customer_extracts``."""

CLEAN = """
WITH e AS (SELECT DISTINCT extract_date, upper(trim(customer_id)) AS customer_id, trim(customer_name) AS customer_name,
                  upper(trim(customer_type)) AS customer_type
           FROM customer_extracts WHERE customer_id IS NOT NULL),
d AS (SELECT extract_date, CAST(row_number() OVER (ORDER BY extract_date) - 1 AS BIGINT) AS k,
             CAST(extract_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts
      FROM (SELECT DISTINCT extract_date FROM e)),
n AS (SELECT e.customer_id, e.customer_name, e.customer_type, d.k FROM e JOIN d USING (extract_date))
"""

SNAPSHOT_DIFF_FEED_SQL = CLEAN + """,
ch AS (
  SELECT a.customer_id, a.customer_name, a.customer_type, 'insert' AS _change_type, a.k AS v
  FROM n a LEFT JOIN n b ON a.customer_id = b.customer_id AND b.k = a.k - 1 WHERE b.customer_id IS NULL
  UNION ALL
  SELECT b.customer_id, b.customer_name, b.customer_type, 'delete', b.k + 1
  FROM n b LEFT JOIN n a ON a.customer_id = b.customer_id AND a.k = b.k + 1
  WHERE a.customer_id IS NULL AND b.k + 1 <= (SELECT max(k) FROM d)
  UNION ALL
  SELECT b.customer_id, b.customer_name, b.customer_type, 'update_preimage', a.k
  FROM n a JOIN n b ON a.customer_id = b.customer_id AND b.k = a.k - 1
  WHERE a.customer_name IS DISTINCT FROM b.customer_name OR a.customer_type IS DISTINCT FROM b.customer_type
  UNION ALL
  SELECT a.customer_id, a.customer_name, a.customer_type, 'update_postimage', a.k
  FROM n a JOIN n b ON a.customer_id = b.customer_id AND b.k = a.k - 1
  WHERE a.customer_name IS DISTINCT FROM b.customer_name OR a.customer_type IS DISTINCT FROM b.customer_type)
SELECT ch.customer_id, ch.customer_name, ch.customer_type, ch._change_type, ch.v AS _commit_version,
       d.ts AS _commit_timestamp
FROM ch JOIN d ON d.k = ch.v
"""

CUSTOMER_SNAPSHOT_SCD2_SQL = CLEAN + """,
s AS (SELECT a.*, CASE WHEN b.customer_id IS NULL OR a.customer_name IS DISTINCT FROM b.customer_name
                            OR a.customer_type IS DISTINCT FROM b.customer_type THEN 1 ELSE 0 END AS st
      FROM n a LEFT JOIN n b ON a.customer_id = b.customer_id AND b.k = a.k - 1),
g AS (SELECT *, sum(st) OVER (PARTITION BY customer_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS vid FROM s),
sp AS (SELECT customer_id, vid, min(k) AS fk, max(k) AS lk, arg_min(customer_name, k) AS customer_name,
              arg_min(customer_type, k) AS customer_type FROM g GROUP BY customer_id, vid)
SELECT sp.customer_id, sp.customer_name, sp.customer_type, f.ts AS valid_from, t.ts AS valid_to,
       t.ts IS NULL AS is_current
FROM sp JOIN d f ON f.k = sp.fk LEFT JOIN d t ON t.k = sp.lk + 1
"""
