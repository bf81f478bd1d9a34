"""Reference SQL (DuckDB) for the customer change-data jobs, over a view ``customer_cdc``."""

C1 = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
C2 = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
DAY_AFTER_C1 = "TIMESTAMPTZ '2026-04-02 00:00:00+00'"

VALID = "WITH v AS (SELECT DISTINCT * FROM customer_cdc WHERE upper(trim(cdc_op)) IN ('I', 'U', 'D'))"


def _state_at(cutoff: str) -> str:
    return f"""
SELECT customer_id, customer_name, address, credit_limit, cdc_timestamp AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, cdc_scn DESC) AS rn
  FROM v WHERE ingested_at <= {cutoff})
WHERE rn = 1 AND upper(trim(cdc_op)) <> 'D'"""


def _history(events: str) -> str:
    return f"""
SELECT customer_id, customer_name, address, credit_limit, cdc_timestamp AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT *, lead(cdc_timestamp) OVER (PARTITION BY customer_id ORDER BY cdc_timestamp, cdc_scn) AS valid_to
      FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, cdc_timestamp ORDER BY cdc_scn DESC) AS rn
            FROM {events}) WHERE rn = 1)
WHERE upper(trim(cdc_op)) <> 'D'"""


SCD1_CURRENT_STATE_SQL = VALID + _state_at(C2)
CDC_SYNC_BATCHES_SQL = SCD1_CURRENT_STATE_SQL
SCD2_HISTORY_SQL = VALID + _history("v")

APPLY_CDC_STRICT_SQL = VALID + f""",
tgt AS ({_state_at(C1)}),
bo AS (SELECT *, upper(trim(cdc_op)) AS o FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, cdc_scn DESC) AS rn
  FROM v WHERE ingested_at > {C1} AND ingested_at <= {DAY_AFTER_C1}) WHERE rn = 1)
SELECT t.* FROM tgt t LEFT JOIN bo ON t.customer_id = bo.customer_id WHERE bo.customer_id IS NULL OR bo.o = 'I'
UNION ALL
SELECT bo.customer_id, bo.customer_name, bo.address, bo.credit_limit, bo.cdc_timestamp
FROM bo JOIN tgt t ON t.customer_id = bo.customer_id WHERE bo.o = 'U'
UNION ALL
SELECT bo.customer_id, bo.customer_name, bo.address, bo.credit_limit, bo.cdc_timestamp
FROM bo WHERE bo.o = 'I' AND bo.customer_id NOT IN (SELECT customer_id FROM tgt)
"""

SOFT_DELETE_SYNC_SQL = VALID + f""",
tgt AS ({_state_at(C1)}),
b AS (SELECT * FROM v WHERE ingested_at > {C1}),
la AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, cdc_scn DESC) AS rn
                      FROM b) WHERE rn = 1),
lu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, cdc_scn DESC) AS rn
                      FROM b WHERE upper(trim(cdc_op)) IN ('I', 'U')) WHERE rn = 1)
SELECT t.customer_id,
       CASE WHEN lu.customer_id IS NOT NULL THEN lu.customer_name ELSE t.customer_name END AS customer_name,
       CASE WHEN lu.customer_id IS NOT NULL THEN lu.address ELSE t.address END AS address,
       CASE WHEN lu.customer_id IS NOT NULL THEN lu.credit_limit ELSE t.credit_limit END AS credit_limit,
       coalesce(upper(trim(la.cdc_op)) = 'D', false) AS is_deleted,
       CASE WHEN upper(trim(la.cdc_op)) = 'D' THEN la.cdc_timestamp END AS deleted_at
FROM tgt t LEFT JOIN la ON t.customer_id = la.customer_id LEFT JOIN lu ON t.customer_id = lu.customer_id
"""

ACTIVE_CUSTOMERS_VIEW_SQL = (
    "SELECT customer_id, customer_name, address, credit_limit FROM ("
    + SOFT_DELETE_SYNC_SQL
    + ") WHERE NOT is_deleted"
)

HARD_DELETE_SYNC_SQL = VALID + f""",
tgt AS ({_state_at(C1)})
SELECT * FROM tgt WHERE customer_id NOT IN (
  SELECT customer_id FROM v WHERE ingested_at > {C1} AND upper(trim(cdc_op)) = 'D')
"""

SCD2_LATE_REJECTS_SQL = VALID + f""",
h1 AS ({_history(f"(SELECT * FROM v WHERE ingested_at <= {C1})")}),
bounds AS (SELECT customer_id, valid_from AS b FROM h1
           UNION SELECT customer_id, valid_to FROM h1 WHERE valid_to IS NOT NULL),
nb AS (SELECT customer_id, max(b) AS newest FROM bounds GROUP BY customer_id),
w2 AS (SELECT * FROM v WHERE ingested_at > {C1} AND ingested_at <= {C2})
SELECT w2.* FROM w2 JOIN nb ON w2.customer_id = nb.customer_id
WHERE w2.cdc_timestamp < nb.newest
  AND NOT EXISTS (SELECT 1 FROM bounds x WHERE x.customer_id = w2.customer_id AND x.b = w2.cdc_timestamp)
"""

CUSTOMER_CHANGE_ACTIVITY_SQL = VALID + """
SELECT customer_id,
       sum(CASE WHEN upper(trim(cdc_op)) = 'I' THEN 1 ELSE 0 END)::BIGINT AS inserts,
       sum(CASE WHEN upper(trim(cdc_op)) = 'U' THEN 1 ELSE 0 END)::BIGINT AS updates,
       sum(CASE WHEN upper(trim(cdc_op)) = 'D' THEN 1 ELSE 0 END)::BIGINT AS deletes,
       max(cdc_timestamp) AS last_change_at
FROM v GROUP BY customer_id
"""

SCD2_WINDOWED_HISTORY_SQL = VALID + f""",
h1 AS ({_history(f"(SELECT * FROM v WHERE ingested_at <= {C1})")}),
nb AS (SELECT customer_id, max(greatest(valid_from, coalesce(valid_to, valid_from))) AS newest FROM h1 GROUP BY customer_id),
kept AS (SELECT v.* FROM v LEFT JOIN nb ON v.customer_id = nb.customer_id
         WHERE v.ingested_at <= {C1} OR (v.ingested_at <= {C2} AND (nb.newest IS NULL OR v.cdc_timestamp > nb.newest)))
""" + _history("kept")
