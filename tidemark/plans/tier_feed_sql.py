"""Reference SQL (DuckDB) for the tier change-feed jobs, over a view ``tier_feed``."""

ROW = "customer_id, customer_name, tier, city, credit_limit, created_at"


def _as_of(cond: str) -> str:
    return f"""SELECT {ROW} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC) AS rn
  FROM tier_feed WHERE _change_type <> 'update_preimage' AND {cond}) WHERE rn = 1 AND _change_type <> 'delete'"""


CHANGE_FEED_RANGE_SQL = "SELECT * FROM tier_feed WHERE _commit_version BETWEEN 10 AND 20"

UPDATE_AUDIT_PAIRS_SQL = """
SELECT a.customer_id, a._commit_version, b._commit_timestamp, a.tier AS tier_before, b.tier AS tier_after,
       a.city AS city_before, b.city AS city_after, a.credit_limit AS credit_limit_before,
       b.credit_limit AS credit_limit_after
FROM tier_feed a JOIN tier_feed b ON a.customer_id = b.customer_id AND a._commit_version = b._commit_version
WHERE a._change_type = 'update_preimage' AND b._change_type = 'update_postimage'
"""

TABLE_AS_OF_VERSION_SQL = _as_of("_commit_version <= 20")

TABLE_AS_OF_TIME_SQL = _as_of(
    "_commit_version <= (SELECT max(_commit_version) FROM tier_feed "
    "WHERE _commit_timestamp <= TIMESTAMPTZ '2026-02-04 12:00:00+00')"
)

CHANGE_HISTORY_SUMMARY_SQL = """
SELECT _commit_version, max(_commit_timestamp) AS _commit_timestamp,
       sum(CASE WHEN _change_type = 'insert' THEN 1 ELSE 0 END)::BIGINT AS rows_inserted,
       sum(CASE WHEN _change_type = 'update_postimage' THEN 1 ELSE 0 END)::BIGINT AS rows_updated,
       sum(CASE WHEN _change_type = 'delete' THEN 1 ELSE 0 END)::BIGINT AS rows_deleted
FROM tier_feed GROUP BY _commit_version
"""

FEED_TO_SCD2_SQL = """
SELECT customer_id, customer_name, tier, city, credit_limit, _commit_timestamp AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT *, lead(_commit_timestamp) OVER (PARTITION BY customer_id ORDER BY _commit_version) AS valid_to
      FROM tier_feed WHERE _change_type <> 'update_preimage')
WHERE _change_type <> 'delete'
"""

EXPIRE_FEED_HISTORY_SQL = f"""
SELECT {ROW}, 'insert' AS _change_type, CAST(24 AS BIGINT) AS _commit_version,
       (SELECT max(_commit_timestamp) FROM tier_feed WHERE _commit_version <= 24) AS _commit_timestamp
FROM ({_as_of("_commit_version <= 24")})
UNION ALL
SELECT * FROM tier_feed WHERE _commit_version > 24
"""

STREAM_FEED_AUDIT_SQL = "SELECT * FROM tier_feed WHERE _commit_version >= 0"
