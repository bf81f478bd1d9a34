"""Reference SQL for the exposure history, run by the tests."""

TIER_EXPOSURE_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT _commit_version AS v FROM tier_feed),
images AS (
  SELECT customer_id, tier, credit_limit, _change_type, _commit_version AS v,
         lead(_commit_version) OVER (PARTITION BY customer_id ORDER BY _commit_version) AS next_v
  FROM tier_feed WHERE _change_type <> 'update_preimage'
)
SELECT versions.v AS _commit_version, tier, count(*) AS customers, coalesce(sum(credit_limit), 0)::DOUBLE AS total_credit_limit
FROM versions JOIN images ON images.v <= versions.v AND (next_v IS NULL OR next_v > versions.v)
WHERE _change_type <> 'delete' GROUP BY ALL
"""
