"""Reference SQL for the profile ingest with changing types, run by the tests."""

_FIELDS = ["customer_name", "city", "tax_code", "loyalty_points"]
_TYPED = " AND ".join(f"coalesce(json_type(p, '$.{f}'), 'NULL') IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')" for f in _FIELDS)

PROFILE_TYPE_DRIFT_INGEST_SQL = f"""
WITH landed AS (
  SELECT kafka_offset, min(ingest_timestamp) AS ingest_timestamp, arg_min(raw_payload, (ingest_timestamp, raw_payload)) AS raw_payload
  FROM raw_messages WHERE topic = 'customer_profile' GROUP BY kafka_offset
),
parsed AS (SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS p FROM landed),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY p->>'$.customer_id' ORDER BY kafka_offset::HUGEINT DESC) AS n FROM parsed
  WHERE json_type(p) = 'OBJECT' AND json_type(p, '$.customer_id') = 'VARCHAR' AND {_TYPED}
)
SELECT p->>'$.customer_id' AS customer_id, {", ".join(f"p->>'$.{f}' AS {f}" for f in _FIELDS)}, kafka_offset, ingest_timestamp
FROM valid WHERE n = 1
"""
