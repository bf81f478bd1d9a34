"""Reference SQL (DuckDB) for the landed-message jobs, over a view ``raw_messages``."""

PROFILE = """
WITH m AS (SELECT kafka_offset, ingest_timestamp, raw_payload, TRY_CAST(raw_payload AS JSON) AS p
           FROM raw_messages WHERE topic = 'customer_profile'),
t AS (SELECT *, p IS NOT NULL AND json_type(p) = 'OBJECT' AND coalesce(json_type(p, '$.customer_id') = 'VARCHAR', false)
                AND coalesce(json_type(p, '$.customer_name'), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(json_type(p, '$.city'), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(json_type(p, '$.tax_code'), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(json_type(p, '$.loyalty_points'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AS ok
      FROM m),
valid AS (SELECT kafka_offset, ingest_timestamp, p ->> '$.customer_id' AS customer_id,
                 p ->> '$.customer_name' AS customer_name, p ->> '$.city' AS city, p ->> '$.tax_code' AS tax_code,
                 CAST(p ->> '$.loyalty_points' AS BIGINT) AS loyalty_points
          FROM t WHERE ok)
"""

PARSE_PROFILE_MESSAGES_SQL = PROFILE + "SELECT * FROM valid"

QUARANTINE_BAD_MESSAGES_SQL = PROFILE + """
SELECT kafka_offset, arg_min(raw_payload, ingest_timestamp) AS raw_payload, min(ingest_timestamp) AS ingest_timestamp
FROM t WHERE NOT ok GROUP BY kafka_offset
"""

PROFILE_DRIFT_INGEST_SQL = PROFILE + """,
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_offset ORDER BY ingest_timestamp) AS rn
                          FROM valid) WHERE rn = 1)
SELECT customer_id, customer_name, city, tax_code, loyalty_points, kafka_offset, ingest_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY CAST(kafka_offset AS DECIMAL(38,0)) DESC) AS r2
  FROM firsts) WHERE r2 = 1
"""

PROFILE_SERVING_DEFAULTS_SQL = (
    "SELECT customer_id, customer_name, coalesce(city, 'Chưa cập nhật') AS city, "
    "coalesce(tax_code, 'Không có') AS tax_code, coalesce(loyalty_points, 0)::BIGINT AS loyalty_points FROM ("
    + PROFILE_DRIFT_INGEST_SQL
    + ")"
)

CDC = """
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_offset ORDER BY ingest_timestamp, raw_payload) AS rn
                          FROM raw_messages WHERE topic = 'customer_cdc') WHERE rn = 1),
j AS (SELECT kafka_offset, TRY_CAST(raw_payload AS JSON) AS p FROM m),
e AS (SELECT kafka_offset, p,
             (json_type(p, '$.ts_ms') IS NOT NULL OR json_type(p, '$.after') IS NOT NULL
              OR json_type(p, '$.before') IS NOT NULL) AS env
      FROM j WHERE p IS NOT NULL AND json_type(p) = 'OBJECT'),
i AS (SELECT kafka_offset, p, env,
             CASE WHEN NOT env THEN p
                  WHEN coalesce(json_type(p, '$.after'), 'NULL') = 'NULL' THEN p -> '$.before'
                  ELSE p -> '$.after' END AS img
      FROM e),
ev AS (SELECT kafka_offset, lower(p ->> '$.op') AS op, img ->> '$.customer_id' AS customer_id,
              img ->> '$.customer_name' AS customer_name, img ->> '$.address' AS address,
              TRY_CAST(img ->> '$.credit_limit' AS DOUBLE) AS credit_limit,
              CASE WHEN env THEN (epoch_ms(TRY_CAST(p ->> '$.ts_ms' AS BIGINT)) AT TIME ZONE 'UTC')
                   ELSE (try_strptime(p ->> '$.cdc_time', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC') END AS cdc_timestamp
       FROM i)
"""

PARSE_CDC_MESSAGES_SQL = CDC + "SELECT * FROM ev WHERE customer_id IS NOT NULL AND cdc_timestamp IS NOT NULL"

CDC_MESSAGES_SOFT_DELETE_SQL = CDC + """,
x AS (SELECT *, CAST(kafka_offset AS DECIMAL(38,0)) AS o FROM ev WHERE customer_id IS NOT NULL AND cdc_timestamp IS NOT NULL),
tl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, o DESC) AS rn
                      FROM x WHERE cdc_timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00') WHERE rn = 1 AND coalesce(op, '') <> 'd'),
b AS (SELECT * FROM x WHERE cdc_timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
la AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, o DESC) AS rn
                      FROM b) WHERE rn = 1),
lu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, o DESC) AS rn
                      FROM b WHERE upper(trim(op)) IN ('I', 'U')) WHERE rn = 1)
SELECT t.customer_id,
       CASE WHEN lu.customer_id IS NOT NULL THEN lu.customer_name ELSE t.customer_name END AS customer_name,
       CASE WHEN lu.customer_id IS NOT NULL THEN lu.address ELSE t.address END AS address,
       CASE WHEN lu.customer_id IS NOT NULL THEN lu.credit_limit ELSE t.credit_limit END AS credit_limit,
       coalesce(upper(trim(la.op)) = 'D', false) AS is_deleted,
       CASE WHEN upper(trim(la.op)) = 'D' THEN la.cdc_timestamp END AS deleted_at
FROM tl t LEFT JOIN la ON t.customer_id = la.customer_id LEFT JOIN lu ON t.customer_id = lu.customer_id
"""

CDC_MESSAGES_HARD_DELETE_SQL = CDC + """,
x AS (SELECT *, CAST(kafka_offset AS DECIMAL(38,0)) AS o FROM ev WHERE customer_id IS NOT NULL AND cdc_timestamp IS NOT NULL),
tl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, o DESC) AS rn
                      FROM x WHERE cdc_timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00') WHERE rn = 1 AND coalesce(op, '') <> 'd')
SELECT customer_id, customer_name, address, credit_limit FROM tl
WHERE customer_id NOT IN (SELECT customer_id FROM x WHERE cdc_timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
                          AND upper(trim(op)) = 'D')
"""
