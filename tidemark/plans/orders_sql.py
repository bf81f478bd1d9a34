"""Reference SQL (DuckDB) for the order jobs, over a view ``customer_orders``."""

SPLIT = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

COLS = ("order_id, customer_id, order_amount, currency, order_status, order_timestamp, ingested_at, "
        "contact_email, shipping_fee, pos_code")
ORDER_ALL = ("order_status DESC, order_amount DESC NULLS LAST, customer_id DESC NULLS LAST, currency DESC NULLS LAST, "
             "order_timestamp DESC, contact_email DESC NULLS LAST, shipping_fee DESC NULLS LAST, "
             "pos_code DESC NULLS LAST")


def _latest(where: str = "TRUE") -> str:
    return f"""SELECT {COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, {ORDER_ALL}) AS rn
  FROM customer_orders WHERE {where}) WHERE rn = 1"""


LATEST_ORDER_STATUS_SQL = _latest()

UPSERT_LATEST_ORDERS_SQL = f"""
WITH t AS ({_latest(f"ingested_at <= {SPLIT}")}), s AS ({_latest(f"ingested_at > {SPLIT}")})
SELECT * FROM t WHERE order_id NOT IN (SELECT order_id FROM s)
UNION ALL SELECT * FROM s
"""

GENERAL_MERGE_ORDERS_SQL = f"""
WITH t AS ({_latest(f"ingested_at <= {SPLIT}")}), s AS ({_latest(f"ingested_at > {SPLIT}")})
SELECT t.* FROM t LEFT JOIN s ON t.order_id = s.order_id
WHERE s.order_id IS NULL OR (coalesce(s.order_status <> 'CANCELLED', true) AND NOT coalesce(s.ingested_at > t.ingested_at, false))
UNION ALL
SELECT t.order_id, t.customer_id, t.order_amount, t.currency, s.order_status, t.order_timestamp, s.ingested_at,
       t.contact_email, t.shipping_fee, t.pos_code
FROM t JOIN s ON t.order_id = s.order_id
WHERE coalesce(s.order_status <> 'CANCELLED', true) AND coalesce(s.ingested_at > t.ingested_at, false)
UNION ALL
SELECT s.* FROM s WHERE s.order_id NOT IN (SELECT order_id FROM t) AND coalesce(s.order_status <> 'CANCELLED', false)
"""

INSERT_NEW_ORDERS_ONLY_SQL = f"""
WITH t AS ({_latest(f"ingested_at <= {SPLIT}")}),
s AS (SELECT {COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at ASC, order_status ASC,
    order_amount ASC NULLS FIRST, customer_id ASC NULLS FIRST, currency ASC NULLS FIRST, order_timestamp ASC,
    contact_email ASC NULLS FIRST, shipping_fee ASC NULLS FIRST, pos_code ASC NULLS FIRST) AS rn
  FROM customer_orders WHERE ingested_at > {SPLIT}) WHERE rn = 1)
SELECT * FROM t UNION ALL SELECT * FROM s WHERE order_id NOT IN (SELECT order_id FROM t)
"""

CANCEL_STALE_PENDING_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_amount, currency,
       CASE WHEN order_status = 'PENDING' AND ingested_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
            THEN 'CANCELLED' ELSE order_status END AS order_status,
       order_timestamp, ingested_at, contact_email,
       CASE WHEN order_status = 'PENDING' AND ingested_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
            THEN 0.0 ELSE shipping_fee END AS shipping_fee,
       pos_code
FROM ({_latest()})
"""

PURGE_CANCELLED_ORDERS_SQL = f"""
SELECT * FROM ({_latest()}) WHERE NOT coalesce(order_status = 'CANCELLED' AND shipping_fee <= 0, false)
"""

CONVERT_ORDER_CURRENCY_SQL = """
SELECT order_id, ingested_at, currency, order_amount,
       order_amount * CASE WHEN currency IS NULL THEN NULL WHEN currency = 'USD' THEN 25450.0 ELSE CASE currency WHEN 'USD' THEN 25450.0 WHEN 'EUR' THEN 27300.0 WHEN 'JPY' THEN 168.0
                                    WHEN 'GBP' THEN 32500.0 WHEN 'SGD' THEN 18900.0 WHEN 'VND' THEN 1.0
                                    ELSE 1.0 END END AS amount_vnd
FROM customer_orders
"""

CURRENCY_NAME_LOOKUP_SQL = """
SELECT order_id, ingested_at, currency,
       CASE currency WHEN 'VND' THEN 'Vietnamese dong' WHEN 'USD' THEN 'US dollar' WHEN 'EUR' THEN 'Euro'
                     WHEN 'JPY' THEN 'Japanese yen' WHEN 'GBP' THEN 'Pound sterling'
                     WHEN 'SGD' THEN 'Singapore dollar' ELSE 'Unknown' END AS currency_name
FROM customer_orders
"""

FLAG_BLOCKED_CUSTOMERS_SQL = """
WITH b AS (SELECT DISTINCT upper(trim(customer_id)) AS id FROM customer_accounts
           WHERE upper(trim(customer_id)) LIKE '%7')
SELECT o.order_id, o.ingested_at, o.customer_id, o.customer_id IN (SELECT id FROM b) AND o.customer_id IS NOT NULL AS is_blocked
FROM customer_orders o
"""

_BAD = """
  contact_email IS NULL OR NOT contains(contact_email, '@') AS e,
  shipping_fee IS NULL OR shipping_fee < 0 AS f,
  pos_code IS NULL OR trim(pos_code) = '' AS p
"""

AUDIT_ORDER_RULES_SQL = f"""
SELECT count(*) AS total_rows, sum(CASE WHEN e THEN 1 ELSE 0 END)::BIGINT AS bad_email,
       sum(CASE WHEN f THEN 1 ELSE 0 END)::BIGINT AS bad_fee, sum(CASE WHEN p THEN 1 ELSE 0 END)::BIGINT AS bad_pos,
       sum(CASE WHEN NOT (e OR f OR p) THEN 1 ELSE 0 END)::BIGINT AS clean_rows
FROM (SELECT {_BAD} FROM customer_orders)
"""

FILTER_VALID_ORDERS_SQL = f"""
SELECT {COLS} FROM (SELECT *, {_BAD} FROM customer_orders) WHERE NOT (e OR f OR p)
"""

EXTRACT_LOAD_WINDOW_SQL = """
SELECT * FROM customer_orders
WHERE ingested_at > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND ingested_at <= TIMESTAMPTZ '2026-03-08 00:00:00+00'
"""

ORDER_STATUS_DURATIONS_SQL = """
SELECT order_id, order_status, ingested_at AS entered_at, left_at,
       (epoch_us(left_at) - epoch_us(ingested_at)) / 3600000000.0 AS hours
FROM (SELECT *, lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS left_at
      FROM (SELECT order_id, ingested_at, max(order_status) AS order_status
            FROM customer_orders GROUP BY order_id, ingested_at))
"""
