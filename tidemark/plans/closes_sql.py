"""Reference SQL for the close report, run by the tests: the books of every close are made anew from the raw records."""

MONTHLY_CLOSE_RESTATEMENT_SQL = """
WITH closes AS (SELECT CAST(unnest(generate_series(DATE '2024-08-01', DATE '2026-10-01', INTERVAL 1 MONTH)) AS DATE) AS close_date),
books AS (
  SELECT close_date, strftime(timezone('UTC', created_at), '%Y-%m') AS booking_month, revenue_amount
  FROM closes JOIN shipments ON timezone('UTC', created_at) < close_date WHERE shipment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY close_date, upper(trim(shipment_id)) ORDER BY created_at DESC, revenue_amount DESC NULLS LAST) = 1
),
months AS (SELECT booking_month, min(close_date) AS since FROM books GROUP BY ALL),
report AS (
  SELECT c.close_date, m.booking_month, count(b.close_date) AS shipments, coalesce(sum(revenue_amount), 0) AS revenue
  FROM closes c JOIN months m ON c.close_date >= since LEFT JOIN books b ON b.close_date = c.close_date AND b.booking_month = m.booking_month GROUP BY ALL
)
SELECT *, revenue - lag(revenue) OVER (PARTITION BY booking_month ORDER BY close_date) AS restated FROM report
"""
