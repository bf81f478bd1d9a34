"""Reference SQL for the reports over time, run by the tests. Each day is counted anew, without running totals."""

from tidemark.plans.reporting_sql import SILVER_CTES

OFFICE_BACKLOG_DAILY_SQL = f"""
WITH {SILVER_CTES.strip()},
parcels AS (
  SELECT dest_pos_id, r.created_at, coalesce(max_delivery_hours, 48) AS hours, CAST(timezone('UTC', r.created_at) AS DATE) AS booked,
         CASE WHEN d.shipment_id IS NOT NULL THEN greatest(CAST(timezone('UTC', d.delivered_at) AS DATE), CAST(timezone('UTC', r.created_at) AS DATE)) END AS delivered
  FROM silver_revenue r LEFT JOIN silver_delivery d ON r.shipment_id = d.shipment_id LEFT JOIN dim_service s ON r.service_id = s.service_id
),
days AS (SELECT dest_pos_id, booked AS day FROM parcels UNION SELECT dest_pos_id, delivered FROM parcels WHERE delivered IS NOT NULL)
SELECT d.dest_pos_id, day, count(*) FILTER (WHERE booked = day) AS booked, count(*) FILTER (WHERE delivered = day) AS delivered,
       count(*) FILTER (WHERE delivered IS NULL OR delivered > day) AS open_shipments,
       count(*) FILTER (WHERE (delivered IS NULL OR delivered > day)
                        AND epoch_us(CAST(day + 1 AS TIMESTAMP)) - epoch_us(p.created_at) > hours * 3600000000) AS overdue_shipments
FROM days d JOIN parcels p ON d.dest_pos_id IS NOT DISTINCT FROM p.dest_pos_id AND booked <= day GROUP BY d.dest_pos_id, day
"""

CUSTOMER_COHORT_PROFIT_SQL = f"""
WITH {SILVER_CTES.strip()},
rows AS (
  SELECT r.*, r.revenue_amount - coalesce(d.delivery_fee, 0) AS profit, date_trunc('month', timezone('UTC', r.created_at)) AS month
  FROM silver_revenue r LEFT JOIN silver_delivery d ON r.shipment_id = d.shipment_id WHERE r.customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, month AS first_month, service_id AS first_service_id FROM rows
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at, shipment_id) = 1),
cohorts AS (SELECT first_month, first_service_id, count(*) AS cohort_customers FROM firsts GROUP BY ALL),
months AS (
  SELECT first_month, first_service_id, month, count(DISTINCT customer_id) AS active_customers, count(*) AS shipments,
         coalesce(sum(revenue_amount), 0) AS revenue, coalesce(sum(profit), 0) AS profit
  FROM rows JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT strftime(m.first_month, '%Y-%m') AS cohort_month, m.first_service_id, date_diff('month', m.first_month, m.month)::INTEGER AS months_since,
       cohort_customers, active_customers, shipments, revenue, profit,
       sum(profit) OVER (PARTITION BY m.first_month, m.first_service_id ORDER BY m.month) AS cumulative_profit
FROM months m JOIN cohorts c ON m.first_month = c.first_month AND m.first_service_id IS NOT DISTINCT FROM c.first_service_id
"""
