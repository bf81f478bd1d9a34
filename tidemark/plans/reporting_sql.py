"""Reference SQL for the silver, gold and report jobs, written for DuckDB.

Each constant states what one job returns, over views named after the raw
tables. Tests run them next to the Spark jobs and compare the results.
Survivors are chosen with ``row_number`` ordered newest first, NULL lowest.
"""

SILVER_CTES = """
silver_revenue AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(shipment_id)) AS shipment_id, upper(trim(customer_id)) AS customer_id,
           upper(trim(service_id)) AS service_id, upper(trim(origin_pos_id)) AS origin_pos_id,
           upper(trim(dest_pos_id)) AS dest_pos_id, revenue_amount, weight_kg, created_at, partition_ym,
           row_number() OVER (PARTITION BY upper(trim(shipment_id)) ORDER BY created_at DESC,
             revenue_amount DESC NULLS LAST, upper(trim(customer_id)) DESC NULLS LAST,
             upper(trim(service_id)) DESC NULLS LAST, upper(trim(origin_pos_id)) DESC NULLS LAST,
             upper(trim(dest_pos_id)) DESC NULLS LAST, weight_kg DESC NULLS LAST,
             partition_ym DESC NULLS LAST) AS rn
    FROM shipments WHERE shipment_id IS NOT NULL AND created_at IS NOT NULL) WHERE rn = 1),
silver_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(shipment_id)) AS shipment_id, upper(trim(delivery_pos_id)) AS delivery_pos_id,
           upper(trim(service_id)) AS service_id, delivery_fee, delivered_at, partition_ym,
           row_number() OVER (PARTITION BY upper(trim(shipment_id)) ORDER BY delivered_at DESC,
             delivery_fee DESC NULLS LAST, upper(trim(delivery_pos_id)) DESC NULLS LAST,
             upper(trim(service_id)) DESC NULLS LAST, partition_ym DESC NULLS LAST) AS rn
    FROM deliveries WHERE shipment_id IS NOT NULL AND delivered_at IS NOT NULL) WHERE rn = 1),
silver_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(customer_id)) AS customer_id, trim(customer_name) AS customer_name,
           upper(trim(customer_type)) AS customer_type,
           row_number() OVER (PARTITION BY upper(trim(customer_id)) ORDER BY trim(customer_name) DESC NULLS LAST,
             upper(trim(customer_type)) DESC NULLS LAST) AS rn
    FROM customer_accounts WHERE customer_id IS NOT NULL) WHERE rn = 1),
silver_services AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(service_id)) AS service_id, trim(service_name) AS service_name,
           trim(service_group) AS service_group,
           row_number() OVER (PARTITION BY upper(trim(service_id)) ORDER BY trim(service_name) DESC NULLS LAST,
             trim(service_group) DESC NULLS LAST) AS rn
    FROM parcel_services WHERE service_id IS NOT NULL) WHERE rn = 1),
silver_pos_locations AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(pos_id)) AS pos_id, trim(pos_name) AS pos_name, trim(province) AS province,
           trim(region) AS region,
           row_number() OVER (PARTITION BY upper(trim(pos_id)) ORDER BY trim(pos_name) DESC NULLS LAST,
             trim(province) DESC NULLS LAST, trim(region) DESC NULLS LAST) AS rn
    FROM post_offices WHERE pos_id IS NOT NULL) WHERE rn = 1),
dim_service AS (
  SELECT s.service_id, s.service_name, s.service_group,
         coalesce(l.service_category, 'Khac') AS service_category,
         CAST(coalesce(l.max_delivery_hours, 48) AS INTEGER) AS max_delivery_hours,
         CAST(coalesce(l.penalty_rate, 0.0) AS DOUBLE) AS penalty_rate
  FROM silver_services s LEFT JOIN service_sla l ON s.service_id = l.service_id),
fact_revenue AS (
  SELECT shipment_id, customer_id, service_id, origin_pos_id, dest_pos_id, revenue_amount, weight_kg,
         CAST(timezone('UTC', created_at) AS DATE) AS created_date
  FROM silver_revenue),
fact_delivery AS (
  SELECT shipment_id, delivery_pos_id, service_id, delivery_fee,
         CAST(timezone('UTC', delivered_at) AS DATE) AS delivered_date
  FROM silver_delivery),
p AS (
  SELECT r.*, CAST(coalesce(d.delivery_fee, 0) AS DECIMAL(18,2)) AS fee,
         r.revenue_amount - CAST(coalesce(d.delivery_fee, 0) AS DECIMAL(18,2)) AS profit
  FROM silver_revenue r LEFT JOIN silver_delivery d ON r.shipment_id = d.shipment_id)
"""

MEASURES = """
  count(*) AS shipments, sum(CASE WHEN profit < 0 THEN 1 ELSE 0 END) AS loss_shipments,
  CAST(sum(revenue_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(fee) AS DECIMAL(28,2)) AS cost,
  CAST(sum(profit) AS DECIMAL(28,2)) AS profit,
  CASE WHEN sum(revenue_amount) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(revenue_amount) AS DOUBLE) END AS margin
"""


def _with(body: str) -> str:
    return "WITH " + SILVER_CTES.strip() + "\n" + body.strip()


SILVER_REVENUE_SQL = _with("SELECT * FROM silver_revenue")
SILVER_DELIVERY_SQL = _with("SELECT * FROM silver_delivery")
SILVER_CUSTOMERS_SQL = _with("SELECT * FROM silver_customers")
SILVER_SERVICES_SQL = _with("SELECT * FROM silver_services")
SILVER_POS_LOCATIONS_SQL = _with("SELECT * FROM silver_pos_locations")
DIM_SERVICE_SLA_SQL = _with("SELECT * FROM dim_service")
FACT_REVENUE_FULL_SQL = _with("SELECT * FROM fact_revenue")
FACT_DELIVERY_FULL_SQL = _with("SELECT * FROM fact_delivery")

PROFITABILITY_MATRIX_SQL = _with(f"""
SELECT g.service_id, s.service_name, g.dest_pos_id, o.province, g.shipments, g.loss_shipments,
       g.revenue, g.cost, g.profit, g.margin
FROM (SELECT service_id, dest_pos_id, {MEASURES} FROM p GROUP BY service_id, dest_pos_id) g
LEFT JOIN silver_services s ON g.service_id = s.service_id
LEFT JOIN silver_pos_locations o ON g.dest_pos_id = o.pos_id
""")

PROFIT_LEAKAGE_ROUTES_SQL = _with(f"""
SELECT * FROM (SELECT origin_pos_id, dest_pos_id, service_id, {MEASURES}
               FROM p GROUP BY origin_pos_id, dest_pos_id, service_id)
WHERE margin < 0.05
""")

SEGMENT_PROFITABILITY_SQL = _with(f"""
SELECT p.service_id, c.customer_type, {MEASURES}
FROM p LEFT JOIN silver_customers c ON p.customer_id = c.customer_id
GROUP BY p.service_id, c.customer_type
""")

POS_DELIVERY_EFFICIENCY_SQL = _with("""
SELECT d.delivery_pos_id, o.pos_name, o.province, d.deliveries, d.total_fee,
       CASE WHEN d.fees > 0 THEN CAST(d.total_fee AS DOUBLE) / d.fees END AS fee_per_delivery
FROM (SELECT delivery_pos_id, count(*) AS deliveries, CAST(sum(delivery_fee) AS DECIMAL(28,2)) AS total_fee,
             count(delivery_fee) AS fees
      FROM silver_delivery GROUP BY delivery_pos_id) d
LEFT JOIN silver_pos_locations o ON d.delivery_pos_id = o.pos_id
""")

TOP_CUSTOMERS_BY_PROFIT_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY profit DESC NULLS LAST, customer_id ASC) AS INTEGER) AS rank,
       customer_id, shipments, revenue, profit
FROM (SELECT customer_id, count(*) AS shipments, CAST(sum(revenue_amount) AS DECIMAL(28,2)) AS revenue,
             CAST(sum(profit) AS DECIMAL(28,2)) AS profit
      FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY profit DESC NULLS LAST, customer_id ASC
LIMIT 10
""")

REVENUE_BY_SERVICE_SQL = _with("""
SELECT d.service_name, d.service_category, count(*) AS total_shipments,
       CAST(sum(f.revenue_amount) AS DECIMAL(28,2)) AS total_revenue_vnd,
       CAST(sum(CAST(f.weight_kg AS DECIMAL(24,6))) AS DOUBLE) / count(f.weight_kg) AS avg_weight_kg
FROM fact_revenue f JOIN dim_service d ON f.service_id = d.service_id
GROUP BY d.service_name, d.service_category
ORDER BY total_revenue_vnd DESC
""")

MONTHLY_REVENUE_BY_SERVICE_SQL = _with("""
SELECT strftime(f.created_date, '%Y-%m') AS month, d.service_name, d.service_category,
       count(*) AS total_shipments, CAST(sum(f.revenue_amount) AS DECIMAL(28,2)) AS total_revenue_vnd,
       CAST(sum(CAST(f.weight_kg AS DECIMAL(24,6))) AS DOUBLE) / count(f.weight_kg) AS avg_weight_kg
FROM fact_revenue f JOIN dim_service d ON f.service_id = d.service_id
GROUP BY 1, 2, 3
ORDER BY month, total_revenue_vnd DESC
""")

RATE_SHIPMENTS_SQL = _with("""
SELECT shipment_id, service_id, dest_pos_id, weight_kg, revenue_amount, rated_revenue,
       CAST(CASE WHEN dest_pos_id LIKE 'POS_HN%' THEN 10000 WHEN dest_pos_id LIKE 'POS_HCM%' THEN 12000
                 ELSE 15000 END AS DECIMAL(18,2)) AS rated_fee,
       CAST(revenue_amount - rated_revenue AS DECIMAL(18,2)) AS revenue_gap
FROM (SELECT *, CAST(round(CAST(CASE service_id WHEN 'SRV_EMS' THEN 30000 WHEN 'SRV_STD' THEN 20000
                                  ELSE 50000 END AS DOUBLE) + 5000.0 * weight_kg, 2) AS DECIMAL(18,2)) AS rated_revenue
      FROM silver_revenue)
""")

SLA_BREACH_PENALTIES_SQL = _with("""
SELECT shipment_id, service_id, delivery_hours, max_delivery_hours, penalty_amount FROM (
  SELECT r.shipment_id, r.service_id,
         (epoch_us(d.delivered_at) - epoch_us(r.created_at)) / 3600000000.0 AS delivery_hours,
         CAST(coalesce(s.max_delivery_hours, 48) AS INTEGER) AS max_delivery_hours,
         CAST(r.revenue_amount AS DOUBLE) * coalesce(s.penalty_rate, 0.0) AS penalty_amount
  FROM silver_revenue r JOIN silver_delivery d ON r.shipment_id = d.shipment_id
  LEFT JOIN dim_service s ON r.service_id = s.service_id)
WHERE delivery_hours > max_delivery_hours
""")

SKEWED_CUSTOMER_JOIN_SQL = _with("""
SELECT r.shipment_id, r.customer_id, c.customer_type, r.revenue_amount
FROM silver_revenue r JOIN silver_customers c ON r.customer_id = c.customer_id
""")

LATE_DELIVERY_BY_REGION_SQL = _with("""
SELECT o.region, x.month, count(*)::BIGINT AS deliveries,
       sum(CASE WHEN x.hours > x.max_h THEN 1 ELSE 0 END)::BIGINT AS late_deliveries,
       sum(CASE WHEN x.hours > x.max_h THEN 1 ELSE 0 END) / count(*) AS late_share
FROM (SELECT r.dest_pos_id, strftime(CAST(timezone('UTC', d.delivered_at) AS DATE), '%Y-%m') AS month,
             (epoch_us(d.delivered_at) - epoch_us(r.created_at)) / 3600000000.0 AS hours,
             coalesce(s.max_delivery_hours, 48) AS max_h
      FROM silver_revenue r JOIN silver_delivery d ON r.shipment_id = d.shipment_id
      LEFT JOIN dim_service s ON r.service_id = s.service_id) x
LEFT JOIN silver_pos_locations o ON x.dest_pos_id = o.pos_id
GROUP BY o.region, x.month
""")

SLA_COMPLIANCE_BY_SERVICE_SQL = _with("""
SELECT service_id, service_name, count(*)::BIGINT AS deliveries,
       sum(CASE WHEN late THEN 1 ELSE 0 END)::BIGINT AS breaches,
       sum(CASE WHEN late THEN 1 ELSE 0 END) / count(*) AS breach_rate,
       CAST(sum(CASE WHEN late THEN penalty END) AS DOUBLE) AS penalty_total
FROM (SELECT r.service_id, s.service_name,
             (epoch_us(d.delivered_at) - epoch_us(r.created_at)) / 3600000000.0 > coalesce(s.max_delivery_hours, 48) AS late,
             r.revenue_amount * CAST(coalesce(s.penalty_rate, 0.0) AS DECIMAL(12,6)) AS penalty
      FROM silver_revenue r JOIN silver_delivery d ON r.shipment_id = d.shipment_id
      LEFT JOIN dim_service s ON r.service_id = s.service_id)
GROUP BY service_id, service_name
""")
