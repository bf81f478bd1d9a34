"""Reference SQL for the daily build, run by the tests: what the log of three runs must say."""

from tidemark.plans.reporting_sql import SILVER_CTES

_RUNS = ["2026-03-31 22:00:00+00", "2026-04-01 22:00:00+00", "2026-04-02 22:00:00+00"]
_TABLES = ["dim_customer", "dim_pos_location", "dim_service", "dim_date"]


def _fact(table: str, fact: str, raw: str, ts: str, day: str, before: str | None) -> str:
    """Runs after the first reload what is dated from two days before the fact's newest date on."""
    newest = f"(SELECT max(CAST({ts} AT TIME ZONE 'UTC' AS DATE)) - 2 FROM main.{raw} WHERE shipment_id IS NOT NULL AND {ts} <= TIMESTAMPTZ '{before}')"
    loaded = f"count(*) FILTER (WHERE {day} >= {newest})" if before else "count(*)"
    return f"SELECT '{table}' AS table_name, {loaded} AS rows_affected, count(*) AS total_rows FROM {fact}"


def _run(start: str, before: str | None) -> str:
    parts = [f"SELECT '{t}' AS table_name, count(*) AS rows_affected, count(*) AS total_rows FROM {t}" for t in _TABLES]
    parts.append(_fact("fact_revenue", "fact_revenue", "shipments", "created_at", "created_date", before))
    parts.append(_fact("fact_delivery_remuneration", "fact_delivery", "deliveries", "delivered_at", "delivered_date", before))
    return f"""SELECT TIMESTAMPTZ '{start}' AS run_start, * FROM (
WITH shipments AS (SELECT * FROM main.shipments WHERE created_at <= TIMESTAMPTZ '{start}'),
deliveries AS (SELECT * FROM main.deliveries WHERE delivered_at <= TIMESTAMPTZ '{start}'),
{SILVER_CTES.strip()},
dim_customer AS (SELECT * FROM silver_customers), dim_pos_location AS (SELECT * FROM silver_pos_locations),
dim_date AS (SELECT unnest(generate_series(date_trunc('year', min(created_at)), date_trunc('year', max(created_at)) + INTERVAL 1 YEAR - INTERVAL 1 DAY, INTERVAL 1 DAY)) FROM shipments)
{" UNION ALL ".join(parts)})"""


DAILY_GOLD_BUILD_SQL = "\nUNION ALL\n".join(_run(start, before) for start, before in zip(_RUNS, [None, *_RUNS]))
