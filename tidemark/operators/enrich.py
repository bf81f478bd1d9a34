"""Rating and enrichment: published tariffs, exchange rates, block lists and code lookups.

Lookups are expressed as native map or join expressions so they run inside
code generation; the Python UDF forms live in :mod:`tidemark.functions.udfs`
for comparison only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col_of, norm_code

# Published revenue tariff: base price per service in VND, 50,000 for any other
# service, plus 5,000 VND per kilogram.
BASE_RATES = {"SRV_EMS": 30000, "SRV_STD": 20000}
DEFAULT_BASE_RATE = 50000
RATE_PER_KG = 5000

# Delivery fee by destination office pattern (SQL LIKE, first match wins), else 15,000 VND.
FEE_PATTERNS = [("POS_HN%", 10000), ("POS_HCM%", 12000)]
DEFAULT_FEE = 15000

# Fixed exchange rates to VND by exact currency code; any other code uses 1.0.
VND_RATES = {"USD": 25450.0, "EUR": 27300.0, "JPY": 168.0, "GBP": 32500.0, "SGD": 18900.0, "VND": 1.0}
DEFAULT_VND_RATE = 1.0

# Display names of currency codes; any other code reads 'Unknown'.
CURRENCY_NAMES = {
    "VND": "Vietnamese dong",
    "USD": "US dollar",
    "EUR": "Euro",
    "JPY": "Japanese yen",
    "GBP": "Pound sterling",
    "SGD": "Singapore dollar",
}


def _map_lit(mapping: Mapping[str, object]) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def rate_revenue(df: DataFrame, service: str = "service_id", weight: str = "weight_kg",
                 base_rates: Mapping[str, int] = BASE_RATES, default: int = DEFAULT_BASE_RATE,
                 per_kg: int = RATE_PER_KG, name: str = "rated_revenue") -> DataFrame:
    """Expected revenue: base by service plus a per-kilogram rate, rounded half up to cents."""
    base = F.coalesce(F.try_element_at(_map_lit(base_rates), F.col(service)), F.lit(default))
    amount = F.round(base.cast("double") + F.lit(float(per_kg)) * F.col(weight), 2)
    return df.withColumn(name, amount.cast("decimal(18,2)"))


def rate_delivery_fee(df: DataFrame, dest: str = "dest_pos_id", patterns: Sequence[tuple[str, int]] = tuple(FEE_PATTERNS),
                      default: int = DEFAULT_FEE, name: str = "rated_fee") -> DataFrame:
    """Expected delivery fee: the first destination pattern that matches, else the default."""
    fee = F.lit(default)
    for pattern, amount in reversed(list(patterns)):
        fee = F.when(F.col(dest).like(pattern), F.lit(amount)).otherwise(fee)
    return df.withColumn(name, fee.cast("decimal(18,2)"))


def convert_currency(df: DataFrame, amount: str, currency: str, rates: Mapping[str, float] = VND_RATES,
                     default: float = DEFAULT_VND_RATE, name: str = "amount_vnd") -> DataFrame:
    """Amount times its rate; an unknown currency uses ``default``; NULL in gives NULL out."""
    rate = F.when(F.col(currency).isNotNull(),
                  F.coalesce(F.try_element_at(_map_lit(rates), F.col(currency)), F.lit(default)))
    return df.withColumn(name, F.col(amount) * rate)


def lookup_label(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = "Unknown",
                 name: str = "label") -> DataFrame:
    """Code to display name; any code outside the mapping, NULL included, gets ``default``."""
    label = F.coalesce(F.try_element_at(_map_lit(mapping), F.col(col)), F.lit(default))
    return df.withColumn(name, F.when(F.col(col).isNull(), F.lit(default)).otherwise(label))


def flag_blocklist(df: DataFrame, col: str, blocked: DataFrame, blocked_col: str | None = None,
                   name: str = "is_blocked") -> DataFrame:
    """Boolean membership in a block list; a NULL id gives false.

    The list is made distinct first, so repeated entries cannot multiply rows;
    the join is a left join that adaptive execution broadcasts when the list is small.
    """
    blocked_col = blocked_col or col
    ids = blocked.select(F.col(blocked_col).alias("_blocked_id")).where(F.col("_blocked_id").isNotNull()).distinct()
    joined = df.join(ids, F.col(col) == F.col("_blocked_id"), "left")
    return joined.withColumn(name, F.col("_blocked_id").isNotNull()).drop("_blocked_id")


def blocked_customers(accounts: DataFrame, suffix: str = "7") -> DataFrame:
    """Block list from the customer list: normalised ids whose last character is ``suffix``."""
    ids = norm_code("customer_id")
    return accounts.select(ids.alias("customer_id")).where(F.col("customer_id").endswith(suffix)).distinct()


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours between two timestamps as a double (negative when ``end`` is earlier)."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))).cast("double") / F.lit(3_600_000_000.0)
