"""Python UDF forms of the lookups, for comparison with the native expressions.

The native forms (``convert_currency``, ``lookup_label``
in :mod:`tidemark.operators.enrich`) stay inside code generation and should
be preferred. These are vectorised pandas UDFs over a broadcast variable, so
the lookup data is shipped once per executor rather than once per task, and
rows cross into Python in Arrow batches rather than one at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def broadcast_lookup(spark: SparkSession, mapping: Mapping, default=None, return_type: str = "double"):
    """A pandas UDF mapping codes through a broadcast dictionary; NULL codes give NULL.

    Returns (udf, broadcast); call ``broadcast.unpersist()`` when done.
    """
    bc = spark.sparkContext.broadcast(dict(mapping))

    @pandas_udf(return_type)
    def lookup(codes: pd.Series) -> pd.Series:
        table = bc.value
        return codes.map(lambda c: None if c is None else table.get(c, default))

    return lookup, bc


def convert_currency_udf(spark: SparkSession, df: DataFrame, amount: str, currency: str,
                         rates: Mapping[str, float], default: float = 1.0, name: str = "amount_vnd") -> DataFrame:
    """Amount times its rate through a broadcast dictionary (UDF form of ``convert_currency``)."""
    rate, _ = broadcast_lookup(spark, rates, default, "double")
    return df.withColumn(name, F.col(amount) * rate(F.col(currency)))


def label_udf(spark: SparkSession, col: str | Column, mapping: Mapping[str, str], default: str = "Unknown") -> Column:
    """Code to name through a broadcast dictionary; misses and NULL give ``default``."""
    lookup, _ = broadcast_lookup(spark, mapping, default, "string")
    return F.coalesce(lookup(F.col(col) if isinstance(col, str) else col), F.lit(default))
