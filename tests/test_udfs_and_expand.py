"""UDF forms agree with native expressions; expansion and numbering are repeatable."""

from pyspark.sql import functions as F

from tidemark.functions.udfs import convert_currency_udf, label_udf
from tidemark.operators.enrich import CURRENCY_NAMES, VND_RATES, convert_currency, lookup_label
from tidemark.operators.expand import assign_ids, expand_counts
from tidemark.plans.orders import _orders
from tidemark.sources.tables import read_table
from tidemark.streaming.common import drain_to_memory, stream_table


def test_currency_udf_equals_native(spark, raw_odd):
    orders = _orders(spark, raw_odd).select("order_id", "ingested_at", "order_amount", "currency")
    native = convert_currency(orders, "order_amount", "currency")
    udf = convert_currency_udf(spark, orders, "order_amount", "currency", VND_RATES)
    assert native.exceptAll(udf).count() == 0 and udf.exceptAll(native).count() == 0


def test_label_udf_equals_native(spark, raw_odd):
    orders = _orders(spark, raw_odd).select("order_id", "currency")
    native = lookup_label(orders, "currency", CURRENCY_NAMES)
    udf = orders.withColumn("label", label_udf(spark, "currency", CURRENCY_NAMES))
    assert native.exceptAll(udf).count() == 0


def test_expand_counts_and_ids(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", None), ("d", -2)], "k string, n int")
    out = expand_counts(df, "n")
    assert sorted((r.k, r.pos) for r in out.collect()) == [("a", 0), ("a", 1), ("a", 2)]
    ids = assign_ids(out, ["k", "pos"], "SHP_", 16)
    assert sorted(r.id for r in ids.collect()) == ["SHP_0000000000000001", "SHP_0000000000000002", "SHP_0000000000000003"]


def test_drain_to_memory(spark, raw_small, tmp_path):
    drain_to_memory(stream_table(spark, raw_small, "tier_feed"), "tier_feed_drained", str(tmp_path / "ck"))
    assert spark.table("tier_feed_drained").count() == read_table(spark, raw_small, "tier_feed").count()


def test_stable_row_number_is_consecutive_across_slices(spark):
    from tidemark.operators.expand import stable_row_number

    df = spark.range(5000).select((F.col("id") * 37 % 5000).alias("k"))
    out = stable_row_number(df, ["k"], "n", partitions=7)
    assert [(r.k, r.n) for r in out.orderBy("k").collect()] == [(i, i + 1) for i in range(5000)]
