"""Join helpers: residual conditions, size-checked broadcasts, scalar filters, semi/anti filters."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.joins import (
    bounded_broadcast,
    broadcast_join,
    filter_by_scalar,
    heavy_keys,
    join_with_residual,
    left_lookup,
    match_keys,
    salted_join,
    sort_merge_join,
)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_with_residual_keeps_only_rows_meeting_the_inequality(spark):
    fees = spark.createDataFrame([("s1", 5), ("s2", 15), ("s3", None)], "shipment_id string, fee int")
    revenue = spark.createDataFrame([("s1", 10), ("s2", 10), ("s3", 10)], "shipment_id string, amount int")
    out = join_with_residual(fees, revenue, ["shipment_id"], F.col("a.fee") > F.col("b.amount"))
    assert [r[0] for r in out.select("a.shipment_id").collect()] == ["s2"]


def test_bounded_broadcast_hints_only_small_sides(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(1000).select((F.col("id") % 10).alias("k"), "id")
        dim = spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
        small = broadcast_join(fact, dim, ["k"], max_rows=100)
        assert "BroadcastHashJoin" in _plan(small) and small.count() == 1000
        big = fact.join(bounded_broadcast(dim, max_rows=5), "k")
        assert "BroadcastHashJoin" not in _plan(big) and big.count() == 1000
        forced = sort_merge_join(fact, dim, ["k"])
        assert "SortMergeJoin" in _plan(forced)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    with pytest.raises(ValueError):
        broadcast_join(fact, dim, ["k"], how="full_outer")


def test_left_lookup_defaults_and_key_filters(spark):
    fact = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    dim = spark.createDataFrame([("a", "x")], "k string, label string")
    got = sorted((r.k or "", r.label) for r in left_lookup(fact, dim, ["k"], {"label": "none"}).collect())
    assert got == [("", "none"), ("a", "x"), ("b", "none")]
    assert [r.k for r in match_keys(fact, dim, ["k"]).collect()] == ["a"]
    assert sorted(r.k or "" for r in match_keys(fact, dim, ["k"], keep=False).collect()) == ["", "b"]


def test_filter_by_scalar_uses_a_subquery(spark):
    df = spark.range(10)
    bound = spark.range(3).select((F.col("id") + 5).alias("b"))
    out = filter_by_scalar(df, "id", bound, ">=")
    assert [r.id for r in out.collect()] == [7, 8, 9]
    assert "Subquery" in _plan(out)


def test_small_sources_inner_join_and_insert_rows(spark):
    from tidemark.operators.joins import inner_join
    from tidemark.operators.merge import insert_rows
    from tidemark.sources.io import literal_table, range_table

    dim = literal_table(spark, [("SRV_EMS", "Express"), ("SRV_STD", "Standard")], "service_id string, name string")
    ids = range_table(spark, 0, 10, 2, parts=3)
    assert ids.rdd.getNumPartitions() == 3 and [r.id for r in ids.collect()] == [0, 2, 4, 6, 8]
    fact = literal_table(spark, [("SRV_EMS", 1), ("SRV_X", 2)], "service_id string, n int")
    assert [(r.service_id, r.name) for r in inner_join(fact, dim, ["service_id"]).collect()] == [("SRV_EMS", "Express")]
    more = insert_rows(dim, literal_table(spark, [("Cargo", "SRV_CAR")], "name string, service_id string"))
    assert sorted(r.service_id for r in more.collect()) == ["SRV_CAR", "SRV_EMS", "SRV_STD"]


def test_salts_follow_the_share_of_a_key(spark):
    big = spark.range(30000).select("id", F.when(F.col("id") % 10 < 5, 1).when(F.col("id") % 10 < 7, 2).when(F.col("id") % 10 < 8, None).otherwise(F.col("id")).alias("k"))
    heavy = heavy_keys(big, "k", 0.05)
    assert heavy.keys() == {1, 2} and abs(heavy[1] - 0.5) < 0.01 and abs(heavy[2] - 0.2) < 0.01
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (19, "d"), (None, "e")], "k long, v string")
    for how in ("inner", "left"):
        salted, plain = salted_join(big, small, "k", salts=20, how=how), big.join(small, "k", how)
        assert salted.exceptAll(plain).count() == 0 == plain.exceptAll(salted).count()
    assert heavy_keys(big.limit(0), "k", 0.05) == {}
