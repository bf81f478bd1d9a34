"""Layout jobs: compaction, Z-order clustering, pruning, profiles and skew handling."""

import glob
import os

from pyspark.sql import functions as F

from tidemark.operators.joins import salted_join
from tidemark.operators.layout import cluster_zorder, compact, compaction_report, file_ranges, partition_profile, table_profile
from tidemark.plans import layout, layout_sql
from tests.oracle import assert_same_bag

SCHEMA = "shipment_id string, customer int, weight_kg double, month string"


def _shipments(spark, n=5000):
    """Shipments of customers drawn by a hash, three months of bookings."""
    return spark.range(n).select(
        F.format_string("SHP_%08d", "id").alias("shipment_id"),
        F.pmod(F.hash("id"), F.lit(900)).alias("customer"),
        (F.pmod(F.hash("id", F.lit(1)), F.lit(300)) / 10).alias("weight_kg"),
        F.element_at(F.array(F.lit("2025-01"), F.lit("2025-02"), F.lit("2025-03")), (F.pmod("id", F.lit(3)) + 1).cast("int")).alias("month"),
    )


def _files(path):
    return glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)


def test_compaction_keeps_rows_and_partitioning_with_fewer_files(spark, tmp_path):
    src, dest = str(tmp_path / "small"), str(tmp_path / "compact")
    _shipments(spark).repartition(40).write.partitionBy("month").parquet(src)
    compact(spark, src, dest, SCHEMA, ["month"], target_bytes=128 * 1024 * 1024)
    before, after = _files(src), _files(dest)
    assert len(after) == 3 < len(before)
    a = spark.read.schema(SCHEMA).parquet(src)
    b = spark.read.schema(SCHEMA).parquet(dest)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_splits_a_partition_by_target_size(spark, tmp_path):
    src, dest = str(tmp_path / "small"), str(tmp_path / "compact")
    _shipments(spark, 20000).repartition(10).write.parquet(src)
    total = sum(os.path.getsize(p) for p in _files(src))
    compact(spark, src, dest, SCHEMA, target_bytes=total // 3)
    assert 3 <= len(_files(dest)) <= 4


def test_compaction_meets_its_target_with_many_files(spark, tmp_path):
    src, dest = str(tmp_path / "small"), str(tmp_path / "compact")
    _shipments(spark, 60000).repartition(4).write.partitionBy("month").parquet(src)
    total = sum(os.path.getsize(p) for p in _files(src))
    target = total // 60
    compact(spark, src, dest, SCHEMA, ["month"], target)
    sizes = [os.path.getsize(p) for p in _files(dest)]
    assert 54 <= len(sizes) <= 66 and max(sizes) <= 2 * target
    report = compaction_report(*(spark.read.schema(SCHEMA).parquet(p) for p in (src, dest)), "month").collect()
    assert [(r.row_count, r.files_before) for r in report] == [(20000, 4)] * 3
    assert sum(r.files_after for r in report) == len(sizes) and sum(r.bytes_after for r in report) == sum(sizes)


def test_calendar_covers_the_bookings(spark, raw_small):
    days = layout.dim_date_calendar(spark, raw_small)
    first, last, n, holidays = days.agg(F.min("date_id"), F.max("date_id"), F.count("*"), F.count_if("is_holiday")).first()
    assert n == (last - first).days + 1 and holidays == sum(first <= h <= last for h in layout.HOLIDAYS)


def test_compaction_refuses_to_overwrite_its_input(spark, tmp_path):
    src = str(tmp_path / "t")
    _shipments(spark, 10).write.parquet(src)
    try:
        compact(spark, src, src, SCHEMA)
    except ValueError:
        return
    raise AssertionError("expected ValueError")


def test_zorder_narrows_file_ranges_of_both_columns(spark, tmp_path):
    df = _shipments(spark, 20000).withColumn("d", F.date_add(F.lit("2025-01-01").cast("date"), F.pmod(F.hash("shipment_id"), F.lit(365))))
    plain, clustered = str(tmp_path / "plain"), str(tmp_path / "z")
    df.repartition(8).write.parquet(plain)
    cluster_zorder(df, ["customer", "d"], 8).write.parquet(clustered)

    def spread(path):
        r = file_ranges(spark.read.parquet(path), ["customer", "d"])
        days = r.select(F.avg(F.datediff("d_max", "d_min"))).first()[0]
        custs = r.select(F.avg(F.expr("customer_max - customer_min"))).first()[0]
        return days, custs

    pd, pc = spread(plain)
    zd, zc = spread(clustered)
    assert zd < pd and zc < pc
    assert spark.read.parquet(clustered).count() == 20000


def test_zorder_cuts_a_frequent_value(spark, tmp_path):
    hot = F.when(F.col("id") % 4 == 0, "HOT").otherwise(F.format_string("C%05d", F.col("id") % 997))
    df = spark.range(60000).select(hot.alias("customer"), F.when(F.col("id") % 50 > 0, F.col("id") * 7 % 365).alias("day"), "id")
    cluster_zorder(df, ["customer", "day"], 16).write.parquet(str(tmp_path / "z"))
    stored = spark.read.parquet(str(tmp_path / "z"))
    ranges = file_ranges(stored, ["customer", "day"]).collect()
    assert max(r["rows"] for r in ranges) <= 2 * 60000 / 16 and stored.exceptAll(df).count() == 0 == df.exceptAll(stored).count()
    assert sum(r.customer_min <= "C00500" <= r.customer_max for r in ranges) <= 12 and sum(r.day_min <= 100 <= r.day_max for r in ranges) <= 12


def test_holiday_report_reads_only_holiday_partitions(spark, raw_small):
    df = layout.holiday_pruned_revenue(spark, raw_small)
    assert "dynamicpruning" in df._jdf.queryExecution().executedPlan().toString().lower()
    assert_same_bag(df, layout_sql.HOLIDAY_PRUNED_REVENUE_SQL, raw_small)


def test_zorder_job_keeps_every_fact_row(spark, raw_small):
    assert_same_bag(layout.zorder_cluster_shipments(spark, raw_small), layout_sql.ZORDER_CLUSTER_SHIPMENTS_SQL, raw_small)


def test_partition_profile_counts_every_row(spark, raw_small):
    prof = layout.partition_skew_profile(spark, raw_small, partitions=8)
    total = prof.agg(F.sum("rows")).first()[0]
    assert total == layout.fact_revenue(layout.clean_revenue(layout.read_table(spark, raw_small, "shipments"))).count()
    assert abs(prof.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_table_profile_sees_partition_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    _shipments(spark, 100).write.partitionBy("month").parquet(path)
    row = table_profile(spark, path).first()
    assert row["format"] == "parquet" and row["partition_columns"] == ["month"]
    assert row["num_files"] == len(_files(path))
    assert row["total_bytes"] == sum(os.path.getsize(p) for p in _files(path))


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    big = spark.range(20000).select("id", F.when(F.col("id") < 15000, "HOT").otherwise(
        F.format_string("K%d", F.col("id") % 50)).alias("k"))
    big = big.unionByName(spark.createDataFrame([(99999, None)], "id long, k string"))
    small = spark.createDataFrame([("HOT", "t1"), ("K1", "t2"), ("K2", "t3"), (None, "tn")], "k string, tier string")
    salted = salted_join(big, small, "k", salts=8, spread_by=["id"])
    plain = big.join(small, "k", "inner")
    assert salted.count() == plain.count() == 15000 + 2 * 100
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hot_parts = (salted_join(big, small, "k", salts=8, spread_by=["id"]).where("k = 'HOT'")
                     .groupBy(F.spark_partition_id()).count().count())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert hot_parts > 1


def test_partition_profile_shows_a_hot_key(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 600, "HOT").otherwise(F.col("id").cast("string")).alias("k"))
    prof = partition_profile(df.repartition(8, "k"))
    assert prof.agg(F.max("share")).first()[0] >= 0.6
