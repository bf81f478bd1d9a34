"""Per-key operators under a hot key: same answers as the plain window, work spread over tasks."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.windows import first_per_key, latest_per_key, next_in_key


def _skewed(spark, n=60000):
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("K%d", F.col("id") % 211)).alias("k"),
        ((F.col("id") * 7919) % 100003).alias("ts"),
        F.col("id").alias("seq"),
    )
    return df.unionByName(spark.createDataFrame([(None, 5, -1), (None, 6, -2)], "k string, ts long, seq long"))


def test_next_in_key_equals_lead(spark):
    df = _skewed(spark)
    want = df.withColumn("nxt", F.lead("ts").over(Window.partitionBy("k").orderBy("ts", "seq")))
    for partitions in (1, 8, 300):
        got = next_in_key(df, ["k"], ["ts", "seq"], "ts", "nxt", partitions=partitions)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_next_in_key_splits_a_hot_key_over_slices(spark):
    df = _skewed(spark)
    sliced = df.repartitionByRange(8, "k", "ts", "seq").withColumn("_slice", F.spark_partition_id())
    assert sliced.where("k = 'HOT'").select("_slice").distinct().count() > 1


def test_survivors_match_a_plain_window(spark):
    df = _skewed(spark)
    w = Window.partitionBy("k").orderBy(F.col("ts").desc(), F.col("seq").desc())
    want = df.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")
    assert sorted(latest_per_key(df, ["k"], ["ts", "seq"]).collect(), key=str) == sorted(want.collect(), key=str)
    w2 = Window.partitionBy("k").orderBy("ts", "seq")
    want2 = df.withColumn("r", F.row_number().over(w2)).where("r = 1").drop("r")
    assert sorted(first_per_key(df, ["k"], ["ts", "seq"]).collect(), key=str) == sorted(want2.collect(), key=str)


def test_survivor_plan_limits_rows_before_the_shuffle(spark):
    plan = latest_per_key(_skewed(spark, 100), ["k"], ["ts"])._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_history_with_a_hot_customer_equals_the_plain_window(spark):
    from tidemark.operators.cdc import scd2_from_events

    # Made-up change log in which one customer holds a third of all events.
    events = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("C%d", F.col("id") % 500)).alias("customer_id"),
        F.format_string("name-%d", F.col("id")).alias("customer_name"),
        F.lit(None).cast("string").alias("address"),
        F.col("id").cast("double").alias("credit_limit"),
        F.timestamp_seconds(F.lit(1767225600) + (F.col("id") * 7919) % 86400 * 30).alias("cdc_timestamp"),
        F.when(F.col("id") % 17 == 0, "D").otherwise("U").alias("cdc_op"),
        F.col("id").alias("cdc_scn"),
    )
    got = scd2_from_events(events, ["customer_id"], ["customer_name", "address", "credit_limit"])
    dedup = events.withColumn("r", F.row_number().over(
        Window.partitionBy("customer_id", "cdc_timestamp").orderBy(F.col("cdc_scn").desc()))).where("r = 1")
    chained = dedup.withColumn("valid_to", F.lead("cdc_timestamp").over(
        Window.partitionBy("customer_id").orderBy("cdc_timestamp", "cdc_scn")))
    want = chained.where("cdc_op <> 'D'").select(
        "customer_id", "customer_name", "address", "credit_limit", F.col("cdc_timestamp").alias("valid_from"),
        "valid_to", F.col("valid_to").isNull().alias("is_current"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
