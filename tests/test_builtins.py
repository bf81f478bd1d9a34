"""One DuckDB query per family of built-in functions the jobs rely on, over the sample tables."""

from pyspark.sql import functions as F

from tidemark.functions.columns import date_key, md5_key, norm_code, utc_date
from tidemark.sources.tables import read_table
from tests.oracle import assert_same_bag


def test_string_functions(spark, raw_small):
    df = read_table(spark, raw_small, "shipments").select(
        norm_code("customer_id").alias("a"),
        F.lpad(F.coalesce(F.col("weight_kg").cast("int").cast("string"), F.lit("")), 5, "0").alias("b"),
        F.concat_ws("|", "service_id", "dest_pos_id").alias("c"),
        F.format_string("%s-%s", F.col("origin_pos_id"), F.col("dest_pos_id")).alias("d"),
        F.col("dest_pos_id").like("POS_HN%").alias("e"),
        F.col("dest_pos_id").contains("HCM").alias("f"),
    )
    sql = """SELECT upper(trim(customer_id)) AS a,
                    lpad(coalesce(CAST(CAST(trunc(weight_kg) AS INTEGER) AS VARCHAR), ''), 5, '0') AS b,
                    concat_ws('|', service_id, dest_pos_id) AS c,
                    CASE WHEN origin_pos_id IS NULL OR dest_pos_id IS NULL THEN
                         format('{}-{}', coalesce(origin_pos_id, 'null'), coalesce(dest_pos_id, 'null'))
                         ELSE origin_pos_id || '-' || dest_pos_id END AS d,
                    dest_pos_id LIKE 'POS\\_HN%' ESCAPE '\\' OR dest_pos_id LIKE 'POS_HN%' AS e,
                    contains(dest_pos_id, 'HCM') AS f
             FROM shipments"""
    assert_same_bag(df, sql, raw_small)


def test_date_and_hash_functions(spark, raw_small):
    df = read_table(spark, raw_small, "shipments").where(F.col("created_at").isNotNull()).select(
        utc_date("created_at").alias("d"),
        date_key(utc_date("created_at")).alias("k"),
        F.dayofweek(utc_date("created_at")).alias("dow"),
        F.quarter(utc_date("created_at")).alias("q"),
        F.date_format(utc_date("created_at"), "yyyy-MM").alias("ym"),
        F.datediff(F.date_add(utc_date("created_at"), 3), utc_date("created_at")).alias("diff"),
        md5_key("shipment_id").alias("h"),
    )
    sql = """SELECT CAST(timezone('UTC', created_at) AS DATE) AS d,
                    CAST(strftime(timezone('UTC', created_at), '%Y%m%d') AS INTEGER) AS k,
                    CAST(dayofweek(timezone('UTC', created_at)) + 1 AS INTEGER) AS dow,
                    CAST(quarter(timezone('UTC', created_at)) AS INTEGER) AS q,
                    strftime(timezone('UTC', created_at), '%Y-%m') AS ym, 3 AS diff, md5(shipment_id) AS h
             FROM shipments WHERE created_at IS NOT NULL"""
    assert_same_bag(df, sql, raw_small)


def test_conditional_cast_and_math(spark, raw_small):
    df = read_table(spark, raw_small, "customer_orders").select(
        F.when(F.col("shipping_fee") < 0, "neg").when(F.col("shipping_fee").isNull(), "none").otherwise("ok").alias("a"),
        F.coalesce(F.col("currency"), F.lit("VND")).alias("b"),
        F.round(F.col("order_amount") / 3, 2).alias("c"),
        F.col("order_amount").try_cast("decimal(18,2)").alias("d"),
        F.pmod(F.length("order_id"), F.lit(7)).alias("e"),
    )
    sql = """SELECT CASE WHEN shipping_fee < 0 THEN 'neg' WHEN shipping_fee IS NULL THEN 'none' ELSE 'ok' END AS a,
                    coalesce(currency, 'VND') AS b, round(order_amount / 3, 2) AS c,
                    TRY_CAST(order_amount AS DECIMAL(18,2)) AS d, length(order_id) % 7 AS e
             FROM customer_orders"""
    assert_same_bag(df, sql, raw_small)


def test_array_json_and_struct_functions(spark, raw_small):
    reports = read_table(spark, raw_small, "run_reports")
    df = reports.select(F.col("metadata.invocation_id").alias("id"), F.size("results").alias("n"),
                        F.explode(F.array_repeat(F.lit(1), 2)).alias("x"))
    sql = "SELECT metadata.invocation_id AS id, len(results) AS n, 1 AS x FROM run_reports, range(2)"
    assert_same_bag(df, sql, raw_small)
    msgs = read_table(spark, raw_small, "raw_messages").where("topic = 'customer_profile'")
    parsed = msgs.select("kafka_offset", F.from_json("raw_payload", "customer_id string").alias("p")).select(
        "kafka_offset", F.col("p.customer_id").alias("customer_id")).where("customer_id IS NOT NULL")
    assert parsed.count() > 0


def test_partition_ids_and_unique_ids_are_well_formed(spark, raw_small):
    df = read_table(spark, raw_small, "shipments").repartition(4)
    ids = df.select(F.spark_partition_id().alias("p"), F.monotonically_increasing_id().alias("i"))
    assert ids.select("p").distinct().count() <= 4
    assert ids.select("i").distinct().count() == df.count()
