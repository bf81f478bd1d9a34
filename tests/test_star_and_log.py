"""Order star, replay check and run log."""

from tidemark.plans import star, star_sql
from tests.oracle import assert_same_bag, duck_rows, normalise


def test_star_dimension_and_fact_match_reference_sql(spark, raw_small):
    assert_same_bag(star.customer_dimension_md5(spark, raw_small), star_sql.CUSTOMER_DIMENSION_MD5_SQL, raw_small)
    assert_same_bag(star.incremental_order_star(spark, raw_small), star_sql.INCREMENTAL_ORDER_STAR_SQL, raw_small)


def test_replaying_a_window_changes_nothing(spark, raw_small):
    assert star.replay_idempotence_check(spark, raw_small).count() == 0


def test_unknown_customers_point_to_the_unknown_member(spark, raw_odd):
    fact = star.incremental_order_star(spark, raw_odd)
    unknown = "696b031073e74bf2cb98e5ef201d4aa3"
    assert fact.where(f"customer_dim_key = '{unknown}'").count() > 0


def test_run_log_rows_match_reference_sql_and_stamp_load_time(spark, raw_odd):
    log = star.run_results_log(spark, raw_odd)
    assert log.where("logged_at IS NULL").count() == 0
    rows = [tuple(r) for r in log.drop("logged_at").collect()]
    _, expected = duck_rows(star_sql.RUN_RESULTS_LOG_ROWS_SQL, raw_odd)
    assert normalise(rows) == normalise(expected)
