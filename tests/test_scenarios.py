"""Small hand-built scenarios with exact expected rows, one per operator family.

All names, addresses and amounts below are made up for the tests.
"""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import utc
from tidemark.operators import changes
from tidemark.operators.cdc import apply_cdc_strict, apply_scd1, apply_scd2, current_rows, hard_delete, scd2_from_events, soft_delete
from tidemark.operators.cleanse import active_rows
from tidemark.operators.drift import evolve_upsert, split_valid
from tidemark.operators.enrich import convert_currency, flag_blocklist, lookup_label, rate_delivery_fee, rate_revenue
from tidemark.operators.incremental import LoadControl, extract_window, incremental_lookback
from tidemark.operators.merge import Clause, delete_where, merge, update_where, upsert
from tidemark.operators.quality import audit_rules, check_replay, filter_valid
from tidemark.operators.snapshots import extracts_to_scd2, snapshot_scd2
from tidemark.operators.windows import latest_per_key
from tidemark.plans.gold import dim_date, dim_service


def T(h, m=0, day=1):
    return datetime(2026, 1, day, h, m, tzinfo=timezone.utc)


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_key)


def naive(dt):
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


CDC = "customer_id string, customer_name string, address string, credit_limit double, cdc_timestamp timestamp, cdc_op string, cdc_scn long"
KEYS, ATTRS = ["customer_id"], ["customer_name", "address", "credit_limit"]


def test_strict_apply_updates_deletes_and_inserts(spark):
    """One known and one unknown key for each operation; only the fitting half takes effect."""
    target = spark.createDataFrame(
        [(k, "old", "old street", 1.0, T(3)) for k in ("upd", "del", "ins")],
        "customer_id string, customer_name string, address string, credit_limit double, updated_at timestamp")
    events = spark.createDataFrame(
        [(key, "new", "new street", 2.0, T(5, n), op, n) for n, (key, op) in enumerate(
            [("upd", "U"), ("new-upd", "U"), ("del", "D"), ("new-del", "D"), ("ins", "I"), ("new-ins", "I")])], CDC)
    out = apply_cdc_strict(target, events, KEYS, ATTRS)
    assert rows(out, "customer_id", "customer_name", "updated_at") == [
        ("ins", "old", naive(T(3))), ("new-ins", "new", naive(T(5, 5))), ("upd", "new", naive(T(5)))]


def test_general_merge_rejects_several_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 2), ("a", 3)], "k string, v int")
    with pytest.raises(Exception, match="several source rows"):
        merge(target, source, ["k"], matched=[Clause("update")]).collect()


def test_merge_null_conditions_are_false_and_null_keys_never_match(spark):
    target = spark.createDataFrame([("a", 1), (None, 5)], "k string, v int")
    source = spark.createDataFrame([("a", None), (None, 7), ("b", 2)], "k string, v int")
    out = merge(target, source, ["k"],
                matched=[Clause("update", F.col("s.v") > F.col("t.v"))],
                not_matched=[Clause("insert", F.col("s.v") > 0)])
    assert rows(out, "k", "v") == sorted([("a", 1), (None, 5), (None, 7), ("b", 2)], key=_key)


def test_update_and_delete_leave_unknown_conditions_alone(spark):
    df = spark.createDataFrame([("P", 5.0), ("P", None), ("C", -1.0), ("C", None)], "s string, fee double")
    upd = update_where(df, (F.col("s") == "P") & (F.col("fee") > 1), {"s": F.lit("X"), "fee": F.col("fee") * 0})
    assert sorted(map(tuple, upd.collect()), key=str) == sorted([("X", 0.0), ("P", None), ("C", -1.0), ("C", None)], key=str)
    dele = delete_where(df, (F.col("s") == "C") & (F.col("fee") <= 0))
    assert sorted(map(tuple, dele.collect()), key=str) == sorted([("P", 5.0), ("P", None), ("C", None)], key=str)


def _window_events(spark):
    """A shop that moves, closes and opens again, and a kiosk that is only ever created."""
    return spark.createDataFrame([
        ("shop", "Shop", "north", 5.0, T(6), "I", 11),
        ("shop", "Shop", "south", 5.0, T(12), "U", 12),
        ("kiosk", "Kiosk", "pier", 1.0, T(13), "I", 13),
        ("shop", None, None, None, T(18), "D", 14),
        ("shop", "Shop II", "south", 7.0, T(20), "I", 15),
    ], CDC)


def test_windowed_current_state_and_history(spark):
    events = _window_events(spark).withColumn("ingested_at", F.col("cdc_timestamp"))
    state = history = None
    for start, end in ((T(0), T(13)), (T(13), T(19)), (T(19), T(23))):
        window = extract_window(events, "ingested_at", start, end)
        state = apply_scd1(state, window, KEYS, ATTRS)
        history, rejects = apply_scd2(history, window, KEYS, ATTRS)
        assert rejects.count() == 0
    assert rows(current_rows(state, KEYS, ATTRS), "customer_id", "customer_name", "updated_at") == [
        ("kiosk", "Kiosk", naive(T(13))), ("shop", "Shop II", naive(T(20)))]
    assert rows(history, "customer_id", "address", "valid_from", "valid_to", "is_current") == [
        ("kiosk", "pier", naive(T(13)), None, True),
        ("shop", "north", naive(T(6)), naive(T(12)), False),
        ("shop", "south", naive(T(12)), naive(T(18)), False),
        ("shop", "south", naive(T(20)), None, True)]


@pytest.mark.parametrize("ops,expected", [
    (["I", "U"], ("B", True)),
    (["U", "D"], None),
    (["D", "I"], ("B", True)),
    (["I", "D"], None),
])
def test_net_effect_of_two_events_in_one_batch(spark, ops, expected):
    events = spark.createDataFrame([("k", "A", None, None, T(9), ops[0], 1), ("k", "B", None, None, T(10), ops[1], 2)], CDC)
    current = current_rows(apply_scd1(None, events, KEYS, ATTRS), KEYS, ATTRS)
    got = [(r.customer_name, True) for r in current.collect()]
    assert got == ([expected] if expected else [])
    hist = scd2_from_events(events, KEYS, ATTRS)
    assert hist.where("is_current").count() == (1 if expected else 0)


def test_two_events_at_one_instant_the_greater_sequence_wins(spark):
    events = spark.createDataFrame([("k", "A", None, None, T(9), "U", 2), ("k", "B", None, None, T(9), "U", 1)], CDC)
    assert [r.customer_name for r in current_rows(apply_scd1(None, events, KEYS, ATTRS), KEYS, ATTRS).collect()] == ["A"]
    assert rows(scd2_from_events(events, KEYS, ATTRS), "customer_name") == [("A",)]


def test_window_split_does_not_change_the_current_state(spark):
    events = _window_events(spark)
    whole = current_rows(apply_scd1(None, events, KEYS, ATTRS), KEYS, ATTRS)
    late_first = apply_scd1(None, events.where("cdc_scn >= 13"), KEYS, ATTRS)
    split = current_rows(apply_scd1(late_first, events.where("cdc_scn < 13"), KEYS, ATTRS), KEYS, ATTRS)
    assert sorted(whole.collect()) == sorted(split.collect())
    replay = current_rows(apply_scd1(apply_scd1(None, events, KEYS, ATTRS), events, KEYS, ATTRS), KEYS, ATTRS)
    assert sorted(whole.collect()) == sorted(replay.collect())


def test_late_event_goes_to_rejects_and_replay_is_skipped(spark):
    first = spark.createDataFrame([("k", "A", None, None, T(9), "I", 1), ("k", "B", None, None, T(11), "U", 2)], CDC)
    history, _ = apply_scd2(None, first, KEYS, ATTRS)
    second = spark.createDataFrame([("k", "late", None, None, T(10), "U", 3), ("k", "again", None, None, T(11), "U", 4),
                                    ("k", "C", None, None, T(12), "U", 5)], CDC)
    history, rejects = apply_scd2(history, second, KEYS, ATTRS)
    assert [r.cdc_scn for r in rejects.collect()] == [3]
    assert rows(history, "customer_name", "valid_to") == [("A", naive(T(11))), ("B", naive(T(12))), ("C", None)]


def test_schema_drift_split_and_widening_upsert(spark):
    # Made-up messages of a parcel locker, some of them broken on purpose.
    good = ['{"locker": "L1", "doors": 12}', '{"locker": "L2", "doors": 30}', '{"locker": "L1", "heated": true}']
    bad = ['{"locker": "L3", "doors": "many"}', '{"doors": 4}', '{"locker": "L4"', '{"locker": "L5"} {"locker": "L6"}',
           '{"locker": "L7"} tail', "[]", "null", ""]
    landed = spark.createDataFrame(list(enumerate(good + bad)), "n int, body string")
    narrow = {"locker": "string", "doors": "bigint"}
    first, _ = split_valid(landed.where("n < 2"), "body", narrow, ["locker"])
    second, broken = split_valid(landed.where("n >= 2"), "body", {**narrow, "heated": "boolean"}, ["locker"])
    assert sorted(r.body for r in broken.collect()) == sorted(bad)
    stored = evolve_upsert(None, first, ["locker"])
    assert rows(evolve_upsert(stored, second, ["locker"]), "locker", "doors", "heated") == [("L1", None, True), ("L2", 30, None)]
    kept = evolve_upsert(stored, second, ["locker"], keep_existing=True)
    assert rows(kept, "locker", "doors", "heated") == [("L1", 12, True), ("L2", 30, None)]


def test_widening_refuses_a_type_change(spark):
    a = spark.createDataFrame([("1", 5)], "k string, n int")
    b = spark.createDataFrame([("1", "5")], "k string, n string")
    with pytest.raises(TypeError):
        evolve_upsert(a, b, ["k"])


def test_soft_and_hard_deletes(spark):
    """Each key's last event decides; an event without an operation leaves the customer undeleted."""
    keys = ("untouched", "deleted", "renamed", "restored", "unclear")
    target = spark.createDataFrame([(k, k, "here", 1.0, False, None) for k in keys],
                                   "customer_id string, customer_name string, address string, credit_limit double, "
                                   "is_deleted boolean, deleted_at timestamp")
    events = spark.createDataFrame([
        ("deleted", "x", "there", 2.0, T(2), "U", 1), ("deleted", None, None, None, T(3), "D", 2),
        ("renamed", "y", "there", 2.0, T(2), "U", 3),
        ("restored", None, None, None, T(2), "D", 4), ("restored", "z", "there", 2.0, T(4), "I", 5),
        ("unclear", None, None, None, T(5), None, 6), ("stranger", "s", "there", 2.0, T(2), "I", 7)], CDC)
    soft = soft_delete(target, events, KEYS, ATTRS, ["cdc_timestamp", "cdc_scn"])
    assert rows(soft, "customer_id", "customer_name", "is_deleted", "deleted_at") == [
        ("deleted", "x", True, naive(T(3))), ("renamed", "y", False, None), ("restored", "z", False, None),
        ("unclear", "unclear", False, None), ("untouched", "untouched", False, None)]
    assert active_rows(soft).count() == 4
    assert rows(hard_delete(target, events, KEYS), "customer_id") == [("renamed",), ("unclear",), ("untouched",)]


FEED = ("customer_id string, customer_name string, tier string, city string, credit_limit double, created_at timestamp, "
        "_change_type string, _commit_version long, _commit_timestamp timestamp")


def _feed(spark):
    """Versions 0 to 4, an hour apart: two customers join, one is promoted twice, the other leaves and returns."""
    def change(key, tier, kind, version):
        return (key, key.title(), tier, "port", 10.0, T(6), kind, version, T(6 + version))

    return spark.createDataFrame([
        change("ada", "basic", "insert", 0), change("ben", "basic", "insert", 0),
        change("ada", "basic", "update_preimage", 1), change("ada", "plus", "update_postimage", 1),
        change("ben", "basic", "delete", 2),
        change("ada", "plus", "update_preimage", 3), change("ada", "top", "update_postimage", 3),
        change("ben", "plus", "insert", 4),
    ], FEED)


def test_change_feed_reads(spark):
    feed = _feed(spark)
    assert changes.read_changes(feed, 2, 3).count() == 3
    tiers = {0: [("ada", "basic"), ("ben", "basic")], 1: [("ada", "plus"), ("ben", "basic")], 2: [("ada", "plus")],
             3: [("ada", "top")], 4: [("ada", "top"), ("ben", "plus")]}
    for version, expected in tiers.items():
        assert rows(changes.as_of_version(feed, ["customer_id"], version), "customer_id", "tier") == expected
        assert rows(changes.as_of_time(feed, ["customer_id"], T(6 + version, 59)), "customer_id", "tier") == expected
    assert changes.as_of_time(feed, ["customer_id"], T(5)).count() == 0
    hist = changes.changes_to_scd2(feed, ["customer_id"], ["tier"])
    assert rows(hist, "customer_id", "tier", "valid_from", "valid_to") == [
        ("ada", "basic", naive(T(6)), naive(T(7))), ("ada", "plus", naive(T(7)), naive(T(9))), ("ada", "top", naive(T(9)), None),
        ("ben", "basic", naive(T(6)), naive(T(8))), ("ben", "plus", naive(T(10)), None)]
    audit = changes.update_audit(feed, ["customer_id"], ["tier"])
    assert rows(audit, "customer_id", "tier_before", "tier_after") == [("ada", "basic", "plus"), ("ada", "plus", "top")]
    assert rows(changes.change_history(feed), "_commit_version", "rows_inserted", "rows_updated", "rows_deleted") == [
        (0, 2, 0, 0), (1, 0, 1, 0), (2, 0, 0, 1), (3, 0, 1, 0), (4, 1, 0, 0)]


def test_retention_keeps_every_later_as_of_read(spark):
    feed = _feed(spark)
    expired = changes.expire_changes(feed, ["customer_id"], 1)
    for v in (1, 2, 3):
        a = changes.as_of_version(feed, ["customer_id"], v)
        b = changes.as_of_version(expired, ["customer_id"], v)
        assert sorted(a.collect()) == sorted(b.collect())


def test_diff_of_snapshots_replays_to_the_snapshot(spark):
    schema = "customer_id string, customer_name string, tier string"
    before = spark.createDataFrame([("1", "A", "x"), ("2", "B", None), ("3", "C", "z")], schema)
    after = spark.createDataFrame([("1", "A", "x"), ("2", "B", "y"), ("4", "D", "w")], schema)
    diff = changes.diff_snapshots(before, after, ["customer_id"], ["customer_name", "tier"])
    assert rows(diff, "customer_id", "_change_type") == [
        ("2", "update_postimage"), ("2", "update_preimage"), ("3", "delete"), ("4", "insert")]
    feed = (before.withColumn("_change_type", F.lit("insert")).withColumn("_commit_version", F.lit(0))
            .unionByName(diff.withColumn("_commit_version", F.lit(1))))
    rebuilt = changes.as_of_version(feed, ["customer_id"], 1)
    assert sorted(rebuilt.collect()) == sorted(after.collect())


def test_lookback_upserts_only_recent_rows(spark):
    schema = "shipment_id string, amount int, d date"
    target = spark.createDataFrame([("s1", 1, date(2026, 1, 10)), ("s2", 2, date(2026, 1, 7))], schema)
    source = spark.createDataFrame([("s1", 10, date(2026, 1, 10)), ("s2", 20, date(2026, 1, 7)),
                                    ("s3", 30, date(2026, 1, 8))], schema)
    out = incremental_lookback(target, source, "shipment_id", "d", days=2)
    assert rows(out, "shipment_id", "amount") == [("s1", 10), ("s2", 2), ("s3", 30)]
    assert rows(incremental_lookback(None, source, "shipment_id", "d"), "shipment_id") == [("s1",), ("s2",), ("s3",)]


def test_snapshot_runs_equal_the_backfill(spark):
    schema = "extract_date date, customer_id string, customer_name string, customer_type string"
    extracts = spark.createDataFrame([
        (date(2026, 1, 1), "A", "a", "B2B"), (date(2026, 1, 1), "B", "b", "B2C"), (date(2026, 1, 1), "C", "c", None),
        (date(2026, 1, 15), "A", "a", "B2B"), (date(2026, 1, 15), "B", "b", "B2B"), (date(2026, 1, 15), "D", "d", None),
        (date(2026, 1, 29), "A", "a", None), (date(2026, 1, 29), "C", "c", None),
    ], schema)
    backfill = extracts_to_scd2(extracts, ["customer_id"], ["customer_name", "customer_type"], "extract_date")
    history = None
    for d in [date(2026, 1, 1), date(2026, 1, 15), date(2026, 1, 29)]:
        at = F.lit(datetime(d.year, d.month, d.day, tzinfo=timezone.utc)).cast("timestamp")
        one = extracts.where(F.col("extract_date") == F.lit(d)).drop("extract_date")
        history = snapshot_scd2(history, one, ["customer_id"], ["customer_name", "customer_type"], at)
        rerun = snapshot_scd2(history, one, ["customer_id"], ["customer_name", "customer_type"], at)
        assert sorted(map(tuple, rerun.collect()), key=_key) == sorted(map(tuple, history.collect()), key=_key)
    cols = backfill.columns
    assert rows(history, *cols) == rows(backfill, *cols)
    assert backfill.count() == 7


def test_one_pass_audit_counts(spark):
    """Every combination of three broken fields once, and one row whose weight cannot be judged, which counts as broken."""
    parcels = [(w, c, d) for w in (3.5, -1.0) for c in ("C1", "") for d in ("HN", None)] + [(None, "C2", "HN")]
    df = spark.createDataFrame(parcels, "weight double, customer string, dest string")
    rules = {"bad_weight": F.col("weight") < 0, "no_customer": F.col("customer") == "", "no_dest": F.col("dest").isNull()}
    r = audit_rules(df, rules).first()
    assert (r.total_rows, r.bad_weight, r.no_customer, r.no_dest, r.clean_rows) == (9, 5, 4, 4, 1)
    clean, obs = filter_valid(df, rules)
    assert clean.count() == 1
    assert obs.get["clean_rows"] == 1 and obs.get["no_dest"] == 4


def test_replay_check_reports_lost_and_added_rows(spark):
    a = spark.createDataFrame([(1, "x", T(1)), (2, "y", T(1))], "k int, v string, stamp timestamp")
    b = spark.createDataFrame([(1, "x", T(2)), (3, "z", T(2))], "k int, v string, stamp timestamp")
    diff = check_replay(a, b, "t", ["stamp"])
    assert rows(diff, "side", "row_text") == [("added", '{"k":3,"v":"z"}'), ("lost", '{"k":2,"v":"y"}')]
    assert check_replay(a, a, "t", ["stamp"]).count() == 0


def test_tariffs_and_lookups(spark):
    df = spark.createDataFrame([("SRV_EMS", 2.0, "POS_HN2"), ("SRV_STD", 2.0, "POS_HCM1"), ("SRV_EXP", 2.0, "POS_DN1"),
                                (None, None, None)], "service_id string, weight_kg double, dest_pos_id string")
    rated = rate_delivery_fee(rate_revenue(df))
    got = [(float(r.rated_revenue) if r.rated_revenue is not None else None, float(r.rated_fee)) for r in rated.collect()]
    assert got == [(40000.0, 10000.0), (30000.0, 12000.0), (60000.0, 15000.0), (None, 15000.0)]
    orders = spark.createDataFrame([(10.0, "USD"), (10.0, "usd"), (10.0, "THB"), (None, "USD"), (5.0, None)],
                                   "amount double, currency string")
    conv = [r.amount_vnd for r in convert_currency(orders, "amount", "currency").collect()]
    assert conv == [254500.0, 10.0, 10.0, None, None]
    labels = [r.label for r in lookup_label(orders, "currency", {"USD": "US dollar"}).collect()]
    assert labels == ["US dollar", "Unknown", "Unknown", "US dollar", "Unknown"]
    blocked = spark.createDataFrame([("C7",), ("C7",)], "customer_id string")
    ids = spark.createDataFrame([("C7",), ("C1",), (None,)], "customer_id string")
    assert [r.is_blocked for r in flag_blocklist(ids, "customer_id", blocked).orderBy("customer_id").collect()] == [
        False, False, True]


def test_calendar_and_service_defaults(spark):
    cal = dim_date(spark)
    assert cal.count() == 1096
    first = cal.where(F.col("date_id") == F.lit(date(2024, 1, 1))).first()
    assert (first.day_of_week, first.quarter) == (2, 1)
    services = spark.createDataFrame([("SRV_EMS", "Express", "E"), ("SRV_X", "Other", "O")],
                                     "service_id string, service_name string, service_group string")
    sla = spark.createDataFrame([("SRV_EMS", "Nhanh", 24, 0.15), ("SRV_NONE", "None", 1, 1.0)],
                                "service_id string, service_category string, max_delivery_hours int, penalty_rate double")
    assert rows(dim_service(services, sla), "service_id", "service_category", "max_delivery_hours", "penalty_rate") == [
        ("SRV_EMS", "Nhanh", 24, 0.15), ("SRV_X", "Khac", 48, 0.0)]


def test_survivor_is_the_newest_then_greatest_row(spark):
    df = spark.createDataFrame([("k", T(1), None, "a"), ("k", T(2), None, "a"), ("k", T(2), 5, "a"), ("k", T(2), 5, "b"),
                                (None, T(3), 1, "n")], "k string, ts timestamp, amt int, x string")
    out = latest_per_key(df, ["k"], ["ts", "amt"])
    assert rows(out.where("k IS NOT NULL"), "k", "amt", "x") == [("k", 5, "b")]
    assert out.count() == 2


def test_control_table_advances_after_writes(spark, tmp_path):
    control = LoadControl(spark, str(tmp_path / "control"), pipeline="p")
    assert control.last_success("t") == utc(1900, 1, 1)
    control.advance(["t", "u"], utc(2026, 3, 8), utc(2026, 3, 8, 1))
    again = LoadControl(spark, str(tmp_path / "control"), pipeline="p")
    assert again.last_success("t") == utc(2026, 3, 8) == again.last_success("u")
    assert again.records().count() == 2


def test_upsert_creates_the_target_when_absent(spark):
    src = spark.createDataFrame([("a", 1)], "k string, v int")
    assert rows(upsert(None, src, ["k"]), "k", "v") == [("a", 1)]


def test_upsert_refuses_several_source_rows_for_a_key(spark):
    target = spark.createDataFrame([("a", 1), (None, 1)], "k string, v int")
    source = spark.createDataFrame([("a", 2), (None, 2), (None, 3)], "k string, v int")
    assert rows(upsert(target, source, ["k"]), "k", "v") == [("a", 2), (None, 1), (None, 2), (None, 3)]
    with pytest.raises(Exception, match="several source rows"):
        upsert(target, source.union(source.where("k = 'a'")), ["k"]).collect()


def test_a_delete_closes_a_version_that_arrives_later(spark, tmp_path):
    from tidemark.plans.customers import CustomerSync

    events = spark.createDataFrame([("k", None, None, None, T(9), "D", 2, T(9)), ("k", "A", None, None, T(7), "I", 1, T(12))],
                                   CDC + ", ingested_at timestamp")
    sync = CustomerSync(spark, str(tmp_path / "sync"))
    for cutoff in (T(10), T(13)):
        sync.run(events, cutoff)
    assert rows(sync.history(), "customer_name", "valid_from", "valid_to") == [("A", naive(T(7)), naive(T(9)))]


def test_repeating_a_load_changes_nothing(spark, tmp_path):
    from tidemark.plans.customers import CustomerSync

    events = _window_events(spark).withColumn("ingested_at", F.col("cdc_timestamp"))
    for _ in range(2):  # the second object starts from what is stored
        sync = CustomerSync(spark, str(tmp_path / "sync"))
        for _ in range(2):
            sync.run(events, T(19))
        assert (sync.state().count(), sync.history().count()) == (2, 3)


def test_partitioned_writes_leave_no_stale_rows(spark, tmp_path):
    from tidemark.operators.incremental import upsert_partitions
    from tidemark.sources.io import write_partitioned

    table, schema = str(tmp_path / "t"), "k string, v int, day string"
    write_partitioned(spark.createDataFrame([("gone", 0, "d0")], schema), table, ["day"])
    write_partitioned(spark.createDataFrame([("a", 1, "d1"), ("b", 1, "d2")], schema), table, ["day"])
    assert rows(spark.read.schema(schema).parquet(table), "k") == [("a",), ("b",)]
    upsert_partitions(spark, table, schema, spark.createDataFrame([("a", 2, "d2")], schema), "k", "day", str(tmp_path / "s"))
    assert rows(spark.read.schema(schema).parquet(table), "k", "v", "day") == [("a", 2, "d2"), ("b", 1, "d2")]


def test_landing_does_not_depend_on_the_runs(spark, tmp_path):
    from tidemark.plans.messages import land_messages

    # Made-up messages; the last three are later or equal deliveries of landed ones.
    sent = spark.createDataFrame([("a", "1", T(1), "{"), ("b", "1", T(1), ""), ("a", "2", T(2), None), ("a", "1", T(3), "{}"),
                                  ("b", "1", T(1), "x"), ("a", "2", T(4), "null")],
                                 "topic string, kafka_offset string, ingest_timestamp timestamp, raw_payload string")
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    land_messages(sent, whole)
    for hour in (1, 2, 2, 3, 4):
        land_messages(sent.where(F.hour("ingest_timestamp") == hour), split)
    columns = ["topic", "kafka_offset", "ingest_timestamp", "raw_payload"]
    expected = [("a", "1", naive(T(1)), "{"), ("a", "2", naive(T(2)), None), ("b", "1", naive(T(1)), "")]
    for path in (whole, split):
        assert rows(spark.read.parquet(path), *columns) == expected


def test_replay_check_finds_moved_and_repeated_values(spark):
    schema = "a string, b string, n int"
    before = spark.createDataFrame([("x", None, 1), ("y", "z", 2), ("y", "z", 2), ("k", "k", 3)], schema)
    after = spark.createDataFrame([(None, "x", 1), ("y", "z", 2), ("k", "k", 3), ("k", "k", 3)], schema)
    found = sorted((r.side, r.row_text) for r in check_replay(before, after, "t").collect())
    assert found == [("added", '{"a":"k","b":"k","n":3}'), ("added", '{"b":"x","n":1}'), ("lost", '{"a":"x","n":1}'), ("lost", '{"a":"y","b":"z","n":2}')]
