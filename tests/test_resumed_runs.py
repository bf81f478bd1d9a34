"""Jobs of several steps: stopped runs that go on, runs cut anywhere, and what they leave unchanged. All rows are made up."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit
from tidemark.operators.erase import ids_in_text
from tidemark.operators.steps import StepLog
from tidemark.plans import closes, daily, erasure, exposure
from tidemark.plans.silver import clean_revenue, read_silver
from tidemark.sources.tables import RAW_SCHEMAS, read_table, schema_columns


class Stopped(Exception):
    pass


def stop_before(monkeypatch, step):
    """From now on runs are stopped when they reach ``step``; undo with ``monkeypatch.undo``."""
    once = StepLog.once

    def stopping(self, name, work):
        if name == step and name not in self._done:
            work()  # the work is done, but not noted
            raise Stopped
        once(self, name, work)

    monkeypatch.setattr(StepLog, "once", stopping)


def store(spark, folder, **tables):
    for name, rows in tables.items():
        cols = schema_columns(RAW_SCHEMAS[name])
        full = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(full, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def at(day, hour=0, month=3):
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ids_are_found_as_whole_words_only(spark):
    texts = ["x C1 y", "c1", "C10", "éC1", "C1é", "_C1", "C1_", "٣C1", "-C1.", "a-b 7", "xa-b 7", "a-b 70", "A-B 7!", None, "", "C1 C1 c2"]
    ids = spark.createDataFrame([("C1",), ("C2",), ("A-B 7",), ("--",), ("",)], "id string")
    found = ids_in_text(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), "text", ids)
    assert bag(found.select("n", "id")) == sorted([(0, "C1"), (1, "C1"), (8, "C1"), (9, "A-B 7"), (12, "A-B 7"), (15, "C1"), (15, "C2")], key=str)


@pytest.fixture
def people(spark, tmp_path):
    def event(customer, op, n):
        return {"customer_id": customer, "cdc_op": op, "cdc_scn": n, "cdc_timestamp": at(n), "ingested_at": at(n)}

    store(
        spark, tmp_path / "raw",
        customer_cdc=[event("C1", "I", 1), event(" c1", "d", 5), event("C2", "D", 2), event("C2", "I", 3), event("C3", "D", 4), event("C3", "X", 9)],
        customer_accounts=[{"customer_id": "c1 ", "customer_name": "A"}, {"customer_id": "C2"}, {"customer_id": None, "customer_name": "B"}],
        customer_extracts=[{"customer_id": "C3"}, {"customer_id": "C3"}],
        tier_feed=[{"customer_id": "C2", "_change_type": "insert", "_commit_version": 1}],
        raw_messages=[{"kafka_offset": str(n), "raw_payload": t} for n, t in enumerate(['{"id": "C1"', "C1 and c3", "C1 and c3", "C11", "C2", ""])],
        customer_orders=[{"order_id": "1", "customer_id": "C1", "contact_email": "a@b"}, {"order_id": "2", "customer_id": "C1"},
                         {"order_id": "3", "customer_id": "C2", "contact_email": "c@d"}, {"order_id": "4", "contact_email": "e@f"}])
    return str(tmp_path / "raw")


RECORD = [("C1", "customer_accounts", 1), ("C1", "customer_cdc", 2), ("C1", "customer_orders", 1), ("C1", "raw_messages", 3),
          ("C3", "customer_cdc", 2), ("C3", "customer_extracts", 2), ("C3", "raw_messages", 2)]


@pytest.mark.parametrize("step", [None, "deleted_customers", "erasure_record", "customer_cdc", "customer_orders"])
def test_erasure_goes_on_after_a_stop(spark, people, tmp_path, monkeypatch, step):
    out = str(tmp_path / "out")
    if step:
        stop_before(monkeypatch, step)
        with pytest.raises(Stopped):
            erasure.run_erasure(spark, people, out)
        monkeypatch.undo()
    assert bag(erasure.run_erasure(spark, people, out)) == RECORD
    left = {name: erasure.cleaned_table(spark, out, name) for name in [*erasure.PERSONAL, "raw_messages", "customer_orders"]}
    assert bag(left["raw_messages"].select("raw_payload")) == [("",), ("C11",), ("C2",)]
    assert bag(left["customer_accounts"].select("customer_id", "customer_name")) == [("C2", None), (None, "B")]
    assert bag(left["customer_orders"].select("order_id", "contact_email")) == [("1", None), ("2", None), ("3", "c@d"), ("4", "e@f")]
    assert bag(left["customer_cdc"].select("customer_id", "cdc_op")) == [("C2", "D"), ("C2", "I")]
    if not step:
        assert erasure.run_erasure(spark, out, str(tmp_path / "again")).count() == 0


@pytest.fixture(scope="module")
def feed(spark):
    """Customers that join, move, leave and return; the given preimages are wrong on purpose."""
    rows, types = [], ["insert", "update_postimage", "delete"]
    for version in range(12):
        for customer in range(9):
            if (version * 7 + customer * 5) % 4 == 0:
                kind = types[(version + customer) % 3]
                rows.append((f"C{customer}", [None, "gold", "basic"][(version + customer) % 5 % 3], [None, 0.1, 10.0 ** customer][version % 3], kind, version))
                if kind == "update_postimage":
                    rows.append((f"C{customer}", "wrong", 1.0, "update_preimage", version))
    return spark.createDataFrame(rows, "customer_id string, tier string, credit_limit double, _change_type string, _commit_version bigint")


def expected_exposure(feed):
    images = [r for r in feed.collect() if r._change_type != "update_preimage"]
    out = []
    for version in sorted({r._commit_version for r in feed.collect()}):
        state = {r.customer_id: r for r in sorted(images, key=lambda r: r._commit_version) if r._commit_version <= version}
        tiers = {}
        for r in state.values():
            if r._change_type != "delete":
                n, total = tiers.get(r.tier, (0, Decimal(0)))
                tiers[r.tier] = n + 1, total + Decimal(str(r.credit_limit or 0))
        out += [(version, tier, n, float(total)) for tier, (n, total) in tiers.items()]
    return sorted(out, key=str)


@pytest.mark.parametrize("ends", [[None], [0, 5, None], [3, 3, 1, 11, None]])
def test_exposure_does_not_depend_on_the_cuts(spark, feed, tmp_path, ends):
    runs = exposure.TierExposure(spark, str(tmp_path))
    for end in ends:
        runs.run(feed, end)
    assert bag(runs.totals()) == expected_exposure(feed)


@pytest.mark.parametrize("step", ["begun", "totals", "staged", "state"])
def test_exposure_finishes_a_stopped_run_first(spark, feed, tmp_path, monkeypatch, step):
    runs = exposure.TierExposure(spark, str(tmp_path))
    runs.run(feed, 4)
    stop_before(monkeypatch, step)
    with pytest.raises(Stopped):
        runs.run(feed, 8)
    monkeypatch.undo()
    runs.run(feed)
    assert bag(runs.totals()) == expected_exposure(feed)


@pytest.fixture(scope="module")
def parcels(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parcels")
    days = [at(28), at(30), at(31, 21), at(31, 23), at(1, 21, 4), at(1, 23, 4), at(2, 21, 4), at(2, 23, 4)]
    shipments = [{"shipment_id": f"S{n}", "customer_id": "C1", "revenue_amount": Decimal(n), "weight_kg": 1.0, "created_at": day} for n, day in enumerate(days)]
    shipments.append(shipments[0] | {"revenue_amount": Decimal(99), "created_at": at(1, 22, 4)})  # a late correction moves S0 to another day
    store(spark, folder, shipments=shipments,
          deliveries=[{"shipment_id": f"S{n}", "delivery_fee": Decimal(1), "delivered_at": day} for n, day in enumerate(days)],
          customer_accounts=[{"customer_id": "C1", "customer_name": "A"}], parcel_services=[{"service_id": "V"}], post_offices=[{"pos_id": "P"}],
          service_sla=[{"service_id": "V", "service_category": "x", "max_delivery_hours": 1, "penalty_rate": 0.1}])
    return str(folder)


@pytest.mark.parametrize("step", ["silver", "fact_revenue rows", "fact_revenue staged", "fact_revenue", "run_log"])
def test_daily_build_goes_on_after_a_stop(spark, parcels, tmp_path, monkeypatch, step):
    build, starts = daily.DailyBuild(spark, str(tmp_path)), daily.morning_runs()[:2]
    assert starts == [at(31, 22), at(1, 22, 4)]
    build.run(parcels, starts[0])
    stop_before(monkeypatch, step)
    with pytest.raises(Stopped):
        build.run(parcels, starts[1])
    monkeypatch.undo()
    for _ in range(2):  # repeating a finished run changes nothing
        build.run(parcels, starts[1])
        fact = spark.read.schema(daily.FACT_REVENUE_SCHEMA).parquet(f"{tmp_path}/gold/fact_revenue")
        assert bag(fact.select("shipment_id", "revenue_amount")) == [("S0", 99), ("S1", 1), ("S2", 2), ("S3", 3), ("S4", 4)]
        log = {(r.run_start.day, r.table_name): (r.rows_affected, r.total_rows) for r in build.log().collect()}
        assert len(log) == build.log().count() == 12
        assert log[starts[1].astimezone().day, "fact_revenue"] == (5, 5) and log[starts[0].astimezone().day, "fact_revenue"] == (3, 3)
    with pytest.raises(ValueError):
        build.run(parcels, starts[0])


def test_stored_closes_never_change(spark, tmp_path):
    def record(shipment, amount, month):
        return {"shipment_id": shipment, "revenue_amount": Decimal(amount), "created_at": at(5, month=month)}

    store(spark, tmp_path, shipments=[record("S1", 10, 1), record("s1 ", 7, 3), record("S2", 5, 1), record("S3", 1, 2), record("S3", 2, 2)])
    report, shipments = closes.CloseReport(spark, str(tmp_path)), read_table(spark, str(tmp_path), "shipments")
    for last in (date(2026, 3, 1), date(2026, 2, 1), date(2026, 4, 1), date(2026, 4, 1)):
        report.run(shipments, last, first=date(2026, 2, 1))
    feb, mar, apr = (date(2026, m, 1) for m in (2, 3, 4))
    assert bag(report.table()) == [(feb, "2026-01", 2, 15, None), (mar, "2026-01", 2, 15, 0), (mar, "2026-02", 1, 2, None),
                                   (apr, "2026-01", 1, 5, -10), (apr, "2026-02", 1, 2, 0), (apr, "2026-03", 1, 7, None)]


def test_later_builds_clean_only_what_arrived(spark, tmp_path):
    """Silver equals a whole cleaning after each run, and months that get nothing new keep their files."""
    def booked(shipment, amount, when, month):
        return {"shipment_id": shipment, "revenue_amount": Decimal(amount), "created_at": when, "partition_ym": month}

    def land(name, *rows):
        cols = schema_columns(RAW_SCHEMAS[name])
        spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{raw}/{name}.parquet")

    def files(month):
        return {f.name for f in (tmp_path / f"build/silver/revenue/partition_ym={month}").glob("*.parquet")}

    raw, build, starts = str(tmp_path / "raw"), daily.DailyBuild(spark, str(tmp_path / "build")), daily.morning_runs(days=4)
    store(spark, tmp_path / "raw", deliveries=[{"shipment_id": "S1", "delivered_at": at(5)}], customer_accounts=[{"customer_id": "C1"}],
          parcel_services=[{"service_id": "V"}], post_offices=[{"pos_id": "P"}],
          service_sla=[{"service_id": "V", "service_category": "x", "max_delivery_hours": 1, "penalty_rate": 0.1}])
    land("shipments", booked("S1", 1, at(5, month=1), "2026-01"), booked("S2", 2, at(5, month=2), "2026/02: a"), booked("S3", 3, at(5), None),
         booked("S4", 4, at(6), ""), booked(" s2", 5, at(1, 1, 4), "2026-04"), booked("S5", 6, at(2, 1, 4), ""), booked("S6", 7, at(7), "2026-03"))

    def run(start):
        build.run(raw, start)
        whole = clean_revenue(read_table(spark, raw, "shipments").where(F.col("created_at") <= ts_lit(start)))
        stored = read_silver(spark, f"{tmp_path}/build/silver").revenue
        assert bag(stored) == bag(whole.withColumn("partition_ym", F.nullif("partition_ym", F.lit(""))))
        return bag(stored.select("shipment_id", "revenue_amount"))

    run(starts[0])
    january, march = files("2026-01"), files("2026-03")
    run(starts[1])  # S2 leaves its month, which is then empty
    assert january and files("2026-01") == january
    land("shipments", booked("S7", 8, at(8), "2026-03"), booked("S3", 1, at(4), "2026-03"), booked("S4", 9, at(9), "2026-03"))  # lands late, with older times
    assert run(starts[2]) == [("S1", 1), ("S2", 5), ("S3", 3), ("S4", 9), ("S5", 6), ("S6", 7), ("S7", 8)]
    assert files("2026-01") == january and files("2026-03") != march
    spark.createDataFrame([("S8", at(9))], "shipment_id string, created_at timestamp").write.mode("overwrite").parquet(f"{raw}/shipments.parquet")
    assert run(starts[3]) == [("S8", None)]  # the raw table was replaced
