import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dropledger.operators import profile, quality
from dropledger.plans import standard
from dropledger.sources import tables
from dropledger.session import new_run_folder


def test_column_listing_against_pandas(spark, small_dir):
    got = {(r["table_name"], r["column_name"]): r for r in standard.column_listing(spark, small_dir).collect()}
    for name in tables.EXTRACT_TABLES:
        pdf = pd.read_parquet(f"{small_dir}/{name}.parquet")
        for i, c in enumerate(pdf.columns):
            row = got[(name, c)]
            assert row["ordinal"] == i + 1
            assert row["nulls"] == int(pdf[c].isna().sum())
    assert got[("wms_orders", "OrderCharges")]["data_type"] == "decimal(12,2)"
    assert got[("company_map", "sqlKey")]["data_type"] == "array<string>"
    assert got[("wms_orders", "OrderDate")]["data_type"] == "timestamp_ntz"


def test_distinct_values_against_pandas(spark, small_dir):
    got = {(r["table_name"], r["column_name"]): r for r in standard.dataset_discovery(spark, small_dir).collect()}
    pdf = pd.read_parquet(f"{small_dir}/wms_orders.parquet")
    for col in ("PartnerName", "OrderStatusName", "ServiceLevelName", "OrderTypeName"):
        vals = sorted(set(pdf[col].dropna()), key=lambda v: v.encode("utf-8"))
        assert got[("wms_orders", col)]["n_distinct"] == len(vals)
        assert got[("wms_orders", col)]["values"] == vals[:30]
    assert ("wms_orders", "OrderNumber") not in got
    assert ("orders_v1", "ClientCode") in got


def test_clock_text_durations(spark):
    # made-up duration texts, including unreadable ones
    df = spark.createDataFrame([("38:43:29",), ("00:00:00",), ("-01:30:00",), (None,), ("n/a",), ("",),
                                ("12:75:00",), ("100:00:01",)], "t string")
    from dropledger.functions.expr import clock_text_seconds, clock_text_unreadable
    got = [(r[0], r[1]) for r in df.select(clock_text_seconds("t"), clock_text_unreadable("t")).collect()]
    assert got == [(139409, False), (0, False), (-5400, False), (None, False), (None, True), (None, True),
                   (None, True), (360001, False)]


def test_ingest_rerun_writes_the_same_output(spark, small_dir):
    orders = tables.read_declared(spark, small_dir, tables.ORDERS)
    stops = tables.read_declared(spark, small_dir, tables.STOPS)
    out = new_run_folder(spark, "ingest-test")
    first = sorted(quality.run_ingest(orders, stops, out).collect())
    q1 = sorted(spark.read.parquet(f"{out}/quarantine/orders").collect())
    a1 = sorted(spark.read.parquet(f"{out}/accepted/orders").collect())
    second = sorted(quality.run_ingest(orders, stops, out).collect())
    assert first == second
    assert sorted(spark.read.parquet(f"{out}/quarantine/orders").collect()) == q1
    assert sorted(spark.read.parquet(f"{out}/accepted/orders").collect()) == a1
    stop_rows = spark.read.parquet(f"{out}/quarantine/stops").collect()
    accepted = spark.read.parquet(f"{out}/accepted/stops")
    assert sum(r["rows"] for r in stop_rows) + accepted.count() == stops.count()
    checks = {r["check"]: r["failing"] for r in first}
    for reason, check in (("orphan_stop", "orphan_stops"), ("contradictory_stop", "contradictory_stops")):
        found = {r["StopID"] for r in stop_rows if r["reason"] == reason}
        assert 0 < len(found) <= checks[check]
    assert accepted.join(orders, "OrderID", "left_anti").isEmpty()
    assert accepted.where("StopStatusCompleteFlag = 1 and StopStatusFailedFlag = 1").isEmpty()
    # a year that has left the extract leaves the accepted orders
    quality.run_ingest(orders.where("year(OrderDate) != 2023"), stops, out)
    assert spark.read.parquet(f"{out}/accepted/orders").where("order_year = 2023").isEmpty()
    # every input row is either accepted once or accounted for in the quarantine
    assert sum(r["rows"] for r in q1) + len(a1) == orders.count()
    dup = {r["reason"] for r in q1}
    assert {"exact_duplicate", "pre_2000_order_date"} <= dup


def test_ingest_reads_each_table_once(spark, small_dir):
    read = {name: spark.sparkContext.accumulator(0) for name in (tables.ORDERS, tables.STOPS)}

    def counting(name):
        def count(batches, seen=read[name]):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch
        rows = tables.read_declared(spark, small_dir, name)
        return rows, rows.mapInArrow(count, rows.schema)

    (orders, counted_orders), (stops, counted_stops) = counting(tables.ORDERS), counting(tables.STOPS)
    quality.run_ingest(counted_orders, counted_stops, new_run_folder(spark, "ingest-test")).collect()
    assert [read[tables.ORDERS].value, read[tables.STOPS].value] == [orders.count(), stops.count()]


def test_ingest_counts_odd_rows(spark):
    # made-up rows: copies of good and bad ones, null ids, two updates of an order
    order = lambda i, partner="A", day=dt.datetime(2024, 5, 1), updated=dt.datetime(2024, 6, 1): (i, partner, day, updated)
    stop = lambda i, order_id, done=1, failed=0: (i, order_id, done, failed)
    orders = spark.createDataFrame(
        [order(1)] * 3 + [order(2, " ")] * 2 + [order(3, None, None)] + [order(4, day=dt.datetime(1999, 1, 1)), order(None)]
        + [order(5), order(5, updated=dt.datetime(2024, 6, 2)), order(6, updated=None)],
        "OrderID long, PartnerName string, OrderDate timestamp_ntz, LastUpdated timestamp_ntz")
    stops = spark.createDataFrame(
        [stop(1, 1)] * 2 + [stop(2, 1, 1, 1)] * 3 + [stop(3, 99), stop(3, 98), stop(4, None, 1, 1), stop(5, 5, None), stop(None, 97)] + [stop(6, 6, 1, 1)],
        "StopID long, OrderID long, StopStatusCompleteFlag int, StopStatusFailedFlag int")
    names = ("null_order_date", "pre_2000_order_date", "null_or_blank_partner", "exact_duplicate_order_rows", "orders_with_versions",
             "exact_duplicate_stop_rows", "orphan_stops", "orders_without_stops", "contradictory_stops")
    found = quality.run_ingest(orders, stops, new_run_folder(spark, "ingest-test"))
    assert {r["check"]: r["failing"] for r in found.collect()} == dict(zip(names, (1, 1, 3, 3, 1, 3, 2, 4, 3), strict=True))
    nothing = quality.run_ingest(orders.limit(0), stops.limit(0), new_run_folder(spark, "ingest-test"))
    assert [r["failing"] for r in nothing.collect()] == [0] * 9


def test_ingest_checks_need_no_join(spark):
    ids = spark.createDataFrame([(1, True), (2, False), (3, False)], "OrderID long, versions boolean")
    stops = spark.createDataFrame([(1, None), (1, "contradictory_stop"), (9, "orphan_stop")], "OrderID long, reason string")
    bad_orders = spark.createDataFrame([(None, "A", "null_order_date", 2)], "OrderDate timestamp_ntz, PartnerName string, reason string, rows long")
    bad_stops = spark.createDataFrame([(5, 1, 1, "contradictory_stop", 1), (6, 1, 0, "orphan_stop", 1)],
                                      "StopID long, StopStatusCompleteFlag int, StopStatusFailedFlag int, reason string, rows long")
    checks = quality.ingest_checks(ids, stops, bad_orders, bad_stops)
    assert [r["failing"] for r in checks.collect()] == [2, 0, 0, 1, 1, 0, 1, 2, 1]
    assert "Join" not in checks._jdf.queryExecution().executedPlan().toString()


def test_declared_schema_rejects_a_misfit_file(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "OrderID string, PartnerName string")
    bad.write.parquet(str(tmp_path / "wms_orders.parquet"))
    with pytest.raises(ValueError):
        tables.read_declared(spark, str(tmp_path), tables.ORDERS)


def test_every_file_must_fit_the_declared_schema(spark, small_dir, tmp_path):
    orders = tables.read_table(spark, small_dir, tables.ORDERS)
    path = str(tmp_path / "wms_orders.parquet")
    orders.write.parquet(path)
    orders.limit(5).withColumn("OrderID", F.col("OrderID").cast("string")).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="declared schema"):
        tables.read_declared(spark, str(tmp_path), tables.ORDERS)


def test_discovery_lists_tables_and_columns(spark, small_dir):
    named = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("wms_orders", "orders_v1")}
    out = profile.discover(named)
    rows = {r["table_name"]: r for r in out["tables"].collect()}
    assert rows["wms_orders"]["rows"] == pd.read_parquet(f"{small_dir}/wms_orders.parquet").shape[0]
    assert rows["wms_orders"]["likely"] and rows["orders_v1"]["columns"] == 11
    cols = {(r["table_name"], r["column_name"]): r for r in out["columns"].collect()}
    assert cols[("orders_v1", "TimeConfToBook")]["data_type"] == "string"
    assert cols[("wms_orders", "OrderID")]["ordinal"] == 1
