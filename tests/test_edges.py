"""Hand-made edge rows for the filters, weeks, ratios and drifted extracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropledger.functions.filters import OrderFilter
from dropledger.operators import overview, reports
from dropledger.sources import tables

ORDER_COLS = [f.name for f in tables.ORDERS_SCHEMA.fields]


def _orders(spark, rows):
    """Made-up order rows: (OrderID, PartnerName, OrderDate, status, charges, service, type)."""
    full = []
    for oid, partner, date, status, charges, service, otype in rows:
        full.append({
            "OrderID": oid, "PartnerName": partner, "OrderDate": date, "OrderStatusName": status,
            "OrderCharges": charges, "ServiceLevelName": service, "OrderTypeName": otype,
        })
    df = spark.createDataFrame(full, "OrderID long, PartnerName string, OrderDate timestamp_ntz, "
                                     "OrderStatusName string, OrderCharges decimal(12,2), ServiceLevelName string, "
                                     "OrderTypeName string")
    for f in tables.ORDERS_SCHEMA.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*ORDER_COLS)


def test_last_moment_of_a_period_is_kept_and_next_day_is_not(spark):
    from decimal import Decimal as D
    rows = [
        (1, "K", dt.datetime(2024, 12, 31, 23, 59, 59), "Completed", D("1.00"), "Std", "Delivery"),
        (2, "K", dt.datetime(2025, 1, 1, 0, 0, 0), "Completed", D("2.00"), "Std", "Delivery"),
        (3, "K", dt.datetime(2024, 1, 1, 0, 0, 0), None, D("4.00"), "Std", "Delivery"),
    ]
    df = _orders(spark, rows)
    tot = reports.order_totals(df, OrderFilter.for_year(["K"], 2024, excluded=("Cancelled",))).collect()[0]
    assert tot["total_orders"] == 2 and float(tot["total_sales"]) == 5.0
    day = OrderFilter(("K",), dt.date(2024, 12, 31), dt.date(2025, 1, 1))
    assert reports.order_totals(df, day).collect()[0]["total_orders"] == 1


def test_week_across_a_year_end_is_one_week(spark):
    from decimal import Decimal as D
    rows = [
        (1, "K", dt.datetime(2025, 12, 29, 9), "Completed", D("1.00"), "Std", "Delivery"),
        (2, "K", dt.datetime(2026, 1, 1, 9), "Completed", D("2.00"), "Std", "Delivery"),
    ]
    df = _orders(spark, rows)
    weeks = reports.orders_by_week(df, OrderFilter(("K",), dt.date(2025, 1, 1), dt.date(2027, 1, 1))).collect()
    assert len(weeks) == 1
    assert weeks[0]["week_start"] == dt.date(2025, 12, 29)
    assert weeks[0]["label"] == "29 Dec - 04 Jan 26" and weeks[0]["orders"] == 2


def test_invalid_months_are_rejected():
    with pytest.raises(ValueError):
        OrderFilter.for_year(["K"], 2024, 13)
    with pytest.raises(ValueError):
        OrderFilter(("K",), month_any_year=0)
    with pytest.raises(ValueError):
        OrderFilter(("",))


def test_order_type_is_compared_exactly_and_keys_count_once():
    order_type = "  " + "x" * 150 + " "
    flt = OrderFilter(("K", "L", "K"), order_type=order_type)
    assert flt.order_type == order_type and flt.client_keys == ("K", "L")


def test_percentages_are_rounded_once(spark):
    from dropledger.functions.expr import pct
    rows = [(15002, 30001, 50.0), (1, 3, 33.33), (1, 800, 0.13), (0, 5, 0.0), (5, 0, None), (7, 7, 100.0)]
    df = spark.createDataFrame(rows, "a long, b long, want double")
    assert [r["got"] for r in df.select(pct("a", "b").alias("got")).collect()] == [r[2] for r in rows]


def test_null_status_survives_the_exclusion_but_not_equality_filters(spark):
    from decimal import Decimal as D
    rows = [
        (1, "K", dt.datetime(2024, 5, 1), None, D("1.00"), None, "Delivery"),
        (2, "K", dt.datetime(2024, 5, 1), "Cancelled", D("2.00"), "Std", "Delivery"),
        (3, "K", dt.datetime(2024, 5, 1), "Open", D("4.00"), "Std", None),
    ]
    df = _orders(spark, rows)
    base = OrderFilter.for_year(["K"], 2024, excluded=("Cancelled",))
    assert reports.order_totals(df, base).collect()[0]["total_orders"] == 2
    with_service = OrderFilter.for_year(["K"], 2024, service="Std", excluded=("Cancelled",))
    assert reports.order_totals(df, with_service).collect()[0]["total_orders"] == 1


def test_empty_attempts_give_zero_counts_and_null_ratios(spark, sf_dir):
    orders = tables.read_table(spark, sf_dir, tables.ORDERS)
    stops = tables.read_table(spark, sf_dir, tables.STOPS).limit(0)
    keys = [r[0] for r in orders.filter(F.col("PartnerName").isNotNull()).select("PartnerName").limit(1).collect()]
    parts = overview.dashboard_parts(orders, stops, OrderFilter.for_year(keys, 2024))
    att = parts["attempts"].collect()[0]
    assert att["total"] == 0 and att["success_ratio"] is None and att["on_time_pct"] is None
    for m in parts["by_month"].collect():
        assert m["attempts"] == 0 and m["success_ratio"] is None
