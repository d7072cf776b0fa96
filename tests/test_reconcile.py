from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dropledger.functions.filters import OrderFilter
from dropledger.operators import reconcile
from dropledger.plans import standard
from tests.compare import assert_same

CASES = [
    (standard.reconcile_by_status, reconcile.RECONCILE_BY_STATUS_SQL),
    (standard.reconcile_by_month, reconcile.RECONCILE_BY_MONTH_SQL),
    (standard.reconcile_by_partner, reconcile.RECONCILE_BY_PARTNER_SQL),
    (standard.reconcile_report, reconcile.RECONCILE_REPORT_SQL),
    (standard.three_readings, reconcile.THREE_READINGS_SQL),
    (standard.status_split, reconcile.STATUS_SPLIT_SQL),
    (standard.monthly_gap, reconcile.MONTHLY_GAP_SQL),
    (standard.null_status, reconcile.NULL_STATUS_SQL),
    (standard.counting_methods, reconcile.COUNTING_METHODS_SQL),
    (standard.by_year, reconcile.BY_YEAR_SQL),
    (standard.partner_directory, reconcile.PARTNER_DIRECTORY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reconcile_matches_sql(spark, sf_dir, duck, run, sql):
    assert assert_same(run(spark, sf_dir), duck, sql) > 0


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reconcile_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_readings_are_ordered_and_dropped_rows_explain_the_gap(spark, sf_dir):
    r = {row["reading"]: row["orders"] for row in standard.three_readings(spark, sf_dir).collect()}
    assert r["every_row"] >= r["fixed_rule"] >= r["old_rule"]
    split = standard.status_split(spark, sf_dir).filter(F.col("old_build") == "dropped")
    assert split.agg(F.sum("orders")).collect()[0][0] == r["every_row"] - r["old_rule"]


def test_literal_no_status_stays_apart_from_null(spark):
    # made-up rows for the test: one null status, one literal '(no status)'
    rows = [(1, "K", None, 10.0), (2, "K", "(no status)", 5.0), (3, "K", "Cancelled", 1.0)]
    df = spark.createDataFrame(rows, "OrderID long, PartnerName string, OrderStatusName string, c double")
    df = df.select(
        "OrderID", "PartnerName", "OrderStatusName",
        F.col("c").cast("decimal(12,2)").alias("OrderCharges"),
        F.lit(None).cast("bigint").alias("OrderItemsCount"), F.lit("n").alias("OrderNumber"),
        F.lit("2024-05-01 10:00:00").cast("timestamp_ntz").alias("OrderDate"),
        F.lit("x").alias("ServiceLevelName"), F.lit("x").alias("OrderTypeName"),
    )
    flt = OrderFilter.for_year(("K",), 2024, excluded=("Cancelled",))
    scope = reconcile.reconcile_scope(df, flt)
    out = {(r["status"], r["label"]): r["kept"] for r in reconcile.by_status(scope, flt.excluded).collect()}
    assert out == {(None, "(no status)"): 1, ("(no status)", "(no status)"): 1, ("Cancelled", "Cancelled"): 0}
    s = reconcile.summary(scope).collect()[0]
    assert s["dropped_rows"] == 1 and s["cause_statuses"] == ["Cancelled"] and s["verdict"] == "explained"
    flt_none = OrderFilter.for_year(("K",), 2024)
    s2 = reconcile.summary(reconcile.reconcile_scope(df, flt_none)).collect()[0]
    assert s2["verdict"] == "match_except_blanks" and s2["cause_statuses"] == []


def test_verdicts(spark):
    # made-up rows: one dropped status, one blank order number
    made = lambda *rows: spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                               "OrderID long, OrderNumber string, OrderItemsCount long, OrderCharges decimal(12,2), OrderStatusName string, kept boolean")
    row = lambda *rows: reconcile.summary(made(*rows)).first()
    full, blank, gone = ("SO1", 1, Decimal(5), None, True), (None, 1, Decimal(5), "Booked", True), ("SO2", 0, None, "Cancelled", False)
    assert row(full)["verdict"] == "match"
    assert row(full, blank)["verdict"] == "match_except_blanks"
    found = row(full, blank, gone)
    assert (found["verdict"], found["rows_with_items"], found["rows_with_number"], found["dropped_rows"], found["dropped_sales"], found["cause_statuses"]) == (
        "explained", 3, 2, 1, 0, ["Cancelled"])
