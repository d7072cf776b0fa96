"""Reports under several request shapes, each checked against DuckDB SQL
built from the same parameters."""

import datetime as dt

import pytest

from dropledger.functions.filters import OrderFilter
from dropledger.operators import reports, rollups
from dropledger.sources import tables
from tests.compare import assert_same

KEYS = ("Quegineand Living Limited", "Quaimo", "Sashind Ltd")

REQUESTS = {
    "december": OrderFilter.for_year(KEYS, 2024, 12, excluded=("Cancelled",)),
    "service": OrderFilter.for_year(KEYS, 2024, service="Standard", excluded=("Cancelled",)),
    "one_day": OrderFilter(KEYS, dt.date(2024, 11, 18), dt.date(2024, 11, 19)),
    "any_year": OrderFilter(KEYS, month_any_year=2, excluded=("Cancelled", "Booked")),
    "order_type": OrderFilter.for_year(KEYS, 2025, order_type="Delivery"),
    "nobody": OrderFilter.for_year(("NO SUCH PARTNER",), 2024),
}


def _where(flt: OrderFilter, alias: str = "o", exclusion: bool = True) -> str:
    keys = ", ".join("'" + k.replace("'", "''") + "'" for k in flt.client_keys)
    parts = [f"{alias}.PartnerName IN ({keys})"]
    if flt.date_from is not None:
        parts.append(f"{alias}.OrderDate >= TIMESTAMP '{flt.date_from:%Y-%m-%d} 00:00:00'")
    if flt.date_to is not None:
        parts.append(f"{alias}.OrderDate < TIMESTAMP '{flt.date_to:%Y-%m-%d} 00:00:00'")
    if flt.month_any_year is not None:
        parts.append(f"month({alias}.OrderDate) = {flt.month_any_year}")
    if flt.service is not None:
        parts.append(f"{alias}.ServiceLevelName = '{flt.service}'")
    if flt.order_type is not None:
        parts.append(f"{alias}.OrderTypeName = '{flt.order_type}'")
    if exclusion and flt.excluded:
        xs = ", ".join(f"'{x}'" for x in flt.excluded)
        parts.append(f"({alias}.OrderStatusName IS NULL OR {alias}.OrderStatusName NOT IN ({xs}))")
    return " AND ".join(parts)


@pytest.fixture(scope="module")
def frames(spark, sf_dir):
    return tables.read_table(spark, sf_dir, tables.ORDERS), tables.read_table(spark, sf_dir, tables.STOPS)


@pytest.mark.parametrize("name", sorted(REQUESTS))
def test_order_totals(frames, duck, name):
    flt = REQUESTS[name]
    sql = f"""
    SELECT sum(OrderCharges) AS total_sales, count(DISTINCT OrderID) AS total_orders,
           coalesce(sum(coalesce(OrderStatusCompleteFlag, 0)), 0) AS completed_orders,
           CAST(sum(OrderWeight) AS DOUBLE) / nullif(count(OrderWeight), 0) AS avg_weight,
           CAST(sum(OrderTimeConfToBook) AS DOUBLE) / nullif(count(OrderTimeConfToBook), 0) AS avg_c2b_s,
           coalesce(sum(coalesce(OrderBookingConfFlag, 0)), 0) AS book_conf
    FROM wms_orders o WHERE {_where(flt)}"""
    cols = ["total_sales", "total_orders", "completed_orders", "avg_weight", "avg_c2b_s", "book_conf"]
    assert_same(reports.order_totals(frames[0], flt), duck, sql, cols)


@pytest.mark.parametrize("name", sorted(REQUESTS))
def test_attempt_totals(frames, duck, name):
    flt = REQUESTS[name]
    sql = f"""
    SELECT count(s.OrderID) AS total, coalesce(sum(coalesce(s.StopStatusCompleteFlag, 0)), 0) AS successful,
           coalesce(sum(coalesce(s.StopTimeLateFlag, 0)), 0) AS late
    FROM wms_stops s JOIN wms_orders o ON s.OrderID = o.OrderID WHERE {_where(flt, exclusion=False)}"""
    assert_same(reports.attempt_totals(frames[0], frames[1], flt), duck, sql, ["total", "successful", "late"])


@pytest.mark.parametrize("name", sorted(REQUESTS))
def test_orders_by_week(frames, duck, name):
    flt = REQUESTS[name]
    sql = f"""
    SELECT CAST(date_trunc('week', OrderDate) AS DATE) AS week_start, sum(OrderCharges) AS sales,
           count(DISTINCT OrderID) AS orders
    FROM wms_orders o WHERE {_where(flt)} GROUP BY 1"""
    assert_same(reports.orders_by_week(frames[0], flt), duck, sql, ["week_start", "sales", "orders"])


@pytest.mark.parametrize("name", sorted(REQUESTS))
def test_per_order_rollup(frames, duck, name):
    flt = REQUESTS[name]
    sql = f"""
    WITH po AS (
      SELECT year(o.OrderDate) AS y, month(o.OrderDate) AS m, o.OrderID,
             sum(coalesce(s.StopStatusOutstandingFlag, 0)) AS outstanding,
             max(coalesce(o.OrderStatusCompleteFlag, 0)) AS done, max(coalesce(o.DelOnTimeFlag, 0)) AS on_time
      FROM wms_orders o LEFT JOIN wms_stops s ON s.OrderID = o.OrderID WHERE {_where(flt)} GROUP BY 1, 2, 3)
    SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, sum(outstanding) AS no_attempt,
           count(*) FILTER (WHERE done = 1 AND on_time = 1) AS first_time, count(*) AS scoped_orders
    FROM po GROUP BY 1, 2"""
    assert_same(rollups.per_order_rollup(frames[0], frames[1], flt), duck, sql)


def test_requests_select_rows(frames):
    orders = frames[0]
    for name in ("december", "service", "one_day", "any_year", "order_type"):
        assert orders.filter(REQUESTS[name].scope()).count() > 0, name
