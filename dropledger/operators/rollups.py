"""Re-aggregatable rollups: read the orders once, answer any month, week,
partner or total from the result.

Averages are never stored; each measure keeps a ``*_sum``/``*_cnt`` pair so
any set of cells folds back to exact means.  Order counts are distinct
OrderIDs per cell: summing them over cells is exact as long as an OrderID
lies in one cell, which the order-id duplicate report checks before a rollup
is published.

Attempts are paired with the parent order rows inside the filter, so only the
company's stops are ever aggregated: the filtered orders are the small side of
the join (broadcast by adaptive execution when its measured size allows, a
shuffle join otherwise), and the per-order figures use a semi-join to cut the
stops down before they are grouped by OrderID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.functions.expr import flag_sum
from dropledger.functions.filters import OrderFilter
from dropledger.plans.scope import DEFAULT_SCOPE_SQL

# Measures kept as (sum, non-null count) pairs: (prefix, source column).
PAIR_MEASURES = (
    ("weight", "OrderWeight"),
    ("cube", "OrderCube"),
    ("items", "OrderItemsCount"),
    ("c2b", "OrderTimeConfToBook"),
    ("b2d", "OrderTimeBookToCompleted"),
    ("c2d", "OrderTimeConfToCompleted"),
)

ROLLUP_GRAIN = ("year", "month", "week_start", "partner")

STOP_FLAGS = (
    ("successful", "StopStatusCompleteFlag"),
    ("failed", "StopStatusFailedFlag"),
    ("outstanding", "StopStatusOutstandingFlag"),
    ("on_time", "StopTimeOnTimeFlag"),
    ("late", "StopTimeLateFlag"),
    ("early", "StopTimeEarlyFlag"),
)


def order_measures() -> list:
    """The additive measures of one rollup cell."""
    exprs = [
        "sum(OrderCharges) AS sales",
        "count(DISTINCT OrderID) AS orders",
        "CAST(coalesce(sum(coalesce(OrderStatusCompleteFlag, 0)), 0) AS BIGINT) AS completed",
        "CAST(coalesce(sum(coalesce(OrderBookingReqFlag, 0)), 0) AS BIGINT) AS book_req",
        "CAST(coalesce(sum(coalesce(OrderBookingConfFlag, 0)), 0) AS BIGINT) AS book_conf",
    ]
    for prefix, source in PAIR_MEASURES:
        exprs.append(f"sum({source}) AS {prefix}_sum")
        exprs.append(f"count({source}) AS {prefix}_cnt")
    return [F.expr(e) for e in exprs]


def with_order_grain(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "*",
        "year(OrderDate) AS year",
        "month(OrderDate) AS month",
        "to_date(date_trunc('week', OrderDate)) AS week_start",
        "PartnerName AS partner",
    )


def order_rollup(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """One row per (year, month, week_start, partner) of the filtered orders."""
    scoped = orders.filter(flt.scope())
    return with_order_grain(scoped).groupBy(*ROLLUP_GRAIN).agg(*order_measures())


def attempt_pairs(orders: DataFrame, stops: DataFrame, flt: OrderFilter) -> DataFrame:
    """Every stop row paired with each passing order row of its OrderID.

    The status exclusion does not apply to attempts.  Order columns carried:
    OrderID, OrderDate and the attributes; stop columns: the six flags.
    """
    scoped = orders.filter(flt.scope(with_exclusion=False)).select(
        "OrderID", "OrderDate", "OrderTypeName", "OrderStatusName"
    )
    flags = stops.select("OrderID", *[src for _, src in STOP_FLAGS])
    return flags.join(scoped, "OrderID", "inner")


def attempt_measures() -> list:
    return [F.expr("count(1) AS total")] + [flag_sum(src).alias(name) for name, src in STOP_FLAGS]


def attempt_rollup(orders: DataFrame, stops: DataFrame, flt: OrderFilter) -> DataFrame:
    """Attempt outcomes per (year, month) of the parent order."""
    pairs = attempt_pairs(orders, stops, flt)
    return (
        pairs.groupBy(F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"))
        .agg(*attempt_measures())
    )


def stops_by_order(stops: DataFrame, orders_in_scope: DataFrame | None = None) -> DataFrame:
    """Stop figures per OrderID: attempts (rows) and the six flag sums.

    With ``orders_in_scope`` the stops are first cut to those OrderIDs by a
    semi-join, so a one-company report never groups the whole stops table.
    """
    if orders_in_scope is not None:
        stops = stops.join(orders_in_scope.select("OrderID"), "OrderID", "left_semi")
    return stops.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("stop_rows"), *[flag_sum(src).alias(f"stop_{name}") for name, src in STOP_FLAGS]
    )


def per_order(orders: DataFrame, stops: DataFrame, flt: OrderFilter, with_exclusion: bool = True) -> DataFrame:
    """One row per (year, month, OrderID) of the filtered orders, each order row
    paired with every stop row of its OrderID (or kept alone without stops).

    outstanding = outstanding flags over pairs; done, on_time = max order flags.
    """
    scoped = orders.filter(flt.scope(with_exclusion=with_exclusion)).select(
        "OrderID",
        F.year("OrderDate").alias("year"),
        F.month("OrderDate").alias("month"),
        "OrderStatusCompleteFlag",
        "DelOnTimeFlag",
    )
    by_order = stops_by_order(stops, scoped)
    joined = scoped.join(by_order, "OrderID", "left")
    return joined.groupBy("year", "month", "OrderID").agg(
        flag_sum("stop_outstanding").alias("outstanding"),
        F.max(F.coalesce("OrderStatusCompleteFlag", F.lit(0))).alias("done"),
        F.max(F.coalesce("DelOnTimeFlag", F.lit(0))).alias("on_time"),
    )


def per_order_rollup(orders: DataFrame, stops: DataFrame, flt: OrderFilter) -> DataFrame:
    """no_attempt (outstanding stop flags), first_time and scoped_orders per (year, month)."""
    po = per_order(orders, stops, flt)
    return po.groupBy("year", "month").agg(
        F.sum("outstanding").cast("bigint").alias("no_attempt"),
        F.count(F.when((F.col("done") == 1) & (F.col("on_time") == 1), F.lit(1))).alias("first_time"),
        F.count(F.lit(1)).alias("scoped_orders"),
    )


# Reference SQL for the default request (see plans.scope).
ORDER_ROLLUP_SQL = DEFAULT_SCOPE_SQL + """
SELECT CAST(year(OrderDate) AS INTEGER) AS year, CAST(month(OrderDate) AS INTEGER) AS month,
       CAST(date_trunc('week', OrderDate) AS DATE) AS week_start, PartnerName AS partner,
       sum(OrderCharges) AS sales, count(DISTINCT OrderID) AS orders,
       coalesce(sum(coalesce(OrderStatusCompleteFlag, 0)), 0) AS completed,
       coalesce(sum(coalesce(OrderBookingReqFlag, 0)), 0) AS book_req,
       coalesce(sum(coalesce(OrderBookingConfFlag, 0)), 0) AS book_conf,
       sum(OrderWeight) AS weight_sum, count(OrderWeight) AS weight_cnt,
       sum(OrderCube) AS cube_sum, count(OrderCube) AS cube_cnt,
       sum(OrderItemsCount) AS items_sum, count(OrderItemsCount) AS items_cnt,
       sum(OrderTimeConfToBook) AS c2b_sum, count(OrderTimeConfToBook) AS c2b_cnt,
       sum(OrderTimeBookToCompleted) AS b2d_sum, count(OrderTimeBookToCompleted) AS b2d_cnt,
       sum(OrderTimeConfToCompleted) AS c2d_sum, count(OrderTimeConfToCompleted) AS c2d_cnt
FROM kept
GROUP BY 1, 2, 3, 4
"""

ATTEMPT_ROLLUP_SQL = DEFAULT_SCOPE_SQL + """
SELECT CAST(year(o.OrderDate) AS INTEGER) AS year, CAST(month(o.OrderDate) AS INTEGER) AS month,
       count(*) AS total,
       sum(coalesce(s.StopStatusCompleteFlag, 0)) AS successful,
       sum(coalesce(s.StopStatusFailedFlag, 0)) AS failed,
       sum(coalesce(s.StopStatusOutstandingFlag, 0)) AS outstanding,
       sum(coalesce(s.StopTimeOnTimeFlag, 0)) AS on_time,
       sum(coalesce(s.StopTimeLateFlag, 0)) AS late,
       sum(coalesce(s.StopTimeEarlyFlag, 0)) AS early
FROM wms_stops s JOIN scoped o ON s.OrderID = o.OrderID
GROUP BY 1, 2
"""

PER_ORDER_ROLLUP_SQL = DEFAULT_SCOPE_SQL + """
, po AS (
  SELECT year(o.OrderDate) AS y, month(o.OrderDate) AS m, o.OrderID,
         sum(coalesce(s.StopStatusOutstandingFlag, 0)) AS outstanding,
         max(coalesce(o.OrderStatusCompleteFlag, 0)) AS done,
         max(coalesce(o.DelOnTimeFlag, 0)) AS on_time
  FROM kept o LEFT JOIN wms_stops s ON s.OrderID = o.OrderID
  GROUP BY 1, 2, 3
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       sum(outstanding) AS no_attempt,
       count(*) FILTER (WHERE done = 1 AND on_time = 1) AS first_time,
       count(*) AS scoped_orders
FROM po GROUP BY 1, 2
"""
