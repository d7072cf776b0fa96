"""Reconciliation: explain why the dashboard's reading of a company's orders
differs from an every-row reading of the same table.

Every reading comes from one scan with conditional aggregates (``when`` inside
``sum``/``count``) rather than a union of separately filtered scans.  Null
statuses get their own group and a label; they are never lost by the
exclusion, except under the deliberately reproduced old rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.functions.expr import count_when, non_blank, round_half_up
from dropledger.functions.filters import OrderFilter, status_kept, status_kept_old_rule
from dropledger.plans.scope import DEFAULT_SCOPE_SQL

NO_STATUS = "(no status)"


def reconcile_scope(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """The company's rows in whole years of the request (month dropped),
    every status, with a ``kept`` flag for the dashboard's exclusion."""
    year_flt = flt.without_month()
    scoped = orders.filter(year_flt.tenant() & year_flt.period() & year_flt.attributes())
    return scoped.withColumn("kept", status_kept(F.col("OrderStatusName"), flt.excluded))


def _counts() -> list:
    return [
        F.count(F.lit(1)).alias("rows_all"),
        F.count_distinct("OrderID").alias("distinct_orders"),
        F.count("OrderItemsCount").alias("rows_with_items"),
        F.count("OrderNumber").alias("rows_with_number"),
        F.sum("OrderCharges").alias("sales"),
    ]


def _dashboard_sales() -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("kept"), F.coalesce("OrderCharges", F.lit(0)))), F.lit(0)).cast(
        "decimal(22,2)"
    )


def by_status(scope: DataFrame, excluded: tuple[str, ...]) -> DataFrame:
    return (
        scope.groupBy(F.col("OrderStatusName").alias("status"))
        .agg(*_counts())
        .select(
            "status",
            F.coalesce("status", F.lit(NO_STATUS)).alias("label"),
            "rows_all",
            "distinct_orders",
            "rows_with_items",
            "rows_with_number",
            "sales",
            status_kept(F.col("status"), excluded).cast("int").alias("kept"),
        )
    )


def by_month(scope: DataFrame) -> DataFrame:
    return scope.groupBy(F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month")).agg(
        *_counts(), count_when(F.col("kept")).alias("dashboard_rows"), _dashboard_sales().alias("dashboard_sales")
    )


def by_partner(scope: DataFrame) -> DataFrame:
    return scope.groupBy(F.col("PartnerName").alias("partner")).agg(
        *_counts(), count_when(F.col("kept")).alias("dashboard_rows")
    )


def summary(scope: DataFrame) -> DataFrame:
    """One row: every-row and dashboard readings, what was dropped, why, and a verdict.

    Without dropped rows the readings match, but another report that counts items or order
    numbers differs where those are blank.
    """
    agg = scope.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_distinct("OrderID").alias("all_orders"),
        F.sum("OrderCharges").alias("all_sales"),
        F.count("OrderItemsCount").alias("rows_with_items"),
        F.count("OrderNumber").alias("rows_with_number"),
        count_when(F.col("kept")).alias("dashboard_rows"),
        _dashboard_sales().alias("dashboard_sales"),
        F.array_sort(F.collect_set(F.when(~F.col("kept"), F.col("OrderStatusName")))).alias("cause_statuses"),
    )
    dropped_rows = F.col("all_rows") - F.col("dashboard_rows")
    blanks = (F.col("rows_with_items") < F.col("all_rows")) | (F.col("rows_with_number") < F.col("all_rows"))
    return agg.select(
        "all_rows", "all_orders", "all_sales", "rows_with_items", "rows_with_number", "dashboard_rows", "dashboard_sales",
        dropped_rows.alias("dropped_rows"),
        (F.coalesce("all_sales", F.lit(0)) - F.col("dashboard_sales")).cast("decimal(22,2)").alias("dropped_sales"),
        "cause_statuses",
        F.when(dropped_rows > 0, "explained").when(blanks, "match_except_blanks").otherwise("match").alias("verdict"),
    )


def write_reconciliation(scope: DataFrame, excluded: tuple[str, ...], out_dir: str) -> DataFrame:
    """Writes the status, month and partner tables and the summary beside each other, from one
    scan of the orders; returns the stored summary."""
    rows = scope.select("OrderID", "OrderNumber", "OrderItemsCount", "OrderCharges", "OrderStatusName", "OrderDate", "PartnerName", "kept").persist()
    try:
        tables = {"by_status": by_status(rows, excluded), "by_month": by_month(rows), "by_partner": by_partner(rows), "summary": summary(rows)}
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    finally:
        rows.unpersist()
    return scope.sparkSession.read.schema(tables["summary"].schema).parquet(f"{out_dir}/summary")


# -- readings of the old and fixed exclusion rules ---------------------------

def _period_scope(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    return orders.filter(flt.tenant() & flt.period())


def three_readings(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    scoped = _period_scope(orders, flt)
    old = status_kept_old_rule(F.col("OrderStatusName"), flt.excluded)
    fixed = status_kept(F.col("OrderStatusName"), flt.excluded)

    def reading(name, pred):
        return F.struct(
            F.lit(name).alias("reading"),
            count_when(pred).alias("orders"),
            round_half_up(F.sum(F.when(pred, F.col("OrderCharges"))), 2).cast("decimal(22,2)").alias("sales"),
        )

    agg = scoped.agg(
        reading("every_row", F.lit(True)).alias("a"), reading("old_rule", old).alias("b"),
        reading("fixed_rule", fixed).alias("c"),
    )
    return agg.select(F.inline(F.array("a", "b", "c")))


def status_split(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    scoped = _period_scope(orders, flt)
    old = status_kept_old_rule(F.col("status"), flt.excluded)
    return (
        scoped.groupBy(F.col("OrderStatusName").alias("status"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("OrderCharges").alias("_sales"))
        .select(
            "status",
            F.coalesce("status", F.lit(NO_STATUS)).alias("order_status"),
            F.when(old, F.lit("counted")).otherwise(F.lit("dropped")).alias("old_build"),
            "orders",
            round_half_up("_sales", 2).cast("decimal(22,2)").alias("sales"),
        )
    )


def monthly_gap(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    scoped = _period_scope(orders, flt)
    old = status_kept_old_rule(F.col("OrderStatusName"), flt.excluded)
    agg = scoped.groupBy(F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month")).agg(
        F.count(F.lit(1)).alias("all_orders"),
        round_half_up(F.sum("OrderCharges"), 2).cast("decimal(22,2)").alias("all_sales"),
        count_when(old).alias("old_orders"),
        round_half_up(F.coalesce(F.sum(F.when(old, F.coalesce("OrderCharges", F.lit(0)))), F.lit(0)), 2)
        .cast("decimal(22,2)")
        .alias("old_sales"),
    )
    return agg.select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMM-yy").alias("month_label"),
        "all_orders",
        "all_sales",
        "old_orders",
        "old_sales",
        (F.col("all_orders") - F.col("old_orders")).alias("orders_missing"),
        (F.col("all_sales") - F.col("old_sales")).cast("decimal(22,2)").alias("sales_missing"),
    )


def null_status(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    scoped = _period_scope(orders, flt).filter(F.col("OrderStatusName").isNull())
    return scoped.agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(F.sum("OrderCharges"), 2).cast("decimal(22,2)").alias("sales"),
    )


def counting_methods(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    return (
        _period_scope(orders, flt)
        .groupBy(F.col("PartnerName").alias("partner"))
        .agg(
            F.count(F.lit(1)).alias("rows_all"),
            F.count_distinct("OrderID").alias("distinct_orders"),
            F.count("OrderNumber").alias("with_number"),
            F.count("OrderItemsCount").alias("with_items"),
        )
    )


def by_year(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """Every year of the company's orders, stray and null years included."""
    return (
        orders.filter(flt.tenant())
        .groupBy(F.year("OrderDate").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_up(F.sum("OrderCharges"), 2).cast("decimal(22,2)").alias("sales"),
            F.min("OrderDate").alias("earliest"),
            F.max("OrderDate").alias("latest"),
        )
    )


def partner_directory(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(non_blank("PartnerName"))
        .groupBy(F.col("PartnerName").alias("partner"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("OrderDate").alias("first_order"),
            F.max("OrderDate").alias("last_order"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL for the default request (DuckDB).

_KEPT = "(OrderStatusName IS NULL OR OrderStatusName NOT IN ('Cancelled'))"
_OLD = "(OrderStatusName IS NOT NULL AND OrderStatusName NOT IN ('Cancelled'))"
_COUNTS = """count(*) AS rows_all, count(DISTINCT OrderID) AS distinct_orders,
       count(OrderItemsCount) AS rows_with_items, count(OrderNumber) AS rows_with_number,
       sum(OrderCharges) AS sales"""

RECONCILE_BY_STATUS_SQL = DEFAULT_SCOPE_SQL + f"""
SELECT OrderStatusName AS status, coalesce(OrderStatusName, '{NO_STATUS}') AS label, {_COUNTS},
       CAST(CASE WHEN {_KEPT} THEN 1 ELSE 0 END AS INTEGER) AS kept
FROM scoped GROUP BY OrderStatusName
"""

RECONCILE_BY_MONTH_SQL = DEFAULT_SCOPE_SQL + f"""
SELECT CAST(year(OrderDate) AS INTEGER) AS year, CAST(month(OrderDate) AS INTEGER) AS month, {_COUNTS},
       count(*) FILTER (WHERE {_KEPT}) AS dashboard_rows,
       coalesce(sum(coalesce(OrderCharges, 0)) FILTER (WHERE {_KEPT}), 0) AS dashboard_sales
FROM scoped GROUP BY 1, 2
"""

RECONCILE_BY_PARTNER_SQL = DEFAULT_SCOPE_SQL + f"""
SELECT PartnerName AS partner, {_COUNTS}, count(*) FILTER (WHERE {_KEPT}) AS dashboard_rows
FROM scoped GROUP BY 1
"""

RECONCILE_REPORT_SQL = DEFAULT_SCOPE_SQL + f"""
, a AS (
  SELECT count(*) AS all_rows, count(DISTINCT OrderID) AS all_orders, sum(OrderCharges) AS all_sales,
         count(OrderItemsCount) AS rows_with_items, count(OrderNumber) AS rows_with_number,
         count(*) FILTER (WHERE {_KEPT}) AS dashboard_rows,
         coalesce(sum(coalesce(OrderCharges, 0)) FILTER (WHERE {_KEPT}), 0) AS dashboard_sales,
         coalesce(list_sort(list_distinct(list(OrderStatusName) FILTER (WHERE NOT {_KEPT}))), []) AS cause_statuses
  FROM scoped
)
SELECT all_rows, all_orders, all_sales, rows_with_items, rows_with_number, dashboard_rows, dashboard_sales,
       all_rows - dashboard_rows AS dropped_rows, coalesce(all_sales, 0) - dashboard_sales AS dropped_sales,
       cause_statuses,
       CASE WHEN all_rows > dashboard_rows THEN 'explained'
            WHEN rows_with_items = all_rows AND rows_with_number = all_rows THEN 'match'
            ELSE 'match_except_blanks' END AS verdict
FROM a
"""

THREE_READINGS_SQL = DEFAULT_SCOPE_SQL + f"""
SELECT 'every_row' AS reading, count(*) AS orders, round(sum(OrderCharges), 2) AS sales FROM scoped
UNION ALL SELECT 'old_rule', count(*) FILTER (WHERE {_OLD}), round(sum(OrderCharges) FILTER (WHERE {_OLD}), 2) FROM scoped
UNION ALL SELECT 'fixed_rule', count(*) FILTER (WHERE {_KEPT}), round(sum(OrderCharges) FILTER (WHERE {_KEPT}), 2)
  FROM scoped
"""

STATUS_SPLIT_SQL = DEFAULT_SCOPE_SQL + f"""
SELECT OrderStatusName AS status, coalesce(OrderStatusName, '{NO_STATUS}') AS order_status,
       CASE WHEN {_OLD} THEN 'counted' ELSE 'dropped' END AS old_build,
       count(*) AS orders, round(sum(OrderCharges), 2) AS sales
FROM scoped GROUP BY OrderStatusName
"""

MONTHLY_GAP_SQL = DEFAULT_SCOPE_SQL + f"""
, g AS (
  SELECT year(OrderDate) AS y, month(OrderDate) AS m, count(*) AS all_orders, round(sum(OrderCharges), 2) AS all_sales,
         count(*) FILTER (WHERE {_OLD}) AS old_orders,
         round(coalesce(sum(coalesce(OrderCharges, 0)) FILTER (WHERE {_OLD}), 0), 2) AS old_sales
  FROM scoped GROUP BY 1, 2
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, strftime(make_date(y, m, 1), '%b-%y') AS month_label,
       all_orders, all_sales, old_orders, old_sales, all_orders - old_orders AS orders_missing,
       all_sales - old_sales AS sales_missing
FROM g
"""

NULL_STATUS_SQL = DEFAULT_SCOPE_SQL + """
SELECT count(*) AS orders, round(sum(OrderCharges), 2) AS sales FROM scoped WHERE OrderStatusName IS NULL
"""

COUNTING_METHODS_SQL = DEFAULT_SCOPE_SQL + """
SELECT PartnerName AS partner, count(*) AS rows_all, count(DISTINCT OrderID) AS distinct_orders,
       count(OrderNumber) AS with_number, count(OrderItemsCount) AS with_items
FROM scoped GROUP BY 1
"""

BY_YEAR_SQL = DEFAULT_SCOPE_SQL + """
SELECT CAST(year(OrderDate) AS INTEGER) AS year, count(*) AS orders, round(sum(OrderCharges), 2) AS sales,
       min(OrderDate) AS earliest, max(OrderDate) AS latest
FROM wms_orders WHERE PartnerName IN (SELECT partner FROM scope_keys) GROUP BY 1
"""

PARTNER_DIRECTORY_SQL = """
SELECT PartnerName AS partner, count(*) AS orders, min(OrderDate) AS first_order, max(OrderDate) AS last_order
FROM wms_orders WHERE PartnerName IS NOT NULL AND PartnerName <> '' GROUP BY 1
"""
