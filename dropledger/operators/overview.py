"""The dashboard view of one company: headline blocks and the monthly, weekly
and partner tables.

The blocks are folds of the three rollups (order cells at year/month/week/
partner grain, attempts per month, per-order figures per month), so a stored
rollup answers any month of its year without touching the base tables.
Sums of ``*_sum`` over sums of ``*_cnt`` give exact means; order counts on the
delivery-report basis come from :func:`reports.delivery_order_counts`.
One-row blocks are combined by a union and one aggregate, never a join.

Every fold takes the columns ``by`` that tell several dashboards apart, so one pass answers all
companies; without any there is one dashboard.  ``unit`` is the number of seconds that a stored
duration counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropledger.functions.expr import (
    human_duration,
    mean_of,
    month_key,
    month_label,
    pct,
    seconds_to_days,
    seconds_to_hours,
    week_label,
)
from dropledger.functions.filters import OrderFilter
from dropledger.operators import reports, rollups
from dropledger.plans.scope import DEFAULT_SCOPE_SQL

ORDER_COUNT_BASIS = "confirmed/completed date"
#: The basis where a table has no such dates, and for stored rollups.
ORDER_DATE_BASIS = "order date"
LEAD_TIME_TEXTS = ("proposed_text", "delivered_text", "completed_text")


def combine_single_rows(*frames: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Put the columns of several frames side by side that have one row each, or one for each ``by``."""
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols.extend(c for c in f.columns if c not in by)
    return merged.groupBy(*by).agg(*[F.max(c).alias(c) for c in cols])


def sum_lost(prefix: str):
    """Whether one of the cells has values whose sum could not be stored."""
    return F.coalesce(F.max((F.col(f"{prefix}_cnt") > 0) & F.col(f"{prefix}_sum").isNull()), F.lit(False))


def _pair_mean(prefix: str):
    """The mean over all cells, null if a cell's sum is lost."""
    return F.when(~sum_lost(prefix), mean_of(F.try_sum(f"{prefix}_sum"), F.sum(f"{prefix}_cnt")))


def totals_block(cells: DataFrame, per_order: DataFrame, order_counts: DataFrame, basis: str = ORDER_COUNT_BASIS,
                 by: tuple[str, ...] = (), unit: int = 1) -> DataFrame:
    """The orders block from rollup cells, per-order rollup and order counts, with the dates that these go by."""
    folded = cells.groupBy(*by).agg(
        F.sum("sales").alias("total_sales"),
        _pair_mean("weight").alias("avg_weight"),
        _pair_mean("cube").alias("avg_cube"),
        _pair_mean("items").alias("avg_items"),
        (_pair_mean("c2b") * unit).alias("_c2b"),
        (_pair_mean("b2d") * unit).alias("_b2d"),
        (_pair_mean("c2d") * unit).alias("_c2d"),
        F.coalesce(F.sum("book_req"), F.lit(0)).alias("_req"),
        F.coalesce(F.sum("book_conf"), F.lit(0)).alias("_conf"),
    )
    ft = per_order.groupBy(*by).agg(
        F.coalesce(F.sum("first_time"), F.lit(0)).cast("bigint").alias("first_time_orders"),
        F.coalesce(F.sum("scoped_orders"), F.lit(0)).alias("_scoped"),
    )
    row = combine_single_rows(folded, ft, order_counts, by=by)
    return row.select(
        *by,
        F.col("total_sales").cast("decimal(22,2)").alias("total_sales"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.lit(basis).alias("order_count_basis"),
        "avg_weight",
        "avg_cube",
        "avg_items",
        seconds_to_days("_c2b").alias("proposed_days"),
        seconds_to_days("_b2d").alias("delivered_days"),
        seconds_to_days("_c2d").alias("completed_days"),
        seconds_to_hours("_c2b").alias("proposed_hours"),
        seconds_to_hours("_b2d").alias("delivered_hours"),
        seconds_to_hours("_c2d").alias("completed_hours"),
        F.coalesce("first_time_orders", F.lit(0)).alias("first_time_orders"),
        pct("first_time_orders", "_scoped").alias("first_time_ratio"),
        pct("_conf", "_req").alias("proposal_acceptance"),
        *[human_duration(c).alias(text) for c, text in zip(("_c2b", "_b2d", "_c2d"), LEAD_TIME_TEXTS, strict=True)],
    )


def attempts_block(attempts: DataFrame, per_order: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    a = attempts.groupBy(*by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("total", "successful", "failed", "outstanding", "on_time")]
    )
    p = per_order.groupBy(*by).agg(F.coalesce(F.sum("no_attempt"), F.lit(0)).cast("bigint").alias("no_attempt"))
    row = combine_single_rows(a, p, by=by).fillna(0)
    return row.select(
        *by,
        "total",
        "successful",
        "failed",
        F.col("outstanding").alias("unknown"),
        "no_attempt",
        pct("successful", "total").alias("success_ratio"),
        pct("on_time", "total").alias("on_time_pct"),
    )


def status_breakdown(attempts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Four punctuality rows, always present."""
    sums = attempts.groupBy(*by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("total", "on_time", "outstanding", "late", "early")]
    )
    labelled = sums.select(
        *by,
        "total",
        F.inline(
            F.array(
                F.struct(F.lit("On Time").alias("label"), F.col("on_time").alias("count")),
                F.struct(F.lit("Unknown").alias("label"), F.col("outstanding").alias("count")),
                F.struct(F.lit("Late").alias("label"), F.col("late").alias("count")),
                F.struct(F.lit("Early").alias("label"), F.col("early").alias("count")),
            )
        ),
    )
    return labelled.select(*by, "label", "count", pct("count", "total").alias("pct"))


def by_month(months: DataFrame, attempts: DataFrame, per_order: DataFrame, by: tuple[str, ...] = (), unit: int = 1) -> DataFrame:
    """Monthly table: ``months`` is orders_by_month; attempts and per-order
    figures are joined on (year, month), both tiny (one row per month)."""
    joined = months.join(attempts, [*by, "year", "month"], "left").join(per_order, [*by, "year", "month"], "left")
    return joined.select(
        *by,
        month_key("year", "month").alias("key"),
        month_label("year", "month").alias("label"),
        "sales",
        "orders",
        "avg_weight",
        "avg_cube",
        "avg_items",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("successful", F.lit(0)).cast("bigint").alias("successful"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("outstanding", F.lit(0)).cast("bigint").alias("unknown"),
        pct(F.coalesce("successful", F.lit(0)), F.coalesce("total", F.lit(0))).alias("success_ratio"),
        pct("first_time", "scoped_orders").alias("first_time_ratio"),
        seconds_to_days(F.col("avg_c2b_s") * unit).alias("proposed_days"),
        seconds_to_days(F.col("avg_b2d_s") * unit).alias("delivered_days"),
        seconds_to_days(F.col("avg_c2d_s") * unit).alias("completed_days"),
    )


def by_week(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Weekly table folded from rollup cells (weeks cut at the cells' period)."""
    return (
        cells.groupBy(*by, "week_start")
        .agg(
            F.sum("sales").cast("decimal(22,2)").alias("sales"),
            F.sum("orders").cast("bigint").alias("orders"),
            _pair_mean("weight").alias("avg_weight"),
            _pair_mean("cube").alias("avg_cube"),
            _pair_mean("items").alias("avg_items"),
        )
        .select(
            *by,
            F.date_format("week_start", "yyyy-MM-dd").alias("key"),
            week_label("week_start").alias("label"),
            "sales",
            "orders",
            "avg_weight",
            "avg_cube",
            "avg_items",
        )
        .orderBy("key")
    )


def by_partner(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Orders per partner name from rollup cells with each partner's share."""
    per = cells.groupBy(*by, F.coalesce("partner", F.lit("")).alias("name")).agg(
        F.sum("orders").cast("bigint").alias("orders")
    )
    # One company's partner names: a handful of rows, so an all-rows window is fine.
    total = F.sum("orders").over(Window.partitionBy(*by or [F.lit(1)]))
    return per.select(*by, "name", "orders", pct(F.col("orders"), total).alias("pct"))


def dashboard_parts(orders: DataFrame, stops: DataFrame, flt: OrderFilter, by_order_date: bool = False, unit: int = 1) -> dict[str, DataFrame]:
    """Every block of one dashboard request, from the base tables.

    Orders are counted by confirmed and completed date, or all by order date if
    ``by_order_date`` is set, as for extracts without the other dates.
    """
    cells = rollups.order_rollup(orders, flt)
    attempts = rollups.attempt_rollup(orders, stops, flt)
    per_order = rollups.per_order_rollup(orders, stops, flt)
    if by_order_date:
        counts = reports.order_totals(orders, flt).select("total_orders", "completed_orders")
    else:
        counts = reports.delivery_order_counts(orders, flt)
    months = reports.orders_by_month(orders, flt)
    return {
        "totals": totals_block(cells, per_order, counts, ORDER_DATE_BASIS if by_order_date else ORDER_COUNT_BASIS, unit=unit),
        "attempts": attempts_block(attempts, per_order),
        "status_breakdown": status_breakdown(attempts),
        "by_month": by_month(months, attempts, per_order, unit=unit),
        "by_week": by_week(cells),
        "by_partner": by_partner(cells),
        "facets": reports.facets(orders, flt),
    }


def dashboard_document(parts: dict[str, DataFrame], request: DataFrame) -> DataFrame:
    """The whole response as one row: the request, two blocks as structs and
    the tables as arrays of structs ordered for display (months by key, weeks
    by date, partners by orders, filter menus by their own order)."""

    def as_struct(df, name):
        return df.select(F.struct(*df.columns).alias(name))

    def as_array(df, name, order_cols):
        cols = [c for c in df.columns if not c.startswith("_")]
        return df.agg(
            F.transform(
                F.array_sort(
                    F.collect_list(F.struct(*[F.col(c) for c in order_cols], F.struct(*cols).alias("_row"))),
                ),
                lambda x: x["_row"],
            ).alias(name)
        )

    frames = [request]
    if "totals" in parts:
        frames.append(as_struct(parts["totals"], "orders"))
    if "attempts" in parts:
        frames.append(as_struct(parts["attempts"], "attempts"))
    if "status_breakdown" in parts:
        frames.append(as_array(parts["status_breakdown"].withColumn(
            "_pos", F.when(F.col("label") == "On Time", 1).when(F.col("label") == "Unknown", 2)
            .when(F.col("label") == "Late", 3).otherwise(4)), "status_breakdown", ["_pos"]))
    if "by_month" in parts:
        frames.append(as_array(parts["by_month"], "by_month", ["key"]))
    if "by_week" in parts:
        frames.append(as_array(parts["by_week"], "by_week", ["key"]))
    if "by_partner" in parts:
        frames.append(as_array(parts["by_partner"].withColumn("_neg", -F.col("orders")), "by_partner",
                               ["_neg", "name"]))
    if "facets" in parts:
        frames.append(as_array(parts["facets"], "facets", ["kind", "sort_order"]))
    return combine_single_rows(*frames)


# ---------------------------------------------------------------------------
# Reference SQL for the default request (DuckDB).

_ROLLUP_CTES = """
, cells AS (
  SELECT CAST(date_trunc('week', OrderDate) AS DATE) AS week_start, PartnerName AS partner,
         sum(OrderCharges) AS sales, count(DISTINCT OrderID) AS orders,
         sum(OrderWeight) AS weight_sum, count(OrderWeight) AS weight_cnt,
         sum(OrderCube) AS cube_sum, count(OrderCube) AS cube_cnt,
         sum(OrderItemsCount) AS items_sum, count(OrderItemsCount) AS items_cnt,
         sum(OrderTimeConfToBook) AS c2b_sum, count(OrderTimeConfToBook) AS c2b_cnt,
         sum(OrderTimeBookToCompleted) AS b2d_sum, count(OrderTimeBookToCompleted) AS b2d_cnt,
         sum(OrderTimeConfToCompleted) AS c2d_sum, count(OrderTimeConfToCompleted) AS c2d_cnt,
         sum(coalesce(OrderBookingReqFlag, 0)) AS book_req, sum(coalesce(OrderBookingConfFlag, 0)) AS book_conf
  FROM kept GROUP BY 1, 2
),
att AS (
  SELECT year(o.OrderDate) AS y, month(o.OrderDate) AS m, count(*) AS total,
         sum(coalesce(s.StopStatusCompleteFlag, 0)) AS successful, sum(coalesce(s.StopStatusFailedFlag, 0)) AS failed,
         sum(coalesce(s.StopStatusOutstandingFlag, 0)) AS outstanding, sum(coalesce(s.StopTimeOnTimeFlag, 0)) AS on_time,
         sum(coalesce(s.StopTimeLateFlag, 0)) AS late, sum(coalesce(s.StopTimeEarlyFlag, 0)) AS early
  FROM wms_stops s JOIN scoped o ON s.OrderID = o.OrderID GROUP BY 1, 2
),
po AS (
  SELECT year(o.OrderDate) AS y, month(o.OrderDate) AS m, o.OrderID,
         sum(coalesce(s.StopStatusOutstandingFlag, 0)) AS outstanding,
         max(coalesce(o.OrderStatusCompleteFlag, 0)) AS done, max(coalesce(o.DelOnTimeFlag, 0)) AS on_time
  FROM kept o LEFT JOIN wms_stops s ON s.OrderID = o.OrderID GROUP BY 1, 2, 3
),
pom AS (
  SELECT y, m, sum(outstanding) AS no_attempt, count(*) FILTER (WHERE done = 1 AND on_time = 1) AS first_time,
         count(*) AS scoped_orders FROM po GROUP BY 1, 2
)
"""


def _pct_sql(a: str, b: str) -> str:
    return f"CAST(round(CAST(100.0 * ({a}) / nullif({b}, 0) AS DECIMAL(38,10)), 2) AS DOUBLE)"


def _days_sql(s: str, per: int) -> str:
    return f"CAST(round(CAST(({s}) / {per} AS DECIMAL(38,10)), 2) AS DOUBLE)"


OVERVIEW_TOTALS_SQL = DEFAULT_SCOPE_SQL + _ROLLUP_CTES + f"""
, base AS (
  SELECT o.* FROM wms_orders o
  WHERE o.PartnerName IN (SELECT partner FROM scope_keys)
    AND (o.OrderStatusName IS NULL OR o.OrderStatusName NOT IN ('Cancelled'))
),
f AS (
  SELECT sum(sales) AS total_sales,
         CAST(sum(weight_sum) AS DOUBLE) / nullif(sum(weight_cnt), 0) AS avg_weight,
         CAST(sum(cube_sum) AS DOUBLE) / nullif(sum(cube_cnt), 0) AS avg_cube,
         CAST(sum(items_sum) AS DOUBLE) / nullif(sum(items_cnt), 0) AS avg_items,
         CAST(sum(c2b_sum) AS DOUBLE) / nullif(sum(c2b_cnt), 0) AS c2b,
         CAST(sum(b2d_sum) AS DOUBLE) / nullif(sum(b2d_cnt), 0) AS b2d,
         CAST(sum(c2d_sum) AS DOUBLE) / nullif(sum(c2d_cnt), 0) AS c2d,
         coalesce(sum(book_req), 0) AS req, coalesce(sum(book_conf), 0) AS conf
  FROM cells
)
SELECT f.total_sales,
       (SELECT count(DISTINCT OrderID) FROM base, scope_period p
        WHERE OrderConfirmedDate >= p.p_from AND OrderConfirmedDate < p.p_to) AS total_orders,
       (SELECT coalesce(sum(coalesce(OrderStatusCompleteFlag, 0)), 0) FROM base, scope_period p
        WHERE OrderCompletedDate >= p.p_from AND OrderCompletedDate < p.p_to) AS completed_orders,
       '{ORDER_COUNT_BASIS}' AS order_count_basis,
       f.avg_weight, f.avg_cube, f.avg_items,
       {_days_sql('f.c2b', 86400)} AS proposed_days, {_days_sql('f.b2d', 86400)} AS delivered_days,
       {_days_sql('f.c2d', 86400)} AS completed_days,
       {_days_sql('f.c2b', 3600)} AS proposed_hours, {_days_sql('f.b2d', 3600)} AS delivered_hours,
       {_days_sql('f.c2d', 3600)} AS completed_hours,
       (SELECT coalesce(sum(first_time), 0) FROM pom) AS first_time_orders,
       {_pct_sql('(SELECT coalesce(sum(first_time), 0) FROM pom)', '(SELECT coalesce(sum(scoped_orders), 0) FROM pom)')}
         AS first_time_ratio,
       {_pct_sql('f.conf', 'f.req')} AS proposal_acceptance
FROM f
"""

OVERVIEW_ATTEMPTS_SQL = DEFAULT_SCOPE_SQL + _ROLLUP_CTES + f"""
, a AS (
  SELECT coalesce(sum(total), 0) AS total, coalesce(sum(successful), 0) AS successful,
         coalesce(sum(failed), 0) AS failed, coalesce(sum(outstanding), 0) AS unknown,
         coalesce(sum(on_time), 0) AS on_time FROM att
)
SELECT total, successful, failed, unknown,
       (SELECT coalesce(sum(no_attempt), 0) FROM pom) AS no_attempt,
       {_pct_sql('successful', 'total')} AS success_ratio, {_pct_sql('on_time', 'total')} AS on_time_pct
FROM a
"""

OVERVIEW_STATUS_BREAKDOWN_SQL = DEFAULT_SCOPE_SQL + _ROLLUP_CTES + f"""
, a AS (
  SELECT coalesce(sum(total), 0) AS total, coalesce(sum(on_time), 0) AS on_time,
         coalesce(sum(outstanding), 0) AS unknown, coalesce(sum(late), 0) AS late, coalesce(sum(early), 0) AS early
  FROM att
),
r AS (
  SELECT 'On Time' AS label, on_time AS count, total FROM a
  UNION ALL SELECT 'Unknown', unknown, total FROM a
  UNION ALL SELECT 'Late', late, total FROM a
  UNION ALL SELECT 'Early', early, total FROM a
)
SELECT label, count, {_pct_sql('count', 'total')} AS pct FROM r
"""

OVERVIEW_BY_MONTH_SQL = DEFAULT_SCOPE_SQL + _ROLLUP_CTES + f"""
, mo AS (
  SELECT year(OrderDate) AS y, month(OrderDate) AS m, sum(OrderCharges) AS sales, count(DISTINCT OrderID) AS orders,
         CAST(sum(OrderWeight) AS DOUBLE) / nullif(count(OrderWeight), 0) AS avg_weight,
         CAST(sum(OrderCube) AS DOUBLE) / nullif(count(OrderCube), 0) AS avg_cube,
         CAST(sum(OrderItemsCount) AS DOUBLE) / nullif(count(OrderItemsCount), 0) AS avg_items,
         avg(OrderTimeConfToBook) AS c2b, avg(OrderTimeBookToCompleted) AS b2d, avg(OrderTimeConfToCompleted) AS c2d
  FROM kept GROUP BY 1, 2
)
SELECT printf('%04d-%02d', mo.y, mo.m) AS key, strftime(make_date(mo.y, mo.m, 1), '%b %Y') AS label,
       mo.sales, mo.orders, mo.avg_weight, mo.avg_cube, mo.avg_items,
       coalesce(att.total, 0) AS attempts, coalesce(att.successful, 0) AS successful,
       coalesce(att.failed, 0) AS failed, coalesce(att.outstanding, 0) AS unknown,
       {_pct_sql('coalesce(att.successful, 0)', 'coalesce(att.total, 0)')} AS success_ratio,
       {_pct_sql('pom.first_time', 'pom.scoped_orders')} AS first_time_ratio,
       {_days_sql('mo.c2b', 86400)} AS proposed_days, {_days_sql('mo.b2d', 86400)} AS delivered_days,
       {_days_sql('mo.c2d', 86400)} AS completed_days
FROM mo LEFT JOIN att ON att.y = mo.y AND att.m = mo.m LEFT JOIN pom ON pom.y = mo.y AND pom.m = mo.m
"""

OVERVIEW_BY_WEEK_SQL = DEFAULT_SCOPE_SQL + _ROLLUP_CTES + """
SELECT strftime(week_start, '%Y-%m-%d') AS key,
       strftime(week_start, '%d %b') || ' - ' || strftime(week_start + INTERVAL 6 DAY, '%d %b') || ' '
         || strftime(week_start + INTERVAL 6 DAY, '%y') AS label,
       sum(sales) AS sales, sum(orders) AS orders,
       CAST(sum(weight_sum) AS DOUBLE) / nullif(sum(weight_cnt), 0) AS avg_weight,
       CAST(sum(cube_sum) AS DOUBLE) / nullif(sum(cube_cnt), 0) AS avg_cube,
       CAST(sum(items_sum) AS DOUBLE) / nullif(sum(items_cnt), 0) AS avg_items
FROM cells GROUP BY week_start
"""

OVERVIEW_BY_PARTNER_SQL = DEFAULT_SCOPE_SQL + _ROLLUP_CTES + f"""
, p AS (SELECT coalesce(partner, '') AS name, sum(orders) AS orders FROM cells GROUP BY 1)
SELECT name, orders, {_pct_sql('orders', '(SELECT sum(orders) FROM p)')} AS pct FROM p
"""


def read_company_rollups(spark, rollup_dir: str, company_id: str, year: int, month: int | None = None,
                         partners: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """One company's slice of the stored tenant rollups: the year partition is
    pruned from the folder layout and the company and month filters are pushed
    into the parquet scan."""
    def part(name):
        df = spark.read.parquet(f"{rollup_dir}/{name}").filter((F.col("year") == year) &
                                                               (F.col("companyId") == company_id))
        if month is not None:
            df = df.filter(F.col("month") == month)
        return df

    cells = part("order_rollup")
    if partners is not None:
        cells = cells.filter(F.col("partner").isin(list(partners)))

    # One company's year is at most 53 weeks x its partners rows: after the
    # pruned, filtered scan it is moved into one partition, so every later
    # grouping and join is already satisfied and adds no shuffle of its own.
    def small(df):
        return df.drop("companyId").repartition(1)

    return {"cells": small(cells), "attempts": small(part("attempt_rollup")),
            "per_order": small(part("per_order_rollup"))}


def months_from_cells(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly sales, orders and means folded from rollup cells.  Orders are the
    sum of the cells' distinct counts, exact when every OrderID lies in one
    cell (what the order-id duplicate report checks before publishing)."""
    return cells.groupBy(*by, "year", "month").agg(
        F.sum("sales").cast("decimal(22,2)").alias("sales"),
        F.sum("orders").cast("bigint").alias("orders"),
        _pair_mean("weight").alias("avg_weight"),
        _pair_mean("cube").alias("avg_cube"),
        _pair_mean("items").alias("avg_items"),
        _pair_mean("c2b").alias("avg_c2b_s"),
        _pair_mean("b2d").alias("avg_b2d_s"),
        _pair_mean("c2d").alias("avg_c2d_s"),
    )


def overview_from_rollups(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dashboard blocks from stored rollups alone; orders are counted by order date."""
    cells, attempts, per_order = stored["cells"], stored["attempts"], stored["per_order"]
    counts = cells.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"), F.coalesce(F.sum("completed"), F.lit(0)).alias("completed_orders"))
    return {
        "totals": totals_block(cells, per_order, counts, ORDER_DATE_BASIS),
        "attempts": attempts_block(attempts, per_order),
        "status_breakdown": status_breakdown(attempts),
        "by_month": by_month(months_from_cells(cells), attempts, per_order),
        "by_week": by_week(cells),
        "by_partner": by_partner(cells),
    }


#: Blocks of the long form: name, part, and the column that names a row.
FIGURE_BLOCKS = (("totals", "totals", None), ("attempts", "attempts", None), ("status", "status_breakdown", "label"),
                 ("month", "by_month", "key"), ("week", "by_week", "key"), ("partner", "by_partner", "name"))


def figures(parts: dict[str, DataFrame]) -> DataFrame:
    """Every number of the dashboard blocks in a row of its own: (block, item, measure, value)."""
    found = []
    for block, part, key in FIGURE_BLOCKS:
        df = parts[part]
        numbers = [c for c, kind in df.dtypes if kind != "string"]
        found.append(df.select(F.lit(block).alias("block"), (F.col(key) if key else F.lit("")).alias("item"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]))))
    return reduce(DataFrame.unionByName, found)


def dashboard_json(document: DataFrame) -> DataFrame:
    """The response document as one JSON text column, ready for a service to hand out."""
    return document.select(F.to_json(F.struct(*document.columns)).alias("document"))
