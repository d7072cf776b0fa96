"""One-company order and attempt reports over the raw tables.

Each report applies the request's filter (tenant keys, half-open period,
service/type, status exclusion) as predicates the parquet scan can use, then a
single ``groupBy``/``agg``.  Reports that pair attempts with orders reuse the
joins in :mod:`dropledger.operators.rollups`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropledger.functions.expr import (
    avg_double,
    count_when,
    flag_sum,
    human_duration,
    non_blank,
    round_half_up,
    seconds_to_days,
    seconds_to_hours,
    week_label,
    week_start,
)
from dropledger.functions.filters import OrderFilter
from dropledger.functions.ranking import global_order
from dropledger.operators.rollups import attempt_measures, attempt_pairs
from dropledger.plans.scope import DEFAULT_SCOPE_SQL

DURATIONS = (
    ("c2b", "OrderTimeConfToBook"),
    ("b2d", "OrderTimeBookToCompleted"),
    ("c2d", "OrderTimeConfToCompleted"),
)

# Lead times named as the dashboard shows them: (label, source column).
LEAD_TIMES = (
    ("proposed", "OrderTimeConfToBook"),
    ("delivered", "OrderTimeBookToCompleted"),
    ("completed", "OrderTimeConfToCompleted"),
)


def _averages() -> list:
    return [
        avg_double("OrderWeight").alias("avg_weight"),
        avg_double("OrderCube").alias("avg_cube"),
        avg_double("OrderItemsCount").alias("avg_items"),
    ]


def _duration_averages() -> list:
    return [avg_double(src).alias(f"avg_{name}_s") for name, src in DURATIONS]


def order_totals(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """One row of headline figures (one row also when nothing passes)."""
    return orders.filter(flt.scope()).agg(
        F.sum("OrderCharges").alias("total_sales"),
        F.count_distinct("OrderID").alias("total_orders"),
        flag_sum("OrderStatusCompleteFlag").alias("completed_orders"),
        *_averages(),
        *_duration_averages(),
        flag_sum("OrderBookingReqFlag").alias("book_req"),
        flag_sum("OrderBookingConfFlag").alias("book_conf"),
    )


def attempt_totals(orders: DataFrame, stops: DataFrame, flt: OrderFilter) -> DataFrame:
    return attempt_pairs(orders, stops, flt).agg(*attempt_measures())


def orders_without_stops(orders: DataFrame, stops: DataFrame, flt: OrderFilter) -> DataFrame:
    """Orders in scope with no stop row.  The stops are first cut to the scoped
    OrderIDs (a semi-join against the small side), so the anti-join never
    shuffles the whole stops table."""
    scoped = orders.filter(flt.scope())
    attempted = stops.select("OrderID").join(scoped.select("OrderID"), "OrderID", "left_semi")
    lonely = scoped.join(attempted, "OrderID", "left_anti")
    return lonely.agg(F.count_distinct("OrderID").alias("orders"), F.sum("OrderCharges").alias("sales"))


def orders_by_month(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    return (
        orders.filter(flt.scope())
        .groupBy(F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"))
        .agg(
            F.sum("OrderCharges").alias("sales"),
            F.count_distinct("OrderID").alias("orders"),
            *_averages(),
            *_duration_averages(),
        )
    )


def attempts_by_month(orders: DataFrame, stops: DataFrame, flt: OrderFilter) -> DataFrame:
    return (
        attempt_pairs(orders, stops, flt)
        .groupBy(F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            flag_sum("StopStatusCompleteFlag").alias("successful"),
            flag_sum("StopStatusFailedFlag").alias("failed"),
            flag_sum("StopStatusOutstandingFlag").alias("unknown"),
        )
    )


def orders_by_week(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    return (
        orders.filter(flt.scope())
        .groupBy(week_start("OrderDate").alias("week_start"))
        .agg(F.sum("OrderCharges").alias("sales"), F.count_distinct("OrderID").alias("orders"), *_averages())
        .select("week_start", week_label("week_start").alias("label"), "sales", "orders", "avg_weight", "avg_cube",
                "avg_items")
    )


def orders_by_partner(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    return (
        orders.filter(flt.scope())
        .groupBy(F.col("PartnerName").alias("partner"))
        .agg(F.count_distinct("OrderID").alias("orders"), F.sum("OrderCharges").alias("sales"))
    )


def orders_month_any_year(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """Orders and sales of the request's calendar month in every year."""
    if flt.month_any_year is None:
        raise ValueError("orders_month_any_year needs a month")
    return (
        orders.filter(flt.scope())
        .groupBy(F.year("OrderDate").alias("year"))
        .agg(F.count_distinct("OrderID").alias("orders"), F.sum("OrderCharges").alias("sales"))
    )


def facets(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """Filter menu values; only the tenant keys apply."""
    mine = orders.filter(flt.tenant())
    pairs = mine.select(
        F.inline(
            F.array(
                F.struct(F.lit("year").alias("kind"), F.year("OrderDate").cast("string").alias("value")),
                F.struct(F.lit("service").alias("kind"), F.col("ServiceLevelName").alias("value")),
                F.struct(F.lit("order_type").alias("kind"), F.col("OrderTypeName").alias("value")),
            )
        )
    ).filter(non_blank("value")).distinct()
    w = Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "year", -F.col("value").cast("int")).otherwise(F.lit(0)), F.col("value")
    )
    return pairs.withColumn("sort_order", F.row_number().over(w).cast("int"))


def partner_listing(orders: DataFrame) -> DataFrame:
    """Every non-blank partner name with its row count and rank by orders."""
    counts = (
        orders.filter(non_blank("PartnerName"))
        .groupBy(F.col("PartnerName").alias("partner"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return global_order(counts, [F.desc("orders"), F.asc("partner")], rank_name="rank").select(
        "partner", "orders", "rank"
    )


def top_partners(orders: DataFrame, k: int = 40) -> DataFrame:
    """The ``k`` partner names with the most rows (a top-k report over the listing)."""
    return partner_listing(orders).filter(F.col("rank") <= k)


def delivery_order_counts(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """Orders by confirmed date and completed orders by completed date in one scan."""
    base = orders.filter(flt.scope_without_period())
    conf_in = flt.period("OrderConfirmedDate")
    done_in = flt.period("OrderCompletedDate")
    return base.filter(conf_in | done_in).agg(
        F.count_distinct(F.when(conf_in, F.col("OrderID"))).alias("total_orders"),
        F.coalesce(F.sum(F.when(done_in, F.coalesce("OrderStatusCompleteFlag", F.lit(0)))), F.lit(0))
        .cast("bigint")
        .alias("completed_orders"),
    )


def first_time_attempt_rule(orders: DataFrame, stops: DataFrame, flt: OrderFilter) -> DataFrame:
    """Orders with exactly one attempt pair, and that attempt succeeded."""
    scoped = orders.filter(flt.scope()).select("OrderID")
    pairs = stops.select("OrderID", "StopStatusCompleteFlag").join(scoped, "OrderID")
    per = pairs.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("attempts"), flag_sum("StopStatusCompleteFlag").alias("good")
    )
    return per.agg(count_when((F.col("attempts") == 1) & (F.col("good") == 1)).alias("first_time_orders"))


def duration_columns(orders: DataFrame) -> list[str]:
    """Numeric columns whose name mentions 'time' or 'days', leaving out 0/1
    flag columns (a name ending in 'Flag', such as an on-time flag)."""
    numeric = ("bigint", "int", "smallint", "tinyint", "double", "float")
    out = []
    for f in orders.schema.fields:
        t = f.dataType.simpleString()
        lname = f.name.lower()
        if lname.endswith("flag"):
            continue
        if ("time" in lname or "days" in lname) and (t in numeric or t.startswith("decimal")):
            out.append(f.name)
    return out


def _unpivot_stats(df: DataFrame, columns: list[str], exprs) -> DataFrame:
    """One aggregate pass, then one row per column (``exprs(c)`` gives the per-column struct)."""
    agg = df.agg(*[exprs(c).alias(f"_s{i}") for i, c in enumerate(columns)])
    return agg.select(F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(columns))])))


def duration_days(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """Mean of every duration column in days (rows as given, no exclusion)."""
    cols = duration_columns(orders)
    scoped = orders.filter(flt.tenant() & flt.period())

    def stats(c):
        return F.struct(
            F.lit(c).alias("column_name"),
            round_half_up(avg_double(c) / 86400, 2).cast("decimal(18,2)").alias("avg_days"),
            F.count(c).alias("n"),
        )

    return _unpivot_stats(scoped, cols, stats)


def lead_time_text(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """The three mean lead times in seconds, days, hours and short text."""
    scoped = orders.filter(flt.tenant() & flt.period() & flt.kept())

    def stats(item):
        label, src = item
        return F.struct(F.lit(label).alias("lead_time"), avg_double(src).alias("seconds"))

    agg = scoped.agg(*[stats(it).alias(f"_s{i}") for i, it in enumerate(LEAD_TIMES)])
    rows = agg.select(F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(LEAD_TIMES))])))
    return rows.select(
        "lead_time",
        "seconds",
        seconds_to_days("seconds").alias("days"),
        seconds_to_hours("seconds").alias("hours"),
        human_duration("seconds").alias("text"),
    )


def duration_unit_diagnosis(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """What each duration column's raw mean would be under each unit."""
    scoped = orders.filter(flt.tenant() & flt.period())
    cols = [src for _, src in DURATIONS]

    def stats(c):
        return F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(c).alias("filled"),
            F.min(c).cast("bigint").alias("raw_min"),
            avg_double(c).alias("raw_avg"),
            F.max(c).cast("bigint").alias("raw_max"),
        )

    base = _unpivot_stats(scoped, cols, stats)
    w = F.floor(F.abs(F.col("raw_avg")))
    return base.select(
        "column_name",
        "rows",
        "filled",
        "raw_min",
        "raw_avg",
        "raw_max",
        round_half_up(F.col("raw_avg") / 86400, 2).cast("double").alias("if_seconds_days"),
        round_half_up(F.col("raw_avg") / 1440, 2).cast("double").alias("if_minutes_days"),
        round_half_up(F.col("raw_avg") / 24, 2).cast("double").alias("if_hours_days"),
        round_half_up(F.col("raw_avg"), 2).cast("double").alias("if_days"),
        F.when(F.col("raw_avg").isNull(), F.lit(None).cast("boolean"))
        .otherwise((F.pmod(w, F.lit(100)) < 60) & (F.pmod(F.floor(w / 100), F.lit(100)) < 60))
        .alias("hhmmss_valid"),
    )


def weighted_average_recombination(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    """Per-partner means recombined by their counts, beside the direct means."""
    scoped = orders.filter(flt.tenant() & flt.period())
    measures = (("weight", "OrderWeight"), ("cube", "OrderCube"), ("items", "OrderItemsCount"))
    per_partner = scoped.groupBy("PartnerName").agg(
        *[avg_double(src).alias(f"{m}_mean") for m, src in measures],
        *[F.count(src).alias(f"{m}_n") for m, src in measures],
        *[F.sum(src).alias(f"{m}_sum") for m, src in measures],
    )
    structs = []
    for m, _ in measures:
        n = F.col(f"{m}_n")
        recombined = F.try_divide(F.sum(F.when(n > 0, F.col(f"{m}_mean") * n)), F.sum(F.when(n > 0, n)).cast("double"))
        direct = F.try_divide(F.sum(f"{m}_sum").cast("double"), F.sum(n).cast("double"))
        structs.append(
            F.struct(F.lit(m).alias("measure"), recombined.alias("recombined"), direct.alias("direct"))
        )
    agg = per_partner.agg(*[s.alias(f"_s{i}") for i, s in enumerate(structs)])
    return agg.select(F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(structs))])))


# ---------------------------------------------------------------------------
# Reference SQL for the default request (DuckDB).

_AVGS = """
       CAST(sum(OrderWeight) AS DOUBLE) / nullif(count(OrderWeight), 0) AS avg_weight,
       CAST(sum(OrderCube) AS DOUBLE) / nullif(count(OrderCube), 0) AS avg_cube,
       CAST(sum(OrderItemsCount) AS DOUBLE) / nullif(count(OrderItemsCount), 0) AS avg_items"""

_DURS = """
       CAST(sum(OrderTimeConfToBook) AS DOUBLE) / nullif(count(OrderTimeConfToBook), 0) AS avg_c2b_s,
       CAST(sum(OrderTimeBookToCompleted) AS DOUBLE) / nullif(count(OrderTimeBookToCompleted), 0) AS avg_b2d_s,
       CAST(sum(OrderTimeConfToCompleted) AS DOUBLE) / nullif(count(OrderTimeConfToCompleted), 0) AS avg_c2d_s"""

ORDER_TOTALS_SQL = DEFAULT_SCOPE_SQL + f"""
SELECT sum(OrderCharges) AS total_sales, count(DISTINCT OrderID) AS total_orders,
       coalesce(sum(coalesce(OrderStatusCompleteFlag, 0)), 0) AS completed_orders,{_AVGS},{_DURS},
       coalesce(sum(coalesce(OrderBookingReqFlag, 0)), 0) AS book_req,
       coalesce(sum(coalesce(OrderBookingConfFlag, 0)), 0) AS book_conf
FROM kept
"""

ATTEMPT_TOTALS_SQL = DEFAULT_SCOPE_SQL + """
SELECT count(s.OrderID) AS total,
       coalesce(sum(coalesce(s.StopStatusCompleteFlag, 0)), 0) AS successful,
       coalesce(sum(coalesce(s.StopStatusFailedFlag, 0)), 0) AS failed,
       coalesce(sum(coalesce(s.StopStatusOutstandingFlag, 0)), 0) AS outstanding,
       coalesce(sum(coalesce(s.StopTimeOnTimeFlag, 0)), 0) AS on_time,
       coalesce(sum(coalesce(s.StopTimeLateFlag, 0)), 0) AS late,
       coalesce(sum(coalesce(s.StopTimeEarlyFlag, 0)), 0) AS early
FROM wms_stops s JOIN scoped o ON s.OrderID = o.OrderID
"""

ORDERS_WITHOUT_STOPS_SQL = DEFAULT_SCOPE_SQL + """
SELECT count(DISTINCT OrderID) AS orders, sum(OrderCharges) AS sales
FROM kept k WHERE NOT EXISTS (SELECT 1 FROM wms_stops s WHERE s.OrderID = k.OrderID)
"""

ORDERS_BY_MONTH_SQL = DEFAULT_SCOPE_SQL + f"""
SELECT CAST(year(OrderDate) AS INTEGER) AS year, CAST(month(OrderDate) AS INTEGER) AS month,
       sum(OrderCharges) AS sales, count(DISTINCT OrderID) AS orders,{_AVGS},{_DURS}
FROM kept GROUP BY 1, 2
"""

ATTEMPTS_BY_MONTH_SQL = DEFAULT_SCOPE_SQL + """
SELECT CAST(year(o.OrderDate) AS INTEGER) AS year, CAST(month(o.OrderDate) AS INTEGER) AS month,
       count(*) AS total, sum(coalesce(s.StopStatusCompleteFlag, 0)) AS successful,
       sum(coalesce(s.StopStatusFailedFlag, 0)) AS failed, sum(coalesce(s.StopStatusOutstandingFlag, 0)) AS unknown
FROM wms_stops s JOIN scoped o ON s.OrderID = o.OrderID GROUP BY 1, 2
"""

ORDERS_BY_WEEK_SQL = DEFAULT_SCOPE_SQL + f"""
SELECT CAST(date_trunc('week', OrderDate) AS DATE) AS week_start,
       strftime(date_trunc('week', OrderDate), '%d %b') || ' - ' ||
       strftime(date_trunc('week', OrderDate) + INTERVAL 6 DAY, '%d %b') || ' ' ||
       strftime(date_trunc('week', OrderDate) + INTERVAL 6 DAY, '%y') AS label,
       sum(OrderCharges) AS sales, count(DISTINCT OrderID) AS orders,{_AVGS}
FROM kept GROUP BY 1, 2
"""

ORDERS_BY_PARTNER_SQL = DEFAULT_SCOPE_SQL + """
SELECT PartnerName AS partner, count(DISTINCT OrderID) AS orders, sum(OrderCharges) AS sales
FROM kept GROUP BY 1
"""

FACETS_SQL = DEFAULT_SCOPE_SQL + """
, mine AS (SELECT * FROM wms_orders WHERE PartnerName IN (SELECT partner FROM scope_keys)),
vals AS (
  SELECT DISTINCT 'year' AS kind, CAST(year(OrderDate) AS VARCHAR) AS value FROM mine WHERE OrderDate IS NOT NULL
  UNION SELECT DISTINCT 'service', ServiceLevelName FROM mine WHERE ServiceLevelName IS NOT NULL AND ServiceLevelName <> ''
  UNION SELECT DISTINCT 'order_type', OrderTypeName FROM mine WHERE OrderTypeName IS NOT NULL AND OrderTypeName <> ''
)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY
         CASE WHEN kind = 'year' THEN -CAST(value AS INTEGER) ELSE 0 END, value COLLATE "binary") AS INTEGER) AS sort_order
FROM vals
"""

PARTNER_LISTING_SQL = """
SELECT PartnerName AS partner, count(*) AS orders,
       CAST(row_number() OVER (ORDER BY count(*) DESC, PartnerName) AS INTEGER) AS rank
FROM wms_orders WHERE PartnerName IS NOT NULL AND PartnerName <> '' GROUP BY PartnerName
"""

DELIVERY_ORDER_COUNTS_SQL = DEFAULT_SCOPE_SQL + """
, base AS (
  SELECT o.* FROM wms_orders o
  WHERE o.PartnerName IN (SELECT partner FROM scope_keys)
    AND (o.OrderStatusName IS NULL OR o.OrderStatusName NOT IN ('Cancelled'))
)
SELECT (SELECT count(DISTINCT OrderID) FROM base, scope_period p
        WHERE OrderConfirmedDate >= p.p_from AND OrderConfirmedDate < p.p_to) AS total_orders,
       (SELECT coalesce(sum(coalesce(OrderStatusCompleteFlag, 0)), 0) FROM base, scope_period p
        WHERE OrderCompletedDate >= p.p_from AND OrderCompletedDate < p.p_to) AS completed_orders
"""

FIRST_TIME_ATTEMPT_RULE_SQL = DEFAULT_SCOPE_SQL + """
, per AS (
  SELECT k.OrderID, count(*) AS attempts, sum(coalesce(s.StopStatusCompleteFlag, 0)) AS good
  FROM kept k JOIN wms_stops s ON s.OrderID = k.OrderID GROUP BY k.OrderID
)
SELECT count(*) FILTER (WHERE attempts = 1 AND good = 1) AS first_time_orders FROM per
"""

DURATION_DAYS_SQL = DEFAULT_SCOPE_SQL + """
SELECT 'OrderTimeConfToBook' AS column_name,
       round(CAST(avg(OrderTimeConfToBook) / 86400 AS DECIMAL(38,10)), 2) AS avg_days,
       count(OrderTimeConfToBook) AS n FROM scoped
UNION ALL SELECT 'OrderTimeBookToCompleted', round(CAST(avg(OrderTimeBookToCompleted) / 86400 AS DECIMAL(38,10)), 2),
       count(OrderTimeBookToCompleted) FROM scoped
UNION ALL SELECT 'OrderTimeConfToCompleted', round(CAST(avg(OrderTimeConfToCompleted) / 86400 AS DECIMAL(38,10)), 2),
       count(OrderTimeConfToCompleted) FROM scoped
"""

_LEAD = """
SELECT '{label}' AS lead_time, avg({src}) AS seconds FROM kept"""

LEAD_TIME_TEXT_SQL = DEFAULT_SCOPE_SQL + """
, lt AS (""" + " UNION ALL".join(_LEAD.format(label=l, src=s) for l, s in LEAD_TIMES) + """
)
SELECT lead_time, seconds,
       CAST(round(CAST(seconds / 86400 AS DECIMAL(38,10)), 2) AS DOUBLE) AS days,
       CAST(round(CAST(seconds / 3600 AS DECIMAL(38,10)), 2) AS DOUBLE) AS hours,
       CASE WHEN seconds IS NULL THEN NULL
            WHEN abs(seconds) < 90 THEN CAST(CAST(round(CAST(abs(seconds) AS DECIMAL(38,10)), 0) AS BIGINT) AS VARCHAR) || ' sec'
            WHEN abs(seconds) < 5400 THEN CAST(CAST(round(CAST(abs(seconds) / 60 AS DECIMAL(38,10)), 0) AS BIGINT) AS VARCHAR) || ' min'
            WHEN abs(seconds) < 172800 THEN CAST(CAST(round(CAST(abs(seconds) / 3600 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' hours'
            ELSE CAST(CAST(round(CAST(abs(seconds) / 86400 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' days' END AS text
FROM lt
"""

_DIAG = """
SELECT '{c}' AS column_name, count(*) AS rows, count({c}) AS filled, min({c}) AS raw_min,
       avg({c}) AS raw_avg, max({c}) AS raw_max FROM scoped"""

DURATION_UNIT_DIAGNOSIS_SQL = DEFAULT_SCOPE_SQL + """
, d AS (""" + " UNION ALL".join(_DIAG.format(c=s) for _, s in DURATIONS) + """
)
SELECT column_name, rows, filled, raw_min, raw_avg, raw_max,
       CAST(round(CAST(raw_avg / 86400 AS DECIMAL(38,10)), 2) AS DOUBLE) AS if_seconds_days,
       CAST(round(CAST(raw_avg / 1440 AS DECIMAL(38,10)), 2) AS DOUBLE) AS if_minutes_days,
       CAST(round(CAST(raw_avg / 24 AS DECIMAL(38,10)), 2) AS DOUBLE) AS if_hours_days,
       CAST(round(CAST(raw_avg AS DECIMAL(38,10)), 2) AS DOUBLE) AS if_days,
       CASE WHEN raw_avg IS NULL THEN NULL ELSE
         (floor(abs(raw_avg)) % 100 < 60) AND (floor(floor(abs(raw_avg)) / 100) % 100 < 60) END AS hhmmss_valid
FROM d
"""

WEIGHTED_AVERAGE_RECOMBINATION_SQL = DEFAULT_SCOPE_SQL + """
, pp AS (
  SELECT PartnerName,
         avg(OrderWeight) AS wm, count(OrderWeight) AS wn, sum(OrderWeight) AS ws,
         avg(OrderCube) AS cm, count(OrderCube) AS cn, sum(OrderCube) AS cs,
         avg(OrderItemsCount) AS im, count(OrderItemsCount) AS inn, sum(OrderItemsCount) AS isum
  FROM scoped GROUP BY PartnerName
)
SELECT 'weight' AS measure, sum(wm * wn) FILTER (WHERE wn > 0) / nullif(sum(wn), 0) AS recombined,
       CAST(sum(ws) AS DOUBLE) / nullif(sum(wn), 0) AS direct FROM pp
UNION ALL SELECT 'cube', sum(cm * cn) FILTER (WHERE cn > 0) / nullif(sum(cn), 0), CAST(sum(cs) AS DOUBLE) / nullif(sum(cn), 0) FROM pp
UNION ALL SELECT 'items', sum(im * inn) FILTER (WHERE inn > 0) / nullif(sum(inn), 0), CAST(sum(isum) AS DOUBLE) / nullif(sum(inn), 0) FROM pp
"""

ORDERS_MONTH_ANY_YEAR_SQL = DEFAULT_SCOPE_SQL + """
SELECT CAST(year(o.OrderDate) AS INTEGER) AS year, count(DISTINCT o.OrderID) AS orders, sum(o.OrderCharges) AS sales
FROM wms_orders o, scope_period p
WHERE o.PartnerName IN (SELECT partner FROM scope_keys) AND month(o.OrderDate) = p.p_latest_month
  AND (o.OrderStatusName IS NULL OR o.OrderStatusName NOT IN ('Cancelled'))
GROUP BY 1
"""


def attempt_totals_from_cube(attempt_cube: DataFrame, flt: OrderFilter) -> DataFrame:
    """Attempt outcome counts answered from the daily attempt cube.  Pair counts
    and flag sums add up exactly over cells; as for attempts on order rows, the
    status exclusion does not apply."""
    cells = cube_scope(attempt_cube, replace(flt, excluded=()))
    return cells.agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("total", "successful", "failed", "outstanding", "on_time", "late", "early")
    ])


def cube_scope(cube: DataFrame, flt: OrderFilter) -> DataFrame:
    """Cells of the daily order cube that a request selects: the same tenant,
    period, attribute and status rules as on order rows, applied to the cube's
    day, partner, service, order_type and status."""
    pred = F.col("partner").isin(list(flt.client_keys))
    if flt.date_from is not None:
        pred = pred & (F.col("order_day") >= F.to_date(F.lit(str(flt.date_from)[:10])))
    if flt.date_to is not None:
        pred = pred & (F.col("order_day") < F.to_date(F.lit(str(flt.date_to)[:10])))
    if flt.month_any_year is not None:
        pred = pred & (F.month("order_day") == int(flt.month_any_year))
    if flt.service is not None:
        pred = pred & (F.col("service") == flt.service)
    if flt.order_type is not None:
        pred = pred & (F.col("order_type") == flt.order_type)
    if flt.excluded:
        pred = pred & (F.col("status").isNull() | ~F.col("status").isin(list(flt.excluded)))
    return cube.filter(pred)


def order_totals_from_cube(cube: DataFrame, flt: OrderFilter) -> DataFrame:
    """Headline figures answered from the daily order cube instead of the order
    rows (periods must start and end on day boundaries).

    Only additive measures are folded: rows, sales, flag sums and the sum/count
    pairs.  Distinct orders are not, because versions of one order can sit in
    different status cells; they come from the order rollup or the rows.
    """
    return cube_scope(cube, flt).agg(
        F.sum("sales").cast("decimal(22,2)").alias("total_sales"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint").alias("completed_orders"),
        F.try_divide(F.sum("weight_sum").cast("double"), F.sum("weight_cnt").cast("double")).alias("avg_weight"),
        F.try_divide(F.sum("items_sum").cast("double"), F.sum("items_cnt").cast("double")).alias("avg_items"),
        F.try_divide(F.sum("c2d_sum").cast("double"), F.sum("c2d_cnt").cast("double")).alias("avg_c2d_s"),
        F.coalesce(F.sum("book_req"), F.lit(0)).cast("bigint").alias("book_req"),
        F.coalesce(F.sum("book_conf"), F.lit(0)).cast("bigint").alias("book_conf"),
    )


def orders_by_month_from_cube(cube: DataFrame, flt: OrderFilter) -> DataFrame:
    """Monthly rows and sales folded from the daily order cube."""
    return cube_scope(cube, flt).groupBy(F.year("order_day").alias("year"), F.month("order_day").alias("month")).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("sales").cast("decimal(22,2)").alias("sales"),
    )


def distinct_orders_from_sketches(sketches: DataFrame, flt: OrderFilter) -> DataFrame:
    """Distinct orders of a request estimated by merging the HLL sketches of the
    daily cube cells it selects (see ``jobs.daily_order_sketches``)."""
    return cube_scope(sketches, flt).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("orders_sketch")), F.lit(0)).cast("bigint")
        .alias("orders_estimate")
    )
