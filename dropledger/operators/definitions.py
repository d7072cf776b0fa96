"""Competing definitions of one KPI, side by side, to learn which one another
report uses.

Definitions are computed for many scopes at once.  A *scope table* has one row
per (scope_id, partner key, period) — one company and period per scope — and
is joined to orders on PartnerName with the period as a range condition.  It
is small (a company's keys times the questions asked); everything is grouped by
``scope_id`` in one job instead of a loop of jobs on the driver.

Per-order definitions never build the raw order × stop pairs: orders are
folded per (scope, OrderID) and stops per OrderID, then joined one-to-one;
pair counts are products of the two sides' row counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropledger.functions.expr import count_when, flag_sum, pct, round_half_up
from dropledger.functions.filters import OrderFilter, in_period
from dropledger.functions.joins import salted_equi_join
from dropledger.plans.scope import DEFAULT_SCOPE_SQL
from dropledger.session import new_run_folder
from dropledger.sources.company_map import company_keys

SCOPE_SCHEMA = T.StructType(
    [
        T.StructField("scope_id", T.LongType()),
        T.StructField("partner", T.StringType()),
        T.StructField("p_from", T.TimestampNTZType()),
        T.StructField("p_to", T.TimestampNTZType()),
    ]
)

NO_TYPE = "(no type)"


def scope_table(spark: SparkSession, flt: OrderFilter, scope_id: int = 0) -> DataFrame:
    """A one-scope table from a request's keys and period."""

    def as_dt(v):
        return dt.datetime.combine(v, dt.time()) if isinstance(v, dt.date) and not isinstance(v, dt.datetime) else v

    rows = [(scope_id, k, as_dt(flt.date_from), as_dt(flt.date_to)) for k in flt.client_keys]
    return spark.createDataFrame(rows, SCOPE_SCHEMA)


def _tag(rows: DataFrame, scopes: DataFrame, *date_cols: str) -> DataFrame:
    """Rows joined to every scope whose partner key they match, and whose period holds one of their dates.

    The overall period and the first and last partner key of all scopes become a
    predicate that the parquet scan applies.
    """
    row = scopes.agg(F.min("p_from").alias("lo"), F.max("p_to").alias("hi"),
                     F.min("partner").alias("first"), F.max("partner").alias("last")).collect()[0]
    # wall-clock bounds written as text, so the session time zone cannot shift them
    dated = reduce(or_, [in_period(F.col(c), row["lo"], row["hi"]) for c in date_cols])
    narrowed = rows.filter(dated & F.col("PartnerName").between(row["first"], row["last"]))
    return salted_equi_join(
        narrowed, scopes, "PartnerName", "partner", "OrderID",
        extra_condition=lambda b, s: reduce(or_, [(b[c] >= s["p_from"]) & (b[c] < s["p_to"]) for c in date_cols]),
    ).drop("partner")


def orders_in_scopes(orders: DataFrame, scopes: DataFrame, date_col: str = "OrderDate") -> DataFrame:
    """Order rows tagged with every scope whose keys and period they fall in."""
    return _tag(orders, scopes, date_col)


def stops_in_scopes(stops: DataFrame, scopes: DataFrame) -> DataFrame:
    """Stop rows tagged by the stop's own partner and run date."""
    return _tag(stops, scopes, "RunDate")


def _stop_figures(stops: DataFrame) -> DataFrame:
    """Per OrderID: stop rows, success, on-time and outstanding sums, and the
    outcome of the earliest stop (null run date first, then lowest StopID)."""
    return stops.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("n_stops"),
        flag_sum("StopStatusCompleteFlag").alias("s_good"),
        flag_sum("StopTimeOnTimeFlag").alias("s_on_time"),
        flag_sum("StopStatusOutstandingFlag").alias("s_outstanding"),
        F.min_by(
            F.coalesce("StopStatusCompleteFlag", F.lit(0)),
            F.struct(F.col("RunDate").isNotNull(), F.col("RunDate"), F.col("StopID")),
        ).alias("first_ok"),
    )


def _relevant_stops(stops: DataFrame, scoped_orders: DataFrame) -> DataFrame:
    return stops.join(scoped_orders.select("OrderID"), "OrderID", "left_semi")


def attempt_definitions(orders: DataFrame, stops: DataFrame, scopes: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Attempts, successes and failures per scope under definitions A–D."""
    typed = F.col("OrderTypeName").isin(list(types))
    measures = [F.count(F.lit(1)).alias("attempts"), flag_sum("StopStatusCompleteFlag").alias("successful"),
                flag_sum("StopStatusFailedFlag").alias("failed")]
    flags = ["OrderID", "StopStatusCompleteFlag", "StopStatusFailedFlag"]

    run_dated = stops_in_scopes(stops, scopes)
    a = run_dated.groupBy("scope_id").agg(*measures).withColumn("definition", F.lit("A_run_date"))

    scoped = orders_in_scopes(orders, scopes).select("scope_id", "OrderID", "OrderTypeName")
    pairs = stops.select(*flags).join(scoped, "OrderID")
    b = pairs.groupBy("scope_id").agg(*measures).withColumn("definition", F.lit("B_order_date"))
    c = pairs.filter(typed).groupBy("scope_id").agg(*measures).withColumn("definition", F.lit("C_order_date_types"))

    typed_orders = orders.filter(typed).select("OrderID")
    d = (
        run_dated.select("scope_id", *flags).join(typed_orders, "OrderID")
        .groupBy("scope_id").agg(*measures).withColumn("definition", F.lit("D_run_date_types"))
    )
    found = a.unionByName(b).unionByName(c).unionByName(d)
    return _every_definition(scopes, found, ["A_run_date", "B_order_date", "C_order_date_types", "D_run_date_types"],
                             ["attempts", "successful", "failed"])


def _every_definition(scopes: DataFrame, found: DataFrame, names: list[str], value_cols: list[str]) -> DataFrame:
    """All (scope, definition) rows, zero where a definition found nothing."""
    grid = scopes.select("scope_id").distinct().withColumn(
        "definition", F.explode(F.array(*[F.lit(n) for n in names]))
    )
    out = grid.join(found, ["scope_id", "definition"], "left")
    return out.select(
        "scope_id", "definition", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in value_cols]
    )


def per_order_figures(orders: DataFrame, stops: DataFrame, scopes: DataFrame) -> DataFrame:
    """One row per (scope, OrderID) with order-side maxima and pair-based stop sums."""
    scoped = orders_in_scopes(orders, scopes)
    order_side = scoped.groupBy("scope_id", "OrderID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.coalesce("OrderStatusCompleteFlag", F.lit(0))).alias("done"),
        F.max(F.coalesce("DelOnTimeFlag", F.lit(0))).alias("deliv"),
        F.max("OrderTypeName").alias("order_type"),
    )
    stop_side = _stop_figures(_relevant_stops(stops, scoped))
    joined = order_side.join(stop_side, "OrderID", "left")
    return joined.select(
        "scope_id",
        "OrderID",
        "done",
        "deliv",
        "order_type",
        (F.col("n_rows") * F.coalesce("n_stops", F.lit(0))).alias("attempts"),
        (F.col("n_rows") * F.coalesce("s_good", F.lit(0))).alias("good"),
        (F.col("n_rows") * F.coalesce("s_on_time", F.lit(0))).alias("on_time"),
        F.coalesce("first_ok", F.lit(0)).alias("first_ok"),
    )


FIRST_TIME_NAMES = ["one_ok", "one_any", "first_ok", "one_ok_on_time", "one_ok_done", "done_one", "one_ok_types",
                    "done_on_time"]


def first_time_rules(types: tuple[str, ...]) -> dict[str, Column]:
    """When an order counts as successful at first, by definition, from the columns of :func:`per_order_figures`."""
    one = F.col("attempts") == 1
    one_ok = one & (F.col("good") == 1)
    done = F.col("done") == 1
    return {
        "one_ok": one_ok,
        "one_any": one,
        "first_ok": F.col("first_ok") == 1,
        "one_ok_on_time": one_ok & (F.col("on_time") == 1),
        "one_ok_done": one_ok & done,
        "done_one": done & one,
        "one_ok_types": one_ok & F.col("order_type").isin(list(types)),
        "done_on_time": done & (F.col("deliv") == 1),
    }


def first_time_definitions(orders: DataFrame, stops: DataFrame, scopes: DataFrame, types: tuple[str, ...]) -> DataFrame:
    po, preds = per_order_figures(orders, stops, scopes), first_time_rules(types)
    agg = po.groupBy("scope_id").agg(
        *[F.struct(F.lit(n).alias("definition"), count_when(p).alias("orders")).alias(f"_{i}")
          for i, (n, p) in enumerate(preds.items())]
    )
    found = agg.select("scope_id", F.inline(F.array(*[f"_{i}" for i in range(len(preds))])))
    return _every_definition(scopes, found, FIRST_TIME_NAMES, ["orders"])


NO_ATTEMPT_NAMES = ["no_stop", "no_stop_types", "no_stop_open", "outstanding_flag"]


def no_attempt_definitions(orders: DataFrame, stops: DataFrame, scopes: DataFrame, types: tuple[str, ...]) -> DataFrame:
    scoped = orders_in_scopes(orders, scopes)
    stop_side = _relevant_stops(stops, scoped).groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("n_stops"), flag_sum("StopStatusOutstandingFlag").alias("s_outstanding")
    )
    rows = scoped.select("scope_id", "OrderID", "OrderTypeName", "OrderStatusCompleteFlag").join(
        stop_side, "OrderID", "left"
    )
    none = F.col("n_stops").isNull()
    agg = rows.groupBy("scope_id").agg(
        F.struct(F.lit("no_stop").alias("definition"), count_when(none).alias("orders")).alias("_0"),
        F.struct(F.lit("no_stop_types").alias("definition"),
                 count_when(none & F.col("OrderTypeName").isin(list(types))).alias("orders")).alias("_1"),
        F.struct(F.lit("no_stop_open").alias("definition"),
                 count_when(none & (F.coalesce("OrderStatusCompleteFlag", F.lit(0)) == 0)).alias("orders")).alias("_2"),
        F.struct(F.lit("outstanding_flag").alias("definition"),
                 F.coalesce(F.sum("s_outstanding"), F.lit(0)).cast("bigint").alias("orders")).alias("_3"),
    )
    found = agg.select("scope_id", F.inline(F.array("_0", "_1", "_2", "_3")))
    return _every_definition(scopes, found, NO_ATTEMPT_NAMES, ["orders"])


# -- order types -------------------------------------------------------------

def order_type_counts(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    scoped = orders.filter(flt.tenant() & flt.period())
    return scoped.groupBy(F.coalesce("OrderTypeName", F.lit(NO_TYPE)).alias("order_type")).agg(
        F.count(F.lit(1)).alias("orders"),
        flag_sum("OrderStatusCompleteFlag").alias("completed"),
        F.sum("OrderCharges").alias("_sales"),
    )


def order_types(orders: DataFrame, flt: OrderFilter) -> DataFrame:
    counts = order_type_counts(orders, flt)
    # A company's order types are a handful of values, so one window over all of them is cheap.
    everything = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        "order_type",
        "orders",
        "completed",
        round_half_up("_sales", 2).cast("decimal(22,2)").alias("sales"),
        pct(F.col("orders"), everything).alias("pct_of_all"),
    )


def order_types_running(orders: DataFrame, flt: OrderFilter, target: int | None) -> DataFrame:
    counts = order_type_counts(orders, flt).select("order_type", "orders")
    w_all = Window.partitionBy(F.lit(1))
    w_rank = w_all.orderBy(F.desc("orders"), F.asc("order_type"))
    ranked = counts.select(
        "order_type",
        "orders",
        F.row_number().over(w_rank).cast("int").alias("rank"),
        F.sum("orders").over(w_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_total"),
        F.sum("orders").over(w_all).alias("_all"),
    )
    hit = F.lit(False) if target is None else (F.col("running_total") == F.lit(int(target)))
    return ranked.select(
        "order_type",
        "orders",
        "rank",
        F.col("running_total").cast("bigint"),
        (F.col("_all") - F.col("running_total")).cast("bigint").alias("everything_else"),
        hit.alias("hits_target"),
    )


# ---------------------------------------------------------------------------
# Reference SQL for the default request (DuckDB; order types ['Delivery']).

ORDER_TYPES_SQL = DEFAULT_SCOPE_SQL + f"""
, t AS (
  SELECT coalesce(OrderTypeName, '{NO_TYPE}') AS order_type, count(*) AS orders,
         coalesce(sum(coalesce(OrderStatusCompleteFlag, 0)), 0) AS completed, round(sum(OrderCharges), 2) AS sales
  FROM scoped GROUP BY 1
)
SELECT order_type, orders, completed, sales,
       CAST(round(CAST(100.0 * orders / sum(orders) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) AS pct_of_all
FROM t
"""

ORDER_TYPES_RUNNING_SQL = DEFAULT_SCOPE_SQL + f"""
, t AS (SELECT coalesce(OrderTypeName, '{NO_TYPE}') AS order_type, count(*) AS orders FROM scoped GROUP BY 1),
target AS (
  SELECT max(CAST(r.expected_value AS BIGINT)) AS v FROM report_targets r, scope_company c, scope_period p
  WHERE r.companyId = c.companyId AND r.metric = 'orders' AND r.period_from = CAST(p.p_from AS DATE)
),
r AS (
  SELECT order_type, orders,
         CAST(row_number() OVER (ORDER BY orders DESC, order_type) AS INTEGER) AS rank,
         sum(orders) OVER (ORDER BY orders DESC, order_type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_total,
         sum(orders) OVER () AS total
  FROM t
)
SELECT order_type, orders, rank, running_total, total - running_total AS everything_else,
       coalesce(running_total = (SELECT v FROM target), false) AS hits_target
FROM r
"""

_TY = "('Delivery')"

ATTEMPT_DEFINITIONS_SQL = DEFAULT_SCOPE_SQL + f"""
, sr AS (
  SELECT s.* FROM wms_stops s, scope_period p
  WHERE s.PartnerName IN (SELECT partner FROM scope_keys) AND s.RunDate >= p.p_from AND s.RunDate < p.p_to
),
pb AS (SELECT s.StopStatusCompleteFlag AS ok, s.StopStatusFailedFlag AS bad, o.OrderTypeName AS t
       FROM wms_stops s JOIN scoped o ON s.OrderID = o.OrderID),
pd AS (SELECT s.StopStatusCompleteFlag AS ok, s.StopStatusFailedFlag AS bad
       FROM sr s JOIN wms_orders o ON s.OrderID = o.OrderID WHERE o.OrderTypeName IN {_TY})
SELECT 'A_run_date' AS definition, count(*) AS attempts, coalesce(sum(coalesce(StopStatusCompleteFlag, 0)), 0) AS successful,
       coalesce(sum(coalesce(StopStatusFailedFlag, 0)), 0) AS failed FROM sr
UNION ALL SELECT 'B_order_date', count(*), coalesce(sum(coalesce(ok, 0)), 0), coalesce(sum(coalesce(bad, 0)), 0) FROM pb
UNION ALL SELECT 'C_order_date_types', count(*), coalesce(sum(coalesce(ok, 0)), 0), coalesce(sum(coalesce(bad, 0)), 0)
  FROM pb WHERE t IN {_TY}
UNION ALL SELECT 'D_run_date_types', count(*), coalesce(sum(coalesce(ok, 0)), 0), coalesce(sum(coalesce(bad, 0)), 0) FROM pd
"""

_PER_ORDER_SQL = """
, po AS (
  SELECT o.OrderID, count(s.OrderID) AS attempts, sum(coalesce(s.StopStatusCompleteFlag, 0)) AS good,
         sum(coalesce(s.StopTimeOnTimeFlag, 0)) AS on_time,
         max(coalesce(o.OrderStatusCompleteFlag, 0)) AS done, max(coalesce(o.DelOnTimeFlag, 0)) AS deliv,
         max(o.OrderTypeName) AS order_type,
         coalesce(arg_min(coalesce(s.StopStatusCompleteFlag, 0),
                          (s.RunDate IS NOT NULL, s.RunDate, s.StopID)), 0) AS first_ok
  FROM scoped o LEFT JOIN wms_stops s ON s.OrderID = o.OrderID
  GROUP BY o.OrderID
)
"""

FIRST_TIME_DEFINITIONS_SQL = DEFAULT_SCOPE_SQL + _PER_ORDER_SQL + f"""
SELECT 'one_ok' AS definition, count(*) FILTER (WHERE attempts = 1 AND good = 1) AS orders FROM po
UNION ALL SELECT 'one_any', count(*) FILTER (WHERE attempts = 1) FROM po
UNION ALL SELECT 'first_ok', count(*) FILTER (WHERE first_ok = 1) FROM po
UNION ALL SELECT 'one_ok_on_time', count(*) FILTER (WHERE attempts = 1 AND good = 1 AND on_time = 1) FROM po
UNION ALL SELECT 'one_ok_done', count(*) FILTER (WHERE attempts = 1 AND good = 1 AND done = 1) FROM po
UNION ALL SELECT 'done_one', count(*) FILTER (WHERE done = 1 AND attempts = 1) FROM po
UNION ALL SELECT 'one_ok_types', count(*) FILTER (WHERE attempts = 1 AND good = 1 AND order_type IN {_TY}) FROM po
UNION ALL SELECT 'done_on_time', count(*) FILTER (WHERE done = 1 AND deliv = 1) FROM po
"""

NO_ATTEMPT_DEFINITIONS_SQL = DEFAULT_SCOPE_SQL + f"""
, lone AS (SELECT * FROM scoped o WHERE NOT EXISTS (SELECT 1 FROM wms_stops s WHERE s.OrderID = o.OrderID))
SELECT 'no_stop' AS definition, count(*) AS orders FROM lone
UNION ALL SELECT 'no_stop_types', count(*) FROM lone WHERE OrderTypeName IN {_TY}
UNION ALL SELECT 'no_stop_open', count(*) FROM lone WHERE coalesce(OrderStatusCompleteFlag, 0) = 0
UNION ALL SELECT 'outstanding_flag', coalesce(sum(coalesce(s.StopStatusOutstandingFlag, 0)), 0)
  FROM wms_stops s JOIN scoped o ON s.OrderID = o.OrderID
"""


# -- every definition against the figures of another report --------------------

DEFINITIONS = {
    "orders": ["every_row", "distinct_orders", "old_rule"],
    "sales": ["every_row", "distinct_orders", "old_rule"],
    "completed_orders": ["by_order_date", "by_completed_date"],
    "total_attempts": ["A_run_date", "B_order_date", "C_order_date_types", "D_run_date_types"],
    "first_time": FIRST_TIME_NAMES,
    "no_attempt": NO_ATTEMPT_NAMES,
}


def target_scopes(targets: DataFrame, company_map: DataFrame) -> DataFrame:
    """One scope per report target: the first usable map entry with the
    target's companyId (no entry, no scope) and the target's period."""
    first_entry = (
        company_map.filter(F.size("sql_keys") > 0)
        .groupBy("companyId")
        .agg(F.min("map_ordinal").alias("map_ordinal"))
    )
    keys = company_keys(company_map).join(first_entry, ["companyId", "map_ordinal"])
    return targets.join(keys, "companyId").select(
        F.col("target_id").cast("long").alias("scope_id"),
        "partner",
        F.col("period_from").cast("timestamp_ntz").alias("p_from"),
        F.col("period_to").cast("timestamp_ntz").alias("p_to"),
        "metric",
    )


def scoped_orders(orders: DataFrame, scopes: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """One row per scope and order with all that the definitions ask of the order's rows.

    ``closed`` goes by the completed date, everything else by the order date; an order that lies in the scope by its
    completed date only has no ``n_rows``."""
    within = lambda c: F.coalesce((F.col(c) >= F.col("p_from")) & (F.col(c) < F.col("p_to")), F.lit(False))
    tagged = _tag(orders, scopes, "OrderDate", "OrderCompletedDate").withColumns(
        {"ordered": within("OrderDate"), "closed_in": within("OrderCompletedDate"), "complete": F.coalesce("OrderStatusCompleteFlag", F.lit(0))})
    ordered = F.col("ordered")
    old = ordered & F.col("OrderStatusName").isNotNull() & (F.col("OrderStatusName") != "Cancelled")
    return tagged.groupBy("scope_id", "OrderID").agg(
        count_when(ordered).alias("n_rows"),
        count_when(old).alias("n_old"),
        count_when(ordered & F.col("OrderTypeName").isin(list(types))).alias("n_typed"),
        count_when(ordered & (F.col("complete") == 0)).alias("n_open"),
        F.sum(F.when(ordered, F.col("OrderCharges"))).alias("charges"),
        F.sum(F.when(old, F.col("OrderCharges"))).alias("charges_old"),
        F.max_by("OrderCharges", F.when(ordered, F.col("LastUpdated"))).alias("charges_latest"),
        F.sum(F.when(ordered, F.col("complete")).otherwise(0)).alias("completed"),
        F.sum(F.when(F.col("closed_in"), F.col("complete")).otherwise(0)).alias("closed"),
        F.max(F.when(ordered, F.col("complete"))).alias("done"),
        F.max(F.when(ordered, F.coalesce("DelOnTimeFlag", F.lit(0)))).alias("deliv"),
        F.max(F.when(ordered, F.col("OrderTypeName"))).alias("order_type"),
    )


def _values_by_order(found: DataFrame, stops: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """(scope_id, metric, definition, value) of all definitions that start from the orders, given :func:`scoped_orders`."""
    n, stopped = F.col("n_rows"), F.coalesce("n_stops", F.lit(0))
    pairs = {"attempts": n * stopped, "good": n * F.coalesce("s_good", F.lit(0)), "on_time": n * F.coalesce("s_on_time", F.lit(0)),
             "first_ok": F.coalesce("first_ok", F.lit(0))}
    rows = found.join(_stop_figures(_relevant_stops(stops, found.where("n_rows > 0"))), "OrderID", "left").withColumns(pairs)
    alone = F.col("n_stops").isNull()
    sums = {
        "orders": {"every_row": F.sum(n), "distinct_orders": count_when(n > 0), "old_rule": F.sum("n_old")},
        "sales": {"every_row": F.sum("charges"), "distinct_orders": F.sum("charges_latest"), "old_rule": F.sum("charges_old")},
        "completed_orders": {"by_order_date": F.sum("completed"), "by_completed_date": F.sum("closed")},
        "total_attempts": {"B_order_date": F.sum("attempts"), "C_order_date_types": F.sum(F.col("n_typed") * stopped)},
        "first_time": {name: count_when((n > 0) & rule) for name, rule in first_time_rules(types).items()},
        "no_attempt": {"no_stop": F.sum(F.when(alone, n)), "no_stop_types": F.sum(F.when(alone, F.col("n_typed"))),
                       "no_stop_open": F.sum(F.when(alone, F.col("n_open"))), "outstanding_flag": F.sum(n * F.col("s_outstanding"))},
    }
    named = [(metric, name, value) for metric, values in sums.items() for name, value in values.items()]
    folded = rows.groupBy("scope_id").agg(*[value.cast("double").alias(f"{metric}/{name}") for metric, name, value in named])
    return folded.select("scope_id", F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.lit(name).alias("definition"), F.col(f"{metric}/{name}").alias("value")) for metric, name, _ in named])))


def _attempts_by_run_date(orders: DataFrame, stops: DataFrame, scopes: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """(scope_id, metric, definition, value) of the attempts' own partners and run dates."""
    run = stops_in_scopes(stops, scopes).groupBy("scope_id", "OrderID").agg(F.count(F.lit(1)).alias("n"))
    typed = run.join(orders.filter(F.col("OrderTypeName").isin(list(types))).select("OrderID"), "OrderID")
    total = lambda rows, name: rows.groupBy("scope_id").agg(
        F.lit("total_attempts").alias("metric"), F.lit(name).alias("definition"), F.sum("n").cast("double").alias("value"))
    return total(run, "A_run_date").unionByName(total(typed, "D_run_date_types"))


def definition_values(orders: DataFrame, stops: DataFrame, company_map: DataFrame, targets: DataFrame,
                      types: tuple[str, ...]) -> DataFrame:
    """Every target with every competing definition of its metric, that definition's
    value and whether it equals the expected figure exactly.

    The orders of all targets' scopes are folded in one pass and stored in the work folder.
    Without rows in scope counts are 0 and sales null; null matches nothing."""
    scopes = target_scopes(targets, company_map)

    spark = orders.sparkSession
    # stored once, as all definitions start from it
    found, folder = scoped_orders(orders, scopes.drop("metric"), types), f"{new_run_folder(spark, 'definitions')}/orders"
    found.write.parquet(folder)
    found = spark.read.schema(found.schema).parquet(folder)
    values = _values_by_order(found, stops, types).unionByName(
        _attempts_by_run_date(orders, stops, scopes.where("metric = 'total_attempts'").drop("metric"), types))
    # every definition of a target's metric has a row, also where its scope has none
    names = F.create_map(*[x for metric, names in DEFINITIONS.items()
                           for x in (F.lit(metric), F.array(*map(F.lit, names)))])
    grid = scopes.select("scope_id", "metric").distinct().withColumn("definition", F.explode(names[F.col("metric")]))
    values = grid.join(values, ["scope_id", "metric", "definition"], "left").withColumn(
        "value", F.when(F.col("metric") == "sales", F.col("value")).otherwise(F.coalesce("value", F.lit(0.0))))
    compared = targets.withColumn("scope_id", F.col("target_id").cast("long")).join(values, ["scope_id", "metric"])
    return compared.drop("scope_id").withColumn(
        "matches", F.coalesce(F.col("value") == F.col("expected_value"), F.lit(False)))


def compare_with_targets(orders: DataFrame, stops: DataFrame, company_map: DataFrame, targets: DataFrame,
                         types: tuple[str, ...]) -> DataFrame:
    """For every target, every competing definition of its metric and whether
    it reproduces the expected figure exactly."""
    return definition_values(orders, stops, company_map, targets, types).select(
        F.col("target_id").cast("int").alias("target_id"),
        "companyId",
        "metric",
        "definition",
        "value",
        F.col("expected_value").cast("double").alias("expected_value"),
        "matches",
    )


def definition_fit_by_month(orders: DataFrame, stops: DataFrame, company_map: DataFrame, targets: DataFrame,
                            types: tuple[str, ...]) -> DataFrame:
    """How well each definition reproduces a series of monthly figures: per company,
    metric and definition the months that match, the gaps and the worst month."""
    months = targets.withColumns({"period_from": F.col("month_start"), "period_to": F.add_months("month_start", 1)})
    values = definition_values(orders, stops, company_map, months, types)
    gap = F.abs(F.coalesce("value", F.lit(0.0)) - F.col("expected_value"))
    fits = values.withColumn("gap", gap).groupBy("companyId", "metric", "definition").agg(
        F.count(F.lit(1)).alias("months"),
        count_when(F.col("matches")).alias("matches"),
        F.sum("gap").alias("total_gap"),
        F.max("gap").alias("largest_gap"),
        F.max_by("month_start", F.struct("gap", -F.unix_date("month_start"))).alias("worst_month"),
    )
    return fits.withColumn("fits_all", F.col("matches") == F.col("months"))
