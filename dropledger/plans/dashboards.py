"""Dashboards from one pass over the orders: every company's for one period, or one company's for any request.

The orders are folded once per map entry and order; all tables of all dashboards derive from that.
A figure that can't be represented, such as a sum of absurd durations, becomes null for its company
alone and is named in the refresh log, so the other companies' dashboards are published as usual.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropledger.functions.filters import OrderFilter, in_period, year_period
from dropledger.operators import overview, reports
from dropledger.operators.rollups import PAIR_MEASURES, ROLLUP_GRAIN, with_order_grain
from dropledger.plans.jobs import per_order_measures, rollups_from_base, tenant_facets
from dropledger.session import new_run_folder
from dropledger.sources.company_map import company_keys

#: Seconds of the units that an extract may store durations in.
DURATION_UNITS = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400}
ENTRY = "map_ordinal"
FACETS = {"year": "years", "service": "services", "order_type": "order_types"}


def dated_orders(orders: DataFrame, ordered: Column, confirmed: Column, closed: Column) -> DataFrame:
    """Rows of which a date is asked for, with their cell. Those ordered at another time have no year, month or week."""
    rows = with_order_grain(orders.where(ordered | confirmed | closed)).drop("partner")
    return rows.withColumns({"ordered": F.coalesce(ordered, F.lit(False))} | {c: F.when(ordered, F.col(c)) for c in ("year", "month", "week_start")})


def folded_orders(rows: DataFrame, confirmed: Column, closed: Column, *kinds: str) -> DataFrame:
    """One row per map entry, cell and order, kept apart by ``kinds``. Rows are spread by OrderID, so a large partner's are too."""
    return rows.repartition("OrderID").groupBy(ENTRY, "ordered", *kinds, *ROLLUP_GRAIN, "OrderID").agg(
        *per_order_measures(), F.max(F.coalesce(confirmed, F.lit(False)).cast("int")).alias("confirmed"),
        F.sum(F.when(closed, F.coalesce("OrderStatusCompleteFlag", F.lit(0))).otherwise(0)).alias("closed"))


def entry_orders(orders: DataFrame, cmap: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The orders of all map entries with an ordered, confirmed or completed date in the period."""
    ordered, confirmed, closed = (in_period(F.col(c), start, end) for c in ("OrderDate", "OrderConfirmedDate", "OrderCompletedDate"))
    rows = dated_orders(orders, ordered, confirmed, closed)
    owned = rows.join(company_keys(cmap).select(ENTRY, "partner"), F.col("PartnerName") == F.col("partner"))
    return folded_orders(owned, confirmed, closed)


def dashboard_tables(base: DataFrame, stops: DataFrame, unit: int, by_order_date: bool, by: tuple[str, ...] = (ENTRY,),
                     attempted: DataFrame | None = None) -> dict[str, DataFrame]:
    """The blocks of all dashboards, each with its map entry, or of a single one if ``by`` is empty.
    Beside them, the ``cells`` and ``monthly`` figures that they derive from.

    Attempts are those of the orders in ``attempted``, by default of the same orders as all else."""
    parts = rollups_from_base(base.where("ordered"), stops, owner=ENTRY)
    cells, attempts, per_order = parts["order_rollup"], parts["attempt_rollup"], parts["per_order_rollup"]
    if by_order_date:
        counts = cells.groupBy(*by).agg(F.sum("orders").alias("total_orders"), F.sum("completed").alias("completed_orders"))
    else:
        counts = base.groupBy(*by, "OrderID").agg(F.max("confirmed").alias("confirmed"), F.sum("closed").alias("closed"))
        counts = counts.groupBy(*by).agg(F.sum("confirmed").alias("total_orders"), F.sum("closed").alias("completed_orders"))
    if attempted is not None:
        attempts = rollups_from_base(attempted.where("ordered"), stops, owner=ENTRY)["attempt_rollup"]
    # an order with rows in several weeks of a month is one order of the month
    monthly = per_order.select(*by, "year", "month", F.col("scoped_orders").alias("orders"))
    months = overview.months_from_cells(cells, by).drop("orders").join(monthly, [*by, "year", "month"])
    basis = overview.ORDER_DATE_BASIS if by_order_date else overview.ORDER_COUNT_BASIS
    return {
        "cells": cells,
        "monthly": parts["monthly"],
        "totals": overview.totals_block(cells, per_order, counts, basis, by, unit),
        "attempts": overview.attempts_block(attempts, per_order, by),
        "status": overview.status_breakdown(attempts, by),
        "months": overview.by_month(months, attempts, per_order, by, unit),
        "weeks": overview.by_week(cells, by),
        "partners": overview.by_partner(cells, by),
        "lost": cells.groupBy(*by).agg(*[overview.sum_lost(prefix).alias(source) for prefix, source in PAIR_MEASURES]),
    }


def company_dashboard(orders: DataFrame, stops: DataFrame, flt: OrderFilter, by_order_date: bool = False, unit: int = 1) -> dict[str, DataFrame]:
    """The blocks of one company's dashboard, as :func:`overview.dashboard_parts` gives them.

    The request's orders are read once, folded by order and stored in the work folder; only the filter menus, which
    cover all periods, read the orders again. The request needs a period or a month. Excluded statuses don't apply to attempts."""
    spark = orders.sparkSession
    ordered, confirmed, closed = (flt.period(c) for c in ("OrderDate", "OrderConfirmedDate", "OrderCompletedDate"))
    rows = dated_orders(orders.where(flt.scope_without_period(with_exclusion=False)), ordered, confirmed, closed)
    rows = rows.withColumns({ENTRY: F.lit(0), "partner": F.col("PartnerName"), "kept": flt.kept()})
    base = folded_orders(rows, confirmed, closed, "kept")
    folder = f"{new_run_folder(spark, 'dashboard')}/orders"
    base.write.parquet(folder)
    stored = spark.read.schema(base.schema).parquet(folder)
    tables = dashboard_tables(stored.where("kept"), stops, unit, by_order_date, by=(), attempted=stored if flt.excluded else None)
    return {"totals": tables["totals"], "attempts": tables["attempts"], "status_breakdown": tables["status"], "by_month": tables["months"],
            "by_week": tables["weeks"], "by_partner": tables["partners"], "facets": reports.facets(orders, flt)}


def first_problem() -> Column:
    """What is wrong with a company's figures, null if nothing is."""
    return F.coalesce(*[F.when(F.col(source), f"the sum of {source} is out of range") for _, source in PAIR_MEASURES])


def publish_dashboards(orders: DataFrame, stops: DataFrame, cmap: DataFrame, out_dir: str, year: int, first: dt.date | None = None,
                       last: dt.date | None = None, duration_unit: str = "seconds", by_order_date: bool = False) -> DataFrame:
    """Writes every company's dashboard for ``year``, or for its days from ``first`` to ``last``, and returns the headline figures.

    ``cmap`` is the loaded client map. Each of its entries with keys has a row, also without orders. Beside ``dashboards``
    the folder gets ``months``, ``weeks``, ``partners``, ``attempts`` and ``status`` for all entries, and ``refresh_log``:
    when the figures were read, and for each entry whether they are complete and what is missing.
    Orders are counted by confirmed and completed date, or all by order date.
    """
    spark, read_at = orders.sparkSession, dt.datetime.now(dt.UTC)
    start, end = year_period(year, None, first, last)
    entries = cmap.where(F.size("sql_keys") > 0).select(ENTRY, "companyId")
    kept = [entry_orders(orders, cmap, start, end).persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        tables = dashboard_tables(kept[0], stops, DURATION_UNITS[duration_unit], by_order_date)
        # Several tables derive from each of these small rollups: kept, so that orders are folded and attempts read once.
        kept += [tables[name].persist(StorageLevel.MEMORY_AND_DISK) for name in ("cells", "monthly")]
        for name in ("months", "weeks", "partners", "attempts", "status"):
            tables[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")
        log = entries.join(tables["lost"], ENTRY, "left").withColumn("problem", first_problem()).select(
            ENTRY, "companyId", F.lit(read_at).alias("read_at"), F.col("problem").isNull().alias("complete"), "problem")
        log.write.mode("overwrite").parquet(f"{out_dir}/refresh_log")

        menus = tenant_facets(orders, cmap, ENTRY).groupBy(ENTRY).agg(*[
            F.transform(F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("sort_order", "value")))), lambda x: x["value"]).alias(name)
            for kind, name in FACETS.items()])
        rows = entries.join(tables["totals"].drop("order_count_basis"), ENTRY, "left").join(menus, ENTRY, "left")
        count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
        result = rows.select(
            ENTRY, "companyId", F.lit(start).alias("period_from"), F.lit(end - dt.timedelta(days=1)).alias("period_to"), F.lit(duration_unit).alias("duration_unit"),
            "total_sales", count("total_orders"), count("completed_orders"),
            F.lit(overview.ORDER_DATE_BASIS if by_order_date else overview.ORDER_COUNT_BASIS).alias("order_count_basis"),
            "avg_weight", "avg_cube", "avg_items", "proposed_days", "delivered_days", "completed_days", *overview.LEAD_TIME_TEXTS,
            count("first_time_orders"), "first_time_ratio", "proposal_acceptance",
            *[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in FACETS.values()])
        result.write.mode("overwrite").parquet(f"{out_dir}/dashboards")
    finally:
        for rows in reversed(kept):
            rows.unpersist()
    return spark.read.schema(result.schema).parquet(f"{out_dir}/dashboards")
