"""The default report request used when a job is run over a folder of tables.

A standard run reports on the first usable company of the client map (lowest
``map_ordinal`` with a companyId and at least one non-blank partner key), over
the latest calendar year that has orders, leaving out cancelled orders on the
dashboard.  Both choices come from the tables themselves, so the same run works
on any extract.  The company's key list is a handful of strings and the year a
single aggregate, so both are fetched to the driver; everything else stays
distributed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dropledger.functions.filters import OrderFilter
from dropledger.sources import tables
from dropledger.sources.company_map import load_company_map

DEFAULT_EXCLUDED = ("Cancelled",)
DEFAULT_TYPES = ("Delivery",)


@dataclass(frozen=True)
class DefaultScope:
    company_id: str
    keys: tuple[str, ...]
    year: int
    latest_month: int

    def order_filter(self, month: int | None = None, **kwargs) -> OrderFilter:
        kwargs.setdefault("excluded", DEFAULT_EXCLUDED)
        return OrderFilter.for_year(self.keys, self.year, month, **kwargs)

    def month_filter(self, **kwargs) -> OrderFilter:
        """The latest month with orders, in every year."""
        kwargs.setdefault("excluded", DEFAULT_EXCLUDED)
        return OrderFilter(self.keys, month_any_year=self.latest_month, **kwargs)

    @property
    def period(self) -> tuple[dt.date, dt.date]:
        return dt.date(self.year, 1, 1), dt.date(self.year + 1, 1, 1)


def default_scope(spark: SparkSession, base: str) -> DefaultScope:
    """First usable company in map order and the latest year with orders."""
    cmap = load_company_map(tables.read_table(spark, base, tables.COMPANY_MAP))
    first = (
        cmap.filter(F.size("sql_keys") > 0)
        .orderBy("map_ordinal")
        .select("companyId", "sql_keys")
        .limit(1)
        .collect()
    )
    if not first:
        raise ValueError("the client map has no usable company")
    latest = tables.read_table(spark, base, tables.ORDERS).agg(F.max("OrderDate").alias("d")).collect()[0]["d"]
    if latest is None:
        raise ValueError("the orders table has no order dates")
    return DefaultScope(first[0]["companyId"], tuple(first[0]["sql_keys"]), latest.year, latest.month)


# The same default request in SQL, as common table expressions for the
# reference queries that check the Spark jobs (DuckDB dialect):
#   scope_company  the chosen company and its non-blank keys
#   scope_keys     one row per key
#   scope_period   [p_from, p_to) = the latest calendar year with orders;
#                  p_latest_month = month of the latest order
#   scoped         the company's order rows in the period (every status)
#   kept           scoped rows the dashboard keeps (status null or not 'Cancelled')
DEFAULT_SCOPE_SQL = """
WITH usable_map AS (
  SELECT map_ordinal, companyId, name,
         list_filter(sqlKey, lambda k: k IS NOT NULL AND k <> '') AS keys
  FROM company_map
  WHERE companyId IS NOT NULL AND companyId <> '' AND sqlKey IS NOT NULL
),
scope_company AS (
  SELECT companyId, keys FROM usable_map WHERE len(keys) > 0 ORDER BY map_ordinal LIMIT 1
),
scope_keys AS (SELECT unnest(keys) AS partner FROM scope_company),
scope_period AS (
  SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS p_from, make_timestamp(y + 1, 1, 1, 0, 0, 0) AS p_to,
         y AS p_year, m AS p_latest_month
  FROM (SELECT CAST(year(max(OrderDate)) AS BIGINT) AS y, CAST(month(max(OrderDate)) AS BIGINT) AS m
        FROM wms_orders)
),
scoped AS (
  SELECT o.* FROM wms_orders o, scope_period p
  WHERE o.PartnerName IN (SELECT partner FROM scope_keys)
    AND o.OrderDate >= p.p_from AND o.OrderDate < p.p_to
),
kept AS (
  SELECT * FROM scoped WHERE OrderStatusName IS NULL OR OrderStatusName NOT IN ('Cancelled')
)
"""
