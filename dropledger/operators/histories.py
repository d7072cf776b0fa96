"""Orders and attempts laid out by OrderID, and each order's history from them.

Both tables lie in the same number of buckets by a hash of OrderID. An order's rows and its attempts are
then in buckets of one number, so the tables are joined bucket by bucket without moving rows, and a
search for one order opens one bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of the larger table in a bucket, about; the number of buckets is a power of two, 8 or more.
BUCKET_ROWS = 1_000_000


@dataclass(frozen=True)
class ByOrder:
    """The two tables as the catalog knows them."""

    spark: SparkSession
    orders_table: str
    stops_table: str

    @property
    def orders(self) -> DataFrame:
        return self.spark.table(self.orders_table)

    @property
    def stops(self) -> DataFrame:
        return self.spark.table(self.stops_table)

    def attempts_of(self, order_id: int) -> DataFrame:
        """One order's attempt rows, found in one bucket."""
        return self.stops.where(F.col("OrderID") == order_id)


def store_by_order(orders: DataFrame, stops: DataFrame, folder: str, name: str) -> ByOrder:
    """Writes all rows of both tables in buckets by OrderID, as the catalog's tables ``name``_orders and ``name``_stops.

    Each bucket is one sorted file. Tables of these names are replaced."""
    buckets = 8
    while buckets * BUCKET_ROWS < max(orders.count(), stops.count()):
        buckets *= 2
    for kind, rows in (("orders", orders), ("stops", stops)):
        rows = rows.repartition(buckets, "OrderID").write.bucketBy(buckets, "OrderID").sortBy("OrderID")
        rows.mode("overwrite").option("path", f"{folder}/{kind}").saveAsTable(f"{name}_{kind}")
    return ByOrder(orders.sparkSession, f"{name}_orders", f"{name}_stops")


def order_histories(orders: DataFrame, stops: DataFrame) -> DataFrame:
    """One row per OrderID of either table: its latest version, the number of its versions, and its attempts in order.

    Repeated rows count once. Attempts are ordered by run date, unknown ones first, then by StopID; orders known
    from attempts only have no version. Over tables of :func:`store_by_order` no row is moved.
    """
    version = F.struct("PartnerName", "OrderDate", "OrderStatusName", "OrderStatusCompleteFlag")
    versions = orders.groupBy("OrderID").agg(F.max_by(version, "LastUpdated").alias("latest"), F.count_distinct("LastUpdated").alias("versions"))
    flags = {"ok": "StopStatusCompleteFlag", "failed": "StopStatusFailedFlag", "outstanding": "StopStatusOutstandingFlag"}
    attempt = F.struct(F.col("RunDate").alias("run_date"), F.col("StopID").alias("stop_id"), *[F.col(c).alias(name) for name, c in flags.items()])
    attempts = stops.groupBy("OrderID").agg(F.sort_array(F.collect_set(attempt)).alias("attempts"))
    fields = ("stop_id", "run_date", *flags)
    both = versions.join(attempts.hint("merge"), "OrderID", "full")
    latest = F.col("latest")
    return both.select(
        "OrderID", latest["PartnerName"].alias("partner"), latest["OrderDate"].alias("order_date"), latest["OrderStatusName"].alias("status"),
        latest["OrderStatusCompleteFlag"].alias("complete"), F.coalesce("versions", F.lit(0)).alias("versions"),
        F.coalesce(F.transform("attempts", lambda a: F.struct(*[a[f].alias(f) for f in fields])), F.array()).alias("attempts"))


ORDER_HISTORIES_SQL = """
WITH o AS (
  SELECT OrderID, arg_max({'p': PartnerName, 'd': OrderDate, 's': OrderStatusName, 'c': OrderStatusCompleteFlag}, LastUpdated) AS r,
         count(DISTINCT LastUpdated) AS versions FROM wms_orders GROUP BY OrderID
),
s AS (
  SELECT OrderID, list({'stop_id': StopID, 'run_date': RunDate, 'ok': StopStatusCompleteFlag, 'failed': StopStatusFailedFlag,
                        'outstanding': StopStatusOutstandingFlag} ORDER BY RunDate NULLS FIRST, StopID) AS attempts
  FROM (SELECT * FROM wms_stops QUALIFY row_number() OVER (PARTITION BY StopID) = 1) GROUP BY OrderID
)
SELECT coalesce(o.OrderID, s.OrderID) AS OrderID, r.p AS partner, r.d AS order_date, r.s AS status, r.c AS complete,
       coalesce(versions, 0) AS versions, coalesce(attempts, []) AS attempts
FROM o FULL JOIN s ON o.OrderID = s.OrderID
"""
