"""Data-quality gate for the order and attempt extracts.

Rollups sum distinct-order counts over cells, which is exact only when an
OrderID sits in one cell; the duplicate report is the check to run before a
rollup is published.  The ingest job reads under the declared schema, counts
every check, writes quarantined rows with their reason and the accepted rows
partitioned by order year.  Outputs are overwritten in place, so a rerun over
the same input writes the same files' contents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dropledger.functions.filters import ts_literal
from dropledger.operators.overview import combine_single_rows

EARLIEST_PLAUSIBLE_DATE = "2000-01-01"
#: Accepted attempts in a file, about this many: some 15 MB.
STOPS_PER_FILE = 1_000_000

# The checks of the ingest gate, in report order.
INGEST_CHECKS = (
    "null_order_date",
    "pre_2000_order_date",
    "null_or_blank_partner",
    "exact_duplicate_order_rows",
    "orders_with_versions",
    "exact_duplicate_stop_rows",
    "orphan_stops",
    "orders_without_stops",
    "contradictory_stops",
)


def order_id_duplicates(orders: DataFrame) -> DataFrame:
    """OrderIDs on two or more rows: copies versus versions."""
    repeated = orders.groupBy("OrderID").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    rows = orders.join(repeated.select("OrderID"), "OrderID", "left_semi")
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("OrderID").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("LastUpdated").alias("versions"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_copies"),
        F.count_distinct("OrderStatusName").alias("statuses"),
        F.count_distinct("PartnerName").alias("partners"),
        F.min("LastUpdated").alias("first_updated"),
        F.max("LastUpdated").alias("last_updated"),
    )


def orphan_stops(stops: DataFrame, orders: DataFrame) -> DataFrame:
    orphans = stops.join(orders.select("OrderID"), "OrderID", "left_anti")
    return orphans.groupBy("StopID").agg(
        F.max("OrderID").alias("OrderID"),
        F.max("PartnerName").alias("PartnerName"),
        F.max("RunDate").alias("RunDate"),
        F.count(F.lit(1)).alias("copies"),
    )


def first_attempt_outcome(stops: DataFrame) -> DataFrame:
    """Per order: its first attempt (null run date first, then lowest StopID) and outcome."""
    first = F.min_by(
        F.struct(F.col("StopID"), F.col("RunDate"), F.coalesce("StopStatusCompleteFlag", F.lit(0)).alias("ok")),
        F.struct(F.col("RunDate").isNotNull(), F.col("RunDate"), F.col("StopID")),
    )
    return stops.groupBy("OrderID").agg(first.alias("f"), F.count_distinct("StopID").alias("attempts")).select(
        "OrderID",
        F.col("f.StopID").alias("first_stop_id"),
        F.col("f.RunDate").alias("first_run_date"),
        F.col("f.ok").cast("int").alias("first_ok"),
        "attempts",
    )


def row_problems(orders: DataFrame) -> F.Column:
    """The first row-level reason an order row is quarantined, or null."""
    return (
        F.when(F.col("OrderDate").isNull(), F.lit("null_order_date"))
        .when(F.col("OrderDate") < ts_literal(EARLIEST_PLAUSIBLE_DATE), F.lit("pre_2000_order_date"))
        .when(F.col("PartnerName").isNull() | (F.trim("PartnerName") == ""), F.lit("null_or_blank_partner"))
    )


def folded(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with ``_copies`` = how many rows it stands for (a partial aggregate,
    so even a row copied a huge number of times is folded map-side)."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))


def order_versions(orders: DataFrame) -> DataFrame:
    """Each OrderID once, with whether its rows were updated at different times."""
    return orders.groupBy("OrderID").agg((F.min("LastUpdated") < F.max("LastUpdated")).alias("versions"))


def ingest_checks(order_ids: DataFrame, stops: DataFrame, bad_orders: DataFrame, bad_stops: DataFrame) -> DataFrame:
    """One row per check with the number of failing rows or ids.

    Rows that fail are counted in the quarantine (:func:`split_rows`), which holds them all. What concerns whole orders
    is counted from :func:`order_versions` and :func:`judged_stops`."""
    def rows_where(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    # one of a bad row's copies is not a duplicate; of a good row, that one was accepted
    beyond_first = rows_where(F.lit(True)) - F.count(F.when(F.col("reason") != "exact_duplicate", 1))
    order_rows = bad_orders.agg(
        rows_where(F.col("OrderDate").isNull()).alias("null_order_date"),
        rows_where(F.col("OrderDate") < ts_literal(EARLIEST_PLAUSIBLE_DATE)).alias("pre_2000_order_date"),
        rows_where(F.col("PartnerName").isNull() | (F.trim("PartnerName") == "")).alias("null_or_blank_partner"),
        beyond_first.alias("exact_duplicate_order_rows"),
    )
    stop_rows = bad_stops.agg(
        beyond_first.alias("exact_duplicate_stop_rows"),
        F.count_distinct(F.when(F.col("reason") == "orphan_stop", F.col("StopID"))).alias("orphan_stops"),
        F.count_distinct(F.when(contradictory(), F.col("StopID"))).alias("contradictory_stops"),
    )
    ids = order_ids.agg(F.count(F.when(F.col("versions"), 1)).alias("orders_with_versions"), F.count(F.lit(1)).alias("orders"))
    attempted = stops.where(~F.col("reason").eqNullSafe("orphan_stop")).agg(F.count_distinct("OrderID").alias("attempted"))
    row = combine_single_rows(order_rows, stop_rows, ids, attempted).withColumn("orders_without_stops", F.col("orders") - F.col("attempted"))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("failing")) for c in INGEST_CHECKS
    ])))


def split_rows(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows, accepted rows) of folded rows with a ``reason``, which is null for good ones.

    The quarantine keeps each distinct bad row once with ``rows`` = how many
    copies it stood for and its reason; exact copies of a good row beyond the
    first are quarantined the same way as 'exact_duplicate'.
    """
    good, copies = F.col("reason").isNull(), F.col("_copies")
    quarantined = judged.filter(~good | (copies > 1)).withColumns({
        "reason": F.coalesce("reason", F.lit("exact_duplicate")), "rows": F.when(good, copies - 1).otherwise(copies)})
    return quarantined.drop("_copies"), judged.filter(good).drop("_copies", "reason")


def contradictory() -> F.Column:
    return (F.col("StopStatusCompleteFlag") == 1) & (F.col("StopStatusFailedFlag") == 1)


def judged_stops(stops: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Folded attempts with the reason why they are quarantined: no order has their id, or they are both complete and failed."""
    known = order_ids.select("OrderID", F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), F.lit("orphan_stop")).when(contradictory(), F.lit("contradictory_stop"))
    return stops.join(known, "OrderID", "left").select(*stops.columns, reason.alias("reason"))


def run_ingest(orders: DataFrame, stops: DataFrame, out_dir: str) -> DataFrame:
    """Write quarantined and accepted rows of both tables under ``out_dir``; return the check table.

    Either table is read and folded once; the folded rows are kept on the workers' disks until all is written.
    Versions of an order are all accepted.
    """
    order_rows = folded(orders).persist(StorageLevel.DISK_ONLY)
    order_ids = order_versions(order_rows).persist(StorageLevel.DISK_ONLY)
    stop_rows = judged_stops(folded(stops), order_ids).persist(StorageLevel.DISK_ONLY)

    def quarantine(rows: DataFrame, name: str) -> DataFrame:
        # rebalanced, so that bad rows from many tasks fill few files
        rows.hint("rebalance").write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        return orders.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/quarantine/{name}")

    try:
        quarantined, accepted = split_rows(order_rows.withColumn("reason", row_problems(order_rows)))
        bad_orders = quarantine(quarantined, "orders")
        # Range-partitioned on (year, partner, date): a year is spread over many
        # tasks (a partner holding a large share is split by date), and each file
        # holds a narrow partner/date range, so row-group statistics prune scans
        # for one company and period.
        (
            accepted.withColumn("order_year", F.year("OrderDate"))
            .repartitionByRange("order_year", "PartnerName", "OrderDate")
            .sortWithinPartitions("order_year", "PartnerName", "OrderDate")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")  # years that left the extract go, too
            .partitionBy("order_year")
            .parquet(f"{out_dir}/accepted/orders")
        )
        quarantined, accepted = split_rows(stop_rows)
        bad_stops = quarantine(quarantined, "stops")
        # nearly all rows: kept partitions are put together as they are, without another shuffle
        accepted.coalesce(math.ceil(stop_rows.count() / STOPS_PER_FILE) or 1).write.mode("overwrite").parquet(f"{out_dir}/accepted/stops")
        checks = ingest_checks(order_ids, stop_rows, bad_orders, bad_stops)
        return orders.sparkSession.createDataFrame(checks.collect(), checks.schema)  # a row for each check
    finally:
        for rows in (stop_rows, order_ids, order_rows):
            rows.unpersist()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ORDER_ID_DUPLICATES_SQL = """
WITH rep AS (SELECT OrderID FROM wms_orders GROUP BY OrderID HAVING count(*) >= 2),
r AS (SELECT o.* FROM wms_orders o JOIN rep USING (OrderID))
SELECT OrderID, count(*) AS rows, count(DISTINCT LastUpdated) AS versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2.OrderID = r.OrderID)) AS exact_copies,
       count(DISTINCT OrderStatusName) AS statuses, count(DISTINCT PartnerName) AS partners,
       min(LastUpdated) AS first_updated, max(LastUpdated) AS last_updated
FROM r GROUP BY OrderID
"""

ORPHAN_STOPS_SQL = """
SELECT StopID, max(OrderID) AS OrderID, max(PartnerName) AS PartnerName, max(RunDate) AS RunDate, count(*) AS copies
FROM wms_stops s WHERE NOT EXISTS (SELECT 1 FROM wms_orders o WHERE o.OrderID = s.OrderID)
GROUP BY StopID
"""

FIRST_ATTEMPT_OUTCOME_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY RunDate ASC NULLS FIRST, StopID) AS rn,
         count(DISTINCT StopID) OVER (PARTITION BY OrderID) AS attempts
  FROM wms_stops
)
SELECT OrderID, StopID AS first_stop_id, RunDate AS first_run_date,
       CAST(coalesce(StopStatusCompleteFlag, 0) AS INTEGER) AS first_ok, attempts
FROM ranked WHERE rn = 1
"""

ORDERS_INGEST_VALIDATE_SQL = """
SELECT 'null_order_date' AS "check", count(*) FILTER (WHERE OrderDate IS NULL) AS failing FROM wms_orders
UNION ALL SELECT 'pre_2000_order_date', count(*) FILTER (WHERE OrderDate < TIMESTAMP '2000-01-01') FROM wms_orders
UNION ALL SELECT 'null_or_blank_partner', count(*) FILTER (WHERE PartnerName IS NULL OR trim(PartnerName) = '')
  FROM wms_orders
UNION ALL SELECT 'exact_duplicate_order_rows', (SELECT count(*) FROM wms_orders)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM wms_orders))
UNION ALL SELECT 'orders_with_versions', count(*) FROM
  (SELECT OrderID FROM wms_orders GROUP BY OrderID HAVING count(DISTINCT LastUpdated) > 1)
UNION ALL SELECT 'exact_duplicate_stop_rows', (SELECT count(*) FROM wms_stops)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM wms_stops))
UNION ALL SELECT 'orphan_stops', count(DISTINCT StopID) FROM wms_stops s
  WHERE NOT EXISTS (SELECT 1 FROM wms_orders o WHERE o.OrderID = s.OrderID)
UNION ALL SELECT 'orders_without_stops', count(DISTINCT OrderID) FROM wms_orders o
  WHERE NOT EXISTS (SELECT 1 FROM wms_stops s WHERE s.OrderID = o.OrderID)
UNION ALL SELECT 'contradictory_stops', count(DISTINCT StopID) FROM wms_stops
  WHERE StopStatusCompleteFlag = 1 AND StopStatusFailedFlag = 1
"""
