import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropledger.plans import standard
from dropledger.sources import tables


def test_approximate_counts_within_five_percent(spark, sf_dir):
    orders = tables.read_table(spark, sf_dir, tables.ORDERS)
    approx = standard.approx_orders_by_partner_month(spark, sf_dir)
    exact = orders.groupBy(
        F.col("PartnerName").alias("partner"), F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month")
    ).agg(F.count_distinct("OrderID").alias("exact"), F.count(F.lit(1)).alias("rows_exact"))
    a, e = approx.alias("a"), exact.alias("e")
    on = [F.col(f"a.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("partner", "year", "month")]
    joined = a.join(e, on[0] & on[1] & on[2], "full_outer")
    bad = joined.filter(
        F.col("exact").isNull() | F.col("orders_estimate").isNull()
        | (F.abs(F.col("orders_estimate") - F.col("exact")) > 0.05 * F.col("exact"))
        | (F.col("rows") != F.col("rows_exact"))
    )
    assert bad.count() == 0
    assert joined.count() == exact.count()
