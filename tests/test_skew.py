"""A third of all order rows under one partner: results stay exact and the
aggregates combine map-side before the shuffle."""

import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from dropledger.functions.filters import OrderFilter
from dropledger.operators import rollups
from dropledger.sources import tables
from tests.compare import assert_same

HOT = "Quegineand Living Limited"


@pytest.fixture(scope="module")
def skewed(spark, sf_dir):
    orders = tables.read_table(spark, sf_dir, tables.ORDERS)
    # every third order is moved under the hot partner
    moved = orders.withColumn(
        "PartnerName", F.when(F.col("OrderID") % 3 == 0, F.lit(HOT)).otherwise(F.col("PartnerName")))
    folder = tempfile.mkdtemp(prefix="skewed-")
    moved.write.parquet(os.path.join(folder, "wms_orders.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW wms_orders AS SELECT * FROM read_parquet('{folder}/wms_orders.parquet/*.parquet')")
    return spark.read.parquet(os.path.join(folder, "wms_orders.parquet")), con


def test_hot_partner_holds_a_third(skewed):
    orders, _ = skewed
    share = orders.filter(F.col("PartnerName") == HOT).count() / orders.count()
    assert share > 0.33


def test_rollup_stays_exact_under_skew(skewed):
    orders, con = skewed
    flt = OrderFilter.for_year((HOT, "Quaimo"), 2024, excluded=("Cancelled",))
    sql = f"""
    SELECT CAST(year(OrderDate) AS INTEGER) AS year, CAST(month(OrderDate) AS INTEGER) AS month,
           CAST(date_trunc('week', OrderDate) AS DATE) AS week_start, PartnerName AS partner,
           sum(OrderCharges) AS sales, count(DISTINCT OrderID) AS orders
    FROM wms_orders
    WHERE PartnerName IN ('{HOT}', 'Quaimo') AND OrderDate >= TIMESTAMP '2024-01-01' AND OrderDate < TIMESTAMP '2025-01-01'
      AND (OrderStatusName IS NULL OR OrderStatusName <> 'Cancelled')
    GROUP BY 1, 2, 3, 4"""
    cols = ["year", "month", "week_start", "partner", "sales", "orders"]
    assert assert_same(rollups.order_rollup(orders, flt), con, sql, cols) > 0


def test_aggregates_combine_before_the_shuffle(spark, skewed):
    orders, _ = skewed
    df = rollups.order_rollup(orders, OrderFilter.for_year((HOT,), 2024))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    # node details are listed bottom-up: the map-side partial aggregate comes before the first shuffle
    first_shuffle = re.search(r"\n\(\d+\) Exchange", plan).start()
    assert 0 <= plan.find("partial_sum") < first_shuffle
    # the first shuffle is keyed by the cell and OrderID, so the hot partner is spread over tasks
    assert "hashpartitioning(year" in plan and "OrderID" in plan.split("hashpartitioning(year")[1].split(")")[0]


def test_shuffled_scope_join_equals_the_broadcast_join(spark, sf_dir):
    from dropledger.operators import definitions
    from dropledger.plans.scope import DEFAULT_TYPES, default_scope

    orders = tables.read_table(spark, sf_dir, tables.ORDERS)
    stops = tables.read_table(spark, sf_dir, tables.STOPS)
    scopes = definitions.scope_table(spark, default_scope(spark, sf_dir).order_filter())
    expected = sorted(definitions.attempt_definitions(orders, stops, scopes, DEFAULT_TYPES).collect())
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k in settings:
            spark.conf.set(k, "-1")
        assert sorted(definitions.attempt_definitions(orders, stops, scopes, DEFAULT_TYPES).collect()) == expected
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
