import datetime as dt

from pyspark.sql import functions as F

from dropledger.functions.filters import OrderFilter
from dropledger.operators import rollups
from dropledger.plans import standard
from dropledger.sources import tables
from tests.compare import assert_same


def test_order_rollup_matches_sql(spark, sf_dir, duck):
    n = assert_same(standard.order_rollup(spark, sf_dir), duck, rollups.ORDER_ROLLUP_SQL)
    assert n > 0


def test_attempt_rollup_matches_sql(spark, sf_dir, duck):
    assert assert_same(standard.attempt_rollup(spark, sf_dir), duck, rollups.ATTEMPT_ROLLUP_SQL) > 0


def test_per_order_rollup_matches_sql(spark, sf_dir, duck):
    assert assert_same(standard.per_order_rollup(spark, sf_dir), duck, rollups.PER_ORDER_ROLLUP_SQL) > 0


def test_rollup_folds_to_direct_totals(spark, sf_dir):
    orders = tables.read_table(spark, sf_dir, tables.ORDERS)
    keys = [r[0] for r in orders.groupBy("PartnerName").count().orderBy(F.desc("count")).limit(3).collect()]
    flt = OrderFilter.for_year(keys, 2024, excluded=("Cancelled",))
    cells = rollups.order_rollup(orders, flt)
    folded = cells.agg(F.sum("sales"), F.sum("weight_sum"), F.sum("weight_cnt")).collect()[0]
    direct = orders.filter(flt.scope()).agg(F.sum("OrderCharges"), F.sum("OrderWeight"), F.count("OrderWeight")).collect()[0]
    assert tuple(folded) == tuple(direct)
    # months fold to the year, partners to the total
    by_month = cells.groupBy("month").agg(F.sum("sales").alias("s")).agg(F.sum("s")).collect()[0][0]
    assert by_month == direct[0]


def test_period_filter_is_pushed_to_the_scan(spark, sf_dir):
    orders = tables.read_table(spark, sf_dir, tables.ORDERS)
    flt = OrderFilter(("Quaimo",), dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    df = rollups.order_rollup(orders, flt)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(OrderDate,2024-01-01" in plan and "LessThan(OrderDate,2025-01-01" in plan
    assert "EqualTo(PartnerName,Quaimo)" in plan
