import pytest

from dropledger.operators import definitions
from dropledger.plans import standard
from tests.compare import assert_same

CASES = [
    (standard.order_types, definitions.ORDER_TYPES_SQL),
    (standard.order_types_running, definitions.ORDER_TYPES_RUNNING_SQL),
    (standard.attempt_definitions, definitions.ATTEMPT_DEFINITIONS_SQL),
    (standard.first_time_definitions, definitions.FIRST_TIME_DEFINITIONS_SQL),
    (standard.no_attempt_definitions, definitions.NO_ATTEMPT_DEFINITIONS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_definitions_match_sql(spark, sf_dir, duck, run, sql):
    assert assert_same(run(spark, sf_dir), duck, sql) > 0


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_definitions_match_sql_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_target_comparison_agrees_with_single_scope_runs(spark, sf_dir):
    from pyspark.sql import functions as F

    from dropledger.plans.scope import default_scope

    scope = default_scope(spark, sf_dir)
    cmp = standard.delivery_definition_comparison(spark, sf_dir).filter(F.col("companyId") == scope.company_id)
    cmp = cmp.join(
        spark.read.parquet(f"{sf_dir}/report_targets.parquet").select("target_id", "period_from"), "target_id"
    ).filter(F.year("period_from") == scope.year)
    got = {(r["metric"], r["definition"]): r["value"] for r in cmp.collect()}
    for r in standard.attempt_definitions(spark, sf_dir).collect():
        assert got[("total_attempts", r["definition"])] == r["attempts"]
    for r in standard.first_time_definitions(spark, sf_dir).collect():
        assert got[("first_time", r["definition"])] == r["orders"]
    for r in standard.no_attempt_definitions(spark, sf_dir).collect():
        assert got[("no_attempt", r["definition"])] == r["orders"]
    readings = {r["reading"]: r for r in standard.three_readings(spark, sf_dir).collect()}
    assert got[("orders", "every_row")] == readings["every_row"]["orders"]
    assert got[("orders", "old_rule")] == readings["old_rule"]["orders"]


def test_scope_bounds_do_not_move_with_the_session_time_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from dropledger.functions.filters import OrderFilter

    # made-up evening orders on the last day of a scope
    rows = [(1, "K", dt.datetime(2025, 3, 10, 21, 0)), (2, "K", dt.datetime(2025, 3, 10, 23, 30)),
            (3, "K", dt.datetime(2025, 3, 11, 0, 0))]
    orders = spark.createDataFrame(rows, "OrderID long, PartnerName string, OrderDate timestamp_ntz")
    flt = OrderFilter(("K",), dt.date(2025, 3, 1), dt.date(2025, 3, 11))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted(r["OrderID"] for r in
                     definitions.orders_in_scopes(orders, definitions.scope_table(spark, flt)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1, 2]
    assert orders.filter(flt.scope(with_exclusion=False)).agg(F.count(F.lit(1))).collect()[0][0] == 2
