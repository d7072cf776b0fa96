import pytest
from pyspark.sql import functions as F

from dropledger.functions.filters import OrderFilter
from dropledger.operators import overview, reports
from dropledger.plans import standard
from dropledger.sources import tables
from tests.compare import assert_same

CASES = [
    (standard.overview_totals, overview.OVERVIEW_TOTALS_SQL),
    (standard.overview_attempts, overview.OVERVIEW_ATTEMPTS_SQL),
    (standard.overview_status_breakdown, overview.OVERVIEW_STATUS_BREAKDOWN_SQL),
    (standard.overview_by_month, overview.OVERVIEW_BY_MONTH_SQL),
    (standard.overview_by_week, overview.OVERVIEW_BY_WEEK_SQL),
    (standard.overview_by_partner, overview.OVERVIEW_BY_PARTNER_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_overview_matches_sql(spark, sf_dir, duck, run, sql):
    assert assert_same(run(spark, sf_dir), duck, sql) > 0


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_overview_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_dashboard_document_has_every_block(spark, sf_dir):
    doc = standard.dashboard_overview(spark, sf_dir).collect()
    assert len(doc) == 1
    row = doc[0]
    assert row["orders"]["order_count_basis"] == "confirmed/completed date"
    assert [r["label"] for r in row["status_breakdown"]] == ["On Time", "Unknown", "Late", "Early"]
    keys = [m["key"] for m in row["by_month"]]
    assert keys == sorted(keys) and len(keys) > 0
    assert sum(m["sales"] for m in row["by_month"]) == row["orders"]["total_sales"]
    assert {f["kind"] for f in row["facets"]} == {"year", "service", "order_type"}
    assert row["orders"]["completed_text"].endswith(("hours", "days"))
    assert "_pos" not in row["status_breakdown"][0] and "_neg" not in row["by_partner"][0]


def test_month_view_cuts_weeks_at_month_edge(spark, sf_dir):
    orders = tables.read_table(spark, sf_dir, tables.ORDERS)
    stops = tables.read_table(spark, sf_dir, tables.STOPS)
    keys = ("Quegineand Living Limited", "Quaimo")
    flt = OrderFilter.for_year(keys, 2024, 12, excluded=("Cancelled",))
    parts = overview.dashboard_parts(orders, stops, flt)
    weeks = parts["by_week"].collect()
    # 2024-12-30 is a Monday whose week runs into January; only December rows count
    last = [w for w in weeks if w["key"] == "2024-12-30"]
    direct = orders.filter(flt.scope() & (F.col("OrderDate") >= "2024-12-30")).agg(F.sum("OrderCharges")).collect()[0][0]
    if last:
        assert last[0]["sales"] == direct
    total = parts["totals"].collect()[0]["total_sales"]
    assert sum(w["sales"] for w in weeks) == total


def test_empty_request_gives_zero_counts_and_null_ratios(spark, sf_dir):
    orders = tables.read_table(spark, sf_dir, tables.ORDERS)
    stops = tables.read_table(spark, sf_dir, tables.STOPS)
    flt = OrderFilter.for_year(("NO SUCH PARTNER",), 2024)
    parts = overview.dashboard_parts(orders, stops, flt)
    att = parts["attempts"].collect()[0]
    assert att["total"] == 0 and att["success_ratio"] is None
    assert [r["pct"] for r in parts["status_breakdown"].collect()] == [None] * 4
    tot = parts["totals"].collect()[0]
    assert tot["total_sales"] is None and tot["total_orders"] == 0 and tot["first_time_ratio"] is None
    assert reports.order_totals(orders, flt).count() == 1


def test_month_figures_are_those_of_the_base_tables(spark, small_dir):
    from dropledger.plans.scope import default_scope

    scope = default_scope(spark, small_dir)
    found = {(r["block"], r["item"], r["measure"]): r["value"] for r in standard.overview_month_from_rollup(spark, small_dir).collect()}
    parts = overview.dashboard_parts(tables.read_table(spark, small_dir, tables.ORDERS), tables.read_table(spark, small_dir, tables.STOPS),
                                     scope.order_filter(scope.latest_month, excluded=()), by_order_date=True)
    totals = parts["totals"].collect()[0]
    assert found["totals", "", "total_sales"] == float(totals["total_sales"])
    assert found["totals", "", "total_orders"] == totals["total_orders"] > 0
    assert found["attempts", "", "total"] == parts["attempts"].collect()[0]["total"]
    for block in ("week", "partner"):
        assert sum(v for (b, _, m), v in found.items() if (b, m) == (block, "orders")) == totals["total_orders"]
    assert len([1 for b, _, m in found if (b, m) == ("status", "pct")]) == 4
    assert not [1 for _, _, m in found if m in ("label", "order_count_basis", "completed_text")]


def test_stored_rollups_are_built_once(spark, small_dir):
    from dropledger.session import new_run_folder

    out = new_run_folder(spark, "built-once")
    first = standard.overview_month_from_rollup(spark, small_dir, out)
    files = sorted(spark.read.parquet(f"{out}/order_rollup").inputFiles())
    again = standard.overview_month_from_rollup(spark, small_dir, out)
    assert sorted(spark.read.parquet(f"{out}/order_rollup").inputFiles()) == files
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
    assert not [f for f in again.inputFiles() if "wms_" in f]


def test_orders_without_confirmed_dates_are_counted_by_order_date(spark, small_dir, tmp_path):
    for name in (tables.ORDERS, tables.STOPS, tables.COMPANY_MAP):
        tables.read_table(spark, small_dir, name).drop("OrderConfirmedDate", "OrderCompletedDate").write.parquet(f"{tmp_path}/{name}.parquet")
    doc = standard.dashboard_overview(spark, str(tmp_path)).collect()[0]
    assert doc["orders"]["order_count_basis"] == "order date"
    assert doc["orders"]["total_orders"] == sum(m["orders"] for m in doc["by_month"]) > 0


def test_dashboard_as_json(spark, small_dir):
    import json

    doc = standard.dashboard_overview(spark, small_dir)
    text = overview.dashboard_json(doc).collect()[0]["document"]
    parsed = json.loads(text)
    assert set(parsed) >= {"companyId", "orders", "attempts", "status_breakdown", "by_month", "by_week", "by_partner"}
