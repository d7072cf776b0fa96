import datetime as dt

from dropledger.operators import definitions
from dropledger.plans import standard


def test_monthly_figures_against_definitions(spark, small_dir):
    # made-up orders and figures for the test
    day = lambda m, d=5: dt.datetime(2025, m, d)
    empty = lambda table: spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0)
    orders = spark.createDataFrame(
        [(1, "A", "Completed", day(1), day(1), 10.0), (1, "A", "Completed", day(1), day(2), 10.0), (2, "A", "Cancelled", day(2), day(2), 5.0)],
        "OrderID long, PartnerName string, OrderStatusName string, OrderDate timestamp_ntz, LastUpdated timestamp_ntz, OrderCharges double")
    orders = empty("wms_orders").unionByName(orders, allowMissingColumns=True)
    cmap = spark.createDataFrame([(0, "acme", ["A"])], "map_ordinal int, companyId string, sql_keys array<string>")
    targets = spark.createDataFrame(
        [(1, "acme", "orders", dt.date(2025, 1, 1), 1.0), (2, "acme", "orders", dt.date(2025, 2, 1), 1.0),
         (3, "acme", "orders", dt.date(2025, 3, 1), 0.0), (4, "acme", "sales", dt.date(2025, 3, 1), 0.0),
         (5, "acme", "unheard of", dt.date(2025, 3, 1), 0.0), (6, "nobody", "orders", dt.date(2025, 3, 1), 0.0)],
        "target_id long, companyId string, metric string, month_start date, expected_value double")
    found = definitions.definition_fit_by_month(orders, empty("wms_stops"), cmap, targets, ("Delivery",)).collect()
    assert {(r["companyId"], r["metric"], r["definition"]): tuple(r)[3:] for r in found} == {
        ("acme", "orders", "every_row"): (3, 2, 1.0, 1.0, dt.date(2025, 1, 1), False),
        ("acme", "orders", "distinct_orders"): (3, 3, 0.0, 0.0, dt.date(2025, 1, 1), True),
        ("acme", "orders", "old_rule"): (3, 1, 2.0, 1.0, dt.date(2025, 1, 1), False),
        # no sales at all are null, which equals no figure
        ("acme", "sales", "every_row"): (1, 0, 0.0, 0.0, dt.date(2025, 3, 1), False),
        ("acme", "sales", "distinct_orders"): (1, 0, 0.0, 0.0, dt.date(2025, 3, 1), False),
        ("acme", "sales", "old_rule"): (1, 0, 0.0, 0.0, dt.date(2025, 3, 1), False),
    }


def test_every_series_has_every_definition(spark, sf_dir):
    rows = standard.definition_fit_by_month(spark, sf_dir).collect()
    series = {(r["companyId"], r["metric"]) for r in rows}
    assert series and len(rows) == sum(len(definitions.DEFINITIONS[metric]) for _, metric in series)
