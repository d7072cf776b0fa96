"""Orders stored by OrderID and for filters: same rows as given, and less of them read."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dropledger.functions.filters import OrderFilter
from dropledger.operators import filter_store, histories
from dropledger.operators.rollups import attempt_pairs
from dropledger.plans import standard
from tests.compare import assert_same
from tests.conftest import duck_for


def plan(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_histories(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert assert_same(standard.order_histories(spark, folder), duck_for(folder), histories.ORDER_HISTORIES_SQL) > 0


def test_stored_by_order(spark, sf_dir, tmp_path):
    orders, stops = (spark.read.parquet(f"{sf_dir}/{n}.parquet") for n in ("wms_orders", "wms_stops"))
    stored = histories.store_by_order(orders, stops, str(tmp_path), "layout_test")
    assert stored.orders.exceptAll(orders).isEmpty() and stored.orders.count() == orders.count()
    assert "Exchange" not in plan(histories.order_histories(stored.orders, stored.stops))
    pairs = attempt_pairs(stored.orders, stored.stops.hint("merge"), OrderFilter.for_year(("K",), 2025))
    assert "Exchange" not in plan(pairs)
    one = stops.first()["OrderID"]
    assert stored.attempts_of(one).count() == stops.where(F.col("OrderID") == one).count()
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # plans then name the buckets read
    try:
        assert "SelectedBucketsCount: 1 out of 8" in plan(stored.attempts_of(one))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_filters_read_little(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_store, "GROUP_ROWS", 200)
    orders = spark.read.parquet(f"{sf_dir}/wms_orders.parquet")
    filter_store.store_for_filters(orders, f"{tmp_path}/orders")
    stored = spark.read.parquet(f"{tmp_path}/orders")
    assert stored.schema == orders.schema and stored.count() == orders.count() and stored.exceptAll(orders).isEmpty()
    groups = [pq.ParquetFile(f).metadata for f in glob.glob(f"{tmp_path}/orders/*.parquet")]
    sizes = [m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)]
    assert max(sizes) == 200

    found = filter_store.rows_read_by_filter(spark, f"{tmp_path}/orders").collect()
    mean = lambda name: sum(r["rows_read"] / r["all_rows"] for r in found if r["filter"] == name) / sum(r["filter"] == name for r in found)
    assert mean("partner") < 0.5 and mean("month") < 0.5 and mean("partner_month") < min(mean("partner"), mean("month"))
    alone = {(r["filter"], r[r["filter"]]): r["rows_read"] for r in found if r["filter"] in ("partner", "month")}
    month = F.trunc("OrderDate", "month")
    want = {(r[0], r[1]): r[2] for r in orders.dropna(subset=["PartnerName", "OrderDate"]).groupBy("PartnerName", month).count().collect()}
    assert {(r["partner"], r["month"]): r["matching_rows"] for r in found if r["filter"] == "partner_month"} == want
    total = orders.count()
    for r in found:
        assert 0 < r["matching_rows"] <= r["rows_read"] <= r["all_rows"] == total
        if r["filter"] == "partner_month":
            assert r["rows_read"] <= min(alone["partner", r["partner"]], alone["month", r["month"]])


def test_filter_store_of_nothing(spark, small_dir, tmp_path):
    orders = spark.read.parquet(f"{small_dir}/wms_orders.parquet")
    filter_store.store_for_filters(orders.limit(0), f"{tmp_path}/none")
    assert filter_store.rows_read_by_filter(spark, f"{tmp_path}/none").count() == 0
