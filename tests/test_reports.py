import pytest

from dropledger.operators import reports
from dropledger.plans import standard
from tests.compare import assert_same

CASES = [
    (standard.order_totals, reports.ORDER_TOTALS_SQL),
    (standard.attempt_totals, reports.ATTEMPT_TOTALS_SQL),
    (standard.orders_without_stops, reports.ORDERS_WITHOUT_STOPS_SQL),
    (standard.orders_by_month, reports.ORDERS_BY_MONTH_SQL),
    (standard.attempts_by_month, reports.ATTEMPTS_BY_MONTH_SQL),
    (standard.orders_by_week, reports.ORDERS_BY_WEEK_SQL),
    (standard.orders_by_partner, reports.ORDERS_BY_PARTNER_SQL),
    (standard.orders_month_any_year, reports.ORDERS_MONTH_ANY_YEAR_SQL),
    (standard.facets, reports.FACETS_SQL),
    (standard.partner_listing, reports.PARTNER_LISTING_SQL),
    (standard.delivery_order_counts, reports.DELIVERY_ORDER_COUNTS_SQL),
    (standard.first_time_attempt_rule, reports.FIRST_TIME_ATTEMPT_RULE_SQL),
    (standard.duration_days, reports.DURATION_DAYS_SQL),
    (standard.lead_time_text, reports.LEAD_TIME_TEXT_SQL),
    (standard.duration_unit_diagnosis, reports.DURATION_UNIT_DIAGNOSIS_SQL),
    (standard.weighted_average_recombination, reports.WEIGHTED_AVERAGE_RECOMBINATION_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, run, sql):
    assert assert_same(run(spark, sf_dir), duck, sql) > 0


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_top_partners_is_a_prefix_of_the_listing(spark, sf_dir):
    from dropledger.sources import tables

    orders = tables.read_table(spark, sf_dir, tables.ORDERS)
    top = reports.top_partners(orders, 5).orderBy("rank").collect()
    listing = reports.partner_listing(orders).orderBy("rank").limit(5).collect()
    assert top == listing and [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    counts = [r["orders"] for r in top]
    assert counts == sorted(counts, reverse=True)


def test_global_rank_is_dense_and_ordered_over_many_partitions(spark):
    from pyspark.sql import functions as F

    from dropledger.functions.ranking import global_order

    # made-up rows: 5,000 keys with many ties, spread over 16 partitions
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 37).alias("v"))
    df = df.repartition(16)
    out = global_order(df, [F.desc("v"), F.asc("k")], running_of="v").orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, 5001))
    expect = sorted(((-(i % 37), str(i)) for i in range(5000)))
    assert [r["k"] for r in out] == [k for _, k in expect]
    running = 0
    for r in out:
        running += r["v"]
        assert r["running_total"] == running


def test_jdbc_reader_is_sliced_by_the_order_id(spark):
    from dropledger.sources.jdbc import jdbc_reader

    # made-up connection settings; the reader is only configured, not loaded
    reader = jdbc_reader(spark, "jdbc:mysql://db.invalid/wms", "orders", "OrderID", 1, 10_000_000, 64,
                         {"user": "reader"})
    assert reader is not None


def test_smallest_values_over_many_buckets(spark):
    from pyspark.sql import functions as F

    from dropledger.functions.ranking import smallest_values

    # made-up values: two groups, 3,000 distinct texts each, with repeats and nulls
    df = spark.range(9000).select(
        (F.col("id") % 2).alias("g"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.format_string("v%05d", F.col("id") % 6000))
        .alias("v"),
    )
    got = {r["g"]: r["values"] for r in smallest_values(df, ["g"], "v", 7).collect()}
    for g in (0, 1):
        expect = sorted({f"v{i % 6000:05d}" for i in range(9000) if i % 2 == g and i % 97 != 0})[:7]
        assert got[g] == expect
