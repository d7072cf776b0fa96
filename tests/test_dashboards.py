"""All companies' dashboards in one job against each company's own, and one company whose figures fail."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropledger.functions.filters import OrderFilter, year_period
from dropledger.operators import overview, reports
from dropledger.plans.dashboards import company_dashboard, publish_dashboards
from dropledger.sources.company_map import load_company_map


def read(spark, folder, names=("wms_orders", "wms_stops", "company_map")):
    return [spark.read.parquet(f"{folder}/{n}.parquet") for n in names]


def values(rows, drop=("map_ordinal",)):
    made = [tuple(round(v, 6) if isinstance(v, float) else v for k, v in r.asDict().items() if k not in drop) for r in rows]
    return sorted(made, key=str)


@pytest.mark.parametrize("by_order_date,first,last", [(False, None, None), (True, dt.date(2024, 12, 1), dt.date(2025, 3, 20))])
def test_same_as_single_dashboards(spark, odd_dir, tmp_path, by_order_date, first, last):
    orders, stops, raw = read(spark, odd_dir)
    cmap, out = load_company_map(raw), str(tmp_path)
    found = {r["map_ordinal"]: r for r in publish_dashboards(orders, stops, cmap, out, 2025, first, last, "minutes", by_order_date).collect()}
    entries = [r for r in cmap.collect() if r["sql_keys"]]
    assert set(found) == {e["map_ordinal"] for e in entries}
    tables = {n: spark.read.parquet(f"{out}/{n}").collect() for n in ("months", "weeks", "partners", "attempts", "status")}
    for e in entries[:4]:
        flt = OrderFilter.for_year(e["sql_keys"], 2025, first=first, last=last)
        parts, row = overview.dashboard_parts(orders, stops, flt, by_order_date, unit=60), found[e["map_ordinal"]].asDict()
        want = parts["totals"].first().asDict()
        if by_order_date:  # cells are summed, so an order in two weeks counts twice
            cells = parts["by_week"].agg(F.sum("orders")).first()[0]
            want["total_orders"] = cells or 0
        assert {k: row[k] for k in want if k in row} == pytest.approx({k: v for k, v in want.items() if k in row})
        assert (row["period_from"], row["period_to"]) == ((dt.date(2025, 1, 1), dt.date(2025, 3, 20)) if last else (dt.date(2025, 1, 1), dt.date(2025, 12, 31)))
        menus = reports.facets(orders, flt).orderBy("sort_order").collect()
        assert [row[n] for n in ("years", "services", "order_types")] == [[m["value"] for m in menus if m["kind"] == k] for k in ("year", "service", "order_type")]
        for name, part in (("months", "by_month"), ("weeks", "by_week"), ("partners", "by_partner"), ("attempts", "attempts"), ("status", "status_breakdown")):
            mine = [r for r in tables[name] if r["map_ordinal"] == e["map_ordinal"]]
            single = parts[part].collect()
            assert values(mine) == values(single) or (not mine and not any(r[1] for r in single))


@pytest.mark.parametrize("request_", [{}, {"month": 3, "excluded": ("Cancelled",)}, {"service": "Nobody has this"}], ids=str)
def test_one_pass_gives_the_blocks_of_separate_reports(spark, odd_dir, request_):
    orders, stops, raw = read(spark, odd_dir)
    for entry in load_company_map(raw).where(F.size("sql_keys") > 0).orderBy("map_ordinal").limit(2).collect():
        flt = OrderFilter.for_year(entry["sql_keys"], 2025, **request_)
        found, single = company_dashboard(orders, stops, flt), overview.dashboard_parts(orders, stops, flt)
        assert found.keys() == single.keys()
        for name, part in single.items():
            assert found[name].columns == part.columns, name
            assert values(found[name].collect()) == values(part.collect()), name


def test_a_failing_company_leaves_the_others_alone(spark, small_dir, tmp_path):
    orders, stops, raw = read(spark, small_dir)
    cmap = load_company_map(raw)
    entries = [r for r in cmap.orderBy("map_ordinal").collect() if r["sql_keys"]]
    # made-up durations that no sum can hold
    broken = orders.withColumn("OrderTimeConfToBook", F.when(F.col("PartnerName") == entries[0]["sql_keys"][0], F.lit(2**62)).otherwise(F.col("OrderTimeConfToBook")))
    good = publish_dashboards(orders, stops, cmap, f"{tmp_path}/good", 2025).collect()
    bad = publish_dashboards(broken, stops, cmap, f"{tmp_path}/bad", 2025).collect()
    changed = {r["map_ordinal"] for r in good} - {r["map_ordinal"] for r in good if r in bad}
    log = {r["map_ordinal"]: r for r in spark.read.parquet(f"{tmp_path}/bad/refresh_log").collect()}
    assert changed == {i for i, r in log.items() if not r["complete"]} and entries[0]["map_ordinal"] in changed and len(changed) < len(good)
    failed = next(r for r in bad if r["map_ordinal"] == entries[0]["map_ordinal"])
    assert failed["proposed_days"] is None and failed["completed_days"] is not None and failed["total_orders"] > 0
    assert log[entries[0]["map_ordinal"]]["problem"] == "the sum of OrderTimeConfToBook is out of range"
    assert all(r["complete"] for r in spark.read.parquet(f"{tmp_path}/good/refresh_log").collect())


def test_a_year_narrowed_by_dates():
    day = dt.date
    assert year_period(2025, None, day(2024, 5, 1), day(2025, 2, 3)) == (day(2025, 1, 1), day(2025, 2, 4))
    assert year_period(2025, 12, day(2025, 12, 24)) == (day(2025, 12, 24), day(2026, 1, 1))
    assert year_period(2025, None, day(2026, 5, 1)) == (day(2026, 5, 1), day(2026, 1, 1))


def test_publishing_reads_the_attempts_once(spark, small_dir, tmp_path):
    orders, stops, raw = read(spark, small_dir)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    publish_dashboards(orders, stops.mapInArrow(count, stops.schema), load_company_map(raw), str(tmp_path), 2025)
    assert seen.value == stops.count()
