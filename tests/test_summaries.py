"""Sketches against the exact figures, and combinations of order types against trying all."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from dropledger.operators.combinations import closest_combination
from dropledger.plans import standard


def owned_orders(spark, folder):
    """(companyId, order columns) of every company's dated orders, gathered for exact figures."""
    keys = {(r["companyId"], k) for r in spark.read.parquet(f"{folder}/company_map.parquet").collect() if r["companyId"] for k in r["sqlKey"] or [] if k}
    orders = spark.read.parquet(f"{folder}/wms_orders.parquet").where("OrderDate is not null").withColumns({"year": F.year("OrderDate"), "month": F.month("OrderDate")}).toPandas()
    return [(company, orders[orders["PartnerName"] == partner]) for company, partner in sorted(keys)]


def test_orders_never_in_a_status(spark, sf_dir):
    total, having = {}, {}
    for company, orders in owned_orders(spark, sf_dir):
        for r in orders.itertuples():
            total.setdefault((company, r.year), set()).add(r.OrderID)
            if r.OrderStatusName is not None:
                having.setdefault((company, r.year, r.OrderStatusName), set()).add(r.OrderID)
    want = sorted((c, y, s, len(total[c, y]), len(total[c, y] - ids)) for (c, y, s), ids in having.items())
    assert sorted(map(tuple, standard.orders_never_in_status(spark, sf_dir).collect())) == want


def all_combinations(parts, target):
    names = sorted(parts)
    found = [(abs(sum(parts[n] for n in c) - target), k, c) for k in range(len(names) + 1) for c in combinations(names, k)]
    best = min(found)
    return list(best[2]), sum(parts[n] for n in best[2]), sum(f[:2] == best[:2] for f in found)


def test_closest_combination():
    rng = random.Random(2)
    for _ in range(400):
        parts = {rng.choice("abcdefghij") + str(i): rng.choice((rng.randint(-3, 6), rng.randint(0, 300))) for i in range(rng.randint(0, 9))}
        target = rng.randint(-5, 500)
        assert closest_combination(parts, target) == all_combinations(parts, target)


def test_order_type_combinations(spark, sf_dir):
    found = standard.order_type_combinations(spark, sf_dir).collect()
    orders = {}
    for company, rows in owned_orders(spark, sf_dir):
        orders.setdefault(company, []).append(rows)
    assert found and any(r["gap"] == 0 for r in found)
    entries = [r for r in spark.read.parquet(f"{sf_dir}/company_map.parquet").orderBy("map_ordinal").collect() if r["companyId"] and any(r["sqlKey"] or [])]
    first = {r["companyId"]: set(r["sqlKey"]) for r in reversed(entries)}
    for r in found[:60]:
        parts = {}
        for rows in orders[r["companyId"]]:
            rows = rows[(rows["year"] == r["month_start"].year) & (rows["month"] == r["month_start"].month) & rows["PartnerName"].isin(first[r["companyId"]])]
            for o in rows.itertuples():
                value = {"orders": 100, "completed_orders": 100 * (o.OrderStatusCompleteFlag if o.OrderStatusCompleteFlag == 1 else 0), "sales": int(100 * (o.OrderCharges or 0))}[r["metric"]]
                kind = o.OrderTypeName if o.OrderTypeName is not None else "(no type)"
                parts[kind] = parts.get(kind, 0) + value
        assert (r["types"], 100 * r["total"], r["combinations"]) == all_combinations(parts, int(100 * r["expected_value"]))
