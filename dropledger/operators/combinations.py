"""Which order types another report counts: the combination that adds up to its figure."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.sources.company_map import load_company_map

NO_TYPE = "(no type)"


def subset_sums(values: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sum and size of every subset. The first value is the highest bit of a subset's number, so of two
    subsets of one size that with the higher number comes first in the order of the values."""
    sums, sizes = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for value in reversed(values):
        sums, sizes = np.append(sums, sums + value), np.append(sizes, sizes + 1)
    return sums, sizes


def closest_combination(parts: dict[str, int], target: int) -> tuple[list[str], int, int]:
    """The names whose parts add up as closely as possible to the target, their sum, and how many combinations are as good.

    Fewer names are better, then the list that comes first. The names are split into halves: for each subset of one,
    the subsets of the other are searched for the rest, so the work is that of half as many names.
    """
    names = sorted(name for name, value in parts.items() if value)  # a part of 0 only makes a combination longer
    half = len(names) // 2
    sums, sizes = subset_sums([parts[n] for n in names[:half]])
    others, other_sizes = subset_sums([parts[n] for n in names[half:]])
    order = np.lexsort((-np.arange(len(others)), other_sizes, others))
    rest, first = np.unique(others[order], return_index=True)
    best = order[first]  # for each sum the best subset with it
    equal = (others[order] == np.repeat(rest, np.diff(first, append=len(order)))) & (other_sizes[order] == np.repeat(other_sizes[best], np.diff(first, append=len(order))))
    ways = np.add.reduceat(equal.astype(np.int64), first)

    above = np.searchsorted(rest, target - sums)
    left = np.concatenate([np.arange(len(sums))] * 2)
    right = np.concatenate([np.minimum(above, len(rest) - 1), np.maximum(above - 1, 0)])
    left, right = np.unique(np.stack([left, right]), axis=1)
    gap, size = np.abs(sums[left] + rest[right] - target), sizes[left] + other_sizes[best[right]]
    found = np.flatnonzero((gap == gap.min()) & (size == size[gap == gap.min()].min()))
    number = max((int(left[i]) << (len(names) - half)) | int(best[right[i]]) for i in found)
    chosen = [name for i, name in enumerate(names) if number >> (len(names) - 1 - i) & 1]
    return chosen, sum(parts[n] for n in chosen), int(ways[right[found]].sum())


def order_type_combinations(targets: DataFrame, raw_map: DataFrame, orders: DataFrame) -> DataFrame:
    """For each monthly figure of another report the combination of order types that comes closest to it.

    ``targets`` are figures for orders, completed orders or sales; those of companies without partner keys are left
    out. Rows count as given. An order type is its exact text; orders without one are a type of their own.
    """
    entries = load_company_map(raw_map).where(F.size("sql_keys") > 0).groupBy("companyId").agg(F.min_by("sql_keys", "map_ordinal").alias("keys"))
    wanted = targets.where(F.col("metric").isin("orders", "completed_orders", "sales")).join(entries, "companyId")
    scopes = wanted.select("companyId", "month_start", F.explode(F.array_distinct("keys")).alias("partner")).distinct()
    rows = orders.select("PartnerName", F.to_date(F.trunc("OrderDate", "month")).alias("month"), F.coalesce("OrderTypeName", F.lit(NO_TYPE)).alias("type"),
                         F.col("OrderStatusCompleteFlag").alias("flag"), "OrderCharges")
    rows = rows.groupBy("PartnerName", "month", "type").agg(F.count(F.lit(1)).alias("orders"), F.sum("flag").alias("completed_orders"), F.sum("OrderCharges").alias("sales"))
    per_type = rows.join(scopes, (rows["PartnerName"] == scopes["partner"]) & (rows["month"] == scopes["month_start"])).groupBy("companyId", "month_start", "type").agg(
        *[(F.coalesce(F.sum(m), F.lit(0)) * 100).cast("long").alias(m) for m in ("orders", "completed_orders", "sales")])
    lists = per_type.groupBy("companyId", "month_start").agg(F.collect_list(F.struct("type", "orders", "completed_orders", "sales")).alias("types"))

    @F.arrow_udf("types array<string>, total long, combinations long")
    def search(types: pa.Array, metric: pa.Array, expected: pa.Array) -> pa.Array:
        found = [closest_combination({t["type"]: t[m] for t in ts or []}, e) for ts, m, e in zip(types.to_pylist(), metric.to_pylist(), expected.to_pylist(), strict=True)]
        names, totals, ways = zip(*found, strict=True) if found else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(names, pa.list_(pa.string())), pa.array(totals, pa.int64()), pa.array(ways, pa.int64())], ["types", "total", "combinations"])

    expected = F.round(F.col("expected_value").cast("decimal(38,10)"), 2).cast("decimal(22,2)")
    rows = wanted.join(lists, ["companyId", "month_start"], "left").withColumn("expected_value", expected)
    rows = rows.withColumn("found", search("types", "metric", (F.col("expected_value") * 100).cast("long")))
    total = (F.col("found.total") / F.lit(100).cast("decimal(3,0)")).cast("decimal(22,2)")
    return rows.select("target_id", "companyId", "metric", "month_start", "expected_value", F.col("found.types").alias("types"), total.alias("total"),
                       (total - F.col("expected_value")).cast("decimal(22,2)").alias("gap"), F.col("found.combinations").alias("combinations"))
