"""Global ranks and running totals without pulling rows into one task.

A window without ``partitionBy`` moves every row to a single partition.  Here
the rows are range-partitioned by the sort keys instead (a distributed sort);
each partition numbers its own rows, and a table of per-partition counts and
sums (one row per partition, so bounded by the partition count, not the data)
gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_order(
    df: DataFrame,
    order_cols: list[Column],
    rank_name: str = "rank",
    running_of: str | None = None,
    running_name: str = "running_total",
) -> DataFrame:
    """Add a 1-based ``rank_name`` (row number in ``order_cols`` order) and,
    with ``running_of``, a row-by-row running sum.

    ``order_cols`` must order the rows totally (end with a unique key): then a
    partition recomputed after a lost executor numbers its rows the same way.
    """
    tagged = (
        df.orderBy(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    local_w = Window.partitionBy("_pid").orderBy("_mid")
    # The generated id is the partition index in the upper 31 bits and the
    # record number in the lower 33, so a row's 1-based position inside its
    # sorted partition needs no window (and no second shuffle).
    local = tagged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33) + F.lit(1))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if running_of is not None:
        local = local.withColumn(
            "_local_sum", F.sum(running_of).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        aggs.append(F.sum(running_of).alias("_s"))
    per_part = tagged.groupBy("_pid").agg(*aggs)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before")] if running_of else []),
    )
    out = local.join(F.broadcast(offsets), "_pid").withColumn(
        rank_name, (F.col("_n_before") + F.col("_local")).cast("int")
    )
    if running_of is not None:
        out = out.withColumn(running_name, (F.col("_s_before") + F.col("_local_sum")).cast("bigint"))
    return out.drop("_pid", "_mid", "_local", "_local_sum", "_n_before", "_s_before")


TOPK_BUCKETS = 64


def smallest_values(pairs: DataFrame, group_cols: list[str], value_col: str, k: int,
                    name: str = "values") -> DataFrame:
    """Per group, the ``k`` smallest distinct values (binary order) as a sorted array.

    Values are first thinned to ``k`` per (group, hash bucket) with a window
    over each bucket, so no task holds all distinct values of a large group;
    the at most ``k`` x buckets survivors per group are then ranked again.
    """
    distinct = pairs.select(*group_cols, value_col).filter(F.col(value_col).isNotNull()).distinct()
    bucket = F.pmod(F.xxhash64(value_col), F.lit(TOPK_BUCKETS))
    w_bucket = Window.partitionBy(*group_cols, bucket).orderBy(value_col)
    thinned = distinct.withColumn("_r", F.row_number().over(w_bucket)).filter(F.col("_r") <= k)
    w_group = Window.partitionBy(*group_cols).orderBy(value_col)
    return (
        thinned.withColumn("_r", F.row_number().over(w_group))
        .filter(F.col("_r") <= k)
        .groupBy(*group_cols)
        .agg(F.array_sort(F.collect_list(value_col)).alias(name))
    )
