"""The order extract stored so that filters on partner, service and date, alone or together, read little of it.

Rows are ordered along a curve through all three columns: each value gets a place between 0 and 1023 by the
share of rows before it, and the bits of a row's three places are interleaved. Neighbours on the curve are
alike in every column, so each row group of the stored files has few partners and services and a short
range of dates, and Parquet's dictionaries and statistics let a reader skip the others.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.functions.ranking import global_order

BITS = 10
#: Rows of a row group, and of a file.
GROUP_ROWS, FILE_ROWS = 20_000, 1_000_000
CURVE = {"PartnerName": F.col, "ServiceLevelName": F.col, "OrderDate": F.to_date}


def store_for_filters(orders: DataFrame, folder: str) -> None:
    """Writes all rows, unchanged, to ``folder``, which must not exist."""
    total, rows, columns = orders.count(), orders, orders.columns
    for i, (name, of) in enumerate(CURVE.items()):
        counts = orders.groupBy(of(name).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        ranked = global_order(counts, [F.col("_value").asc_nulls_first()], running_of="_rows", running_name="_upto")
        place = F.floor((F.col("_upto") - F.col("_rows")) * (1 << BITS) / total)
        rows = rows.join(ranked.select("_value", place.alias(f"_place{i}")), of(name).eqNullSafe(F.col("_value"))).drop("_value")
    bits = [F.shiftleft(F.shiftright(F.col(f"_place{i}"), b).bitwiseAND(F.lit(1)), len(CURVE) * b + i) for b in range(BITS) for i in range(len(CURVE))]
    curve = reduce(lambda a, b: a.bitwiseOR(b), bits)
    ordered = rows.withColumn("_curve", curve).repartitionByRange(max(1, math.ceil(total / FILE_ROWS)), "_curve").sortWithinPartitions("_curve", "PartnerName", "OrderDate")
    ordered.select(*columns).write.option("parquet.block.row.count.limit", GROUP_ROWS).parquet(folder)


def rows_read_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """For every partner, service, month and pair of partner and month in the stored orders: the rows that match,
    and the rows of the row groups that a reader has to open for them.

    A row group is opened for a partner or service that it has, and for a month that its range of dates touches.
    """
    stored, at = spark.read.parquet(folder), F.col("_metadata")
    piece = F.struct(at["file_path"], F.floor(at["row_index"] / GROUP_ROWS)).alias("piece")
    month = F.trunc("OrderDate", "month").alias("month")
    held = stored.groupBy(piece, F.col("PartnerName").alias("partner"), F.col("ServiceLevelName").alias("service"), month).agg(F.count(F.lit(1)).alias("rows")).persist()
    try:
        pieces = held.groupBy("piece").agg(F.sum("rows").alias("rows"), F.min("month").alias("first"), F.max("month").alias("last"))
        touched = pieces.where("first is not null").select("piece", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
        opened = {
            ("partner",): held.select("piece", "partner").distinct(),
            ("service",): held.select("piece", "service").distinct(),
            ("month",): touched,
            ("partner", "month"): held.select("piece", "partner").distinct().join(touched, "piece"),
        }
        found = []
        for by, openings in opened.items():
            match = held.dropna(subset=list(by)).groupBy(*by).agg(F.sum("rows").alias("matching_rows"))
            read = openings.join(pieces.select("piece", "rows"), "piece").groupBy(*by).agg(F.sum("rows").alias("rows_read"))
            found.append(match.join(read, list(by)).select(
                F.lit("_".join(by)).alias("filter"), *[(F.col(c) if c in by else F.lit(None).cast(held.schema[c].dataType)).alias(c) for c in ("partner", "service", "month")],
                "matching_rows", "rows_read", F.lit(stored.count()).cast("long").alias("all_rows")))
        report = reduce(DataFrame.unionByName, found)
        report.write.parquet(f"{folder}-filters")
    finally:
        held.unpersist()
    return spark.read.schema(report.schema).parquet(f"{folder}-filters")
