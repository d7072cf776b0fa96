"""Profiling an unfamiliar extract: tables, columns, null counts and the
distinct values of status-like text columns.

Each table is profiled in one aggregate pass (all null counts of a table in
one ``agg``), and the per-table results are unioned.  Distinct-value lists are
capped at the first 30 values per column with a two-step top-k
(:func:`dropledger.functions.ranking.smallest_values`), so no single task
ever holds all distinct values of a column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.functions.ranking import smallest_values

# Table names a profiler flags as likely order/attempt/client data.
LIKELY_TABLE = re.compile(r"order|stop|attempt|deliver|client|partner", re.IGNORECASE)

# Text columns whose distinct values are worth listing.
PROFILED_COLUMN = re.compile(r"status|service|outcome|result|type|client|partner|account", re.IGNORECASE)

DISTINCT_VALUES_SHOWN = 30


def table_listing(named: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in named.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(df.columns)).cast("int").alias("columns"),
                F.lit(bool(LIKELY_TABLE.search(name))).alias("likely"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_listing(named: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in named.items():
        fields = df.schema.fields
        nulls = df.agg(*[F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"_n{i}") for i, f in
                         enumerate(fields)])
        parts.append(
            nulls.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(f.name).alias("column_name"),
                                F.lit(i + 1).cast("int").alias("ordinal"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.col(f"_n{i}").cast("bigint").alias("nulls"),
                            )
                            for i, f in enumerate(fields)
                        ]
                    )
                )
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_types(named: dict[str, DataFrame]) -> DataFrame:
    """Name, type and nullability of every column (schema only, no scan)."""
    spark = SparkSession.getActiveSession()
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString(), f.nullable)
        for name, df in named.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string, nullable boolean"
    )


def profiled_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and PROFILED_COLUMN.search(f.name)]


def distinct_values(named: dict[str, DataFrame]) -> DataFrame:
    """(table, column, n_distinct, first 30 values in binary order); a column without values has none."""
    parts, columns = [], []
    for name, df in named.items():
        cols = profiled_columns(df)
        if not cols:
            continue
        columns += [(name, c) for c in cols]
        pairs = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols]))
        ).filter(F.col("value").isNotNull()).distinct()
        parts.append(pairs.withColumn("table_name", F.lit(name)))
    if not parts:
        raise ValueError("no text column looks like a status, service, outcome or client")
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    counts = values.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    firsts = smallest_values(values, ["table_name", "column_name"], "value", DISTINCT_VALUES_SHOWN)
    every = values.sparkSession.createDataFrame(columns, "table_name string, column_name string")
    return every.join(counts, ["table_name", "column_name"], "left").join(firsts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        F.coalesce("values", F.array().cast("array<string>")).alias("values")
    )


def discover(named: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three profiling tables of one extract."""
    return {
        "tables": table_listing(named),
        "columns": column_types(named),
        "distinct_values": distinct_values(named),
    }


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_EXTRACT = ("wms_orders", "wms_stops", "company_map", "identities", "orders_v1", "attempts_v1", "report_targets")


def _listing_sql() -> str:
    parts = []
    for t in _EXTRACT:
        likely = "true" if LIKELY_TABLE.search(t) else "false"
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
            f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS columns, "
            f"{likely} AS likely"
        )
    return "\nUNION ALL ".join(parts)


TABLE_LISTING_SQL = _listing_sql()
