"""Reading the extract straight from the source database.

A table is read in parallel slices of a numeric column (the order id), each
slice one query, so no single connection streams the whole table.  The
database driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_reader(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound: int,
                upper_bound: int, num_partitions: int, properties: dict[str, str] | None = None,
                fetch_size: int = 10_000):
    """A configured reader for ``table``; call ``.load()`` to get the DataFrame."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound: int,
                    upper_bound: int, num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    return jdbc_reader(spark, url, table, partition_column, lower_bound, upper_bound, num_partitions,
                       properties).load()
