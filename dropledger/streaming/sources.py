"""Reading an extract table as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Bytes of files that a batch takes; a larger file is a batch of its own.
BATCH_BYTES = 16 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, base: str, name: str, schema: T.StructType,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the files of table ``name`` under ``base`` in arrival order.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is picked out of ``base`` by name.  The schema is
    declared, as a file stream requires.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
