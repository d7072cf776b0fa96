"""Streaming rollups that stay exact when rows arrive late or twice.

Both jobs keep their own progress in a checkpoint folder and write, for each
micro-batch, a small table of partial counts at the result's grain into a
folder named by the batch id.  A replayed batch (after a restart) reads the
same files and overwrites the same folder, so nothing is lost or counted
twice; the result is the sum of the partial tables.

Distinct counts are not additive across batches, so "first time seen" is
decided by Structured Streaming's deduplication state (``dropDuplicates``
without a watermark: no row is ever dropped for its age).  The state is
partitioned by key across the cluster and checkpointed with the query;
configure the RocksDB state store provider for large key sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropledger.functions.expr import flag_sum

#: Batches after which a running query folds those before into one table.
COMPACT_EVERY = 32

ORDER_GRAIN = ("partner", "year", "month")

STOP_FLAGS = (
    ("successful", "StopStatusCompleteFlag"),
    ("failed", "StopStatusFailedFlag"),
    ("outstanding", "StopStatusOutstandingFlag"),
    ("on_time", "StopTimeOnTimeFlag"),
    ("late", "StopTimeLateFlag"),
    ("early", "StopTimeEarlyFlag"),
)


def _listed_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of the committed ``<prefix>=<id>`` sub-folders of ``folder``: those
    holding the ``_SUCCESS`` marker a finished write leaves (a folder still
    being written is not counted).  Metadata listing only."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _partials(spark: SparkSession, out_dir: str, part: str, after: int, upto: int | None = None):
    """Partial tables of batches in (after, upto]; None when there are none."""
    ids = [i for i in _listed_ids(spark, f"{out_dir}/{part}", "batch_id") if i > after and (upto is None or i <= upto)]
    if not ids:
        return None
    return spark.read.parquet(*[f"{out_dir}/{part}/batch_id={i}" for i in ids])


def _latest_compaction(spark: SparkSession, out_dir: str) -> int:
    done = _listed_ids(spark, f"{out_dir}/compacted", "upto")
    return done[-1] if done else -1


def _union(frames):
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _batch_writer(path: str, fold, compact=None):
    """Writes a batch's partial table and from time to time calls ``compact(spark)``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        fold(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if compact and (batch_id + 1) % COMPACT_EVERY == 0:
            compact(batch.sparkSession)

    return write


def _run(stream: DataFrame, writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# -- orders: partner x month rollup ----------------------------------------------

def _order_grain(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.col("PartnerName").alias("partner"),
        F.year("OrderDate").alias("year"),
        F.month("OrderDate").alias("month"),
        "OrderID",
        "OrderCharges",
        "OrderStatusCompleteFlag",
    )


def _fold_sums(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*ORDER_GRAIN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("OrderCharges").alias("sales_sum"),
        F.count("OrderCharges").alias("sales_cnt"),
        flag_sum("OrderStatusCompleteFlag").alias("completed"),
    )


def _fold_new_orders(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*ORDER_GRAIN).agg(F.count(F.lit(1)).alias("new_orders"))


def start_orders_rollup(stream: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two queries of the partner-by-month order rollup: additive
    sums of every row, and counts of (partner, month, OrderID) keys seen for
    the first time."""
    grain = _order_grain(stream)
    sums = _run(grain, _batch_writer(f"{out_dir}/sums", _fold_sums, lambda spark: compact_orders_rollup(spark, out_dir, keep=1)),
                f"{out_dir}/_checkpoints/sums", available_now)
    firsts = grain.select(*ORDER_GRAIN, "OrderID").dropDuplicates([*ORDER_GRAIN, "OrderID"])
    news = _run(firsts, _batch_writer(f"{out_dir}/new_orders", _fold_new_orders), f"{out_dir}/_checkpoints/orders",
                available_now)
    return [sums, news]


def _order_partials(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """Latest compacted table plus the partial tables of later batches, folded
    to the rollup grain (still as sums, counts and sales pairs)."""
    base = _latest_compaction(spark, out_dir)
    frames = [
        spark.read.parquet(f"{out_dir}/compacted/upto={base}") if base >= 0 else None,
        _partials(spark, out_dir, "sums", base, upto),
        _partials(spark, out_dir, "new_orders", base, upto),
    ]
    both = _union(frames)
    if both is None:
        raise ValueError(f"no batches have been written under {out_dir}")
    return both.groupBy(*ORDER_GRAIN).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("new_orders"), F.lit(0)).cast("bigint").alias("new_orders"),
        F.sum("sales_sum").alias("sales_sum"),
        F.coalesce(F.sum("sales_cnt"), F.lit(0)).cast("bigint").alias("sales_cnt"),
        F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint").alias("completed"),
    )


def read_orders_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rollup as of the last completed batch."""
    folded = _order_partials(spark, out_dir)
    return folded.select(
        *ORDER_GRAIN,
        "rows",
        F.col("new_orders").alias("orders"),
        F.when(F.col("sales_cnt") > 0, F.col("sales_sum")).cast("decimal(22,2)").alias("sales"),
        "completed",
    ).filter(F.col("rows") > 0)


def compact_orders_rollup(spark: SparkSession, out_dir: str, keep: int = 0) -> int:
    """Fold every batch written by both queries into ``compacted/upto=<id>``, but for the last ``keep``.

    While the queries run, the last batch is kept, as a restarted query writes it again.

    Readers then take the newest compacted table and only later batch folders,
    so reading stays proportional to the rollup, not to the number of batches.
    Rerunning is harmless (the same folder is rewritten with the same rows).
    """
    sums = _listed_ids(spark, f"{out_dir}/sums", "batch_id")
    news = _listed_ids(spark, f"{out_dir}/new_orders", "batch_id")
    if not sums or not news:
        return _latest_compaction(spark, out_dir)
    upto = min(sums[-1], news[-1]) - keep
    if upto <= _latest_compaction(spark, out_dir):
        return upto
    _order_partials(spark, out_dir, upto).write.mode("overwrite").parquet(f"{out_dir}/compacted/upto={upto}")
    return upto


# -- stops: outcomes per run day ----------------------------------------------

def _fold_outcomes(batch: DataFrame) -> DataFrame:
    return batch.groupBy(F.to_date("RunDate").alias("run_day")).agg(
        F.count(F.lit(1)).alias("attempts"), *[flag_sum(src).alias(name) for name, src in STOP_FLAGS]
    )


def start_stop_outcomes(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Count each StopID once (its copies are identical), per run day."""
    firsts = stream.select("StopID", "RunDate", *[src for _, src in STOP_FLAGS]).dropDuplicates(["StopID"])
    return _run(firsts, _batch_writer(f"{out_dir}/counts", _fold_outcomes, lambda spark: compact_stop_outcomes(spark, out_dir, keep=1)),
                f"{out_dir}/_checkpoints/stops", available_now)


def _stop_partials(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    base = _latest_compaction(spark, out_dir)
    frames = [
        spark.read.parquet(f"{out_dir}/compacted/upto={base}") if base >= 0 else None,
        _partials(spark, out_dir, "counts", base, upto),
    ]
    counts = _union(frames)
    if counts is None:
        raise ValueError(f"no batches have been written under {out_dir}")
    return counts.groupBy("run_day").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        *[F.sum(name).cast("bigint").alias(name) for name, _ in STOP_FLAGS],
    )


def read_stop_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return _stop_partials(spark, out_dir)


def compact_stop_outcomes(spark: SparkSession, out_dir: str, keep: int = 0) -> int:
    """Fold every written batch into ``compacted/upto=<id>`` (see compact_orders_rollup)."""
    ids = _listed_ids(spark, f"{out_dir}/counts", "batch_id")
    upto = ids[-1] - keep if ids else -1
    if upto <= _latest_compaction(spark, out_dir):
        return _latest_compaction(spark, out_dir)
    _stop_partials(spark, out_dir, upto).write.mode("overwrite").parquet(f"{out_dir}/compacted/upto={upto}")
    return upto


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the same aggregates over the table read in one batch.

ORDERS_STREAM_ROLLUP_SQL = """
SELECT PartnerName AS partner, CAST(year(OrderDate) AS INTEGER) AS year, CAST(month(OrderDate) AS INTEGER) AS month,
       count(*) AS rows, count(DISTINCT OrderID) AS orders, sum(OrderCharges) AS sales,
       sum(coalesce(OrderStatusCompleteFlag, 0)) AS completed
FROM wms_orders GROUP BY 1, 2, 3
"""

STOPS_STREAM_OUTCOMES_SQL = """
WITH s AS (SELECT DISTINCT ON (StopID) * FROM wms_stops)
SELECT CAST(RunDate AS DATE) AS run_day, count(*) AS attempts,
       sum(coalesce(StopStatusCompleteFlag, 0)) AS successful, sum(coalesce(StopStatusFailedFlag, 0)) AS failed,
       sum(coalesce(StopStatusOutstandingFlag, 0)) AS outstanding, sum(coalesce(StopTimeOnTimeFlag, 0)) AS on_time,
       sum(coalesce(StopTimeLateFlag, 0)) AS late, sum(coalesce(StopTimeEarlyFlag, 0)) AS early
FROM s GROUP BY 1
"""
