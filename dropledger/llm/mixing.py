"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, as often as it may repeat
them. A document's virtual finish time is the number of words its source has sent
once it is through, divided by the source's target. In the order of these times
all sources advance in proportion to their targets, and since the targets add up
to the budget, the budget is spent at time 1, where the queue is cut.

A source's running total comes from the totals of hash slots, small enough for
one task each, so a source with most of the documents is spread like any other.
There is one row for each source where targets are set; all else is per slot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Documents of one source that are queued by one task.
SLOT_ROWS = 10_000


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Adds to one row per source (key, source, source_size) its target: ``share`` of all sizes by weight,
    at most ``repeats`` times the source's size, the excess going to the others by weight."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * repeats
    # sources reach their limits in the order of limit / weight; the first that isn't full there sets the level
    fill = Window.orderBy(F.col("most") / F.col("weight"), "key")
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    filled = sizes.withColumns({"weight": weight, "most": most}).withColumn("level", level)
    level = F.first(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level")), ignorenulls=True).over(
        fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return filled.select("key", "source_size", F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most"))).cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Sources in the order of their code points, null last, have the ``weights`` in turn. Returns row (a
    struct of all columns of ``docs``), size (words; 0 for a null text), source_size, target (its
    source's), times (0 to ``repeats``), taken (words taken in all) and finish (virtual time of the first
    pass). A document is taken if at least half of it lies before the cut, so a source misses its target
    by at most half a document. Rows with equal ids are queued by their texts.
    """
    spark = docs.sparkSession
    slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(docs.count() / SLOT_ROWS))
    source = F.col(f"`{source_col}`").cast("string")
    place = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), source.alias("source"), F.concat(F.lit("="), source).alias("key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        place.alias("place"), F.xxhash64(text_col).alias("tie"), F.pmod(F.shiftrightunsigned(place, 20), F.lit(slots)).alias("slot")).fillna("", ["key"])

    by_slot = rows.groupBy("key", "slot").agg(F.sum("size").alias("slot_size"), F.first("source").alias("source"))
    by_source = by_slot.groupBy("key").agg(F.sum("slot_size").alias("source_size"), F.first("source").alias("source"))
    earlier = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    queue = by_slot.withColumn("sent", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0))).select("key", "slot", "sent")
    queue = queue.join(targets(by_source, weights, share, repeats), "key")

    in_slot = Window.partitionBy("key", "slot").orderBy("place", "tie").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("done", F.sum("size").over(in_slot)).join(queue, ["key", "slot"])
    done = F.col("sent") + F.col("done")
    times = sum((F.when(done + F.col("source_size") * n - F.col("size") / 2 <= F.col("target"), 1).otherwise(0) for n in range(repeats)), F.lit(0))
    return queued.select("row", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).cast("long").alias("taken"),
                         (done / F.col("target")).alias("finish"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents it takes, each as often as it does, in the order of their virtual finish times."""
    found = mix_sources(docs, **options)
    passes = found.where("times > 0").select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("n"), "finish", "source_size", "target")
    return passes.orderBy(F.col("finish") + F.col("n") * F.col("source_size") / F.col("target")).select("row.*")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times all ``documents`` takes of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    found = mix_sources(docs.select("doc_id", "text", "source"))
    return found.select("row.doc_id", "size", "source_size", "target", "taken")
