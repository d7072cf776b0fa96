"""Token counts of the documents in flat token files without an index.

A token file is nothing but token ids of fixed width, with an end-of-document id
after each document. It is read in blocks. Each block is searched for the id on its
own, in one vectorised comparison, and yields the places it found. Running totals
over the blocks' small summaries then tell each block where it starts in the file,
how many documents ended before it, and where the last of them did; with these, the
documents that span blocks are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def document_lengths(blocks: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """The documents of token files, from (file, block, tokens): tokens as bytes of the numpy type
    ``token_type``, blocks numbered in their order within the file, each with whole tokens.

    Returns file, document (from 0 in each file), start (place of its first token) and n_tokens, the
    separator not counted. Tokens after a file's last separator are a document too. Null and empty blocks
    add nothing; a block that occurs twice counts once.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for block in batch["tokens"]:
                tokens = np.frombuffer(block.as_buffer() or b"", token_type)
                found.append(np.flatnonzero(tokens == separator))
                sizes.append(len(tokens))
            bound = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["file"], batch["block"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(bound, np.concatenate(found).astype(np.int64))],
                                             ["file", "block", "size", "ends"])

    blocks = blocks.select(F.col("file").cast("string").alias("file"), F.col("block").cast("long").alias("block"), F.col("tokens").cast("binary").alias("tokens"))
    found = blocks.mapInArrow(search, "file string, block long, size long, ends array<long>").dropDuplicates(["file", "block"])

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    summary = found.select("file", "block", "size", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    summary = summary.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).select(
        "file", "block", "offset", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.col("offset") + F.col("last")).over(before), F.lit(-1)).alias("ended"), F.count("*").over(later).alias("later"))
    placed = found.join(summary, ["file", "block"])

    ends = F.transform("ends", lambda e: e + F.col("offset"))
    file_end = F.when(F.col("later") == 0, F.array(F.col("offset") + F.col("size"))).otherwise(F.array().cast("array<long>"))
    placed = placed.select("file", "documents", F.concat(F.array("ended"), ends, file_end).alias("cuts"), (F.size("ends")).alias("closed"))
    documents = placed.select("file", F.col("documents"), "closed", F.explode(F.transform(
        F.slice("cuts", 2, F.size("cuts")), lambda end, i: F.struct(i.alias("i"), (F.get("cuts", i) + 1).alias("start"), end.alias("end")))).alias("d"))
    return documents.where((F.col("d.i") < F.col("closed")) | (F.col("d.end") > F.col("d.start"))).select(
        "file", (F.col("documents") + F.col("d.i")).alias("document"), F.col("d.start").alias("start"), (F.col("d.end") - F.col("d.start")).alias("n_tokens"))
