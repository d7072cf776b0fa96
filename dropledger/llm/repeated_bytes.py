"""Removal of byte strings that a document with a smaller id has too, by prefix doubling.

As in the construction of a suffix array, positions are ranked by ever longer
prefixes of the text that starts there: the rank for 2h bytes is the pair of the
ranks for h bytes at the position and h bytes further on. Positions that are
unique at one length need not be ranked at the next, and the doubling ends at the
length from which a repeat counts. Ranks are 64-bit names of the prefixes, equal
on all machines, so the partner's rank is at hand where the text is.

1. Half the length: each run of strings that has the same smallest half-length
   prefix sends that one name; only strings whose name another document shares go on.
2. The full length: the remaining positions send their rank pairs with the id of
   their document, and learn whether a smaller id has the same string.

Null texts are empty. Rows with the same id are separate documents that don't
remove each other's strings; a null id counts as the largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.llm.exchange import deal, groups, ids_of, in_order
from dropledger.llm.shared import Repeats, removed_spans
from dropledger.llm.textarrays import Texts, byte_names, doubled, pair


class ByteStrings(Repeats):
    width = 7  # the bucket stands for the highest bits

    def units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return byte_names(texts.data), texts.doc_of_byte()

    def names(self, units: np.ndarray, at: np.ndarray) -> np.ndarray:
        half = doubled(units, self.part)
        return pair(half[at], half[at + self.length - self.part])

    def packed(self, units: np.ndarray, at: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return names, names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.width]

    def classes(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = np.zeros((len(strings), 8), np.uint8)
        names[:, :self.width] = strings
        names = names.view("<u8")[:, 0]
        order = np.argsort(names, kind="stable")
        return order, groups(names[order])


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes from every text each byte that lies in a string of ``length`` (4 or more) bytes which
    also starts in a document with a smaller id. Strings are judged on the input.

    Returns doc_id, n_bytes, kept (binary: the remaining bytes) and removed (array of the byte
    spans [from, to) taken out, maximal and ascending).
    """
    dealt, buckets = deal(docs.select(id_col, text_col), id_col, text_col)
    strings = ByteStrings(length, length - length // 2, buckets)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        texts = Texts(table["text"])
        units, doc = strings.units(texts)
        gone = strings.repeated(ids_of(table), units, doc, answers)
        kept = np.ascontiguousarray(texts.data[~gone])
        size = np.concatenate([[0], np.cumsum(~gone)])[texts.starts].astype(np.int32)
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": pa.array(texts.lengths(), pa.int64()),
            "kept": pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(size), pa.py_buffer(kept)]),
            "removed": removed_spans(gone, doc, texts.starts)})

    return dealt.groupBy("chunk").cogroup(strings.answers(dealt).groupBy("chunk")).applyInArrow(
        finish, "doc_id long, n_bytes long, kept binary, removed array<struct<from:long,to:long>>")


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing 50-byte strings seen in an earlier document leaves of each of ``documents``."""
    found = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
