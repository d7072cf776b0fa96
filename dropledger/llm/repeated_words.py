"""Removal of word sequences that a document with a smaller id has too, by prefix-partitioned suffix trees.

The generalised suffix tree of a corpus (over words) fits in no memory, but the
subtrees below different prefixes are independent. Every suffix that may repeat
is sent to the group of its prefix, and each group builds its subtree alone:

* Prefixes have variable length: 2, 4 or 8 words or the whole window, the first
  that holds two longer words. Prefixes of frequent short words, below which a
  subtree would be large, thus go on until they are rarer. A group holds many
  prefixes by their hash, so groups are even and fit in a task's memory.
* A subtree is built as its sorted suffixes with the lengths of the prefixes that
  neighbours share. Its internal nodes of at least ``length`` words are the
  repeats; the smallest document id below a node keeps the words. Suffixes are
  cut at ``length`` words, as deeper nodes remove nothing more.

Words are ``[^\\x20\\x09-\\x0D]+``. Null texts have none. Rows with the same id are
separate documents that don't remove each other's words; a null id counts as the largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dropledger.llm.exchange import deal, ids_of, in_order, restored
from dropledger.llm.shared import Repeats, removed_spans
from dropledger.llm.textarrays import Texts, Words, doubled

#: Lengths of the prefixes, in words; the whole window is the last.
PREFIXES = (2, 4, 8)


class WordSuffixes(Repeats):
    """Suffixes as word codes of 32 bits, dealt out by their prefixes."""

    def __init__(self, length: int, part: int, buckets: int):
        super().__init__(length, part, buckets)
        self.width = 4 * length

    def units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        # the lowest bit tells longer words from short ones, which are the frequent ones
        return words.name & ~np.uint64(1) | (words.end - words.start > 5).astype(np.uint64), words.doc

    def names(self, units: np.ndarray, at: np.ndarray) -> np.ndarray:
        return doubled(units, self.length)[at]

    def packed(self, units: np.ndarray, at: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        long_words = np.concatenate([[0], np.cumsum(units & np.uint64(1))])
        prefix, done = names.copy(), np.zeros(len(at), bool)
        for words in PREFIXES:
            if words < self.length:
                ends = ~done & (long_words[at + words] - long_words[at] >= 2)
                prefix[ends] = doubled(units, words)[at[ends]]
                done |= ends
        codes = (units >> np.uint64(1)).astype("<u4")
        return prefix, codes[at[:, None] + np.arange(self.length)].view(np.uint8).reshape(len(at), self.width)

    def classes(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = np.ascontiguousarray(strings).view("<u4")
        order = np.lexsort(codes.T[::-1])
        codes = codes[order]
        shared = np.zeros(len(codes), np.int64)  # words that a suffix shares with the one before it
        open_ = np.arange(1, len(codes))
        for depth in range(self.length):
            open_ = open_[codes[open_, depth] == codes[open_ - 1, depth]]
            shared[open_] = depth + 1
        return order, np.flatnonzero(shared < self.length)


def remove_repeated_words(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes from every text each word that lies in a sequence of ``length`` (4 or more) words which
    also starts in a document with a smaller id. Sequences are judged on the input.

    Returns doc_id, text (as it was), rest (a struct of the other columns, if any), n_words, kept
    (the kept words joined by one space) and removed (array of the word spans [from, to) taken out).
    """
    dealt, buckets = deal(docs, id_col, text_col)
    suffixes = WordSuffixes(length, length - length // 2, buckets)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        texts = Texts(table["text"])
        words = Words(texts)
        units, doc = suffixes.units(texts)
        gone = suffixes.repeated(ids_of(table), units, doc, answers)
        # a kept word keeps its bytes and the blank after it, which the document's last kept word loses again
        last = np.zeros(len(doc), bool)
        keep = np.flatnonzero(~gone)
        last[keep[np.append(doc[keep][1:] != doc[keep][:-1], True)] if len(keep) else keep] = True
        steps = np.zeros(len(texts.data) + 2, np.int8)
        steps[words.start[keep]] += 1
        np.subtract.at(steps, words.end[keep] + ~last[keep], 1)
        stay = np.cumsum(steps[:len(texts.data)], dtype=np.int8) > 0
        kept = np.where(words.blank, np.uint8(32), texts.data)[stay]
        size = np.concatenate([[0], np.cumsum(stay)])[texts.starts].astype(np.int32)
        starts = np.searchsorted(doc, np.arange(len(texts) + 1))
        return pa.table({
            "doc_id": table["doc_id"], "text": table["text"], "rest": table["rest"], "n_words": pa.array(np.diff(starts), pa.int64()),
            "kept": pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(size), pa.py_buffer(np.ascontiguousarray(kept))]),
            "removed": removed_spans(gone, doc, starts)})

    schema = StructType([dealt.schema[c] for c in ("doc_id", "text", "rest")]).add("n_words", "long").add("kept", "string")
    schema.add("removed", ArrayType(StructType().add("from", "long").add("to", "long")))
    return dealt.groupBy("chunk").cogroup(suffixes.answers(dealt).groupBy("chunk")).applyInArrow(finish, schema)


def without_repeated_words(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the same columns and rows, and repeated words taken out of the texts. Texts without any stay as they were."""
    found = remove_repeated_words(docs, length, id_col, text_col)
    return restored(found.withColumn("text", F.when(F.size("removed") > 0, F.col("kept")).otherwise(F.col("text"))), docs, id_col, text_col)


def repeated_words_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing 13-word sequences seen in an earlier document leaves of each of ``documents``."""
    found = remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"]).alias("n_removed"),
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
