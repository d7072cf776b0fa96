"""Asking the whole corpus about strings, with packed rows.

Operators that compare every string of a corpus with every other would shuffle
one row for each byte or word. Here the documents are dealt into *chunks* of a
few MB by a hash of their id; a chunk sends for each *bucket* of the name space
one row with all its names as a packed array, the bucket sees the names of all
chunks and answers each row with a packed array in the same order, and the chunk
applies the answers to its texts. A name that the whole corpus shares costs one
entry for each chunk, so no key is hot, and lost tasks are simply run again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk. A task holds one chunk at a time and some 60 bytes for each of its bytes.
CHUNK_BYTES = 3 << 20
#: Bytes of text that give rise to one bucket of names.
BUCKET_BYTES = 12 << 20


def corpus_bytes(docs: DataFrame, text: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def deal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """(chunk, doc_id, text, rest) of every document, and the number of buckets for
    its names. ``rest`` is a struct of the other columns, null if there are none."""
    size = corpus_bytes(docs, text_col)
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(least, math.ceil(size / CHUNK_BYTES))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    rest = F.struct(*others) if others else F.lit(None).cast("int")
    dealt = docs.select(F.pmod(F.xxhash64(F.col(id_col)), F.lit(chunks)).alias("chunk"),
                        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        rest.alias("rest"))
    return dealt, max(least, math.ceil(size / BUCKET_BYTES))


def restored(found: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` from doc_id, text and rest."""
    own = {id_col: F.col("doc_id").cast(docs.schema[id_col].dataType), text_col: F.col("text")}
    return found.select(*[own.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def ids_of(table: pa.Table) -> np.ndarray:
    """Document ids as int64; a null id counts as larger than all others."""
    return table["doc_id"].fill_null(2**63 - 1).to_numpy()


def in_order(table: pa.Table) -> pa.Table:
    """A chunk's documents by id and text: the same order each time the chunk is read."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def by_bucket(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings names of a bucket together, others kept in order, and each bucket's bounds in it."""
    kind = np.uint16 if buckets < 1 << 16 else np.uint32
    bucket = ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(kind)
    return np.argsort(bucket, kind="stable"), np.searchsorted(np.sort(bucket, kind="stable"), np.arange(buckets + 1))


def bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unbits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
