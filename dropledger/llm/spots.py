"""Document fingerprints from spot signatures (SpotSigs).

A spot is a frequent word such as an article; its signature is the spot with the
next two content words. Navigation, lists and other boilerplate hold few such
words, so the set of a text's signatures describes its running text. The
fingerprint writes this set down, and the likeness of two fingerprints is the
Jaccard similarity of the sets.

To find similar texts, :func:`similar_pairs` deals the sets out by their size: a set
of n signatures reaches similarity t only with sets of n*t to n/t signatures.
Sets share a group for each of their rarest signatures that any partner must
share, and a pair is given up as soon as its sizes rule it out.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.llm.exchange import corpus_bytes, groups
from dropledger.llm.textarrays import Texts, Words, pair

#: Frequent words of English, French, German and Spanish.
SPOTS = ("a an and are as at be but by for from had has have in is it not of on or that the this to was were will with "
         "au aux avec dans de des du elle en est et il la le les mais ou par pas pour que qui sur un une "
         "auf aus das dem den der des die ein eine einen er es für im ist mit nicht oder sich sie und von zu "
         "al como con del el ella en es la las los no o para pero por que se su un una y").split()
CHAIN = 2
#: Bytes of text in a group of neighbours.
GROUP_BYTES = 3 << 20


def _names(words: list[str]) -> np.ndarray:
    return np.unique(Words(Texts(pa.array(words))).name)


def signatures(texts: list[str]) -> list[np.ndarray]:
    """Each text's spot signatures as ascending 32-bit codes. A text without any has one for the whole of it, an empty one none."""
    array = Texts(pa.array(texts, pa.large_string()))
    data = array.data + ((array.data >= 65) & (array.data <= 90)).astype(np.uint8) * np.uint8(32)
    words = Words(array, data)
    spot = np.isin(words.name, _names(SPOTS))
    content = np.flatnonzero(~spot)
    at = np.flatnonzero(spot)
    first = np.searchsorted(content, at)
    whole = first + CHAIN <= len(content)
    at, first = at[whole], first[whole]
    one = words.doc[content[first + CHAIN - 1]] == words.doc[at]
    at, first = at[one], first[one]
    names = words.name[at]
    for i in range(CHAIN):
        names = pair(names, words.name[content[first + i]])
    codes, bound = (names >> np.uint64(32)).astype(np.uint32), np.searchsorted(words.doc[at], np.arange(len(texts) + 1))
    out = [np.unique(codes[a:b]) for a, b in zip(bound[:-1], bound[1:], strict=True)]
    return [o if len(o) or not t else np.frombuffer(hashlib.sha256(t.encode()).digest()[:4], np.uint32) for o, t in zip(out, texts, strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets of signatures; two empty ones are alike."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def written(codes: np.ndarray) -> str:
    return codes.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, own, doc_id, text): documents dealt into parts of neighbouring ids, each with the first
    document of the next part (own is false), so that every document has its successor at hand. The
    last part has the very first document. Null texts are empty."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(least, math.ceil(corpus_bytes(docs) / GROUP_BYTES))
    bounds = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], F.lit(max(10_000, 10 * n)))).first()
    bounds = np.unique([bounds[0], *(bounds[1] or [])]) if bounds[0] is not None else np.zeros(1, np.int64)

    @F.pandas_udf("array<int>")
    def parts(ids: pd.Series) -> pd.Series:
        part = np.searchsorted(bounds, ids, side="right") - 1
        return pd.Series([[p, -1 - (p - 1) % len(bounds)] if bounds[p] == i else [p] for p, i in zip(part.tolist(), ids, strict=True)])

    part = F.col("part")
    return docs.withColumn("part", F.explode(parts("doc_id"))).select(F.when(part < 0, -1 - part).otherwise(part).alias("part"), (part >= 0).alias("own"), "doc_id", "text")


def fingerprints_of_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited ones, to see how much of a change they bear.

    In the edited text the last quarter of the characters is replaced by as many from the start of the next
    document. Returns doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited and near_next.
    Rows with equal ids follow each other by their texts.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("own", "descending"), ("doc_id", "ascending"), ("text", "ascending")])
        n, texts = sum(table["own"].to_pylist()), table["text"].to_pylist()[:]
        texts = texts[:n + 1]
        edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts[:n], texts[1:], strict=True)]
        own, changed = signatures(texts), signatures(edited)
        return pa.table({
            "doc_id": table["doc_id"][:n], "n_chars": pa.array([len(t) for t in texts[:n]], pa.int64()), "edited": pa.array(edited, pa.string()),
            "fingerprint": pa.array(map(written, own[:n]), pa.string()), "edited_fingerprint": pa.array(map(written, changed), pa.string()),
            "near_edited": pa.array(map(likeness, own[:n], changed), pa.float64()), "near_next": pa.array(map(likeness, own[:n], own[1:]), pa.float64())})

    return with_next(docs, id_col, text_col).groupBy("part").applyInArrow(
        compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def similar_pairs(prints: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs of fingerprints that are alike, from (doc_id, fingerprint): (fingerprint_a, fingerprint_b, likeness), a < b.

    Equal fingerprints are one class and aren't paired. Empty ones have no partner.
    """
    codes = F.array_distinct(F.transform(F.sequence(F.lit(0), (F.length("fingerprint") / 8 - 1).cast("int")), lambda i: F.substring(F.col("fingerprint"), i * 8 + 1, F.lit(8))))
    sets = prints.where("fingerprint != ''").select("fingerprint").distinct().withColumn("codes", codes).withColumn("n", F.size("codes"))
    spread = sets.select("fingerprint", "n", F.explode("codes").alias("code"))
    rarity = spread.groupBy("code").agg(F.count("*").alias("f"))
    by_rarity = spread.join(rarity, "code").groupBy("fingerprint", "n").agg(F.sort_array(F.collect_list(F.struct("f", "code"))).alias("codes"))
    needed = (F.col("n") - F.ceil(F.col("n") * similarity) + 1).cast("int")
    keys = by_rarity.select("fingerprint", "n", F.explode(F.slice("codes", 1, needed)["code"]).alias("code"))
    a, b = keys.alias("a"), keys.alias("b")
    found = a.join(b, (F.col("a.code") == F.col("b.code")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * similarity))
    found = found.select(F.col("a.fingerprint").alias("fingerprint_a"), F.col("b.fingerprint").alias("fingerprint_b")).distinct()
    for side in "ab":
        found = found.join(sets.select(F.col("fingerprint").alias(f"fingerprint_{side}"), F.col("codes").alias(side)), f"fingerprint_{side}")
    return found.select("fingerprint_a", "fingerprint_b", (F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))).alias("likeness")).where(F.col("likeness") >= similarity)


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and how they bear the change of a quarter of the text."""
    found = fingerprints_of_edits(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
