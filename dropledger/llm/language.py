"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. A text's code
length under a language is the sum over its bytes: a byte seen after the longest
known context costs its share there, any other pays for an escape and is looked
for after the next shorter context, at last among all bytes (escape method C).
Statistics are frozen once learned, so a text's result depends on nothing else.

Letters count, in lower case; whatever lies between words is one blank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.llm.textarrays import Texts, grams, slices

ORDER = 3
#: Different labelled texts from which a language is learned, about this many, chosen by a hash. Bounds the size of the model.
SAMPLE = 2000
UNKNOWN = "und"


def has_letter(text: Column) -> Column:
    """Stops at the first letter, so it costs little on long texts."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def letters(text: Column) -> Column:
    """A text's words, empty if the text is null or has no letter."""
    return F.when(has_letter(text), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))).otherwise("")


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        key, doc = grams(Texts(batch["text"]), ORDER, 32)
        langs = batch["lang"].dictionary_encode()
        of_doc = langs.indices.to_numpy()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            found, n = np.unique(key[of_doc[doc] == i], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


class Model:
    """The context trees of all languages."""

    def __init__(self, counts: pa.Table):
        self.languages = sorted(set(counts["lang"].to_pylist()))
        lang, gram, n = (counts[c].to_numpy() for c in ("lang", "gram", "n"))
        self.trees = [self.tree(gram[lang == x].astype(np.uint64), n[lang == x]) for x in self.languages]

    @staticmethod
    def tree(gram: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For each context length: contexts with a byte, their counts; contexts, their totals and numbers of different bytes."""
        levels = []
        for order in range(ORDER + 1):
            keys, index = np.unique(shorter(gram, order), return_inverse=True)
            counts = np.bincount(index, weights=n)
            contexts, index = np.unique(keys >> np.uint64(8), return_inverse=True)
            levels.append((keys, counts, contexts, np.bincount(index, weights=counts), np.bincount(index)))
        return levels

    def code_lengths(self, gram: np.ndarray) -> np.ndarray:
        """Natural logarithm of each gram's probability, a row for each language."""
        out = np.zeros((len(self.trees), len(gram)))
        for row, levels in zip(out, self.trees, strict=True):
            left = np.arange(len(gram))
            for order in range(ORDER, -1, -1):
                keys, counts, contexts, totals, kinds = levels[order]
                key = shorter(gram[left], order)
                at = np.minimum(np.searchsorted(contexts, key >> np.uint64(8)), len(contexts) - 1)
                known = contexts[at] == key >> np.uint64(8)
                size = np.log(totals[at] + kinds[at])
                byte = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                seen = keys[byte] == key
                row[left] += np.where(seen, np.log(counts[byte]) - size, np.where(known, np.log(kinds[at]) - size, 0))
                left = left[~seen]
            row[left] -= np.log(256)
        return out


def shorter(gram: np.ndarray, order: int) -> np.ndarray:
    """Grams with only the last ``order`` bytes of their context."""
    return gram >> np.uint64(8 * (ORDER - order) + 8) << np.uint64(8) | gram & np.uint64(255)


def learn(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learns from (text, lang), from copies once; rows without either don't count. None if no row is left."""
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).where(has_letter(F.col("text")) & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()
    counts = chosen.select(letters(F.col("text")).alias("text"), "lang").mapInArrow(gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return Model(counts.toArrow())


def identify(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, the language with the shortest code for the text, and score, its probability
    if all languages are equally frequent. Texts that are null or have no letter are 'und' with score 0.
    Without a model all others have a null language. Columns of these names are replaced.

    Only the letters of the texts go to Python; the rows themselves stay where they are."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*others, F.when(has_letter(F.col(text_col)), F.lit(None)).otherwise(F.lit(UNKNOWN)).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        found = [predicted(model, Texts(part["text"])) for part in slices([pa.RecordBatch.from_arrays([column], ["text"])])]
        return pa.concat_arrays(found) if found else pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    return docs.select(*others, predict(letters(F.col(text_col))).alias("_found")).select(*others, "_found.lang_pred", "_found.score")


def predicted(model: Model, texts: Texts) -> pa.StructArray:
    """The language of each text, and its probability."""
    key, doc = grams(texts, ORDER, 32)
    coded = pa.array(key).dictionary_encode()  # each different gram once, found by hashing: far cheaper than sorting them
    lengths = model.code_lengths(coded.dictionary.to_numpy().astype(np.uint64))
    index, doc = coded.indices.to_numpy().astype(np.intp), doc.astype(np.intp)  # once, not for each language
    total = np.array([np.bincount(doc, weights=x[index], minlength=len(texts)) for x in lengths])
    best, empty = total.argmax(axis=0), texts.lengths() == 0
    score = np.where(empty, 0, 1 / np.exp(total - total.max(axis=0)).sum(axis=0))
    names = [UNKNOWN if e else model.languages[b] for b, e in zip(best, empty, strict=True)]
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])


def known_language(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those whose language can't be told: null texts and texts without a letter.

    Languages are learned from the documents' own labels in ``lang``, of which 'und' is one like any other."""
    found = identify(docs.select(F.struct("*").alias("_doc"), F.col(text_col).alias("_text")), learn(docs), "_text")
    return found.where(~F.col("lang_pred").eqNullSafe(UNKNOWN) | (F.col("score") > 0)).select("_doc.*")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of ``documents``, learned from two thirds of them; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
