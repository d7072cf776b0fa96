"""Scoring texts with context-tree weighting (CTW) over bytes.

A byte is coded as eight binary decisions. For each decision and each context of
up to five preceding bytes, the bits seen there in training give a
Krichevsky-Trofimov estimate; context-tree weighting mixes the estimates of all
context lengths, none included, each weighted by how well it has coded the
training data below it.

The tree grows with the corpus and is never in one place: the subtrees of the
last two context bytes are independent, so each task builds those of its bucket.
The nodes above them, for contexts of one byte or none, are at most 65,535 however
large the corpus is: they are summed over all buckets, and each bucket gets them
to answer, for every chunk of documents, what the bytes in it cost
(:mod:`dropledger.llm.exchange`). Word counts for the base line go the same way.

Letters A-Z are lower-cased. Null texts are empty. Each text has an end mark, which is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.llm.exchange import by_bucket, deal, groups, in_order
from dropledger.llm.shared import ddl, rows_table, spread
from dropledger.llm.textarrays import Texts, Words, grams, mix

#: The longest contexts, and the shortest that have a subtree of their own.
DEPTH, SHALLOWEST = 5, 2
END = 255  # no byte of UTF-8
#: Stands for the end of a text among the names of words.
END_WORD = np.uint64(0x5BD1E9955BD1E995)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, after a shift by four; exact to 1e-10 for x of 0.5 or more."""
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(x * (x + 1) * (x + 2) * (x + 3))


def lowered(texts: Texts) -> Texts:
    texts.data = texts.data + ((texts.data >= 65) & (texts.data <= 90)).astype(np.uint8) * np.uint8(32)
    return texts


@dataclass
class Nodes:
    """Tree nodes of one context length: how often a zero and a one came there in training, and the logarithm
    of the weighted probability of all these bits. A node without training has the probability 1."""

    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None = None  # the sum of the children's weighted logarithms; the longest contexts have none

    def __post_init__(self):
        own = log_gamma(self.zeros + 0.5) + log_gamma(self.ones + 0.5) - log_gamma(self.zeros + self.ones + 1) - np.log(np.pi)
        own[self.zeros + self.ones == 0] = 0
        # half for this node's own estimate, half for its children's
        self.weighted = own if self.below is None else np.logaddexp(own, self.below) - np.log(2)
        self.weight = np.ones(len(own)) if self.below is None else np.exp(own - np.log(2) - self.weighted)

    def mixed(self, at: np.ndarray, bit: np.ndarray, longer: np.ndarray | float) -> np.ndarray:
        """The probability of a bit at each of the given nodes, from that by longer contexts."""
        own = ((np.array([self.zeros, self.ones]) + 0.5) / (self.zeros + self.ones + 1))[bit, at]
        return longer + self.weight[at] * (own - longer)


def subtrees(gram: np.ndarray, n: np.ndarray) -> Iterator[tuple[list[tuple[Nodes, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]]:
    """For each of a byte's bits, the trees over the distinct, sorted grams, from the longest contexts up to those of two bytes.

    A context length has its nodes, the node of each gram cut to this length, and the index of every whole gram among the
    cut ones. Then come, for the cut grams and for the nodes of two bytes, the node above: its name is made of the last
    context byte and the bits before this one."""
    levels = [(gram, n.astype(float), np.arange(len(gram)), np.arange(len(gram)))]
    for _ in range(DEPTH - SHALLOWEST):
        longer, count, _, index = levels[-1]
        keys, up = distinct(longer >> np.uint64(16) << np.uint64(8) | longer & np.uint64(255))
        levels.append((keys, np.bincount(up, weights=count, minlength=len(keys)), up, up[index]))
    for bits in range(8):
        nodes, below = [], None
        for keys, count, up, index in levels:
            start = groups(keys >> np.uint64(8 - bits))
            node = spread(np.arange(len(start)), start, len(keys))
            ones = np.bincount(node, weights=count * (keys >> np.uint64(7 - bits) & np.uint64(1)), minlength=len(start))
            if nodes:
                below = np.bincount(node[up[first]], weights=nodes[-1][0].weighted, minlength=len(start))
            nodes.append((Nodes(np.bincount(node, weights=count, minlength=len(start)) - ones, ones, below), node, index))
            first = start
        above = (keys >> np.uint64(16) << np.uint64(8) | np.uint64(1 << bits) | (keys & np.uint64(255)) >> np.uint64(8 - bits)).astype(np.int64)
        yield nodes, above, above[first]


def sums_above(gram: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What the grams' trees add to the nodes above them: zeros, ones and weighted logarithms of each of 65,536 nodes."""
    total = np.zeros((3, 1 << 16))
    for nodes, _, above in subtrees(gram, n):
        top = nodes[-1][0]
        total += [np.bincount(above, weights=x, minlength=1 << 16) for x in (top.zeros, top.ones, top.weighted)]
    return total


def code(gram: np.ndarray, n: np.ndarray, above: np.ndarray | None = None) -> np.ndarray:
    """log10 of the probability of each byte in its context, for distinct, sorted grams, where n is how often training has
    each. ``above`` has the sums of all trees (:func:`sums_above`) if these grams are only some of the corpus's."""
    one_byte = Nodes(*(sums_above(gram, n) if above is None else above))
    none = Nodes(*(x.reshape(256, 256).sum(axis=0) for x in (one_byte.zeros, one_byte.ones, one_byte.weighted)))
    total = np.zeros(len(gram))
    for bits, (nodes, last, _) in enumerate(subtrees(gram, n)):
        bit, index = (gram >> np.uint64(7 - bits) & np.uint64(1)).astype(np.int64), nodes[-1][2]
        chance = 0.5
        for level, node, at in [*nodes, (one_byte, last, index), (none, last & 255, index)]:
            chance = level.mixed(node[at], bit, chance)
        total += np.log10(chance)
    return total


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names, sorted, and the index of every name among them."""
    index, keys = pd.factorize(names)
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], place[index]


def planes(keys: np.ndarray, width: int) -> bytes:
    """Integers as one array for each of their bytes: sorted ones compress well so."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unplanes(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8")[:, 0]


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every text with models learned from the rows where ``training`` holds.

    Returns doc_id, training, n_bytes, score (log10 of the text's probability by context-tree weighting),
    n_tokens, n_known (tokens that training has), train_tokens and base_score (log10 of the probability by
    word counts plus one). Tokens are the words and one end.
    """
    dealt, buckets = deal(docs.select(id_col, text_col, F.coalesce(training, F.lit(False)).alias("training")), id_col, text_col)

    def names_of(kind: str, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The names of the texts' grams or tokens, the names by which they are dealt out, and their documents."""
        if kind == "bytes":
            return *grams(texts, DEPTH, END), 6
        words = Words(texts)
        return np.append(words.name, np.full(len(texts), END_WORD)), np.append(words.doc, np.arange(len(texts), dtype=np.int32)), 8

    def dealt_by(kind: str, keys: np.ndarray) -> np.ndarray:
        return mix(keys >> np.uint64(8 * (DEPTH - SHALLOWEST) + 8)) if kind == "bytes" else keys

    def learned(table: pa.Table) -> np.ndarray:
        return table["rest"].combine_chunks().field("training").to_numpy(zero_copy_only=False)

    def names_and_counts(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """A bucket's distinct names, how often training has each, the index of every asked name, and how many each chunk asks."""
        each = [unplanes(x, 6 if kind == "bytes" else 8) for x in table["names"].to_pylist()]
        keys, index = distinct(np.concatenate(each))
        n = np.bincount(index, weights=np.concatenate([unplanes(x, 4) for x in table["counts"].to_pylist()]))
        return keys, n, index, [len(x) for x in each]

    def add_up(table: pa.Table) -> pa.Table:
        keys, n, *_ = names_and_counts(table, "bytes")
        sums = sums_above(keys[n > 0], n[n > 0])
        node = np.flatnonzero(sums[0] + sums[1])
        return pa.table({"node": node.astype(np.int32), "zeros": sums[0, node], "ones": sums[1, node], "weighted": sums[2, node]})

    answered = "chunk long, bucket int, kind string, found binary, tokens long, kinds long"

    def answer(table: pa.Table, kind: str, look_up: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
        keys, n, index, sizes = names_and_counts(table, kind)
        parts = np.split(look_up(keys, n)[index].astype(np.float32 if kind == "bytes" else np.float64), np.cumsum(sizes)[:-1])
        first = np.arange(len(sizes)) == 0  # one row for each bucket carries its sums
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "kind": pa.array([kind] * len(sizes)), "found": pa.array([x.tobytes() for x in parts], pa.binary()),
                         "tokens": pa.array(np.where(first, n.sum(), 0).astype(np.int64)), "kinds": pa.array(np.where(first, (n > 0).sum(), 0).astype(np.int64))})

    def answer_bytes(table: pa.Table, above: pa.Table) -> pa.Table:
        if not len(table):  # nobody asks this bucket
            return pa.table({"chunk": pa.array([], pa.int64()), "bucket": pa.array([], pa.int32()), "kind": pa.array([], pa.string()),
                             "found": pa.array([], pa.binary()), "tokens": pa.array([], pa.int64()), "kinds": pa.array([], pa.int64())})
        sums = np.zeros((3, 1 << 16))
        sums[:, above["node"].combine_chunks().flatten().to_numpy()] = [above[c].combine_chunks().flatten().to_numpy() for c in ("zeros", "ones", "weighted")]
        return answer(table, "bytes", lambda keys, n: code(keys, n, sums))

    def answers(kind: str) -> DataFrame:
        def ask(table: pa.Table) -> pa.Table:
            chunk, table = table["chunk"][0].as_py(), in_order(table)
            names, doc, width = names_of(kind, lowered(Texts(table["text"])))
            keys, index = distinct(names)
            n = np.bincount(index, weights=learned(table)[doc], minlength=len(keys)).astype(np.uint32)
            order, bound = by_bucket(dealt_by(kind, keys), buckets)
            return rows_table([(chunk, b, planes(keys[i], width), planes(n[i], 4))
                               for b in range(buckets) if len(i := order[bound[b]:bound[b + 1]])], "chunk bucket names counts")

        asked = dealt.groupBy("chunk").applyInArrow(ask, ddl("chunk bucket names counts"))
        if kind == "words":
            return asked.groupBy("bucket").applyInArrow(lambda t: answer(t, kind, lambda keys, n: n), answered)
        # sums of fractions as decimals do not depend on their order, so reruns agree
        above = asked.groupBy("bucket").applyInArrow(add_up, "node int, zeros double, ones double, weighted double").groupBy("node").agg(
            *[F.sum(F.col(c).cast("decimal(28,9)")).cast("double").alias(c) for c in ("zeros", "ones", "weighted")])
        above = dealt.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(
            F.broadcast(above.agg(*[F.collect_list(c).alias(c) for c in above.columns])))
        return asked.groupBy("bucket").cogroup(above.groupBy("bucket")).applyInArrow(answer_bytes, answered)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        texts = lowered(Texts(table["text"]))
        sums = {}
        for kind, number in (("bytes", np.float32), ("words", np.float64)):
            names, doc, _ = names_of(kind, texts)
            keys, index = distinct(names)
            order, bound = by_bucket(dealt_by(kind, keys), buckets)
            found = np.zeros(len(keys))
            for b, k, x in zip(*(answers[c].to_pylist() for c in ("bucket", "kind", "found")), strict=True):
                if k == kind:
                    found[order[bound[b]:bound[b + 1]]] = np.frombuffer(x, number)
            add = lambda values, doc=doc: np.bincount(doc, weights=values, minlength=len(texts))
            sums |= {"score": add(found[index])} if kind == "bytes" else {
                "n_tokens": add(None), "n_known": add(found[index] > 0), "logs": add(np.log10(found + 1)[index])}
        return pa.table({"doc_id": table["doc_id"], "training": pa.array(learned(table)), "n_bytes": pa.array(texts.lengths(), pa.int64()), "score": sums["score"],
                         "n_tokens": sums["n_tokens"].astype(np.int64), "n_known": sums["n_known"].astype(np.int64), "logs": sums["logs"]})

    words = answers("words")
    totals = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("train_tokens"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("kinds"))
    scored = dealt.groupBy("chunk").cogroup(answers("bytes").unionByName(words).groupBy("chunk")).applyInArrow(
        finish, "doc_id long, training boolean, n_bytes long, score double, n_tokens long, n_known long, logs double")
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("kinds") + 1)
    return scored.join(F.broadcast(totals)).select("doc_id", "training", "n_bytes", "score", "n_tokens", "n_known", "train_tokens", base.alias("base_score"))


def scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of each of ``documents`` by models learned from six sevenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                        (-F.col("score") / F.log10(F.lit(2.0)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
