"""Similarity self-join on word shingles by chosen paths.

Two texts are similar if the Jaccard similarity of their sets of five-word shingles
is 0.8 or more. Comparing all pairs is avoided by paths: at each step a set chooses
one of its shingles, the smallest under a hash function of that step, and sets that
chose the same shingles so far stay together. Sets of similarity s stay together
at each step with probability s. A node with few sets is compared by brute force;
a larger one takes another step, at most ``STEPS``. Several runs with other hash
functions find what one misses: with 8 runs, a pair of similarity 0.8 that takes
two steps is missed once in 3,500 times, one that takes three once in 310 times.

Texts with equal shingle sets are one class from the start, so copies cost one row.
A node that is still large after the last step, such as thousands of near copies, is
cut into tiles, and pairs of tiles are compared by different tasks. A pair that
several runs find counts where it was first found, and nodes that can't add any are
left out. Tasks return for every set its
number of partners and one of its group, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.llm.exchange import groups
from dropledger.llm.textarrays import Texts, Words, doubled, mix, slices
from dropledger.session import new_run_folder, work_root

SHINGLE, SIMILARITY = 5, 0.8
RUNS, STEPS = 8, 3
#: Sets that one task compares by brute force.
NODE = 256


def shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, by text; texts of fewer words have one, those without words none."""
    words = Words(Texts(batch["text"]))
    n = len(batch)
    names, doc = doubled(words.name, SHINGLE), words.doc
    inside = doc[:len(names)] == doc[SHINGLE - 1:SHINGLE - 1 + len(names)]
    count = np.bincount(doc, minlength=n)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    first = np.searchsorted(doc, short)
    whole = np.array([np.bitwise_xor.reduce(mix(words.name[f:f + count[s]] + np.arange(count[s], dtype=np.uint64))) for s, f in zip(short, first, strict=True)], np.uint64)
    names, doc = np.append(names[inside], whole), np.append(doc[:len(names)][inside], short)
    order = np.lexsort((names, doc))
    names, doc = names[order], doc[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
    return names[new], doc[new]


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text a digest of its shingle set, and the shingles it chooses in each run and step."""
    seeds = np.random.default_rng(8).integers(1, 2**63, RUNS * STEPS, dtype=np.uint64)
    for batch in slices(batches):
        names, doc = shingles(batch)
        first, n = groups(doc), len(batch)
        has = doc[first]
        digest, chosen = np.zeros((n, 2), np.uint64), np.zeros((n, RUNS * STEPS), np.uint64)
        if len(first):
            for i in range(2):
                digest[has, i] = np.add.reduceat(mix(names + np.uint64(i + 1)), first)
            for i, seed in enumerate(seeds):
                chosen[has, i] = np.minimum.reduceat(mix(names ^ seed), first)
        size = np.zeros(n, np.int32)
        size[has] = np.diff(np.append(first, len(doc)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size), *(pa.array(digest[:, i].astype(np.int64)) for i in range(2)),
                                          pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * RUNS * STEPS, chosen.astype(np.int64).ravel())],
                                         ["doc_id", "size", "d1", "d2", "chosen"])


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        names, doc = shingles(batch)
        bound = np.searchsorted(doc, np.arange(len(batch) + 1))
        codes = names.astype(np.uint32)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([codes[a:b].tobytes() for a, b in zip(bound[:-1], bound[1:], strict=True)], pa.binary())], ["doc_id", "codes"])


def overlaps(codes: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets ``left`` with the sets ``right``, by products of parts of their incidence matrix."""
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    shingle, index, n = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    owner, index = owner[n[index] > 1], index[n[index] > 1]  # others are in no intersection
    order = np.argsort(index, kind="stable")
    owner, index = owner[order], index[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(shingle), 8192):
        part = slice(*np.searchsorted(index, (low, low + 8192)))
        if part.start < part.stop:
            has = np.zeros((len(codes), 8192), np.float32)
            has[owner[part], index[part] - low] = 1
            out += has[left] @ has[right].T
    return out


def compare(table: pa.Table) -> pa.Table:
    """The sets of a node or pair of tiles: their numbers of partners, counted with copies, and one member of their group."""
    run, tile = table["run"][0].as_py(), table["tile"].to_numpy()
    ids, copies = table["class_id"].to_numpy(), table["copies"].to_numpy()
    codes = [np.frombuffer(c, np.uint32) for c in table["codes"].to_pylist()]
    paths = np.array(table["paths"].to_pylist(), np.int64).reshape(len(ids), -1)
    a, b = table["a"][0].as_py(), table["b"][0].as_py()
    left, right = np.flatnonzero(tile == a), np.flatnonzero(tile == b)
    links, group = np.zeros(len(ids), np.int64), ids.copy()
    if len(left) and len(right):
        size = np.array([len(c) for c in codes])
        common = overlaps(codes, left, right)
        similar = common >= SIMILARITY * (size[left][:, None] + size[right] - common) - 1e-3
        similar &= left[:, None] != right
        for earlier in range(run):
            similar &= paths[left, earlier][:, None] != paths[right, earlier]
        links[left] += similar @ copies[right]
        if a != b:
            links[right] += similar.T @ copies[left]
        for _ in range(len(ids)):  # the smallest id goes round until it has reached its whole group
            before = group.copy()
            group[left] = np.minimum(group[left], np.where(similar, group[right], 2**63 - 1).min(axis=1))
            group[right] = np.minimum(group[right], np.where(similar, group[left][:, None], 2**63 - 1).min(axis=0))
            if (group == before).all():
                break
    some = (links > 0) | (group != ids)
    return pa.table({"class_id": ids[some], "links": links[some], "near": group[some]})


def components(edges: DataFrame) -> DataFrame:
    """(class_id, group_id): the smallest id that edges (class_id, near) lead to. Each round halves the ways that are left."""
    both = edges.unionByName(edges.select(F.col("near").alias("class_id"), F.col("class_id").alias("near"))).distinct().checkpoint()
    found = both.groupBy("class_id").agg(F.least("class_id", F.min("near")).alias("group_id")).checkpoint()
    while True:
        near = both.join(found.withColumnRenamed("class_id", "near"), "near").groupBy("class_id").agg(F.min("group_id").alias("of_near"))
        jump = found.select(F.col("class_id").alias("group_id"), F.col("group_id").alias("jump"))
        after = found.join(near, "class_id").join(jump, "group_id").select("class_id", F.least("of_near", "jump").alias("new"), F.col("group_id").alias("old")).checkpoint()
        found = after.select("class_id", F.col("new").alias("group_id"))
        if after.where("new != old").isEmpty():
            return found


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each text its near duplicates: (doc_id, class_id, group_id, links), one row per distinct doc_id.

    class_id is the smallest id of the texts with the same shingles, group_id the smallest id that is
    reached over similar texts, links the number of other documents similar to this one. Texts without
    words, and null ones, are similar to none and groups of their own. A null id gives no row.
    """
    spark = docs.sparkSession
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    signed = texts.mapInArrow(signatures, "doc_id long, size int, d1 long, d2 long, chosen array<long>").checkpoint()
    with_words = signed.where("size > 0")
    classes = with_words.groupBy("size", "d1", "d2").agg(F.min_by(F.struct("doc_id", "chosen"), "doc_id").alias("first"), F.count_distinct("doc_id").alias("copies"))

    step = lambda run, n: F.xxhash64(F.lit(run), F.slice("first.chosen", run * STEPS + 1, n))
    rows = classes.select(F.col("first.doc_id").alias("class_id"), "copies", *[F.array(*[step(r, n) for n in range(1, STEPS + 1)]).alias(f"r{r}") for r in range(RUNS)])
    rows = rows.select("class_id", "copies", F.posexplode(F.array(*[f"r{r}" for r in range(RUNS)])).alias("run", "nodes"))
    ends = None
    for n in range(1, STEPS + 1):  # nodes with a few sets end here, larger ones take another step
        at = rows.withColumn("node", F.col("nodes")[n - 1])
        sizes = at.groupBy("run", "node").agg(F.count("*").alias("sets")).where("sets > 1")
        at = at.join(sizes, ["run", "node"])
        end = at if n == STEPS else at.where(F.col("sets") <= NODE)
        ends = end if ends is None else ends.unionByName(end)
        rows = at.where(F.col("sets") > NODE).select("class_id", "copies", "run", "nodes")
    ends = ends.select("class_id", "copies", "run", "node", "sets").checkpoint()

    paths = ends.groupBy("class_id").agg(F.map_from_entries(F.collect_list(F.struct("run", "node"))).alias("by_run"))
    paths = paths.select("class_id", F.array(*[F.coalesce(F.col("by_run")[r], F.xxhash64("class_id", F.lit(r))) for r in range(RUNS)]).alias("paths"))
    # a node whose sets were all together in one node of an earlier run has no new pairs
    nodes = ends.join(paths, "class_id").groupBy("run", "node").agg(*[f(F.col("paths")[r]).alias(f"{name}{r}") for r in range(RUNS - 1) for name, f in (("least", F.min), ("most", F.max))])
    known = reduce(or_, [(F.col("run") > r) & (F.col(f"least{r}") == F.col(f"most{r}")) for r in range(RUNS - 1)])
    ends = ends.join(nodes.where(~known).select("run", "node"), ["run", "node"])
    sets = texts.mapInArrow(shingle_sets, "doc_id long, codes binary").withColumnRenamed("doc_id", "class_id")
    sets = sets.join(paths, "class_id").dropDuplicates(["class_id"])
    tiles = F.ceil(F.col("sets") / NODE)
    tiled = ends.join(sets, "class_id").withColumn("tile", F.pmod(F.xxhash64("class_id"), tiles))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    tiled = tiled.withColumns({"a": F.least("tile", "other"), "b": F.greatest("tile", "other")}).drop("other", "sets")
    found = tiled.groupBy("run", "node", "a", "b").applyInArrow(compare, "class_id long, links long, near long").checkpoint()

    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    grouped = components(found.where("near != class_id").select("class_id", "near"))
    members = classes.select("size", "d1", "d2", F.col("first.doc_id").alias("class_id"), "copies")
    members = members.join(links, "class_id", "left").join(grouped, "class_id", "left")
    own = signed.groupBy("doc_id").agg(F.min_by(F.struct("size", "d1", "d2"), F.struct("size", "d1", "d2")).alias("set")).select("doc_id", "set.*")
    return own.join(members, ["size", "d1", "d2"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("group_id", "class_id", "doc_id").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar texts, that with the smallest id if no two rows share one.

    Otherwise rows are told apart by id and text: different texts that share an id are judged on their own, of
    rows that are alike in both one stays, and a hash of the two decides which row of a group does.
    """
    unique = docs.groupBy(F.col(id_col).alias("id")).count().where("count > 1 or id is null").isEmpty()
    key = F.col(id_col).cast("long") if unique else F.xxhash64(id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    # written, so that Spark knows how small the list is and need not move the texts for a short one
    folder = f"{new_run_folder(docs.sparkSession, 'near-duplicates')}/others"
    similar_texts(rows, "key", "text").where("group_id != doc_id").select(F.col("doc_id").alias("key")).write.parquet(folder)
    others = docs.sparkSession.read.schema("key long").parquet(folder)
    kept = rows.select("row", "key").join(others, "key", "left_anti")
    if not unique:
        repeated = rows.groupBy("key").count().where("count > 1").select("key")
        once, again = kept.join(repeated, "key", "left_anti"), kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
        kept = once.unionByName(again)
    return kept.select("row.*")


def similar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among ``documents``, one row per document."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"))
