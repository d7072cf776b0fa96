"""Whitening of embeddings by principal components, with statistics that are exact at every size.

Entries become integers. Their sums of products come from bit planes: for each dimension the k-th
bits of 64 rows make one machine word, so AND and a count of the set bits multiply 64 pairs of bits
at once. Sums of integers don't depend on how the rows are dealt out, and centring them before any
rounding loses nothing however far the mean lies from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from dropledger.llm.vectors import finite_vectors, matrix
from dropledger.session import new_run_folder

#: Steps that a unit is divided into before entries are rounded down.
STEPS = 256
EXACT = pa.decimal128(38, 0)


def products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the columns of an integer matrix and of the products of every two columns, as exact integers."""
    n, d = x.shape
    low = x.min(axis=0)
    y = (x - low).astype(np.uint64)
    planes = max(1, int(y.max(initial=0)).bit_length())
    words = np.zeros((planes * d, -(-n // 64) * 8), np.uint8)
    for k in range(planes):
        words[k * d:(k + 1) * d, :-(-n // 8)] = np.packbits((y >> np.uint64(k) & np.uint64(1)).astype(bool), axis=0).T
    words = words.view(np.uint64)
    common = np.zeros((len(words), len(words)), np.int64)
    for i in range(len(words)):
        common[i, i:] = common[i:, i] = np.bitwise_count(words[i:] & words[i]).sum(axis=1, dtype=np.int64)
    kind = np.int64 if 2 * planes + n.bit_length() < 63 else object
    weight = np.array([1 << k for k in range(planes)], kind)
    sums = (weight @ np.diag(common).reshape(planes, d).astype(kind)).astype(object)
    both = np.tensordot((weight @ common.astype(kind).reshape(planes, -1)).reshape(d, planes, d), weight, (1, 0)).astype(object)
    low = low.astype(object)
    both += np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return sums + n * low, both


def statistics(points: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of rows of x (arrays of integers of one length), the sums of their entries and of all products of two entries."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = sums = both = 0
        for batch in batches:
            if len(batch):
                s, b = products(matrix(batch["x"], len(batch)))
                n, sums, both = n + len(batch), sums + s, both + b
        if n:
            i, j = np.triu_indices(len(sums))
            found = [(-1, -1, n), *((-1, k, s) for k, s in enumerate(sums)), *zip(i.tolist(), j.tolist(), both[i, j], strict=True)]
            i, j, total = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, total), EXACT)], ["i", "j", "total"])

    found = {(r["i"], r["j"]): int(r["total"]) for r in points.mapInArrow(add, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    d = sum(i == -1 for i, _ in found) - 1 if found else 0
    both = np.array([[found[min(i, j), max(i, j)] for j in range(d)] for i in range(d)], object).reshape(d, d)
    return found.get((-1, -1), 0), np.array([found[-1, j] for j in range(d)], object), both


def whitened(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The first principal components of every vector, scaled to variance 1.

    Entries are first rounded down to whole 256ths. Mean and covariance are taken over the different
    rounded vectors, each counted once, so that copies don't outweigh the rest. Returns for every row and
    component: the id under its own name, component (from 1, by falling variance), n (different vectors),
    deviation (the exact sum over the dimensions of (n * x - sum of all x) ** 2, a decimal), whitened,
    explained (the component's share of the variance) and identity_error (the largest entry of the whitened
    vectors' covariance minus the identity, measured over the different vectors).

    Rows whose vector is null, has a null, NaN or infinite entry, or another length than most, are left out;
    rows with equal ids have a result each, also for a null id. Directions without variance have a null
    ``whitened``. Sums are exact up to 38 digits.
    """
    spark = vectors.sparkSession
    found = finite_vectors(vectors, id_col, vector_col)
    found = found.select("id", F.transform("vector", lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    folder = new_run_folder(spark, "whitening")
    found.select("x").distinct().write.mode("overwrite").parquet(folder)
    points = spark.read.schema("x array<long>").parquet(folder)

    n, sums, both = statistics(points)
    covariance = ((n * both - np.outer(sums, sums)) / max(1, n * n)).astype(float)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1][:, :components]
    some = values > len(values) * np.finfo(float).eps * values.max(initial=0)
    explained = [float(v / np.trace(covariance)) if s else 0.0 for v, s in zip(values, some, strict=True)][:components]
    scale = 1 / np.sqrt(values[some][:components])
    axes, mean = axes[:, :len(scale)] * scale, (sums / max(1, n)).astype(float)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], len(batch)) if len(batch) else np.zeros((0, len(sums)), np.int64)
            most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
            kind = np.int64 if len(sums) * most * most < 1 << 63 else object
            deviation = ((n * x.astype(kind) - sums.astype(kind)) ** 2).sum(axis=1)
            deviation = pa.array(deviation).cast(EXACT) if kind is np.int64 else pa.array(map(Decimal, deviation), EXACT)
            values = pa.array(((x - mean) @ axes).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * axes.shape[1], pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch["id"], deviation, lists], ["id", "deviation", "whitened"])

    schema = lambda rows: rows.select("id").schema.add("deviation", "decimal(38,0)").add("whitened", ArrayType(DoubleType()))
    fitted = points.select(F.lit(None).cast("long").alias("id"), "x")
    fitted = fitted.mapInArrow(project, schema(fitted))
    part = lambda i: F.get("whitened", F.lit(i))
    pairs = [(i, j) for i in range(len(scale)) for j in range(i + 1)]
    error = fitted.agg(*[F.covar_pop(part(i), part(j)) for i, j in pairs]).first() if pairs else []
    error = max((abs(e - (i == j)) for e, (i, j) in zip(error, pairs, strict=True)), default=None)

    order = F.explode(F.sequence(F.lit(1), F.lit(len(explained)))) if explained else F.explode(F.array().cast("array<int>"))
    rows = found.mapInArrow(project, schema(found)).select("*", order.alias("component"))
    place = F.col("component") - 1
    return rows.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", F.get("whitened", place).alias("whitened"),
                       F.get(F.array(*map(F.lit, explained)).cast("array<double>"), place).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest components of each of ``embeddings``. Deviations beyond the range of a long are null."""
    found = whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
