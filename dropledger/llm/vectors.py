"""Reading embedding tables that may hold broken vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector has no null, NaN or infinite entry and the commonest
    length of all such vectors (the shorter of two equally common ones)."""
    found = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    found = found.where(F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    length = found.agg(F.mode(F.size("vector"), True)).first()[0]
    return found.where(F.size("vector") == F.lit(length))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
