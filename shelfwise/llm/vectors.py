"""Helpers for tables of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (`id`, `vector`) whose vector can be compared.

    NULL, empty and zero vectors and those with NULL or non-finite components are left out, and so
    are rows without id and vectors of another length than most.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = stored(rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~bad & F.exists("vector", lambda x: x != 0)))
    length = good.select(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return good.where(F.size("vector") == F.lit(length))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows, in double precision."""
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
