"""Embeddings as matrices: which vectors have a direction, and Arrow columns in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_direction(embedding: str = "embedding") -> Column:
    """Whether a vector is not NULL, empty or zero and holds finite numbers only."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce((F.size(embedding) > 0) & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def with_float_entries(vectors: DataFrame) -> DataFrame:
    """The table with entries of its embedding as double, unless they are float, which takes half the room and loses nothing."""
    if vectors.schema["embedding"].dataType.simpleString() == "array<float>":
        return vectors
    return vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))


def directed(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector has a direction."""
    return with_float_entries(vectors).where(has_direction()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; their largest component first, so that squares neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
