"""Embedding vectors on a grid of whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scaled components stay under this size; products of up to 256 of them then add up exactly, in doubles too.
LARGEST = 1 << 22


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``(id, vector)`` with each component x as floor(scale * x).

    Vectors that are null, or hold a null, non-finite or huge component (``LARGEST``
    after scaling), are left out.  Other columns are ignored; repeated rows stay.
    """
    small = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.where(small).select(F.col(id_col).cast("bigint").alias("id"), whole.alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
