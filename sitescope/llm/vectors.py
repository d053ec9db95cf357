"""Integer vectors for exact scores, in Spark columns and numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole components up to this size keep sums of squares exact; a larger one raises an error.
LARGEST = 2**21


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Rows whose ``vector`` has only finite components, each turned into floor(scale * component)."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.lit(f"a vector has a component beyond {LARGEST} / {scale}")).cast("long")
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    return rows.where(F.col("vector").isNotNull() & finite).withColumn("vector", F.transform(whole, lambda x: F.when(F.abs(x) <= LARGEST, x).otherwise(too_large)))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector; all must be of one length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))
