"""Input handling for vector operators, which expect an integer ``vec_id`` and an ``embedding``.

A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. Only
vectors of equal dimension are compared. Rows with a null id are dropped, and the rest are
deduplicated by id, keeping the lexicographically greatest valid vector. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_IS_VALID_EMBEDDING_SQL = """
    forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))
    AND exists(embedding, x -> x != 0)
"""


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Return one row per ``id``, with a null ``vector`` if the id has no valid embedding."""
    vector = F.max(F.when(F.expr(_IS_VALID_EMBEDDING_SQL), F.col("embedding")))
    keyed_df = df.filter(F.col("vec_id").isNotNull())
    return keyed_df.groupBy(F.col("vec_id").cast("bigint").alias("id")).agg(
        vector.alias("vector")
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the inner product of ``left[left_idx[i]]`` and ``right[right_idx[i]]`` for each ``i``.

    Terms are summed in a fixed order so that, unlike with matmul, equal pairs give equal results.
    """
    products = np.zeros(len(left_idx))
    for dimension in range(left.shape[1]):
        products += left[left_idx, dimension] * right[right_idx, dimension]
    return products
