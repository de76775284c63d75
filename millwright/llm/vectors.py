"""Reading embedding columns: which vectors can be compared, and as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is neither null nor zero and has only finite components.

    Adds ``dimensions``; vectors are only ever compared with others of their size.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return df.where(finite & F.exists("embedding", lambda x: x != 0)).withColumn(
        "dimensions", F.size("embedding")
    )


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a non-empty column of equally long lists, in double precision."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)


def sign_codes(matrix: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """For each vector and table, on which sides of ``bits`` random hyperplanes it lies."""
    planes = np.random.default_rng(seed).standard_normal((matrix.shape[1], tables * bits))
    sides = (matrix @ planes > 0).reshape(len(matrix), tables, bits)
    codes = np.zeros((len(matrix), tables), np.uint64)
    for bit in range(bits):
        codes = codes << np.uint64(1) | sides[:, :, bit].astype(np.uint64)
    return codes
