"""Vectors as whole numbers, on which sums, means and squared distances are exact."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumeline.llm.shared import chosen

#: Scaled components stay below this, so that a squared distance fits a long.
COMPONENT_LIMIT = 2**26


def whole_numbers(vectors: pa.Array, dims: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Which vectors can be used, and these as a matrix of floor(scale * component).

    Left out are nulls, vectors of another length than ``dims``, and those with a component that is null, not finite
    or ``COMPONENT_LIMIT`` or more after scaling.
    """
    right = (vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)) == dims
    flat = vectors.filter(pa.array(right)).flatten().cast(pa.float64()).fill_null(np.nan)
    scaled = flat.to_numpy(zero_copy_only=False).reshape(-1, dims) * scale
    fine = (np.abs(scaled) < COMPONENT_LIMIT).all(axis=1)
    right[right] = fine
    return pa.array(right), np.floor(scaled[fine]).astype(np.int64)


def vector_rows(df: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """Columns id and vector (whole numbers) of the rows that ``whole_numbers`` can use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, v = whole_numbers(batch["vector"], dims, scale)
            yield pa.record_batch({"id": batch["id"].filter(usable), "vector": int_lists(v)})

    rows = chosen(df, id=id_col, vector=vector_col)
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, vector array<int>")


def int_lists(matrix: np.ndarray) -> pa.Array:
    """An Arrow list column with one row of the matrix in each list."""
    n, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(matrix.ravel().astype(np.int32)))


def matrix(lists: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """The list column as a matrix of longs."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def digest(numbers: Iterable[int]) -> str:
    """SHA-256 of the numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
