"""Quantise embeddings to integer vectors and compute exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headpond.kernels.batches import offsets_to_run_ids, concat_ranges, unnest

SCORE_LIMIT = 2**62


def quantise_embeddings(
    df: DataFrame, *passthrough_cols: str, scale: int = 256
) -> DataFrame:
    """Return ``vec_id``, ``passthrough_cols``, and ``vector``: ``embedding`` quantised as floor(scale * x).

    Rows are dropped only if they have a null id, a null embedding, or a null or non-finite component.
    """
    valid = df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    vector = f"transform(embedding, x -> floor({scale}D * double(x))) AS vector"
    return valid.selectExpr("bigint(vec_id) AS vec_id", *passthrough_cols, vector)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to ``width``. Extra components only multiply zeros."""
    values, row_starts = unnest(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    if (np.diff(row_starts) == width).all():
        return values.to_numpy().reshape(len(column), width)
    row_idx = offsets_to_run_ids(row_starts)
    col_idx = concat_ranges(np.zeros(len(column), int), np.diff(row_starts))
    padded = np.zeros((len(column), width), np.int64)
    padded[row_idx[col_idx < width], col_idx[col_idx < width]] = values.to_numpy()[
        col_idx < width
    ]
    return padded


def pack_integers(values: np.ndarray) -> bytes:
    """Serialise integers using the narrowest type that fits them all, prefixed with a one-byte item size."""
    low = values.min(initial=0)
    high = values.max(initial=0)
    itemsize = next(
        size
        for size in (1, 2, 4, 8)
        if np.iinfo(f"i{size}").min <= low and high <= np.iinfo(f"i{size}").max
    )
    return bytes([itemsize]) + values.astype(f"<i{itemsize}").tobytes()


def unpacked(buffers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column of packed integer buffers into one concatenated array."""
    arrays = (
        np.frombuffer(buffer, f"<i{buffer[0]}", offset=1)
        for buffer in buffers.to_pylist()
    )
    return np.concatenate([np.empty(0, np.int64), *arrays])


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=float))


def inner_products(
    queries: np.ndarray, candidates: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute the inner product of every query with every candidate. Results are exact where ``mask`` is set.

    Raises:
        OverflowError: if a score selected by ``mask`` has a magnitude of 2^62 or more.
    """
    # Partial sums are bounded by the product of the norms, and floating point is exact for representable integers.
    score_bound = l2_norms(queries).max() * l2_norms(candidates).max()
    dtype = np.float32 if score_bound < 2**23 else np.float64
    scores = queries.astype(dtype) @ candidates.astype(dtype).T
    if score_bound < 2**52:
        return scores.astype(np.int64)
    if (abs(scores[mask]) >= SCORE_LIMIT).any():
        raise OverflowError(
            "An inner product does not fit 63 bits. Quantise the vectors with a smaller scale."
        )
    return queries @ candidates.T
