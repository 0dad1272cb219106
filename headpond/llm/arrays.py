"""Hashing, sorting and grouping helpers for the flat arrays used inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from headpond.kernels.batches import starts

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_RATIO
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row from unsigned integer columns. Column order affects the result."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = splitmix64(hashes + column)
    return hashes


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of consecutive equal integers."""
    for start, end in pairwise(
        [*np.flatnonzero(differs_from_previous(values)).tolist(), len(values)]
    ):
        yield int(values[start]), slice(start, end)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit hashes, several times faster than ``np.argsort``.

    Each key's low bits are replaced with its index, so a plain value sort gives a nearly correct order that is
    cheap to fix.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    nearly_sorted = keys[order]
    return (
        order[np.argsort(nearly_sorted, kind="stable")]
        if (nearly_sorted[1:] < nearly_sorted[:-1]).any()
        else order
    )


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label and the indices where it occurs. Labels are small non-negative integers."""
    order = np.argsort(downcast_unsigned(labels), kind="stable")
    return ((label, order[run]) for label, run in runs(labels[order]))


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def find_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Unsigned hashes are reinterpreted as signed for Spark."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to roughly ``limit``. Items are never split."""
    return (run for _, run in runs(starts(sizes)[:-1] // limit))
