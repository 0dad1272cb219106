"""Convert Arrow columns to flat NumPy arrays. Each point is stored as a complex number, ``x + iy``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class ShapeBatch(NamedTuple):
    """A column of shapes stored as flat vertices, ring offsets into the vertices and shape offsets into the rings."""

    vertices: np.ndarray
    ring_starts: np.ndarray
    shape_starts: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> ShapeBatch:
        rings, shape_starts = unnest(
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        vertices, ring_starts = unnest(rings)
        return cls(to_complex_points(*vertices.flatten()), ring_starts, shape_starts)

    def to_arrow(self) -> pa.Array:
        vertices = pa.StructArray.from_arrays(
            [self.vertices.real, self.vertices.imag], ["x", "y"]
        )
        return pa.ListArray.from_arrays(
            self.shape_starts, pa.ListArray.from_arrays(self.ring_starts, vertices)
        )

    def rings_of(self, shape_index: int) -> list[list[tuple[float, float]]]:
        """Return one shape's rings as lists of ``(x, y)`` tuples. A null shape has no rings."""
        offsets = self.ring_starts[
            self.shape_starts[shape_index] : self.shape_starts[shape_index + 1] + 1
        ]
        return [
            [(point.real, point.imag) for point in self.vertices[start:end].tolist()]
            for start, end in pairwise(offsets)
        ]

    @property
    def vertex_starts(self) -> np.ndarray:
        """The offset of each shape in the vertex array."""
        return self.ring_starts[self.shape_starts]


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets. Null lists are treated as empty."""
    if not len(lists):
        # Spark omits the offsets of a zero-length inner list array, and Arrow crashes when reading them.
        return pa.array([], lists.type.value_type), starts([])
    return lists.flatten(), starts(lists.value_lengths().fill_null(0))


def to_complex_points(x, y) -> np.ndarray:
    return np.asarray(x) + 1j * np.asarray(y)


def starts(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(range_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = starts(lengths)
    return np.arange(offsets[-1]) + np.repeat(range_starts - offsets[:-1], lengths)


def _runs_equal_to_previous(
    values: np.ndarray, offsets: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the run indices in ``candidates`` whose values equal those of the previous run."""
    sizes = np.diff(offsets)
    candidates = candidates[sizes[candidates] == sizes[candidates - 1]]
    run_ids = np.repeat(candidates, sizes[candidates])
    indices = concat_ranges(offsets[candidates], sizes[candidates])
    return candidates[
        np.bincount(
            run_ids[values[indices] != values[indices - sizes[run_ids]]],
            minlength=len(sizes),
        )[candidates]
        == 0
    ]


def equals_previous_row(*columns: pa.Array) -> np.ndarray:
    """Flag rows that equal the previous row in all columns of nested vertex lists. Nulls are treated as empty."""
    row_indices = np.arange(len(columns[0]))
    matching_rows = row_indices[1:]
    for column in columns:
        row_offsets = np.arange(len(row_indices) + 1)
        while not pa.types.is_struct(column.type):
            column, item_offsets = unnest(column)
            matching_rows = _runs_equal_to_previous(
                np.diff(item_offsets), row_offsets, matching_rows
            )
            row_offsets = item_offsets[row_offsets]
        matching_rows = _runs_equal_to_previous(
            to_complex_points(*column.flatten()), row_offsets, matching_rows
        )
    return np.isin(row_indices, matching_rows)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices with a total size of about ``limit``. Items are never split."""
    slice_starts = np.flatnonzero(np.diff(starts(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(sizes)])
    )
