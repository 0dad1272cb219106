"""Simplify rings to the fewest vertices within a tolerance, using a shortest path over valid shortcuts.

A shortcut is valid if, from both endpoints, it lies in the wedge of directions that pass within the tolerance
of every vertex it skips (Chan and Chin, "Approximation of polygonal curves with minimum number of line
segments or minimum error", 1996). Rings with similar vertex counts are processed as one vectorised batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from headpond.kernels.batches import ShapeBatch, starts

MIN_RING_VERTICES = 4


def _tolerance_wedges(
    offsets: np.ndarray, axis: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each offset's bearing from an axis and the half-angle of the wedge of rays passing within tolerance."""
    length = np.abs(offsets)
    half_angle = np.where(
        length > tolerance, np.arcsin(tolerance / np.maximum(length, tolerance)), np.inf
    )
    return np.angle(offsets * axis.conj()), half_angle


def _simplify_rings(
    rings: np.ndarray, sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the vertices to keep, given a matrix with one padded ring per row."""
    num_rings, width = rings.shape
    rows = np.arange(num_rings)
    # cost[m, ring, j] is the minimum vertex count over paths to j with more than m vertices.
    cost = np.full((MIN_RING_VERTICES, num_rings, width), np.inf)
    predecessors = np.zeros((MIN_RING_VERTICES, num_rings, width), int)
    cost[0, :, 0] = 1
    previous_layer = np.maximum(np.arange(MIN_RING_VERTICES) - 1, 0)
    axis = np.zeros_like(rings)
    low = np.full(rings.shape, -np.inf)
    high = np.full(rings.shape, np.inf)
    start = 0
    for end in range(1, width):
        active = np.s_[:, start:end]
        offsets = rings[:, end, None] - rings[active]
        exceeds_tolerance = np.abs(offsets) > tolerance
        axis[active] = np.where(
            (axis[active] == 0) & exceeds_tolerance, offsets, axis[active]
        )
        bearing, half_angle = _tolerance_wedges(offsets, axis[active], tolerance)
        is_valid = (
            (low[active] <= bearing)
            & (bearing <= high[active])
            & ((offsets != 0) | np.isinf(high[active]))
        )
        low[active], high[active] = np.maximum(
            low[active], bearing - half_angle
        ), np.minimum(high[active], bearing + half_angle)

        reversed_offsets = offsets[:, ::-1]
        bearing, half_angle = _tolerance_wedges(
            reversed_offsets,
            reversed_offsets[rows, exceeds_tolerance[:, ::-1].argmax(1), None],
            tolerance,
        )
        min_bearing = np.maximum.accumulate(bearing - half_angle, 1)
        max_bearing = np.minimum.accumulate(bearing + half_angle, 1)
        is_valid &= ((min_bearing <= bearing) & (bearing <= max_bearing))[:, ::-1]

        candidate_costs = np.where(is_valid, cost[previous_layer, :, start:end], np.inf)
        cost[:, :, end], predecessors[:, :, end] = (
            candidate_costs.min(2) + 1,
            candidate_costs.argmin(2) + start,
        )
        start += (
            ((low[active] <= high[active]) & (end < sizes)[:, None]).any(0).argmax()
        )

    keep_mask = np.zeros(rings.shape, bool)
    current = sizes - 1
    layer = MIN_RING_VERTICES - 1
    keep_mask[:, 0] = True
    while current.any():
        keep_mask[rows, current] = True
        current = predecessors[layer, rows, current]
        layer = previous_layer[layer]
    return keep_mask


def kept_vertices(column: pa.Array, tolerance: float) -> pa.Array:
    """Return the vertex indices to keep per shape and ring: the first, the last, and at least four if available."""
    shapes = ShapeBatch.from_arrow(column)
    ring_starts = shapes.ring_starts[:-1]
    sizes = np.diff(shapes.ring_starts)
    keep_mask = np.repeat(sizes <= MIN_RING_VERTICES, sizes)
    size_buckets = np.ceil(np.log2(sizes))
    for bucket in np.unique(size_buckets[sizes > MIN_RING_VERTICES]):
        in_bucket = size_buckets == bucket
        padded_indices = ring_starts[in_bucket, None] + np.minimum(
            np.arange(sizes[in_bucket].max()), sizes[in_bucket, None] - 1
        )
        keep_mask[
            padded_indices[
                _simplify_rings(
                    shapes.vertices[padded_indices],
                    sizes[in_bucket],
                    tolerance * (1 - 1e-9),
                )
            ]
        ] = True
    vertex_indices = (np.arange(len(keep_mask)) - np.repeat(ring_starts, sizes))[
        keep_mask
    ].astype(np.int32)
    indices_by_ring = pa.ListArray.from_arrays(
        starts(keep_mask)[shapes.ring_starts], vertex_indices
    )
    return pa.ListArray.from_arrays(shapes.shape_starts, indices_by_ring)
