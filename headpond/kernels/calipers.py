"""Vectorized diameter and minimum width of shapes, using rotating calipers on their convex hulls."""

from __future__ import annotations

import numpy as np

from headpond.kernels.batches import ShapeBatch, offsets_to_run_ids, starts
from headpond.kernels.rings import cross


def _lower_hulls(
    points: np.ndarray, shape: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each shape's lower hull, excluding its last point, by quickhull on its distinct, sorted points.

    Each iteration adds the point farthest below each chord to the hull and discards candidates on or above the chord.
    """
    on_hull = (np.diff(shape, prepend=-1) != 0) | (np.diff(shape, append=-1) != 0)
    while not on_hull.all():
        hull_indices = np.flatnonzero(on_hull)
        chord_ids = np.cumsum(on_hull) - 1
        start = points[hull_indices[chord_ids]]
        end = points[hull_indices.take(chord_ids + 1, mode="clip")]
        depth = cross(points - start, end - start)
        farthest_indices = np.flatnonzero(
            (depth > 0) & (depth == np.maximum.reduceat(depth, hull_indices)[chord_ids])
        )
        on_hull[
            farthest_indices[np.diff(chord_ids[farthest_indices], prepend=-1) != 0]
        ] = True
        points, shape, on_hull = (
            column[on_hull | (depth > 0)] for column in (points, shape, on_hull)
        )
    has_next = np.diff(shape, append=-1) == 0
    return points[has_next], shape[has_next]


def _convex_hulls(shapes: ShapeBatch) -> tuple[np.ndarray, np.ndarray]:
    """Compute each shape's convex hull, counter-clockwise from its westernmost vertex; empty for a single point."""
    shape = offsets_to_run_ids(shapes.vertex_starts)
    points = shapes.vertices[
        np.lexsort((shapes.vertices.imag, shapes.vertices.real, shape))
    ]
    is_distinct = (points != np.roll(points, 1)) | (shape != np.roll(shape, 1))
    points = points[is_distinct]
    shape = shape[is_distinct]
    (lower, lower_shape), (upper, upper_shape) = _lower_hulls(
        points, shape
    ), _lower_hulls(points[::-1], shape[::-1])
    order = np.argsort(shape := np.append(lower_shape, upper_shape), kind="stable")
    return np.append(lower, upper)[order], shape[order]


def compute_diameter_and_width(shapes: ShapeBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each shape's diameter (maximum distance between vertices) and width (narrowest enclosing strip)."""
    num_shapes = len(shapes.shape_starts) - 1
    hull, shape = _convex_hulls(shapes)
    hull_sizes = np.bincount(shape, minlength=num_shapes)
    hull_starts = starts(hull_sizes)[shape]

    def get_hull_vertices(indices: np.ndarray) -> np.ndarray:
        return hull[hull_starts + (indices - hull_starts) % hull_sizes[shape]]

    edges = get_hull_vertices(np.arange(len(hull)) + 1) - hull
    # Edge angles increase through one full turn per hull. An edge's antipodal vertex starts the edge pi radians ahead.
    cumulative_angles = np.cumsum(abs(np.angle(edges * np.roll(edges, 1).conj())))
    edge_angles = cumulative_angles - cumulative_angles[hull_starts]
    antipodal_indices = np.searchsorted(
        8 * shape + edge_angles, 8 * shape + (edge_angles + np.pi) % (2 * np.pi)
    )
    antipodal_vectors = np.array(
        [get_hull_vertices(antipodal_indices + offset) - hull for offset in (-1, 0, 1)]
    )
    diameters = np.zeros(num_shapes)
    widths = np.full(num_shapes, np.inf)
    np.maximum.at(
        diameters,
        shape,
        np.maximum(abs(antipodal_vectors), abs(antipodal_vectors - edges)).max(axis=0),
    )
    np.minimum.at(
        widths,
        shape,
        abs((edges.conj() * antipodal_vectors).imag).max(axis=0) / abs(edges),
    )
    return diameters, np.minimum(widths, diameters)
