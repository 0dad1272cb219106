"""Distance calculations within one bounded group of neighbouring features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from headpond.kernels.batches import ShapeBatch, to_complex_points, starts
from headpond.kernels.utm import to_metres

METRE_DECIMALS = 3
# Distances can tie after rounding to millimetres, so distance bounds must allow for the rounding error.
TIE_TOLERANCE_M = 0.002
_BLOCK_SIZE = 2**16

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _blocks(num_rows: int, width: int) -> Iterator[slice]:
    step = max(1, _BLOCK_SIZE // width)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _kth_distance_cutoff(
    distances: np.ndarray, count: int, axis: int, radius_m: float
) -> np.ndarray:
    """Return per-entry cutoffs: the ``count``-th smallest distance on an axis, capped at the radius, plus tolerance."""
    cutoff = radius_m
    if count <= distances.shape[axis]:
        ranked = (
            np.partition(distances, count - 1, axis).take([count - 1], axis)
            if count > 1
            else distances
        )
        cutoff = np.fmin.reduce(ranked, axis, keepdims=True, initial=radius_m)
    return np.broadcast_to(cutoff + TIE_TOLERANCE_M, distances.shape)


class Zone:
    """A group's shapes and the subset of its points that are measured in one projected CRS."""

    def __init__(self, shapes: pa.Table, points: pa.Table, srid: int):
        self.point_rows = np.flatnonzero(points["srid"].to_numpy() == srid)
        self.degrees = to_complex_points(points["x"], points["y"])[self.point_rows]
        self.windows = np.stack(
            [shapes[side].to_numpy() for side in ("west", "south", "east", "north")]
        )
        self.shapes = ShapeBatch.from_arrow(shapes["rings"])
        self.first, self.sizes = self.shapes.vertex_starts[:-1], np.diff(
            self.shapes.vertex_starts
        )
        projected = to_metres(
            np.concatenate([self.degrees, self.shapes.vertices]), srid
        )
        self.points, self.vertices = (
            projected[: len(self.degrees)],
            projected[len(self.degrees) :],
        )
        self.centres = np.add.reduceat(self.vertices, self.first) / self.sizes
        self.radii = np.maximum.reduceat(
            abs(self.vertices - np.repeat(self.centres, self.sizes)), self.first
        )
        next_vertex = np.arange(1, len(self.vertices) + 1)
        next_vertex[self.shapes.ring_starts[1:] - 1] = self.shapes.ring_starts[:-1]
        self.edge_ends = self.vertices[next_vertex]
        self.opens_ring = np.zeros(len(self.vertices), bool)
        self.opens_ring[self.shapes.ring_starts[:-1]] = True

    def limits(self, shapes: slice, points: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper distance bounds (shapes by points), infinite for points outside a shape's window."""
        centres = self.centres[shapes, None]
        coords = self.points[points]
        windows = self.windows[:, shapes]
        centre_distances = np.sqrt(
            (centres.real - coords.real) ** 2 + (centres.imag - coords.imag) ** 2
        )
        has_window = np.isfinite(windows).any(0)
        (west, south, east, north), x, y = (
            windows[:, has_window, None],
            self.degrees.real[points],
            self.degrees.imag[points],
        )
        centre_distances[has_window] += np.where(
            (x < west) | (x >= east) | (y < south) | (y >= north), np.inf, 0
        )
        return (
            centre_distances - self.radii[shapes, None],
            centre_distances + self.radii[shapes, None],
        )

    def measure(self, shapes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return each pair's rounded distance from the point to the nearest edge, or 0 if a ring covers the point."""
        first_edges = self.first[shapes]
        edge_counts = self.sizes[shapes]
        distances = np.empty(len(shapes))
        block_starts = np.flatnonzero(
            np.diff(np.cumsum(edge_counts) // _BLOCK_SIZE, prepend=-1)
        )
        for block in map(slice, block_starts, [*block_starts[1:], None]):
            offsets = starts(edge_counts[block])
            pair_ids = np.repeat(np.arange(len(offsets) - 1), edge_counts[block])
            edge_ids = (
                np.arange(offsets[-1]) + (first_edges[block] - offsets[:-1])[pair_ids]
            )
            origin = self.points[points[block]][pair_ids]
            a = self.vertices[edge_ids] - origin
            b = self.edge_ends[edge_ids] - origin
            delta = b - a
            product = a.conj() * delta
            closest = (
                a
                + np.clip(
                    -product.real / np.maximum(delta.real**2 + delta.imag**2, 1e-200),
                    0,
                    1,
                )
                * delta
            )
            squared_distances = np.minimum.reduceat(
                closest.real**2 + closest.imag**2, offsets[:-1]
            )
            crosses_ray = ((a.imag > 0) != (b.imag > 0)) & (
                (product.imag > 0) == (delta.imag > 0)
            )
            ring_starts = np.flatnonzero(self.opens_ring[edge_ids])
            squared_distances[
                pair_ids[ring_starts][np.logical_xor.reduceat(crosses_ray, ring_starts)]
            ] = 0
            distances[block] = np.sqrt(squared_distances).round(METRE_DECIMALS)
        return distances


def split_by_zone(shapes: pa.Table, points: pa.Table) -> Iterator[Zone]:
    return (Zone(shapes, points, srid) for srid in points["srid"].unique().to_pylist())


def near_pairs(
    shapes: pa.Table, points: pa.Table, radius_m: float, count: int, per_shape: bool
) -> Iterator[Pairs]:
    """Yield shape rows, point rows and distances for the ``count`` nearest neighbours per shape or point, with ties."""
    for zone in split_by_zone(shapes, points):
        sizes = (len(shapes), len(zone.points))
        for block in _blocks(*(sizes if per_shape else sizes[::-1])):
            rows, columns = (
                (block, slice(0, None)) if per_shape else (slice(0, None), block)
            )
            lower, upper = zone.limits(rows, columns)
            shape, point = np.nonzero(
                lower <= _kth_distance_cutoff(upper, count, int(per_shape), radius_m)
            )
            upper[shape, point] = distances = zone.measure(
                shape + rows.start, point + columns.start
            )
            is_nearest = distances <= np.minimum(
                _kth_distance_cutoff(upper, count, int(per_shape), radius_m)[
                    shape, point
                ],
                radius_m,
            )
            yield shape[is_nearest] + rows.start, zone.point_rows[
                point[is_nearest] + columns.start
            ], distances[is_nearest]


def count_points_within_radius(
    shapes: pa.Table, points: pa.Table, radius_m: float
) -> np.ndarray:
    """Count the points within the radius of each shape."""
    counts = np.zeros(len(shapes), np.int64)
    for zone in split_by_zone(shapes, points):
        for block in _blocks(len(shapes), len(zone.points)):
            lower, upper = zone.limits(block, slice(None))
            within_radius = upper <= radius_m
            shape, point = np.nonzero(
                ~within_radius & (lower <= radius_m + TIE_TOLERANCE_M)
            )
            within_radius[shape, point] = (
                zone.measure(shape + block.start, point) <= radius_m
            )
            counts[block] += within_radius.sum(1)
    return counts


def near_chords(
    queries: pa.Table, targets: pa.Table, radius_m: float, count: int
) -> Iterator[Pairs]:
    """Yield query rows, target rows and 3D chord distances for each query's ``count`` nearest targets, with ties."""
    query_coords, target_coords = (
        [table[axis].to_numpy() for axis in "xyz"] for table in (queries, targets)
    )
    for block in _blocks(len(queries), len(targets)):
        chords = np.sqrt(
            sum((a[block, None] - b) ** 2 for a, b in zip(query_coords, target_coords))
        )
        query, target = np.nonzero(
            chords <= _kth_distance_cutoff(chords, count, 1, radius_m)
        )
        yield query + block.start, target, chords[query, target]
