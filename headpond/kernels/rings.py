"""Rings stored as flat edge arrays, with the vectorised edge-proximity and ray-casting searches used by overlays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from headpond.kernels.batches import (
    slice_by_size,
    offsets_to_run_ids,
    concat_ranges,
    starts,
)

PAIRS_PER_STEP = 2**18
# Distance at which boundaries are reliably disjoint, relative to their largest coordinate: about 1e-10 degrees.
CLEARANCE_TOLERANCE = 2.0**-40
# Up to this many segments, comparing all pairs of bounding boxes is faster than a hierarchical search.
FEW_SEGMENTS = 256


def cross(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the 2D cross product, which is positive where ``second`` points to the left of ``first``."""
    return first.real * second.imag - first.imag * second.real


class Rings:
    """Rings sorted by ``group``. Edge i belongs to ``ring[i]`` and runs from ``a[i]`` to ``b[i]``."""

    def __init__(self, vertices: np.ndarray, sizes: np.ndarray, group: np.ndarray):
        self.a = vertices
        self.sizes = sizes
        self.group = group
        self.firsts = starts(sizes)[:-1]
        self.ring = offsets_to_run_ids(starts(sizes))
        first_edges = self.firsts[sizes > 0]
        last_edges = (self.firsts + sizes - 1)[sizes > 0]
        self.next = np.arange(len(vertices)) + 1
        self.previous = np.arange(len(vertices)) - 1
        self.next[last_edges], self.previous[first_edges] = first_edges, last_edges
        self.b, self.edge_group = vertices[self.next], group[self.ring]

    def take(self, rings: np.ndarray, group: np.ndarray | None = None) -> Rings:
        """Select rings by index, optionally assigning them to new groups."""
        vertices = self.a[concat_ranges(self.firsts[rings], self.sizes[rings])]
        return Rings(
            vertices, self.sizes[rings], self.group[rings] if group is None else group
        )

    def without_repeats(self) -> Rings:
        """Return the rings with zero-length edges removed."""
        has_length = self.a != self.b
        return Rings(
            self.a[has_length],
            np.bincount(self.ring[has_length], minlength=len(self.sizes)),
            self.group,
        )

    def areas(self) -> np.ndarray:
        """Return each ring's signed area, positive for counter-clockwise rings."""
        origins = self.a[self.firsts[self.ring]]
        return (
            np.bincount(
                self.ring, cross(self.a - origins, self.b - origins), len(self.sizes)
            )
            / 2
        )

    def monotone_chains(self) -> np.ndarray:
        """Return each edge's monotone chain ID. A chain's edges all point into one quadrant, so they cannot cross."""
        deltas = self.b - self.a
        return np.cumsum(
            np.diff(
                4 * self.ring + 2 * (deltas.real > 0) + (deltas.imag > 0), prepend=-1
            )
            != 0
        )

    def _boxes(self, run_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the centre, axis and half-extents of an oriented bounding box for each run of edges.

        Runs must be identical or disjoint. Each box is aligned with its edges' dominant direction, so it stays tight
        along a diagonal shoreline or around spikes.
        """
        run_starts, unique_indices, inverse = np.unique(
            run_starts, return_index=True, return_inverse=True
        )
        sizes = sizes.ravel()[unique_indices]
        edges = concat_ranges(run_starts, sizes)
        offsets = starts(sizes)[:-1]
        origins = self.a[run_starts]
        a, b = (end[edges] - np.repeat(origins, sizes) for end in (self.a, self.b))
        axes = np.exp(
            0.5j
            * np.angle(
                np.add.reduceat((b - a) ** 2, offsets) + b[offsets + sizes - 1] ** 2
            )
        )
        a, b = (end * np.repeat(axes.conj(), sizes) for end in (a, b))
        low, high = (
            ufunc.reduceat(ufunc(a.real, b.real), offsets)
            + 1j * ufunc.reduceat(ufunc(a.imag, b.imag), offsets)
            for ufunc in (np.minimum, np.maximum)
        )
        return np.stack([origins + axes * (low + high) / 2, axes, (high - low) / 2])[
            :, inverse
        ]

    def close_edges(
        self, slack: np.ndarray, is_active: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the pairs of non-adjacent edges in each group that cross or lie within its ``slack`` tolerance.

        Runs of edges are bisected level by level. A pair of runs is pruned as soon as both lie in one monotone chain,
        their bounding boxes are disjoint, or their group is inactive. Takes about n log n steps plus one per pair.
        """
        chain_ids = self.monotone_chains()
        sizes = np.bincount(self.edge_group)
        root_runs = np.stack([starts(sizes)[:-1], sizes])[:, sizes > 0]
        pending = [np.stack([root_runs, root_runs], axis=1)]
        while pending:
            run_starts, sizes = pairs = pending.pop()
            may_intersect = (
                chain_ids[run_starts[0]] != chain_ids[run_starts[1] + sizes[1] - 1]
            ) & is_active(self.edge_group[run_starts[0]])
            if not may_intersect.any():
                continue
            run_starts, sizes = pairs = pairs[..., may_intersect]
            is_close = _boxes_meet(
                *self._boxes(run_starts, sizes), slack[self.edge_group[run_starts[0]]]
            )
            is_leaf = sizes.max(axis=0) == 1
            first, second = edge_pairs = run_starts[:, is_close & is_leaf]
            yield edge_pairs[
                :, (self.next[first] != second) & (self.previous[first] != second)
            ]
            child_pairs = _bisect_run_pairs(*pairs[..., is_close & ~is_leaf])
            pending += np.array_split(
                child_pairs, child_pairs.shape[-1] // PAIRS_PER_STEP + 1, axis=-1
            )

    def edges_east(
        self, points: np.ndarray, group: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Cast a ray east from each point and yield its group's crossings as point, edge and sign (1 up, -1 down)."""
        order = np.lexsort((points.imag, group))
        # Complex numbers sort by their real part first, so one search finds the points in each edge's y-range.
        ranks = np.searchsorted(
            (group + 1j * points.imag)[order], self.edge_group + 1j * self.a.imag
        )
        range_starts = np.minimum(ranks, ranks[self.next])
        counts = abs(ranks[self.next] - ranks)
        for chunk in slice_by_size(counts, PAIRS_PER_STEP):
            point = order[concat_ranges(range_starts[chunk], counts[chunk])]
            edge = chunk.start + offsets_to_run_ids(starts(counts[chunk]))
            a = self.a[edge] - points[point]
            b = self.b[edge] - points[point]
            sign = np.where(b.imag > a.imag, 1, -1)
            is_east = sign * cross(a, b) > 0
            yield point[is_east], edge[is_east], sign[is_east]


def close_segments(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """Yield candidate intersecting pairs among the segments from ``a`` to ``b``.

    Every intersecting pair is included, even if the endpoints were rounded. Takes about n log n steps if the
    segments are ordered along their source boundaries.
    """
    if len(a) <= FEW_SEGMENTS:
        low, high = np.sort([[end.real, end.imag] for end in (a, b)], axis=0)
        may_overlap = (low[:, :, None] <= high[:, None]).all(axis=0)
        yield np.stack(np.nonzero(np.triu(may_overlap & may_overlap.T, 1)))
    else:
        # Treat each segment as a single-edge ring so that no two are adjacent or share a chain.
        segment_rings = Rings(a, np.ones(len(a), int), np.zeros(len(a), int))
        segment_rings.b = b
        yield from segment_rings.close_edges(
            CLEARANCE_TOLERANCE * abs(np.append(a, b)).max(keepdims=True),
            lambda group: group == 0,
        )


def _boxes_meet(
    middles: np.ndarray, axes: np.ndarray, halves: np.ndarray, slack: np.ndarray
) -> np.ndarray:
    """Return whether each pair of oriented boxes overlaps within ``slack``, using the separating axis test."""
    offsets = (middles[1] - middles[0]) * axes.conj()
    rotation = axes[1] * axes[0].conj()
    other_halves = halves[::-1]
    axial_gap = (
        abs(offsets.real)
        - halves.real
        - abs(rotation.real) * other_halves.real
        - abs(rotation.imag) * other_halves.imag
    )
    normal_gap = (
        abs(offsets.imag)
        - halves.imag
        - abs(rotation.imag) * other_halves.real
        - abs(rotation.real) * other_halves.imag
    )
    return np.maximum(axial_gap, normal_gap).max(axis=0) <= slack


def _bisect_run_pairs(run_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bisect both runs of each pair and return the distinct pairs of halves."""
    is_second = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])[:, None]
    run_starts = run_starts[..., None]
    sizes = sizes[..., None]
    run_starts, sizes = child_pairs = np.stack(
        [run_starts + is_second * (sizes // 2), (sizes + is_second) // 2]
    )
    return child_pairs[..., (run_starts[0] <= run_starts[1]) & (sizes.min(axis=0) > 0)]
