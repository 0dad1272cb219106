"""Batched polygon union and clipping over many groups of rings (Weiler and Atherton, 1977).

Each intersection is inserted as a vertex in both rings. Segments between intersections that have the result area on
exactly one side are boundary segments, and these are linked at the intersections into closed loops. A ring without
intersections is a single segment, so simple rings and their islands are the trivial case.

Floating-point arithmetic is reliable as long as boundaries either cross cleanly or are well separated. A group in
which they touch or nearly touch is flagged in ``is_doubtful`` and falls back to exact arithmetic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from headpond.kernels.batches import ShapeBatch, starts
from headpond.kernels.rings import CLEARANCE_TOLERANCE, Rings, cross

# An area this small relative to the sum of its absolute terms may be entirely rounding error.
CANCELLATION_TOLERANCE = 1e-7


def _spatial_sort_order(rings: Rings) -> np.ndarray:
    """Return indices that sort the rings so that consecutive rings in each group are spatially close."""
    first_vertices = rings.a[rings.firsts]
    counts = np.bincount(rings.group)
    rank = (
        np.argsort(np.lexsort((first_vertices.imag, first_vertices.real, rings.group)))
        - starts(counts)[rings.group]
    )
    strip = (rank / np.sqrt(counts[rings.group])).astype(int)
    return np.lexsort(
        (
            rank,
            np.where(strip % 2, -first_vertices.imag, first_vertices.imag),
            strip,
            rings.group,
        )
    )


def _find_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest index in each element's permutation cycle and the distance to it, using pointer jumping."""
    roots = np.arange(len(successors))
    steps = np.zeros(len(successors), int)
    stride = 1
    while (is_less := roots[successors] < roots).any():
        roots = np.where(is_less, roots[successors], roots)
        steps = np.where(is_less, steps[successors] + stride, steps)
        successors = successors[successors]
        stride = 2 * stride
    return roots, steps


def _assign_shells(loops: Rings) -> np.ndarray:
    """Map each shell to its own index and each hole to the index of its smallest enclosing shell."""
    areas = loops.areas()
    shells = np.arange(len(loops.sizes))
    if len(holes := np.flatnonzero(areas < 0)):
        rays = loops.edges_east(
            ((loops.a + loops.b) / 2)[loops.firsts[holes]], loops.group[holes]
        )
        ray_hits = np.concatenate(
            [holes[point] * len(shells) + loops.ring[edge] for point, edge, _ in rays]
        )
        pairs, hit_counts = np.unique(ray_hits, return_counts=True)
        hole, enclosing = np.divmod(
            pairs[(hit_counts % 2 == 1) & (areas[pairs % len(shells)] > 0)], len(shells)
        )
        area_order = np.argsort(areas[enclosing], kind="stable")
        hole, smallest = np.unique(hole[area_order], return_index=True)
        shells[hole] = enclosing[area_order][smallest]
    return shells


class Tracing:
    """The union of the regions in each of ``count`` groups, clipped to the union of the group's masks, if any.

    Rings with the same ``region`` id are combined by the even-odd rule, and ``is_mask`` flags the rings that belong
    to masks. Rings must not contain zero-length edges.
    """

    def __init__(
        self, rings: Rings, region: np.ndarray, is_mask: np.ndarray, count: int
    ):
        self.is_doubtful = np.bincount(rings.group, rings.sizes < 3, count) > 0
        selected = np.flatnonzero(~self.is_doubtful[rings.group])
        selected = selected[_spatial_sort_order(rings.take(selected))]
        rings = rings.take(selected)
        self._is_mask = is_mask[selected]
        self._slack = np.zeros(count)
        np.maximum.at(self._slack, rings.edge_group, CLEARANCE_TOLERANCE * abs(rings.a))
        # Zobrist hashing: a set of regions is the XOR of their random labels, with separate words for shapes and masks.
        region_indices = np.unique(region[selected], return_inverse=True)[1]
        labels = np.random.default_rng(0).integers(1, 2**63, len(selected))[
            region_indices
        ]
        self._labels = np.stack([labels * ~self._is_mask, labels * self._is_mask])
        self._insert_crossings(rings)
        self._find_sides()

    def _crossings(self, rings: Rings) -> tuple[np.ndarray, np.ndarray]:
        """Return edge pairs that cross cleanly and the fraction along each. Any other contact sets ``is_doubtful``."""
        deltas = rings.b - rings.a
        turns = deltas[rings.next] * deltas.conj()
        max_lengths = np.maximum(abs(deltas), abs(deltas[rings.next]))
        is_spike = (turns.real < 0) & (
            abs(turns.imag) <= self._slack[rings.edge_group] * max_lengths
        )
        self.is_doubtful[rings.edge_group[is_spike]] = True
        crossings = [(np.empty((2, 0), int), np.empty((2, 0)))]
        for edges in rings.close_edges(
            self._slack, lambda group: ~self.is_doubtful[group]
        ):
            group, others = rings.edge_group[edges[0]], edges[::-1]
            side_a, side_b = (
                cross(deltas[others], end[edges] - rings.a[others])
                for end in (rings.a, rings.b)
            )
            is_proper = (side_a * side_b < 0) & (
                np.minimum(abs(side_a), abs(side_b))
                > self._slack[group] * abs(deltas[others])
            )
            self.is_doubtful[group[~is_proper.all(axis=0)]] = True
            is_valid = ~self.is_doubtful[group]
            crossings.append(
                (
                    edges[:, is_valid],
                    side_a[:, is_valid] / (side_a - side_b)[:, is_valid],
                )
            )
        return tuple(np.concatenate(parts, axis=1) for parts in zip(*crossings))

    def _insert_crossings(self, rings: Rings) -> None:
        """Insert each intersection as two vertices linked by ``_twin``. ``_turn`` is 1 if the twin edge points left."""
        edges, fractions = self._crossings(rings)
        a = rings.a[edges]
        deltas = (rings.b - rings.a)[edges]
        points = np.where(abs(deltas[0]) <= abs(deltas[1]), *(a + fractions * deltas))
        for start, delta in zip(a, deltas):
            # Snap intersections exactly onto horizontal and vertical edges.
            points = np.where(delta.real, points.real, start.real) + 1j * np.where(
                delta.imag, points.imag, start.imag
            )
        order = np.lexsort((fractions.ravel(), edges.ravel()))
        indices = edges + 1 + np.argsort(order).reshape(edges.shape)
        vertices = np.insert(
            rings.a, edges.ravel()[order] + 1, np.tile(points, 2)[order]
        )
        added_counts = np.bincount(
            rings.ring[edges.ravel()], minlength=len(rings.sizes)
        )
        self._cut = noded = Rings(vertices, rings.sizes + added_counts, rings.group)
        self._twin, self._turn = np.arange(len(vertices)), np.zeros(len(vertices), int)
        self._twin[indices], self._turn[indices] = indices[::-1], np.sign(
            cross(deltas, deltas[::-1])
        )
        group = noded.edge_group[indices]
        self.is_doubtful[
            group[abs(noded.b[indices] - noded.a[indices]) <= self._slack[group]]
        ] = True

    def _find_sides(self) -> None:
        """Classify both sides of each edge: cast a ray from each ring's easternmost vertex, then walk the ring."""
        noded, is_shape = self._cut, ~self._is_mask
        seeds = np.zeros(len(noded.sizes), int)
        easternmost = np.flatnonzero(
            noded.a == np.maximum.reduceat(noded.a, noded.firsts)[noded.ring]
        )
        seeds[noded.ring[easternmost]] = easternmost
        turns_right = np.angle(
            noded.a[seeds] - noded.a[noded.previous[seeds]]
        ) < np.angle(noded.a[seeds] - noded.b[seeds])
        region_hashes = self._labels * turns_right
        windings = -1 * (is_shape & turns_right)
        for ring, edge, direction in noded.edges_east(noded.a[seeds], noded.group):
            for word, labels in zip(region_hashes, self._labels):
                np.bitwise_xor.at(word, ring, labels[noded.ring[edge]])
            np.add.at(windings, ring, direction * is_shape[noded.ring[edge]])
        crossed_rings = noded.ring[self._twin]
        prefix_xor = np.bitwise_xor.accumulate(
            self._labels[:, crossed_rings] * abs(self._turn), axis=1
        )
        prefix_winding = np.cumsum(-self._turn * is_shape[crossed_rings])
        right_hashes = (
            prefix_xor ^ (region_hashes ^ prefix_xor[:, seeds])[:, noded.ring]
        )
        in_shape, in_mask = (
            np.stack([right_hashes ^ self._labels[:, noded.ring], right_hashes], axis=1)
            != 0
        )
        in_mask |= (np.bincount(noded.group, self._is_mask) == 0)[noded.edge_group]
        winding = prefix_winding + (windings - prefix_winding[seeds])[noded.ring]
        self._weight = (winding + is_shape[noded.ring]) * in_mask[
            0
        ] - winding * in_mask[1]
        self._heading = np.subtract(*(in_shape & in_mask), dtype=int)

    def _ways_on(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each boundary edge's end vertex and its left, straight and right successors (-1 if absent)."""
        noded, heading = self._cut, self._heading[edges]
        ends = np.where(heading > 0, noded.next[edges], edges)
        vertices = np.stack([self._twin[ends], ends, self._twin[ends]])
        headings = np.stack(
            [heading * self._turn[ends], heading, -heading * self._turn[ends]]
        )
        outgoing = np.where(headings > 0, vertices, noded.previous[vertices])
        return ends, np.where(headings * self._heading[outgoing] > 0, outgoing, -1)

    def _loops(self) -> Rings:
        """Link the boundary edges into simple loops with the interior on their left."""
        noded = self._cut
        edges = np.flatnonzero(self._heading)
        ends, outgoing = self._ways_on(edges)
        successors = np.take_along_axis(
            outgoing, (outgoing >= 0).argmax(axis=0)[None], 0
        )[0]
        # Rounding error can misorder the intersections of nearly parallel edges, leaving an edge unreachable.
        self.is_doubtful[
            noded.edge_group[edges[~np.isin(edges, successors, kind="table")]]
        ] = True
        is_valid = ~self.is_doubtful[noded.edge_group[edges]]
        index = np.full(len(noded.a) + 1, -1)
        index[edges[is_valid]] = np.arange(is_valid.sum())
        ends, successors, (left, straight, right) = (
            ends[is_valid],
            index[successors[is_valid]],
            index[outgoing[:, is_valid]],
        )
        loop_ids, steps = _find_cycles(successors)
        # Split a loop that visits an intersection twice into a shell and a hole that touch at that point.
        if (
            self_touches := (left >= 0)
            & (right >= 0)
            & (loop_ids[left] == loop_ids[right])
        ).any():
            loop_ids, steps = _find_cycles(np.where(self_touches, right, successors))
        corners = np.flatnonzero((successors != straight) | (self._turn[ends] == 0))
        corners = corners[
            np.argsort((loop_ids * len(loop_ids) - steps)[corners], kind="stable")
        ]
        loops, sizes = np.unique(loop_ids[corners], return_counts=True)
        return Rings(noded.a[ends[corners]], sizes, noded.edge_group[ends[loops]])

    def polygons(self) -> pa.Array:
        """Return each group's valid polygons (counter-clockwise shell, clockwise holes), or none if ``is_doubtful``."""
        loops = self._loops()
        shells = _assign_shells(loops)
        sorted_loops = loops.take(
            np.lexsort((shells != np.arange(len(shells)), shells))
        )
        shells, sizes = np.unique(shells, return_counts=True)
        group_offsets = np.searchsorted(
            loops.group[shells], np.arange(len(self.is_doubtful) + 1)
        )
        polygons = ShapeBatch(sorted_loops.a, starts(sorted_loops.sizes), starts(sizes))
        return pa.ListArray.from_arrays(group_offsets, polygons.to_arrow())

    def masses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the clipped area and centroid for groups of one ring and its masks. Oppositely wound lobes cancel."""
        edges = np.flatnonzero(self._weight)
        count = len(self.is_doubtful)
        group = self._cut.edge_group[edges]
        origins = np.zeros(count, complex)
        origins[group] = self._cut.a[edges]
        a = self._cut.a[edges] - origins[group]
        b = self._cut.b[edges] - origins[group]
        terms = self._weight[edges] * cross(a, b) / 2
        moments = terms * (a + b) / 3
        areas, abs_sums, x, y = (
            np.bincount(group, w, count)
            for w in (terms, abs(terms), moments.real, moments.imag)
        )
        self.is_doubtful |= abs(areas) < CANCELLATION_TOLERANCE * abs_sums
        return abs(areas), origins + (x + 1j * y) / np.where(areas, areas, 1)
