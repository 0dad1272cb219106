"""Brute-force, exact reference geometry on lists of ``(x, y)`` coordinates."""

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

WGS84_RADIUS_M = 6378137.0
ECCENTRICITY_SQUARED = (2 - 1 / 298.257223563) / 298.257223563
NODES, WEIGHTS = np.polynomial.legendre.leggauss(20)


def is_valid_coordinate(x, y):
    return (
        all(type(v) in (int, float) for v in (x, y)) and abs(x) <= 180 and abs(y) <= 89
    )


def is_usable_ring(ring):
    return (
        isinstance(ring, list)
        and len(ring) >= 3
        and all(
            isinstance(v, list) and len(v) > 1 and is_valid_coordinate(*v[:2])
            for v in ring
        )
    )


def get_usable_rings(rings):
    return (
        [
            [(float(v[0]), float(v[1])) for v in ring]
            for ring in rings
            if is_usable_ring(ring)
        ]
        if isinstance(rings, list)
        else []
    )


def exact(points):
    return [(Fraction(x), Fraction(y)) for x, y in points]


def ring_edges(ring):
    return list(pairwise([*ring, ring[0]]))


def bounds(rings):
    xs, ys = zip(*(point for ring in rings for point in ring))
    return min(xs), min(ys), max(xs), max(ys)


def total_bounds(boxes):
    return bounds([[box[:2], box[2:]] for box in boxes])


def box_center(box):
    return (box[0] + box[2]) / 2, (box[1] + box[3]) / 2


def box_ring(box):
    return [(box[0], box[1]), (box[2], box[1]), (box[2], box[3]), (box[0], box[3])]


def boxes_overlap(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def orientation(a, b, c):
    value = cross(a, b, (float(c[0]), float(c[1])))
    if abs(value) < 1e-10:
        value = cross(*exact([a, b, c]))
    return (value > 0) - (value < 0)


def locate_point_in_ring(ring, point):
    """Return 1 if the point is inside the ring (even-odd rule), 0 if on its boundary and -1 if outside."""
    inside, y = False, float(point[1])
    for a, b in ring_edges(ring):
        low, high = (a, b) if a[1] <= b[1] else (b, a)
        if low[1] <= y <= high[1] and low[1] <= point[1] <= high[1]:
            turn = orientation(low, high, point)
            if turn == 0 and min(a[0], b[0]) <= point[0] <= max(a[0], b[0]):
                return 0
            inside ^= turn < 0 and point[1] < high[1]
    return 1 if inside else -1


def covers_point(rings, point):
    return any(locate_point_in_ring(ring, point) >= 0 for ring in rings)


def edge_bounds(a, b):
    return min(a[0], b[0]), min(a[1], b[1]), max(a[0], b[0]), max(a[1], b[1])


def edges_near(rings, box):
    return [
        edge
        for ring in rings
        for edge in ring_edges(ring)
        if boxes_overlap(edge_bounds(*edge), box)
    ]


def boundaries_intersect(rings, other_rings):
    other_edges = edges_near(other_rings, bounds(rings))
    return any(
        boxes_overlap(edge_bounds(a, b), edge_bounds(c, d))
        and orientation(a, b, c) * orientation(a, b, d) <= 0
        and orientation(c, d, a) * orientation(c, d, b) <= 0
        for a, b in (edges_near(rings, bounds(other_rings)) if other_edges else [])
        for c, d in other_edges
    )


def shapes_intersect(rings, other_rings):
    return (
        any(covers_point(other_rings, r[0]) for r in rings)
        or boundaries_intersect(rings, other_rings)
        or any(covers_point(rings, r[0]) for r in other_rings)
    )


def crossing_pairs(segments):
    boxes = np.array([edge_bounds(*segment) for segment in segments], float)
    for i, (a, b) in enumerate(segments):
        overlaps = (boxes[:i, :2] <= boxes[i, 2:]).all(1) & (
            boxes[i, :2] <= boxes[:i, 2:]
        ).all(1)
        for c, d in (segments[j] for j in np.flatnonzero(overlaps)):
            if (
                not {a, b} & {c, d}
                and orientation(a, b, c) * orientation(a, b, d) < 0
                and orientation(c, d, a) * orientation(c, d, b) < 0
            ):
                yield a, b, c, d


def moments(ring):
    """Return the ring's signed area and its two first moments of area."""
    terms = (
        [
            (a[0] * b[1] - b[0] * a[1], a[0] + b[0], a[1] + b[1])
            for a, b in ring_edges(exact(ring))
        ]
        if ring
        else []
    )
    return np.array(
        [
            sum(w for w, _, _ in terms) * 3,
            sum(w * x for w, x, _ in terms),
            sum(w * y for w, _, y in terms),
        ]
    ) / Fraction(6)


def size_and_centroid(ring_moments, box):
    area, x, y = sum(m * ((m[0] > 0) - (m[0] < 0)) for m in ring_moments)
    return float(area), (
        (float(x / area), float(y / area)) if area else box_center(box)
    )


def interpolate_point(a, b, t):
    return a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])


def clip_to_convex(ring, convex_ring):
    """Clip a ring with Sutherland-Hodgman, which preserves winding numbers and therefore area and moments."""
    corners = box_ring(bounds([ring])) if ring else []
    for edge in ring_edges(convex_ring):
        if ring and any(orientation(*edge, corner) < 0 for corner in corners):
            (c, d), clipped = exact(edge), []
            for a, b in ring_edges(exact(ring)):
                cross_a, cross_b = cross(c, d, a), cross(c, d, b)
                clipped += [a] * (cross_a >= 0) + (
                    [interpolate_point(a, b, cross_a / (cross_a - cross_b))]
                    if cross_a * cross_b < 0
                    else []
                )
            ring = clipped
    return ring


def filter_edge_segments(edge, rings, predicate):
    """Split an edge where it intersects the rings and return the maximal segments that satisfy ``predicate``."""
    (a, b), splits = exact(edge), {Fraction(0), Fraction(1)}
    for other_edge in edges_near(rings, edge_bounds(*edge)):
        c, d = exact(other_edge)
        cross_a, cross_b = cross(c, d, a), cross(c, d, b)
        if cross_a * cross_b < 0:
            splits.add(cross_a / (cross_a - cross_b))
        for end in (
            end
            for end in (c, d)
            if cross_a == cross_b == 0 and min(a, b) < end < max(a, b)
        ):
            axis = a[0] == b[0]
            splits.add((end[axis] - a[axis]) / (b[axis] - a[axis]))
    spans = []
    for start, end in sorted([*pairwise(sorted(splits)), *((t, t) for t in splits)]):
        if predicate(interpolate_point(a, b, (start + end) / 2)):
            if spans and spans[-1][1] == start:
                spans[-1][1] = end
            else:
                spans.append([start, end])
    return [
        [tuple(map(float, interpolate_point(a, b, t))) for t in span] for span in spans
    ]


class ClippedShape:
    """The intersection of a shape with a union of convex parts, stored as individual boundary segments."""

    def __init__(self, rings, parts):
        self.rings, self.parts = rings, parts
        self.is_whole = any(
            all(locate_point_in_ring(part, r[0]) > 0 for r in rings)
            and not boundaries_intersect(rings, [part])
            for part in parts
        )
        self.pieces = (
            rings
            if self.is_whole
            else [
                segment
                for ring in rings
                if shapes_intersect([ring], parts)
                for segment in self._outline(ring)
            ]
        )
        self.box = bounds(self.pieces) if self.pieces else None

    def _outline(self, ring):
        def is_on_clip_boundary(point):
            offsets = [Fraction(sign, 10**30) for sign in (-1, 1)]
            return covers_point([ring], point) and not all(
                covers_point(self.parts, (point[0] + dx, point[1] + dy))
                for dx in offsets
                for dy in offsets
            )

        for edge in ring_edges(ring):
            yield from filter_edge_segments(
                edge, self.parts, lambda point: covers_point(self.parts, point)
            )
        for edge in edges_near(self.parts, bounds([ring])):
            yield from filter_edge_segments(
                edge, [ring, *self.parts], is_on_clip_boundary
            )

    def meets(self, rings):
        if self.is_whole:
            return shapes_intersect(self.rings, rings)
        return shapes_intersect(self.pieces, rings) or any(
            covers_point(self.rings, r[0]) and covers_point(self.parts, r[0])
            for r in rings
        )

    def size_and_centroid(self):
        def compute_clipped_moments(ring):
            total = moments([])
            for count in range(1, len(self.parts) + 1):
                for subset in combinations(self.parts, count):
                    clipped = ring
                    for part in subset:
                        clipped = clip_to_convex(clipped, part)
                    total = total - (-1) ** count * moments(clipped)
            return total

        return size_and_centroid(
            [
                moments(ring) if self.is_whole else compute_clipped_moments(ring)
                for ring in self.rings
            ],
            self.box,
        )

    def distances(self, points, projected, srid):
        distances_m = distances(self.pieces, projected, srid)
        return (
            distances_m
            if self.is_whole
            else np.where(
                [covers_point(self.rings, point) for point in points], 0, distances_m
            )
        )


def swept_area(rings, weight):
    """Integrate ``weight(per-ring winding numbers)`` over vertical strips in which no two edges cross."""
    origin = rings[0][0]
    indexed_edges = [
        (i, a, b)
        for i, ring in enumerate(rings)
        for a, b in ring_edges([(x - origin[0], y - origin[1]) for x, y in ring])
    ]
    x_splits = {a[0] for _, a, _ in indexed_edges}
    for a, b, c, d in map(
        exact, crossing_pairs(list({(a, b) for _, a, b in indexed_edges}))
    ):
        x_splits.add(
            float(
                interpolate_point(
                    a, b, cross(c, d, a) / (cross(c, d, a) - cross(c, d, b))
                )[0]
            )
        )
    ring_indices, x1, y1, x2, y2 = np.array(
        [(i, *a, *b) for i, a, b in indexed_edges]
    ).T
    total = 0.0
    for west, east in pairwise(sorted(x_splits)):
        active_edges = np.flatnonzero(
            (np.minimum(x1, x2) <= west) & (east <= np.maximum(x1, x2))
        )
        heights = [
            (y1[k] + ((west + east) / 2 - x1[k]) * (y2[k] - y1[k]) / (x2[k] - x1[k]), k)
            for k in active_edges
        ]
        windings = np.zeros(len(rings), int)
        for (low, k), (high, _) in pairwise(sorted(heights)):
            windings[int(ring_indices[k])] += 1 if x1[k] < x2[k] else -1
            total += weight(windings) * (high - low) * (east - west)
    return float(total)


def zone(x, y):
    return (
        3857
        if y > 84 or y < -80
        else min(60, math.floor((x + 180) / 6) + 1) + (32700 if y < 0 else 32600)
    )


def _isometric_latitude(latitude):
    return np.arcsinh(np.tan(latitude)) - ECCENTRICITY_SQUARED**0.5 * np.arctanh(
        ECCENTRICITY_SQUARED**0.5 * np.sin(latitude)
    )


def project(points, srid):
    """Project to Web Mercator or UTM. UTM is computed as the meridian arc continued to complex latitudes."""
    longitude, latitude = np.radians(np.array(points, float).reshape(-1, 2)).T
    if srid == 3857:
        return WGS84_RADIUS_M * (
            longitude + 1j * np.log(np.tan(np.pi / 4 + latitude / 2))
        )
    target = _isometric_latitude(latitude) + 1j * (
        longitude - np.radians(srid % 100 * 6 - 183)
    )
    angle = np.arctan(np.sinh(target))
    for _ in range(4):
        angle -= (
            (_isometric_latitude(angle) - target)
            * (1 - ECCENTRICITY_SQUARED * np.sin(angle) ** 2)
            * np.cos(angle)
            / (1 - ECCENTRICITY_SQUARED)
        )
    arc = (
        (1 - ECCENTRICITY_SQUARED * np.sin(angle[:, None] * (NODES + 1) / 2) ** 2)
        ** -1.5
        @ WEIGHTS
        * angle
        / 2
        * WGS84_RADIUS_M
        * (1 - ECCENTRICITY_SQUARED)
        * 0.9996
    )
    return 500_000 + arc.imag + 1j * (arc.real + (10_000_000 if srid > 32700 else 0))


def unproject(projected, srid, initial_guess):
    """Invert :func:`project` using Newton's method."""
    guess = np.tile(np.array(initial_guess, float), (len(projected), 1))
    for _ in range(7):
        current = project(guess, srid)
        d_lon, d_lat = (
            (project(guess + step, srid) - current) / 1e-6
            for step in ([1e-6, 0], [0, 1e-6])
        )
        guess += np.stack(
            [
                ((projected - current) / d_lon).real,
                ((projected - current) / d_lat).real,
            ],
            1,
        )
    return [tuple(point) for point in guess.tolist()]


def point_segment_distances(a, b, points):
    direction = b - a
    t = np.clip(
        ((points - a) * np.conj(direction)).real
        / np.maximum(abs(direction) ** 2, 1e-300),
        0,
        1,
    )
    return abs(a - points + t * direction)


def distances(rings, projected, srid):
    """Return the distance in metres from each projected point to a shape, rounded to millimetres."""
    distances_m = np.full(len(projected), np.inf)
    for ring in rings:
        a = project(ring, srid) - projected[:, None]
        b = np.roll(a, -1, 1)
        windings = np.rint(np.angle(b * np.conj(a)).sum(1) / math.tau)
        distances_m = np.minimum(
            distances_m,
            np.where(windings % 2 == 1, 0, point_segment_distances(a, b, 0).min(1)),
        )
    return distances_m.round(3)


def great_circle_distance(point, other_points):
    (x, y), (xs, ys) = (
        np.radians(point),
        np.radians(np.array(other_points, float).reshape(-1, 2)).T,
    )
    haversine = (
        np.sin((ys - y) / 2) ** 2 + np.cos(y) * np.cos(ys) * np.sin((xs - x) / 2) ** 2
    )
    return (
        2
        * 6371008.8
        * np.arctan2(np.sqrt(haversine), np.sqrt(np.maximum(0, 1 - haversine)))
    ).round(3)


def min_vertex_count(ring, tolerance):
    """Return the minimum vertex count (at least four where possible) of a simplification within the tolerance."""
    points = np.array([complex(*point) for point in ring])
    lengths = [{1}] + [set() for _ in ring[1:]]
    for start, end in sorted(combinations(range(len(ring)), 2)):
        if (
            point_segment_distances(points[start], points[end], points[start:end])
            <= tolerance
        ).all():
            lengths[end] = set(
                sorted(lengths[end] | {length + 1 for length in lengths[start]})[:4]
            )
    return min(length for length in lengths[-1] if length >= min(4, len(ring)))


def without_boxes(box, masks):
    """Subtract closed mask boxes from a closed box, returning boxes. A zero-area box gives lines or a point."""
    parts = [box]
    for mask in masks:
        remaining = [part for part in parts if not boxes_overlap(part, mask)]
        for part in (list(part) for part in parts if boxes_overlap(part, mask)):
            for side in range(4):
                if part[side] < mask[side] if side < 2 else part[side] > mask[side]:
                    remaining.append(
                        tuple(
                            mask[side] if i == (side + 2) % 4 else part[i]
                            for i in range(4)
                        )
                    )
                    part[side] = mask[side]
        parts = remaining
    return parts


def box_area(box):
    return (box[2] - box[0]) * (box[3] - box[1])
