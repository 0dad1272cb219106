"""Exact polygon overlay for small sets of rings: the only geometric operation that SQL cannot express.

Spark finds, trims and batches the rings; these helpers process one small batch at a time. They use integer
arithmetic on a grid far finer than double precision, so shared edges and touching vertices are resolved exactly.
A *region* is a list of loops filled by the even-odd rule, and a *polygon* is a shell followed by its holes.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from headpond.kernels.rings import close_segments

Point = tuple[float, float]
Loop = list[Point]
Segment = tuple[Point, Point]

_GRID_SCALE = 2**128
_SLIVER_THRESHOLD = _GRID_SCALE**2 >> 100


class OverlayEdge(NamedTuple):
    """A noded boundary segment (no other edge crosses it), with each region's winding number on either side."""

    left: tuple[int, ...]
    right: tuple[int, ...]
    regions: frozenset[int]


def _turn(a: Point, b: Point, c: Point) -> int:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _loop_segments(loop: Loop) -> list[Segment]:
    return [(a, b) for a, b in pairwise(loop + loop[:1]) if a != b] or [
        (loop[0], loop[0])
    ]


def _double_area(loop: Loop) -> int:
    return sum(_turn(loop[0], a, b) for a, b in pairwise(loop))


def _snap_to_grid(loop: Loop) -> Loop:
    return [(int(x * _GRID_SCALE), int(y * _GRID_SCALE)) for x, y in loop]


def _from_grid(loop: Loop) -> Loop:
    return list(dict.fromkeys((x / _GRID_SCALE, y / _GRID_SCALE) for x, y in loop))


def _find_split_points(edges: list[Segment]) -> dict[Segment, set[Point]]:
    """Map each edge to its endpoints and its intersections with other edges. Edges must be distinct."""
    split_points = {edge: set(edge) for edge in edges}
    for pairs in close_segments(*np.array(edges, float).reshape(-1, 4).view(complex).T):
        for first, second in pairs.T.tolist():
            (c, d), (a, b) = sorted((edges[first], edges[second]))
            if d <= a:
                continue
            side_a, side_b = _turn(c, d, a), _turn(c, d, b)
            if (side_a > 0 and side_b > 0) or (side_a < 0 and side_b < 0):
                continue
            side_c, side_d = _turn(a, b, c), _turn(a, b, d)
            if side_a and side_b and side_c * side_d < 0:
                intersection = tuple(
                    (side_a * end - side_b * start) // (side_a - side_b)
                    for start, end in zip(a, b)
                )
                split_points[a, b].add(intersection)
                split_points[c, d].add(intersection)
            for side, point, start, end in (
                (side_a, a, c, d),
                (side_b, b, c, d),
                (side_d, d, a, b),
            ):
                if side == 0 and start < point < end:
                    split_points[start, end].add(point)
    return split_points


def _passes_below(segment: Segment, doubled_point: Point) -> bool:
    """Return whether a west-to-east segment passes below a point whose coordinates are given doubled."""
    (x1, y1), (x2, y2) = segment
    return (
        2 * x1 <= doubled_point[0] < 2 * x2
        and _turn((2 * x1, 2 * y1), (2 * x2, 2 * y2), doubled_point) > 0
    )


def _overlay(regions: Sequence[list[Loop]]) -> dict[Segment, OverlayEdge]:
    """Split all boundaries at their intersections. Each edge runs from its smaller to its larger endpoint."""
    input_edges = [
        (region_id, edge)
        for region_id, loops in enumerate(regions)
        for loop in loops
        for edge in _loop_segments(loop)
    ]
    split_points = _find_split_points(
        list(dict.fromkeys((min(edge), max(edge)) for _, edge in input_edges))
    )
    winding_deltas, traversal = defaultdict(dict), []
    for region_id, (a, b) in input_edges:
        for p, q in list(
            pairwise(sorted(split_points[min(a, b), max(a, b)], reverse=a > b))
        ) or [(a, a)]:
            deltas = winding_deltas[min(p, q), max(p, q)]
            deltas[region_id] = deltas.get(region_id, 0) + (p < q) - (q < p)
            traversal.append((p, q))
    degree = Counter(point for segment in winding_deltas for point in segment)
    segments = list(winding_deltas)
    west, east = (
        np.array([(float(p[0]), float(q[0])) for p, q in segments]).reshape(-1, 2).T
    )
    edges, previous = {}, None
    for p, q in traversal:
        segment = min(p, q), max(p, q)
        if segment not in edges:
            if previous and previous[1] == p and previous[0] != p and degree[p] == 2:
                # No other edge meets this vertex, so reuse the previous edge's winding numbers.
                left, right, _ = edges[min(previous), max(previous)]
                if (previous[0] < p) != (p < q):
                    left, right = right, left
            else:
                doubled_midpoint = p[0] + q[0], p[1] + q[1]
                spanning = np.flatnonzero(
                    (west <= doubled_midpoint[0] / 2)
                    & (doubled_midpoint[0] / 2 <= east)
                ).tolist()
                deltas_below = [
                    winding_deltas[segments[i]]
                    for i in spanning
                    if _passes_below(segments[i], doubled_midpoint)
                ]
                right = tuple(
                    sum(deltas.get(region_id, 0) for deltas in deltas_below)
                    for region_id in range(len(regions))
                )
                left = tuple(
                    winding + winding_deltas[segment].get(region_id, 0)
                    for region_id, winding in enumerate(right)
                )
            edges[segment] = OverlayEdge(
                left, right, frozenset(winding_deltas[segment])
            )
        previous = p, q
    return edges


def _loops(adjacency: dict[Point, list[Point]]) -> Iterator[Loop]:
    """Trace directed edges into simple loops, taking the sharpest left turn where a vertex has several out-edges."""

    def heading(a: Point, b: Point) -> float:
        return math.atan2(b[1] - a[1], b[0] - a[0])

    for start in sorted(adjacency):
        path, path_indices, previous = [start], {start: 0}, start
        while adjacency.get(current := path[-1]):
            if len(adjacency[current]) > 1:
                adjacency[current].sort(
                    key=lambda target: (
                        heading(current, target) - heading(current, previous)
                    )
                    % math.tau
                )
            next_vertex, previous = adjacency[current].pop(), current
            idx = path_indices.get(next_vertex, len(path))
            if idx < len(path) and path[idx] == next_vertex:
                yield path[idx:]
                del path[idx + 1 :]
            else:
                path_indices[next_vertex] = len(path)
                path.append(next_vertex)


def _build_polygons(
    edges: dict[Segment, OverlayEdge], is_inside: Callable[[tuple[int, ...]], bool]
) -> list[list[Loop]]:
    """Build polygons where the winding numbers satisfy ``is_inside``: shells counter-clockwise, holes clockwise."""
    adjacency = defaultdict(list)
    for (p, q), edge in edges.items():
        inside_on_left = is_inside(edge.left)
        if inside_on_left != is_inside(edge.right):
            adjacency[p if inside_on_left else q].append(q if inside_on_left else p)
    loops = sorted((_double_area(loop), loop) for loop in _loops(adjacency))
    polygons = [[loop] for double_area, loop in loops if double_area > 0]
    for hole in (loop for double_area, loop in loops if double_area < 0):
        doubled_midpoint = hole[0][0] + hole[1][0], hole[0][1] + hole[1][1]
        for polygon in polygons:
            if (
                sum(
                    _passes_below((min(segment), max(segment)), doubled_midpoint)
                    for segment in _loop_segments(polygon[0])
                )
                % 2
            ):
                polygon.append(hole)
                break
    return polygons


def _in_others(windings: tuple[int, ...]) -> bool:
    return any(winding % 2 for winding in windings[1:])


def _in_first_and_others(windings: tuple[int, ...]) -> bool:
    return windings[0] % 2 == 1 and _in_others(windings)


def _split_at_holes(polygon: list[Loop]) -> Iterator[Loop]:
    """Split a polygon through its holes, because a shape's rings cannot represent holes."""
    if len(polygon) == 1:
        yield polygon[0]
        return
    split_x = (min(polygon[1])[0] + max(polygon[1])[0]) // 2
    extent = 1024 * _GRID_SCALE
    edges = _overlay(
        [
            [
                [
                    (-extent, -extent),
                    (split_x, -extent),
                    (split_x, extent),
                    (-extent, extent),
                ]
            ],
            polygon,
        ]
    )
    for is_west in (0, 1):
        for half in _build_polygons(
            edges, lambda windings: windings[0] == is_west and _in_others(windings)
        ):
            yield from _split_at_holes(half)


def _drop_collinear_splits(loop: Loop, vertices: set[Point]) -> Loop:
    """Remove the collinear split points that interior edges added to a loop."""
    triples = zip(loop[-1:] + loop, loop, loop[1:] + loop[:1])
    return [
        b
        for a, b, c in triples
        if b in vertices or abs(_turn(a, b, c)) > _SLIVER_THRESHOLD
    ] or loop


def _find_boundary_contacts(edges: dict[Segment, OverlayEdge]) -> list[Loop]:
    """Return the lines and points where the first region intersects the others, excluding any shared area."""
    lines = []
    covered_points = set()
    on_first = set()
    on_others = set()
    for segment, (left, right, regions) in edges.items():
        if 0 in regions:
            on_first.update(segment)
        if regions != {0}:
            on_others.update(segment)
        if _in_first_and_others(left) or _in_first_and_others(right):
            covered_points.update(segment)
        elif 0 in regions and (len(regions) > 1 or _in_others(left)):
            covered_points.update(segment)
            lines.append(list(segment))
    return lines + [[point] for point in sorted(on_first & on_others - covered_points)]


def intersect(
    shape: list[Loop], mask: list[Loop]
) -> tuple[list[Loop], tuple[float, float | None, float | None]]:
    """Intersect each ring of ``shape`` with the union of the ``mask`` rings. Return the rings, area and centroid."""
    masks = [[_snap_to_grid(ring)] for ring in mask]
    rings = []
    double_area = 0
    moment_x = 0
    moment_y = 0
    for ring in shape:
        regions = [[_snap_to_grid(ring)], *masks]
        edges, vertices = _overlay(regions), {
            vertex for [loop] in regions for vertex in loop
        }
        for polygon in _build_polygons(edges, _in_first_and_others):
            rings.extend(
                _drop_collinear_splits(loop, vertices)
                for loop in _split_at_holes(polygon)
            )
        rings.extend(_find_boundary_contacts(edges))
        # Weight by winding number so that oppositely oriented lobes cancel, as they do in the unclipped ring.
        terms = [
            (weight * _turn((0, 0), p, q), p[0] + q[0], p[1] + q[1])
            for (p, q), (left, right, _) in edges.items()
            if (weight := left[0] * _in_others(left) - right[0] * _in_others(right))
        ]
        signed_double_area = sum(term for term, _, _ in terms)
        sign = (signed_double_area > _SLIVER_THRESHOLD) - (
            signed_double_area < -_SLIVER_THRESHOLD
        )
        double_area += sign * signed_double_area
        moment_x += sign * sum(term * x for term, x, _ in terms)
        moment_y += sign * sum(term * y for term, _, y in terms)
    centroid = (
        (
            moment_x / (3 * double_area * _GRID_SCALE),
            moment_y / (3 * double_area * _GRID_SCALE),
        )
        if double_area
        else (None, None)
    )
    return [_from_grid(ring) for ring in rings], (
        double_area / (2 * _GRID_SCALE**2),
        *centroid,
    )


def union_regions(
    regions: list[list[Loop]], window: Loop | None = None
) -> list[list[Loop]]:
    """Return the union of the regions as polygons, clipped to ``window`` if one is given."""
    if len(regions) > 4:
        # Union each half first to discard interior edges before they are intersected with each other.
        regions, mid = sorted(regions), len(regions) // 2
        regions = [
            [loop for polygon in union_regions(half) for loop in polygon]
            for half in (regions[:mid], regions[mid:])
        ]
    edges = _overlay(
        [
            [_snap_to_grid(loop) for loop in loops]
            for loops in ([window] if window else [], *regions)
        ]
    )
    polygons = _build_polygons(edges, _in_first_and_others if window else _in_others)
    rounded = ([_from_grid(loop) for loop in polygon] for polygon in polygons)
    return [
        [loop for loop in polygon if len(loop) >= 3]
        for polygon in rounded
        if len(polygon[0]) >= 3
    ]
