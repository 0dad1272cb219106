"""Planar geometry as Spark SQL expressions.

A *shape* is a column of ``SHAPE_TYPE``: an array of implicitly closed rings of vertices. It covers the
boundary and the interior (by the even-odd rule) of each ring, so holes are treated as filled. Clipping can
produce degenerate rings of one or two vertices, which represent points and lines.

*Edge rings* are a shape's edges, precomputed by :func:`to_edges` for repeated spatial predicate checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from headpond.functions.sql import double, let

RING_TYPE = "array<struct<x: double, y: double>>"
SHAPE_TYPE = f"array<{RING_TYPE}>"
POLYGONS_TYPE = f"array<{SHAPE_TYPE}>"
BOUNDS_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
BBOX_CENTER_EXPRS = ("(xmin + xmax) / 2", "(ymin + ymax) / 2")
TOTAL_BOUNDS_EXPRS = (
    "min(xmin) AS xmin",
    "min(ymin) AS ymin",
    "max(xmax) AS xmax",
    "max(ymax) AS ymax",
)
MAX_LONGITUDE = 180
MAX_LATITUDE = 89
DEGREE_DECIMALS = 7
# Branching factor of the bounding box hierarchy: the number of chunks a run of edges is split into per level.
RUNS_PER_BOX = 4


def is_valid_lon_lat(x: str, y: str) -> str:
    """Check whether a longitude and latitude are in range. False for null and NaN."""
    return (
        f"coalesce(abs({x}) <= {MAX_LONGITUDE}D AND abs({y}) <= {MAX_LATITUDE}D, false)"
    )


def round_degrees(*columns: str) -> list[str]:
    """Round coordinate columns to about a centimetre, preserving their names."""
    return [f"round({column}, {DEGREE_DECIMALS}) AS {column}" for column in columns]


def is_usable_ring(raw_ring: str) -> str:
    """Check whether a ring of ``[x, y, ...]`` lists has at least three vertices, all in range."""
    return (
        f"coalesce(size({raw_ring}) >= 3"
        f" AND forall({raw_ring}, pair -> {is_valid_lon_lat('get(pair, 0)', 'get(pair, 1)')}), false)"
    )


def has_usable_ring(raw_rings: str) -> str:
    """Check whether a source geometry has a usable ring."""
    return f"coalesce(exists({raw_rings}, listed -> {is_usable_ring('listed')}), false)"


def to_ring(raw_ring: str) -> str:
    """Convert a ring of ``[x, y, ...]`` lists to a ring of vertex structs."""
    return f"transform({raw_ring}, pair -> named_struct('x', get(pair, 0), 'y', get(pair, 1)))"


def to_shape(raw_rings: str) -> str:
    """Convert a source geometry to a shape, dropping unusable rings."""
    return f"transform(filter({raw_rings}, listed -> {is_usable_ring('listed')}), listed -> {to_ring('listed')})"


def to_coordinate_lists(shape: str) -> str:
    """Convert a shape to the source format so it can be read back as input. Pad points and lines to three vertices."""
    padded = "ring || array_repeat(ring[0], 3 - size(ring))"
    return f"transform({shape}, ring -> transform({padded}, vertex -> array(vertex.x, vertex.y)))"


def bbox_to_ring(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Convert a bounding box to a ring, counter-clockwise from its south-west corner."""
    corners = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)]
    return (
        "array("
        + ", ".join(f"named_struct('x', {x}, 'y', {y})" for x, y in corners)
        + ")"
    )


def bounds(vertices: str) -> dict[str, str]:
    """Return the bounding box expressions for an array of vertices, keyed by column name."""
    return {
        "xmin": f"array_min({vertices}.x)",
        "ymin": f"array_min({vertices}.y)",
        "xmax": f"array_max({vertices}.x)",
        "ymax": f"array_max({vertices}.y)",
    }


def expand_bounds(margin: str) -> list[str]:
    """Expand the row's bounding box by a margin on every side."""
    return [
        f"{bound} {'-' if bound.endswith('min') else '+'} {margin} AS {bound}"
        for bound in BOUNDS_COLUMNS
    ]


def overlaps_bbox(bbox: Sequence[float], margin: float = 0, prefix: str = "") -> str:
    """Check whether the row's bounds overlap ``bbox`` expanded by a margin. Supports Parquet predicate pushdown."""
    west, south, east, north = (
        double(bound + sign * margin) for bound, sign in zip(bbox, (-1, -1, 1, 1))
    )
    return f"{prefix}xmin <= {east} AND {prefix}xmax >= {west} AND {prefix}ymin <= {north} AND {prefix}ymax >= {south}"


def vertex_count(shape: str) -> str:
    return f"aggregate({shape}, 0, (total, ring) -> total + size(ring))"


def is_unclosed(ring: str) -> str:
    return f"{ring}[0] != element_at({ring}, -1)"


def has_consecutive_duplicates(ring: str) -> str:
    """Check whether a ring has consecutive duplicate vertices."""
    return f"size(filter({ring}, (vertex, i) -> vertex = get({ring}, i + 1))) > 0"


def without_repeats(ring: str) -> str:
    """Remove consecutive duplicate vertices from a ring, including the closing vertex."""
    return f"filter({ring}, (vertex, i) -> vertex != {ring}[(i + 1) % size({ring})])"


def next_vertices(ring: str) -> str:
    """Return the successor of each vertex in a ring, wrapping around at the end."""
    return f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"


def to_edges(shape: str) -> str:
    """Convert a shape to rings of edges, each with start ``x, y``, end ``x2, y2`` and y range ``south, north``."""
    edge = """named_struct('x', a.x, 'y', a.y, 'x2', b.x, 'y2', b.y,
                           'south', least(a.y, b.y), 'north', greatest(a.y, b.y))"""
    return f"transform({shape}, ring -> zip_with(ring, {next_vertices('ring')}, (a, b) -> {edge}))"


def trim_to_strip(shape: str, axis: str, low: str, high: str) -> str:
    """Prune rings and vertices that do not affect a shape's coverage between ``low`` and ``high`` on an axis.

    Consecutive vertices on the same side of the strip can be replaced by the chord between the first and last.
    """
    prev_coord = f"get(ring, i - 1).{axis}"
    next_coord = f"get(ring, i + 1).{axis}"
    overlapping_rings = f"filter({shape}, ring -> array_max(ring.{axis}) >= {low} AND array_min(ring.{axis}) <= {high})"
    return f"""transform({overlapping_rings}, ring -> filter(ring, (vertex, i) -> CASE
        WHEN vertex.{axis} < {low} THEN coalesce({prev_coord} >= {low} OR {next_coord} >= {low}, true)
        WHEN vertex.{axis} > {high} THEN coalesce({prev_coord} <= {high} OR {next_coord} <= {high}, true)
        ELSE true END))"""


def trim_to_box(shape: str, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Prune vertices while preserving the shape's coverage within a bounding box."""
    return trim_to_strip(trim_to_strip(shape, "x", xmin, xmax), "y", ymin, ymax)


def from_edges(edge_rings: str) -> str:
    return f"transform({edge_rings}, edges -> transform(edges, e -> named_struct('x', e.x, 'y', e.y)))"


def orientation(x1: str, y1: str, x2: str, y2: str, x: str, y: str) -> str:
    """Return a cross product: positive if ``x, y`` is left of the directed line, negative if right, 0 if collinear."""
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def straddle_sign(
    line: tuple[str, str, str, str], segment: tuple[str, str, str, str]
) -> str:
    """Return -1 if the endpoints of ``segment`` lie on opposite sides of ``line``, 0 if either lies on it, else 1."""
    return f"signum({orientation(*line, *segment[:2])}) * signum({orientation(*line, *segment[2:])})"


def covers_point(edge_rings: str, x: str, y: str) -> str:
    """Check whether any edge ring covers a point, using a ray-casting point-in-polygon test.

    In each ring's state, mask 1 is the parity of crossings east of the point, and mask 2 flags a point on an edge.
    """
    return f"""exists({edge_rings}, edges -> 0 != aggregate(
        filter(edges, e -> e.south <= {y} AND {y} <= e.north), 0,
        (state, e) -> CASE signum({orientation('e.x', 'e.y', 'e.x2', 'e.y2', x, y)})
            WHEN 0D THEN if(least(e.x, e.x2) <= {x} AND {x} <= greatest(e.x, e.x2), state | 2, state)
            WHEN signum(e.y2 - e.y) THEN if({y} < e.north, state ^ 1, state)
            ELSE state END))"""


def _edges_in_box(edges: str, west: str, south: str, east: str, north: str) -> str:
    return f"""filter({edges}, e -> least(e.x, e.x2) <= {east} AND {west} <= greatest(e.x, e.x2)
                                AND e.south <= {north} AND {south} <= e.north)"""


def edge_candidates(edges: str, other_edges: str) -> str:
    """Split ``edges`` into small chunks and pair each with the ``other_edges`` that overlap its bounding box.

    Chunks are split level by level, and each keeps only the overlapping candidates from its parent. Two adjacent
    boundaries of n edges therefore cost about O(n log n) rather than O(n^2).
    """
    bbox = """named_struct('west', array_min(run.x || run.x2), 'south', array_min(run.south),
                          'east', array_max(run.x || run.x2), 'north', array_max(run.north))"""
    overlapping_edges = let(
        "box",
        bbox,
        _edges_in_box("node.other", "box.west", "box.south", "box.east", "box.north"),
    )
    chunk_size = f"int(ceil(size(node.own) / {RUNS_PER_BOX}))"
    chunks = f"transform(sequence(1, size(node.own), {chunk_size}), at -> slice(node.own, at, {chunk_size}))"
    children = f"flatten(transform(nodes, node -> transform({chunks}, run -> struct(run AS own, {overlapping_edges} AS other))))"
    levels = f"array_repeat(0, int(log({RUNS_PER_BOX}, 1 + least(size({edges}), size({other_edges})))) - 1)"
    return f"""aggregate({levels}, array(struct({edges} AS own, {other_edges} AS other)),
        (nodes, level) -> filter({children}, child -> size(child.other) > 0))"""


def _edges_intersect(edge_rings: str, shape: str) -> str:
    """Check whether any edge crosses or touches an edge of ``shape``. Requires the shape's bounds columns."""
    edge = ("edge.x", "edge.y", "edge.x2", "edge.y2")
    shape_edge = ("side.x", "side.y", "side.x2", "side.y2")
    candidates = _edges_in_box(
        "leaf.own",
        "least(edge.x, edge.x2)",
        "edge.south",
        "greatest(edge.x, edge.x2)",
        "edge.north",
    )
    intersects = f"""exists({edge_candidates('sides', 'close')}, leaf -> exists(leaf.other, edge ->
        exists({candidates}, side -> {straddle_sign(edge, shape_edge)} <= 0 AND {straddle_sign(shape_edge, edge)} <= 0)))"""
    guarded_intersects = (
        f"size(close) > 0 AND {let('sides', f'flatten({to_edges(shape)})', intersects)}"
    )
    return let(
        "close",
        _edges_in_box(f"flatten({edge_rings})", *BOUNDS_COLUMNS),
        guarded_intersects,
    )


def _covers_first_vertex(edge_rings: str, ring: str) -> str:
    return let("start", f"{ring}[0]", covers_point(edge_rings, "start.x", "start.y"))


def _covers_any_ring_start(shape: str, edge_rings: str) -> str:
    """Check whether ``shape`` covers the first vertex of any edge ring. Requires the shape's bounds columns."""
    return f"""exists({edge_rings}, held -> size(held) > 0
        AND xmin <= held[0].x AND held[0].x <= xmax AND ymin <= held[0].y AND held[0].y <= ymax
        AND {_covers_first_vertex(to_edges(shape), 'held')})"""


def _edges_in_latitude_range(edge_rings: str) -> str:
    """Keep the edges that overlap the row's latitude range. Only these affect intersection and containment tests."""
    return f"transform({edge_rings}, edges -> filter(edges, e -> e.south <= ymax AND ymin <= e.north))"


def meets(edge_rings: str, shape: str) -> str:
    """Check whether the geometry in ``edge_rings`` intersects ``shape``. Requires the shape's bounds columns."""
    starts_inside = f"exists({shape}, part -> {_covers_first_vertex('near', 'part')})"
    intersects = f"{starts_inside} OR {_edges_intersect('near', shape)} OR {_covers_any_ring_start(shape, 'near')}"
    return let("near", _edges_in_latitude_range(edge_rings), intersects)


def classify_containment(edge_rings: str, shape: str) -> str:
    """Classify ``shape`` as 'inside', 'outside' or 'across' the edge rings. Requires the shape's bounds columns."""
    containment = f"""if({_edges_intersect('near', shape)} OR {_covers_any_ring_start(shape, 'near')}, 'across',
        CASE size(filter({shape}, part -> {_covers_first_vertex('near', 'part')}))
        WHEN 0 THEN 'outside' WHEN size({shape}) THEN 'inside' ELSE 'across' END)"""
    return let("near", _edges_in_latitude_range(edge_rings), containment)


def _triangle_fan_areas(ring: str, apex_x: str, apex_y: str) -> str:
    """Return twice the signed area of each triangle formed by the apex and an edge of the ring."""
    return f"zip_with({ring}, {next_vertices(ring)}, (a, b) -> {orientation(apex_x, apex_y, 'a.x', 'a.y', 'b.x', 'b.y')})"


def _array_sum(numbers: str) -> str:
    return f"aggregate({numbers}, 0D, (total, number) -> total + number)"


def signed_area(ring: str) -> str:
    """Return a ring's signed area, positive if counter-clockwise. Lobes with opposite winding cancel out."""
    return (
        let(
            "apex",
            f"{ring}[0]",
            _array_sum(_triangle_fan_areas(ring, "apex.x", "apex.y")),
        )
        + " / 2"
    )


def area(shape: str) -> str:
    """Return the sum of the absolute ring areas."""
    return _array_sum(f"transform({shape}, part -> abs({signed_area('part')}))")


def perimeter(shape: str) -> str:
    """Return the total length of all rings, including closing edges."""
    lengths = f"zip_with(part, {next_vertices('part')}, (a, b) -> hypot(b.x - a.x, b.y - a.y))"
    return _array_sum(f"flatten(transform({shape}, part -> {lengths}))")


def ring_to_polygons(simple_ring: str) -> str:
    """Convert a simple ring to an array containing one polygon with a counter-clockwise shell."""
    shell = let(
        "shell",
        without_repeats(simple_ring),
        f"if({signed_area('shell')} < 0, reverse(shell), shell)",
    )
    return f"array(array({shell}))"


def polygons_area(polygons: str) -> str:
    """Return the total area of an array of polygons, each stored as a shell followed by its holes."""
    signed_areas = (
        f"transform(loops, (part, i) -> if(i = 0, 1, -1) * abs({signed_area('part')}))"
    )
    return _array_sum(f"flatten(transform({polygons}, loops -> {signed_areas}))")


def area_and_centroid(shape: str) -> str:
    """Return :func:`area` and the area-weighted centroid as ``struct<area, x, y>``; x and y are null at area 0.

    Each ring is summed relative to its first vertex to preserve floating-point precision for small shapes.
    """
    ring_moments = f"""aggregate(
        zip_with(part, {next_vertices('part')}, (a, b) -> named_struct(
            'w', {orientation('apex.x', 'apex.y', 'a.x', 'a.y', 'b.x', 'b.y')},
            'x', (a.x - apex.x) + (b.x - apex.x), 'y', (a.y - apex.y) + (b.y - apex.y))),
        named_struct('w', 0D, 'x', 0D, 'y', 0D),
        (s, t) -> named_struct('w', s.w + t.w, 'x', s.x + t.w * t.x, 'y', s.y + t.w * t.y),
        s -> named_struct('w', abs(s.w), 'x', signum(s.w) * (s.x / 3 + s.w * apex.x),
                                         'y', signum(s.w) * (s.y / 3 + s.w * apex.y)))"""
    return f"""aggregate(
        transform({shape}, part -> {let('apex', 'part[0]', ring_moments)}),
        named_struct('w', 0D, 'x', 0D, 'y', 0D),
        (s, t) -> named_struct('w', s.w + t.w, 'x', s.x + t.x, 'y', s.y + t.y),
        s -> named_struct('area', s.w / 2, 'x', try_divide(s.x, s.w), 'y', try_divide(s.y, s.w)))"""


def is_star_shaped(ring: str) -> str:
    """Check in one pass that a ring neither crosses nor touches itself. False is inconclusive.

    True if the ring winds around its bounding box center exactly once without reversing direction.
    """
    center = f"""named_struct('x', (array_min({ring}.x) + array_max({ring}.x)) / 2,
                           'y', (array_min({ring}.y) + array_max({ring}.y)) / 2)"""
    winding_steps = f"""zip_with({ring}, {next_vertices(ring)}, (a, b) -> if(a.x = b.x AND a.y = b.y, NULL,
        signum({orientation('hub.x', 'hub.y', 'a.x', 'a.y', 'b.x', 'b.y')}) * if(a.y <= hub.y AND hub.y < b.y, 2, 1)))"""
    winds_once = "array_min(steps) * array_max(steps) > 0 AND size(filter(steps, step -> abs(step) = 2)) = 1"
    return f"coalesce({let('hub', center, let('steps', winding_steps, winds_once))}, false)"


def is_simple(shape: str) -> str:
    """Check whether a shape is known to be a single ring that neither crosses nor touches itself."""
    return f"size({shape}) = 1 AND forall({shape}, lone -> {is_star_shaped('lone')})"
