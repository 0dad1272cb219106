"""SQL expressions that convert a waterbody's raw rings to degrees and flag those that cannot be converted.

A survey grid is defined by the row's ``false_easting``, ``false_northing``, ``metres_per_lon`` and ``metres_per_lat``.
"""

from __future__ import annotations

from headpond.functions import geometry
from headpond.functions.sql import let

GRID_COLUMNS = ("false_easting", "false_northing", "metres_per_lon", "metres_per_lat")
# Maximum absolute longitude under any convention.
MAX_ABS_DEGREES = 360

_HAS_VALID_GRID = " AND ".join(
    [
        *(f"abs({name}) < double('inf')" for name in GRID_COLUMNS),
        "metres_per_lon > 0",
        "metres_per_lat > 0",
    ]
)


def is_in_metres(raw_ring: str) -> str:
    """Check whether a raw ring is non-empty and every vertex is finite and too large to be in degrees."""
    x, y = "abs(get(pair, 0))", "abs(get(pair, 1))"
    vertex_in_metres = f"{x} < double('inf') AND {y} < double('inf') AND greatest({x}, {y}) > {MAX_ABS_DEGREES}"
    return f"coalesce(size({raw_ring}) > 0 AND forall({raw_ring}, pair -> {vertex_in_metres}), false)"


def georeference_ring(raw_ring: str) -> str:
    """Convert a ring to degrees as ``struct<ring, was_in_metres, problem>``. It is usable if ``problem`` is null."""
    lon_lat = """array((pair[0] - false_easting) / metres_per_lon, (pair[1] - false_northing) / metres_per_lat)"""
    ring_in_degrees = f"if(in_metres AND {_HAS_VALID_GRID}, transform({raw_ring}, pair -> {lon_lat}), {raw_ring})"
    result = f"""named_struct('ring', {geometry.to_ring('degrees')}, 'was_in_metres', in_metres, 'problem', CASE
        WHEN {geometry.is_usable_ring('degrees')} THEN NULL
        WHEN coalesce(array_size(degrees), 0) < 3 THEN 'too_few_vertices'
        WHEN NOT in_metres THEN 'bad_vertex'
        WHEN {_HAS_VALID_GRID} THEN 'off_the_globe' ELSE 'unknown_grid' END)"""
    return let(
        "in_metres", is_in_metres(raw_ring), let("degrees", ring_in_degrees, result)
    )


def has_same_rings(left: str, right: str) -> str:
    """Check whether two shapes have the same rings, ignoring ring order and vertex order."""
    left_normalized, right_normalized = (
        f"sort_array(transform({shape}, loop -> sort_array({geometry.without_repeats('loop')})))"
        for shape in (left, right)
    )
    return f"{left_normalized} = {right_normalized}"
