"""Parse well-known binary (WKB) and validate polygons against the Simple Features rules."""

import io
import struct
from collections import Counter

import pytest

from tests.brute_force import plane


def read(data):
    """Parse a WKB geometry into a (dimension, paths) tuple for each point, line and polygon."""
    stream = io.BytesIO(data)

    def unpack(fmt):
        return struct.unpack(f"<{fmt}", stream.read(struct.calcsize(f"<{fmt}")))

    def read_list(read_item):
        return [read_item() for _ in range(*unpack("I"))]

    def read_path():
        return read_list(lambda: unpack("dd"))

    def read_geometry():
        byte_order, geometry_type = unpack("BI")
        assert byte_order == 1 and 1 <= geometry_type <= 7
        if geometry_type <= 3:
            return [
                (
                    geometry_type - 1,
                    (
                        [[unpack("dd")]]
                        if geometry_type == 1
                        else (
                            [read_path()]
                            if geometry_type == 2
                            else read_list(read_path)
                        )
                    ),
                )
            ]
        members = [part for member in read_list(read_geometry) for part in member]
        assert geometry_type == 7 or {dimension for dimension, _ in members} == {
            geometry_type - 4
        }
        return members

    parts = read_geometry()
    assert parts and not stream.read()
    return parts


def validate_and_compute_area(parts):
    """Return the total polygon area, asserting closed, simple rings, no shared edges and no overlapping polygons."""
    assert all(len(set(paths[0])) > 1 for dimension, paths in parts if dimension == 1)
    polygons = [paths for dimension, paths in parts if dimension == 2]
    for polygon in polygons:
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
            for ring in polygon
        )
        assert [plane.moments(ring)[0] > 0 for ring in polygon] == [True] + [False] * (
            len(polygon) - 1
        )
    if not (rings := [ring[:-1] for polygon in polygons for ring in polygon]):
        return 0.0
    edges = [edge for ring in rings for edge in plane.ring_edges(ring)]
    assert max(Counter(map(frozenset, edges)).values()) == 1 and not any(
        plane.crossing_pairs(edges)
    )
    area = float(sum(plane.moments(ring)[0] for ring in rings))
    assert len(rings) == 1 or plane.swept_area(
        rings, lambda winding_numbers: winding_numbers.sum() != 0
    ) == pytest.approx(area)
    return area
