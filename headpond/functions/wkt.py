"""Serialize geometry as well-known text (WKT). Coordinates round-trip without loss of precision."""

from __future__ import annotations


def _format_vertices(vertices: str) -> str:
    return f"concat('(', array_join(transform({vertices}, v -> concat(string(v.x), ' ', string(v.y))), ', '), ')')"


def _format_closed_ring(ring: str) -> str:
    return _format_vertices(
        f"if({ring}[0] = element_at({ring}, -1) AND size({ring}) > 3, {ring}, {ring} || slice({ring}, 1, 1))"
    )


def _format_geometry(tag: str, items: str) -> str:
    return f"concat('{tag}(', array_join({items}, ', '), ')')"


def point_wkt(x: str, y: str) -> str:
    return f"concat('POINT (', string({x}), ' ', string({y}), ')')"


def shape_wkt(shape: str) -> str:
    """Serialize a shape as WKT, one polygon per ring. Degenerate rings from clipping become points and lines."""
    polygon = f"concat('(', {_format_closed_ring('ring')}, ')')"
    members = f"""transform({shape}, ring -> CASE size(ring)
        WHEN 1 THEN 'POINT ' || {_format_vertices('ring')}
        WHEN 2 THEN 'LINESTRING ' || {_format_vertices('ring')}
        ELSE 'POLYGON ' || {polygon} END)"""
    return f"""CASE WHEN size({shape}) = 1 THEN {members}[0]
        WHEN forall({shape}, ring -> size(ring) >= 3)
        THEN {_format_geometry('MULTIPOLYGON ', f'transform({shape}, ring -> {polygon})')}
        ELSE {_format_geometry('GEOMETRYCOLLECTION ', members)} END"""


def parts_wkt(polygons: str, lines: str, points: str) -> str:
    """Serialize the first non-empty array of polygons (shell, then holes), lines or points; null if all are empty."""
    polygon = _format_geometry(
        "", f"transform(loops, ring -> {_format_closed_ring('ring')})"
    )
    geometry_types = (
        ("MULTIPOLYGON ", polygons, f"loops -> {polygon}"),
        ("MULTILINESTRING ", lines, f"line -> {_format_vertices('line')}"),
        ("MULTIPOINT ", points, f"dot -> {_format_vertices('array(dot)')}"),
    )
    cases = (
        f"WHEN size({parts}) > 0 THEN {_format_geometry(tag, f'transform({parts}, {formatter})')}"
        for tag, parts, formatter in geometry_types
    )
    return f"CASE {' '.join(cases)} END"
