"""Encode Arrow columns of vertices as two-dimensional, little-endian well-known binary (WKB)."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headpond.kernels.batches import to_complex_points, unnest

# OGC geometry type codes.
(
    POINT,
    LINE_STRING,
    POLYGON,
    MULTI_POINT,
    MULTI_LINE_STRING,
    MULTI_POLYGON,
    COLLECTION,
) = range(1, 8)


def _as_bytes(values: np.ndarray) -> pa.Array:
    fixed_width = pa.Array.from_buffers(
        pa.binary(values.itemsize), len(values), [None, pa.py_buffer(values.tobytes())]
    )
    return fixed_width.cast(pa.binary())


def _prepend_header(type_code: int, bodies: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(struct.pack("<BI", 1, type_code), bodies, b"")


def _prepend_count(counts: np.ndarray, *parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(_as_bytes(counts.astype("<u4")), *parts, b"")


def _encode_nested(
    column: pa.Array, type_code: int | None, *inner_codes: int | None
) -> pa.Array:
    """Encode a nested list column, given a type code (or None for no header) for each level down to the vertices."""
    if inner_codes:
        items, offsets = unnest(column)
        encoded_lists = pa.ListArray.from_arrays(
            offsets, _encode_nested(items, *inner_codes)
        )
        bodies = _prepend_count(np.diff(offsets), pc.binary_join(encoded_lists, b""))
    else:
        bodies = _as_bytes(to_complex_points(*column.flatten()).astype("<c16"))
    return _prepend_header(type_code, bodies) if type_code else bodies


def point(vertices: pa.Array) -> pa.Array:
    return _encode_nested(vertices, POINT)


def geometry(polygons: pa.Array, lines: pa.Array, points: pa.Array) -> pa.Array:
    """Encode each row as a MultiPolygon, MultiLineString or MultiPoint, or a GeometryCollection if mixed or empty."""
    encoded_by_type = [
        _encode_nested(polygons, MULTI_POLYGON, POLYGON, None, None),
        _encode_nested(lines, MULTI_LINE_STRING, LINE_STRING, None),
        _encode_nested(points, MULTI_POINT, POINT),
    ]
    has_type = np.array(
        [np.diff(unnest(column)[1]) > 0 for column in (polygons, lines, points)]
    )
    members = pc.binary_join_element_wise(
        *(pc.if_else(mask, wkb, b"") for mask, wkb in zip(has_type, encoded_by_type)),
        b"",
    )
    counts = has_type.sum(axis=0)
    return pc.if_else(
        counts == 1,
        members,
        _prepend_header(COLLECTION, _prepend_count(counts, members)),
    )
