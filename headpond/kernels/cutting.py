"""Clip and union batches of shapes using vectorised tracing, falling back to the exact overlay for ambiguous cases."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from headpond.kernels import overlay
from headpond.kernels.batches import (
    ShapeBatch,
    slice_by_size,
    offsets_to_run_ids,
    concat_ranges,
    equals_previous_row,
    starts,
    unnest,
)
from headpond.kernels.rings import Rings
from headpond.kernels.tracing import Tracing

VERTICES_PER_STEP = 2**15
POLYGONS_ARROW_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)


def _trace_groups(
    regions: ShapeBatch, spans: np.ndarray, masks: ShapeBatch, mask_rows: np.ndarray
) -> Iterator[Tracing]:
    """Trace groups in chunks of bounded vertex count. Each group is a range of region rings plus one mask."""
    ring_starts = np.append(
        regions.ring_starts[:-1], len(regions.vertices) + masks.ring_starts
    )
    mask_offset = len(regions.ring_starts) - 1
    # Treat each mask ring as a separate region so that overlapping mask rings are unioned.
    region_ids = np.append(
        offsets_to_run_ids(regions.shape_starts),
        len(regions.shape_starts) + np.arange(len(masks.ring_starts) - 1),
    )
    rings = Rings(
        np.append(regions.vertices, masks.vertices), np.diff(ring_starts), region_ids
    ).without_repeats()
    span_starts, span_ends = np.stack(
        [spans, mask_offset + masks.shape_starts[np.stack([mask_rows, mask_rows + 1])]],
        axis=-1,
    )
    for chunk in slice_by_size(
        (ring_starts[span_ends] - ring_starts[span_starts]).sum(axis=1),
        VERTICES_PER_STEP,
    ):
        ring_counts = span_ends[chunk] - span_starts[chunk]
        ring_ids = concat_ranges(span_starts[chunk].ravel(), ring_counts.ravel())
        grouped_rings = rings.take(
            ring_ids, offsets_to_run_ids(starts(ring_counts.sum(axis=1)))
        )
        yield Tracing(
            grouped_rings,
            region_ids[ring_ids],
            ring_ids >= mask_offset,
            len(ring_counts),
        )


def _collect_polygons(tracings: Iterator[Tracing]) -> pa.Array:
    """Return each group's polygons, or null where the tracing is ambiguous."""
    chunks = [pa.array([], POLYGONS_ARROW_TYPE)]
    for tracing in tracings:
        polygons = tracing.polygons()
        chunks.append(
            polygons.take(pa.array(np.arange(len(polygons)), mask=tracing.is_doubtful))
        )
    return pa.concat_arrays(chunks)


def _replace_rows(
    column: pa.Array, rows: np.ndarray, values: pa.Array | Callable[[int], list]
) -> pa.Array:
    if callable(values):
        values = pa.array([values(row) for row in rows], column.type)
    indices = np.arange(len(column))
    indices[rows] = len(column) + np.arange(len(rows))
    return pa.concat_arrays([column, values]).take(indices)


def union_groups(groups: pa.Array, windows: pa.Array) -> pa.Array:
    """Union each list of even-odd regions into valid polygons, clipped to its window if it has one.

    A join repeats a lake in consecutive rows, once for each request and county that it intersects. Consecutive
    duplicate rows are traced only once.
    """
    is_run_start = ~equals_previous_row(groups, windows)
    rows, (flat_regions, group_starts) = np.flatnonzero(is_run_start), unnest(groups)
    regions = ShapeBatch.from_arrow(flat_regions)
    window_batch = ShapeBatch.from_arrow(windows)
    region_spans = group_starts[np.stack([rows, rows + 1])]
    polygons = _collect_polygons(
        _trace_groups(regions, regions.shape_starts[region_spans], window_batch, rows)
    )

    def union_exact(idx: int) -> list:
        return overlay.union_regions(
            list(map(regions.rings_of, range(*region_spans[:, idx]))),
            *window_batch.rings_of(rows[idx]),
        )

    return _replace_rows(
        polygons, np.flatnonzero(polygons.is_null()), union_exact
    ).take(np.cumsum(is_run_start) - 1)


def clip(shapes: pa.Array, masks: pa.Array) -> pa.Array:
    """Intersect each ring of each shape with the union of its mask's rings.

    Returns a struct of the clipped pieces (``rings``) and their area and centroid (``mass``), aggregated ring by ring.
    Pieces may overlap (e.g. a lake and its island), so for shapes with several pieces ``ground`` also holds the
    clipped region as valid polygons, unless the tracing is ambiguous.
    """
    shape_batch = ShapeBatch.from_arrow(shapes)
    mask_batch = ShapeBatch.from_arrow(masks)
    rows = np.arange(len(shapes))
    ring_to_row = offsets_to_run_ids(shape_batch.shape_starts)
    ring_offsets = np.arange(len(shape_batch.ring_starts))
    ring_batch = shape_batch._replace(shape_starts=ring_offsets)
    areas_and_centroids = [(np.empty(0), np.empty(0, complex))]

    def record_areas_and_centroids(tracing: Tracing) -> Tracing:
        areas_and_centroids.append(tracing.masses())
        return tracing

    def clip_exact(ring: int) -> list:
        clipped_rings, (areas[ring], x, y) = overlay.intersect(
            ring_batch.rings_of(ring), mask_batch.rings_of(ring_to_row[ring])
        )
        centroids[ring] = complex(x or 0, y or 0)
        return clipped_rings

    polygons_by_ring = _collect_polygons(
        map(
            record_areas_and_centroids,
            _trace_groups(
                ring_batch,
                np.stack([ring_offsets[:-1], ring_offsets[1:]]),
                mask_batch,
                ring_to_row,
            ),
        )
    )
    areas, centroids = map(np.concatenate, zip(*areas_and_centroids))
    polygons, polygon_starts = unnest(polygons_by_ring)
    loops, loop_starts = unnest(polygons)
    # Rings cannot represent holes, and only the exact overlay can split a polygon through them.
    needs_overlay = np.asarray(polygons_by_ring.is_null()) | (
        np.diff(loop_starts[polygon_starts]) > np.diff(polygon_starts)
    )
    traced_rings = pa.ListArray.from_arrays(loop_starts[polygon_starts], loops)
    pieces, piece_starts = unnest(
        _replace_rows(traced_rings, np.flatnonzero(needs_overlay), clip_exact)
    )
    piece_starts = piece_starts[shape_batch.shape_starts]

    area, x, y = (
        np.bincount(ring_to_row, areas * factor, len(rows)).astype(float)
        for factor in (1, centroids.real, centroids.imag)
    )
    centroid_coords = (
        pa.array(moment / np.where(area, area, 1), mask=area == 0) for moment in (x, y)
    )
    multipart_rows = rows[np.diff(piece_starts) > 1]
    valid_polygons = _collect_polygons(
        _trace_groups(
            ring_batch,
            shape_batch.shape_starts[np.stack([multipart_rows, multipart_rows + 1])],
            mask_batch,
            multipart_rows,
        )
    )
    columns = {
        "rings": pa.ListArray.from_arrays(piece_starts, pieces),
        "mass": pa.StructArray.from_arrays(
            [area, *centroid_coords], ["area", "x", "y"]
        ),
        "ground": _replace_rows(
            pa.nulls(len(rows), POLYGONS_ARROW_TYPE), multipart_rows, valid_polygons
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))
