"""Point-in-polygon and intersection joins. Touching a boundary counts as a match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.functions import geometry
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import alias_expressions
from headpond.operators.grid import box_join

CELL_DEGREES = 1 / 8
REGION_BOUNDS = tuple(f"region_{side}" for side in BOUNDS_COLUMNS)
OVERLAPS_REGION = "xmin <= region_xmax AND region_xmin <= xmax AND ymin <= region_ymax AND region_ymin <= ymax"


def with_point_bounds(points: DataFrame) -> DataFrame:
    """Add a zero-size bounding box to each point (``x, y``)."""
    return points.selectExpr("*", "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax")


def point_in_polygon_join(
    points: DataFrame,
    regions: DataFrame,
    key: Sequence[str],
    *,
    on: Sequence[str] = (),
    keep_unmatched: bool = False,
    cell_size: float = CELL_DEGREES,
) -> DataFrame:
    """Join each point (``x, y``) to the attributes of every region that covers it.

    ``key`` identifies a point. Points with out-of-range coordinates match no region.
    """
    has_valid_coords = geometry.is_valid_lon_lat("x", "y")
    boxes = with_point_bounds(points.filter(has_valid_coords))
    is_covered = geometry.covers_point("outline", "x", "y")
    pairs = box_join(
        boxes,
        regions,
        key,
        cell_size,
        on=on,
        where=is_covered,
        keep_unmatched=keep_unmatched,
    )
    pairs = pairs.drop("outline", *BOUNDS_COLUMNS, *REGION_BOUNDS)
    if keep_unmatched:
        return pairs.unionByName(
            points.filter(f"NOT {has_valid_coords}"), allowMissingColumns=True
        )
    return pairs


def meeting(
    shapes: DataFrame,
    regions: DataFrame,
    key: Sequence[str],
    *,
    on: Sequence[str] = (),
    keep_unmatched: bool = False,
    cell_size: float = CELL_DEGREES,
) -> DataFrame:
    """Join each shape, identified by ``key``, to the attributes of every region that it intersects."""
    intersects = geometry.meets("outline", "rings")
    pairs = box_join(
        shapes,
        regions,
        key,
        cell_size,
        on=on,
        where=intersects,
        keep_unmatched=keep_unmatched,
    )
    return pairs.drop("outline", *REGION_BOUNDS)


def prefilter_by_bounds(features: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return a superset of the features whose bounds overlap any of ``boxes``, without shuffling the features.

    The boxes are encoded as a broadcast bitmap of the cells that could contain a matching feature's lower-left corner.
    It has at most one bit per cell on the globe (half a megabyte). Features spanning over two cells on an axis always pass.
    """

    def cell_index(coordinate: str) -> str:
        return f"floor(greatest(-180, least(180, {coordinate})) / {CELL_DEGREES}D)"

    cell_ranges = boxes.selectExpr(
        f"{cell_index('xmin')} - 1 AS first",
        f"{cell_index('xmax')} AS last",
        f"explode(sequence({cell_index('ymin')} - 1, {cell_index('ymax')})) AS _row",
    ).selectExpr("*", "explode(sequence(first >> 6, last >> 6)) AS _word")
    bitmask = "(-1L << int(greatest(0, first - 64 * _word))) & (-1L >>> int(greatest(0, 64 * _word + 63 - last)))"
    bitmap = cell_ranges.groupBy("_row", "_word").agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    join_condition = F.expr(
        f"_row = {cell_index('ymin')} AND _word = ({cell_index('xmin')} >> 6)"
    )
    joined = features.join(F.broadcast(bitmap), join_condition, "left")
    is_wide = f"greatest({cell_index('xmax')} - {cell_index('xmin')}, {cell_index('ymax')} - {cell_index('ymin')}) > 1"
    return joined.filter(
        f"{is_wide} OR bit_get(_bits, int({cell_index('xmin')} & 63)) = 1"
    ).drop(*bitmap.columns)


def join_on_region_id(
    features: DataFrame, regions: DataFrame, region_id: str
) -> DataFrame:
    """Join like ``box_join``, but without a grid, for features that already have a region ID."""
    region_outlines = regions.selectExpr(
        f"* EXCEPT (rings, {', '.join(BOUNDS_COLUMNS)})",
        f"{geometry.to_edges('rings')} AS outline",
        *alias_expressions(dict(zip(REGION_BOUNDS, BOUNDS_COLUMNS))),
    )
    return features.join(region_outlines, region_id).filter(OVERLAPS_REGION)


def intersects_box_sql() -> str:
    """Build a SQL predicate for whether a shape intersects its region's bounding box, boundary included.

    Most cases short-circuit on the shape's own bounding box.
    """
    west, south, east, north = REGION_BOUNDS
    box_edges = geometry.to_edges(f"array({geometry.bbox_to_ring(*REGION_BOUNDS)})")
    return f"""CASE WHEN NOT ({OVERLAPS_REGION}) THEN false
        WHEN {west} <= xmin AND xmax <= {east} AND {south} <= ymin AND ymax <= {north} THEN true
        ELSE {geometry.meets(box_edges, 'rings')} END"""


def filter_intersecting_pairs(
    candidates: DataFrame, shapes: DataFrame, id_column: str
) -> DataFrame:
    """Keep the (``id_column``, ``other_id``) pairs whose shapes intersect, with the lower ID first.

    The shape of ``other_id`` is joined last and never shuffled per pair, so it should be the larger of the two.
    """
    left = shapes.select(id_column, "rings", *BOUNDS_COLUMNS).hint("merge")
    right = shapes.selectExpr(f"{id_column} AS other_id", "rings AS other_rings").hint(
        "merge"
    )
    nearby_edges = geometry.to_edges(
        geometry.trim_to_strip("other_rings", "y", "ymin", "ymax")
    )
    return (
        candidates.join(left, id_column)
        .join(right, "other_id")
        .filter(geometry.meets(nearby_edges, "rings"))
        .selectExpr(
            f"least({id_column}, other_id) AS {id_column}",
            f"greatest({id_column}, other_id) AS other_id",
        )
    )


def find_intersecting_pairs(
    shapes: DataFrame, id_column: str, cell_size: float
) -> DataFrame:
    """Self-join ``shapes`` and return the intersecting pairs, with ``id_column < other_id``."""
    boxes = shapes.selectExpr(
        id_column, f"{geometry.vertex_count('rings')} AS vertices", *BOUNDS_COLUMNS
    )
    other_boxes = boxes.withColumnsRenamed(
        {id_column: "other_id", "vertices": "other_vertices"}
    )
    other_is_larger = f"vertices < other_vertices OR (vertices = other_vertices AND {id_column} < other_id)"
    candidates = box_join(
        boxes, other_boxes, [id_column], cell_size, where=other_is_larger
    )
    return filter_intersecting_pairs(
        candidates.select(id_column, "other_id"), shapes, id_column
    )
