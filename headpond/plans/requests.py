"""Per-request geometry (buffer distance, rectangles, outline and envelope) and overlaps between requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headpond.functions.geometry import BOUNDS_COLUMNS, round_degrees
from headpond.functions.projection import WGS84
from headpond.functions.sql import let
from headpond.kernels.utm import WEB_MERCATOR
from headpond.operators import areas
from headpond.operators.sharing import count_shared_items
from headpond.operators.spatial import (
    CELL_DEGREES,
    point_in_polygon_join,
    find_intersecting_pairs,
)
from headpond.plans.linking import link_zones
from headpond.plans.stored_links import StoredLinks
from headpond.session import run_in_parallel, materialize, resolve_output_dir
from headpond.sources.layers import load_areas, scan_dams, scan_requests
from headpond.sources.sinks import write_parquet
from headpond.sources.tables import read_table

BUFFER_DISTANCE_SQL = r"""
WITH words AS (
    SELECT *, regexp_extract_all(lower(coalesce(buffer_text, '')), '[^ \t\n\v\f\r]+') AS word FROM aoi_requests
), parts AS (
    SELECT aoi_id, buffer_text,
           CASE WHEN len(word) = 0 THEN 0
                WHEN regexp_full_match(word[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(word[1] AS DOUBLE)) THEN TRY_CAST(word[1] AS DOUBLE) END AS amount,
           CASE WHEN len(word) < 2 OR word[2] LIKE 'km%' OR word[2] LIKE 'kilo%' THEN 1000e0
                WHEN word[2] LIKE 'mi%' THEN 1609.34e0 WHEN word[2] LIKE 'm%' THEN 1e0 END AS metres
    FROM words
)
SELECT aoi_id, amount * metres AS distance_m,
       CASE WHEN coalesce(buffer_text, '') = '' THEN 5000e0 WHEN amount * metres < 0 THEN 0e0
            ELSE amount * metres END AS buffer_m,
       CASE WHEN amount IS NULL THEN 'bad_number' WHEN metres IS NULL THEN 'bad_unit' END AS reason
FROM parts
"""


def aoi_distance_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's buffer text into requested and applied distances in metres, or a failure reason."""
    parsed = areas.with_buffer(read_table(spark, data_dir, "aoi_requests"))
    return parsed.selectExpr(
        "aoi_id", "distance_m", "buffer_m", "buffer_problem AS reason"
    )


def aoi_rects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's normalized rectangles (from its box, its list or the default), or a rejection reason."""
    boxes = areas.with_boxes(read_table(spark, data_dir, "aoi_requests"))
    return boxes.selectExpr(
        "aoi_id", "origin", "posexplode(boxes) AS (rect_no, box)"
    ).selectExpr(
        "aoi_id",
        "rect_no",
        "origin",
        *(
            f"if(box.problem IS NULL, box.{bound}, NULL) AS {bound}"
            for bound in BOUNDS_COLUMNS
        ),
        "box.problem AS reason",
    )


def aoi_buffer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the vertices of each valid request's outline.

    Invalid requests are quarantined. Buffers that could not be applied in metres are reported in ``buffer_notices``.
    """
    out_dir, validated_requests = resolve_output_dir(spark, out_dir), scan_requests(
        spark, data_dir
    )
    vertices = (
        areas.build_outlines(validated_requests)
        .selectExpr("aoi_id", "srid", "posexplode(rings) AS (rect_no, ring)")
        .selectExpr(
            "* EXCEPT (ring)",
            "size(ring) div 4 AS per_corner",
            "posexplode(ring) AS (place, vertex)",
        )
        .selectExpr("*", "vertex.x AS longitude", "vertex.y AS latitude")
        .selectExpr(
            "aoi_id",
            "rect_no",
            "int(place div per_corner) AS corner",
            "int(place % per_corner) AS arc_step",
            "srid",
            *round_degrees("longitude", "latitude"),
        )
    )
    written, *_ = run_in_parallel(
        spark,
        lambda: write_parquet(vertices, f"{out_dir}/outlines"),
        lambda: write_parquet(
            areas.rejected_requests(validated_requests),
            f"{out_dir}/quarantine/requests",
        ),
        lambda: write_parquet(
            areas.buffer_notices(validated_requests), f"{out_dir}/buffer_notices"
        ),
    )
    return written


def aoi_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's envelope for feature service queries, with null bounds for invalid requests."""
    validated_requests = scan_requests(spark, data_dir)
    valid = areas.build_areas(validated_requests).selectExpr(
        "aoi_id",
        "true AS is_valid",
        *round_degrees(*BOUNDS_COLUMNS),
        f"{WGS84} AS wkid",
    )
    invalid = areas.rejected_requests(validated_requests).selectExpr(
        "aoi_id", "false AS is_valid"
    )
    return valid.unionByName(invalid, allowMissingColumns=True)


def union_of_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the union area (square degrees) and connected component count of each valid request's rectangles.

    A request's rectangles are stored in a single array value, so no shuffle is needed.
    """
    intersects_expr = "exists(piece, b -> b.xmin <= box.xmax AND box.xmin <= b.xmax AND b.ymin <= box.ymax AND box.ymin <= b.ymax)"
    components_expr = f"""aggregate(array_distinct(boxes), slice(array(boxes), 1, 0), (pieces, box) -> array_append(
        filter(pieces, piece -> NOT {intersects_expr}), array_append(flatten(filter(pieces, piece -> {intersects_expr})), box)))"""
    # Sweep line: for each strip between adjacent x values, merge the y intervals of its boxes from south to north.
    covered_height_expr = """aggregate(
        sort_array(transform(filter(boxes, b -> b.xmin <= west AND west < b.xmax), b -> array(b.ymin, b.ymax))),
        named_struct('height', 0D, 'top', -90D),
        (s, span) -> named_struct('height', s.height + greatest(0D, span[1] - greatest(span[0], s.top)),
                                  'top', greatest(s.top, span[1])),
        s -> s.height)"""
    strip_areas_expr = f"transform(cuts, (west, i) -> coalesce(get(cuts, i + 1) - west, 0D) * {covered_height_expr})"
    union_area_expr = let(
        "cuts",
        "sort_array(array_union(boxes.xmin, boxes.xmax))",
        f"aggregate({strip_areas_expr}, 0D, (total, strip) -> total + strip)",
    )
    valid = areas.validate_requests(read_table(spark, data_dir, "aoi_requests")).filter(
        "problem IS NULL"
    )
    return valid.selectExpr(
        "aoi_id",
        "size(boxes) AS rect_count",
        f"size({components_expr}) AS piece_count",
        "aggregate(boxes, 0D, (total, b) -> total + (b.xmax - b.xmin) * (b.ymax - b.ymin)) AS summed_size",
        f"least(summed_size, {union_area_expr}) AS union_size",
    )


def utm_zone_by_aoi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SRIDs used to buffer and link each valid request, and whether either falls back to Web Mercator."""
    links = StoredLinks.read(spark, data_dir, tables=())
    buffer_zones = links.requests.filter("problem IS NULL").selectExpr(
        "aoi_id", f"{areas.BUFFER_ZONE} AS buffer_srid"
    )
    return buffer_zones.join(
        link_zones(links.waterbodies), "aoi_id", "left"
    ).selectExpr(
        "aoi_id",
        "buffer_srid",
        "srid AS link_srid",
        f"buffer_srid = {WEB_MERCATOR} OR srid <=> {WEB_MERCATOR} AS fallback",
    )


def aoi_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of requests whose areas intersect, with the number of dams they share."""
    shapes = load_areas(spark, data_dir)

    def count_shared_dams() -> DataFrame:
        dams_in_areas = point_in_polygon_join(
            scan_dams(spark, data_dir), shapes, ["dam_id"]
        )
        return count_shared_items(
            materialize(dams_in_areas.select("aoi_id", "dam_id")), "aoi_id", "dam_id"
        )

    pairs, shared_counts = run_in_parallel(
        spark,
        lambda: find_intersecting_pairs(shapes, "aoi_id", 2 * CELL_DEGREES),
        count_shared_dams,
    )
    return pairs.join(shared_counts, ["aoi_id", "other_id"], "left").selectExpr(
        "aoi_id", "other_id AS other_aoi_id", "coalesce(shared, 0) AS shared_dams"
    )
