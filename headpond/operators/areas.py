"""Build areas of interest by validating requests and buffering their rectangles by a distance in metres."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import geometry, projection
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import double, finite_or_null, evaluate_once
from headpond.kernels.batches import ShapeBatch
from headpond.kernels.utm import to_degrees, to_metres
from headpond.operators.shapes import with_bounds
from headpond.session import materialize

# Defaults for requests that omit the rectangle or the buffer.
DEFAULT_BOX = (-120.0, 34.5, -117.0, 36.5)
DEFAULT_BUFFER_M = 5000.0

# Metres per unit, keyed by unit name prefix and matched in order. The default unit is kilometres.
METRES_PER_UNIT = {"km": 1000.0, "kilo": 1000.0, "mi": 1609.34, "m": 1.0}

SEGMENTS_PER_CORNER = 16
# Tolerances for a buffered vertex's round-trip projection error, and for a buffered side falling inside its rectangle.
ROUND_TRIP_TOLERANCE_M = 1.0
SIDE_TOLERANCE_DEGREES = 1e-9

_ERROR_MESSAGES = {
    "wrong_length": "the box must have four numbers: xmin ymin xmax ymax",
    "out_of_range": "the box must be in degrees, with longitudes within 180 and latitudes within 89",
    "flat": "the box must have a width and a height",
    "bad_number": "the buffer must start with a number, set apart from its unit, as in '2 km'",
    "bad_unit": "the buffer's unit must be metres, kilometres or miles",
}

_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

BUFFER_ZONE = projection.zone(
    "(array_min(boxes.xmin) + array_max(boxes.xmax)) / 2",
    "(array_min(boxes.ymin) + array_max(boxes.ymax)) / 2",
)


def with_buffer(requests: DataFrame) -> DataFrame:
    """Parse ``buffer_text`` into ``distance_m`` (as requested), ``buffer_m`` (as applied) and ``buffer_problem``."""
    unit_cases = " ".join(
        f"WHEN _unit RLIKE '(?i)^{prefix}' THEN {double(metres)}"
        for prefix, metres in METRES_PER_UNIT.items()
    )
    number = f"if(_word RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null('try_cast(_word AS double)')}, NULL)"
    buffer_m = f"if(coalesce(buffer_text, '') = '', {double(DEFAULT_BUFFER_M)}, if(_number < 0, 0, _number) * _metres)"
    return (
        requests.selectExpr(
            "*",
            r"regexp_extract(coalesce(buffer_text, ''), r'^\s*(\S*)', 1) AS _word",
            r"regexp_extract(coalesce(buffer_text, ''), r'^\s*\S*\s*(\S*)', 1) AS _unit",
        )
        .selectExpr(
            "*",
            f"if(_word = '', 0D, {number}) AS _number",
            f"CASE WHEN _unit = '' THEN {double(METRES_PER_UNIT['km'])} {unit_cases} END AS _metres",
        )
        .selectExpr(
            "* EXCEPT (_word, _unit, _number, _metres)",
            "_number * _metres AS distance_m",
            f"{buffer_m} AS buffer_m",
            "CASE WHEN _number IS NULL THEN 'bad_number' WHEN _metres IS NULL THEN 'bad_unit' END AS buffer_problem",
        )
    )


def with_boxes(requests: DataFrame) -> DataFrame:
    """Add ``boxes``, each with normalised min/max bounds and any validation ``problem``, and their ``origin``."""
    bbox_fields = ", ".join(
        f"'{side}', get(bbox, {i})" for i, side in enumerate(BOUNDS_COLUMNS)
    )
    default_fields = ", ".join(
        f"'{side}', {double(value)}" for side, value in zip(BOUNDS_COLUMNS, DEFAULT_BOX)
    )
    boxes = f"""transform(
        CASE WHEN bbox IS NOT NULL THEN array(named_struct({bbox_fields}))
             WHEN size(rects) > 0 THEN rects ELSE array(named_struct({default_fields})) END,
        r -> named_struct(
            'xmin', least(r.xmin, r.xmax), 'ymin', least(r.ymin, r.ymax),
            'xmax', greatest(r.xmin, r.xmax), 'ymax', greatest(r.ymin, r.ymax),
            'problem', CASE
                WHEN bbox IS NOT NULL AND size(bbox) != 4 THEN 'wrong_length'
                WHEN NOT ({geometry.is_valid_lon_lat('r.xmin', 'r.ymin')} AND {geometry.is_valid_lon_lat('r.xmax', 'r.ymax')})
                THEN 'out_of_range'
                WHEN r.xmin = r.xmax OR r.ymin = r.ymax THEN 'flat' END))"""
    origin = "CASE WHEN bbox IS NOT NULL THEN 'bbox' WHEN size(rects) > 0 THEN 'rects' ELSE 'default' END"
    return requests.selectExpr("*", f"{origin} AS origin", f"{boxes} AS boxes")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's buffer, boxes, and first validation error as ``problem`` (null if valid)."""
    problem = "coalesce(get(array_compact(boxes.problem), 0), buffer_problem)"
    return with_boxes(with_buffer(requests)).selectExpr(
        "*", evaluate_once(problem=problem)
    )


def build_single_request(
    spark: SparkSession, bbox: Sequence[float] | None, buffer: str | None
) -> DataFrame:
    """Build a validated request with id 1 from a bounding box and a buffer. Raises ValueError if it is invalid."""
    request = spark.range(1, 2, numPartitions=1).select(
        F.col("id").alias("aoi_id"),
        F.current_timestamp().alias("requested_at"),
        F.lit(None if bbox is None else list(bbox)).cast("array<double>").alias("bbox"),
        F.lit(None)
        .cast("array<struct<xmin: double, ymin: double, xmax: double, ymax: double>>")
        .alias("rects"),
        F.lit(buffer).cast("string").alias("buffer_text"),
    )
    validated = materialize(validate_requests(request))
    if problem := validated.first().problem:
        raise ValueError(
            f"Cannot use box {bbox} with buffer {buffer!r}: {_ERROR_MESSAGES[problem]}."
        )
    return validated


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their original columns and the rejection reason."""
    invalid = validated.filter("problem IS NOT NULL")
    return invalid.selectExpr(
        "aoi_id", "requested_at", "bbox", "rects", "buffer_text", "problem AS reason"
    )


def _buffer_rectangles(rectangles: str, srid: str, buffer_m: str) -> Column:
    """Buffer rectangles, given as four-vertex rings, in the ``srid`` projection with rounded corners.

    Vertices are NaN where the projection fails: they do not round-trip, or no longer enclose the rectangle.
    """
    steps = np.linspace(0, 1, SEGMENTS_PER_CORNER + 1)

    def buffer_vertices(
        rectangles: np.ndarray, zone: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        corners = to_metres(rectangles, zone)
        end_angles = np.angle(-1j * (np.roll(corners, -1, axis=1) - corners))
        start_angles = np.roll(end_angles, 1, axis=1)
        sweep_angles = (end_angles - start_angles) % (2 * np.pi)
        arcs = corners + radius * np.exp(1j * (start_angles + sweep_angles * steps))
        buffered = to_degrees(arcs, zone)
        is_valid = (abs(to_metres(buffered, zone) - arcs) < ROUND_TRIP_TOLERANCE_M) & (
            sweep_angles < np.pi
        )
        is_valid &= abs(buffered.real - rectangles.real) < 90
        for direction in (1, 1j, -1, -1j):
            buffered_max, original_max = (
                (points * direction).real.max(axis=(1, 2), keepdims=True)
                for points in (buffered, rectangles)
            )
            is_valid &= buffered_max >= original_max - SIDE_TOLERANCE_DEGREES
        return np.where(is_valid, buffered, np.nan).ravel()

    def buffer_batch(rings: pa.Array, srids: pa.Array, buffers: pa.Array) -> pa.Array:
        shapes = ShapeBatch.from_arrow(rings)
        zone, radius = (
            np.repeat(np.asarray(column), np.diff(shapes.shape_starts))[:, None, None]
            for column in (srids, buffers)
        )
        with np.errstate(all="ignore"):
            vertices = buffer_vertices(shapes.vertices.reshape(-1, 4, 1), zone, radius)
        return ShapeBatch(
            vertices, shapes.ring_starts * len(steps), shapes.shape_starts
        ).to_arrow()

    return F.arrow_udf(buffer_batch, geometry.SHAPE_TYPE)(
        *map(F.expr, (rectangles, srid, buffer_m))
    )


def _expand_boxes_sql() -> str:
    """Build SQL for ``boxes`` as rings, expanded by the maximum degree span of ``buffer_m`` within lon/lat limits."""
    lat_delta = f"(buffer_m / {double(projection.MIN_METRES_PER_DEGREE)})"
    lon_delta = f"({lat_delta} / cos(radians(least(greatest(-box.ymin, box.ymax) + {lat_delta}, 89.99D))))"
    ring = geometry.bbox_to_ring(
        f"greatest(box.xmin - {lon_delta}, -{geometry.MAX_LONGITUDE})",
        f"greatest(box.ymin - {lat_delta}, -{geometry.MAX_LATITUDE})",
        f"least(box.xmax + {lon_delta}, {geometry.MAX_LONGITUDE})",
        f"least(box.ymax + {lat_delta}, {geometry.MAX_LATITUDE})",
    )
    return f"transform(boxes, box -> {ring})"


def build_outlines(validated: DataFrame) -> DataFrame:
    """For each valid request, return one ring per rectangle, the ``srid`` used for buffering if any, and a ``notice``.

    Each corner becomes an arc between the outward normals of its two sides. If a request or its buffer is too
    wide for its UTM zone, the rectangles are expanded in degrees instead, by at least the buffer distance, and
    ``notice`` reports the fallback. In both cases an area's bounds contain its rectangles.
    """
    unbuffered = f"transform(boxes, box -> {geometry.bbox_to_ring(*(f'box.{side}' for side in BOUNDS_COLUMNS))})"
    is_buffered = "buffer_m > 0 AND array_max(flatten(grown).x) < double('inf')"
    return (
        validated.filter("problem IS NULL")
        .selectExpr(
            "aoi_id",
            "buffer_m",
            "boxes",
            evaluate_once(zone=BUFFER_ZONE, plain=unbuffered),
        )
        .withColumn("grown", _buffer_rectangles("plain", "zone", "buffer_m"))
        .selectExpr(
            "aoi_id",
            evaluate_once(
                srid=f"if({is_buffered}, zone, NULL)",
                rings=f"if({is_buffered}, grown, {_expand_boxes_sql()})",
                notice=f"if(buffer_m = 0 OR {is_buffered}, NULL, 'too_wide_for_its_zone')",
            ),
        )
    )


def buffer_notices(validated: DataFrame) -> DataFrame:
    """Return the valid requests whose buffer could not be applied in metres, with the reason."""
    return (
        build_outlines(validated)
        .filter("notice IS NOT NULL")
        .selectExpr("aoi_id", "notice AS reason")
    )


def build_areas(validated: DataFrame) -> DataFrame:
    """Return each valid request's area as a shape whose bounds are the request's envelope."""
    return with_bounds(
        build_outlines(validated).selectExpr("aoi_id", "array_distinct(rings) AS rings")
    )
