"""Projections and distances for geographic coordinates: UTM zones, Web Mercator and great circles.

The SRID is a column, so rows in different zones share one query plan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from headpond.functions.geometry import SHAPE_TYPE
from headpond.functions.sql import double
from headpond.kernels.batches import ShapeBatch
from headpond.kernels.distance import METRE_DECIMALS
from headpond.kernels.utm import (
    UTM_NORTH,
    UTM_SOUTH,
    WEB_MERCATOR,
    to_degrees,
    to_metres,
)

WGS84 = 4326
UTM_LATITUDES = (-80, 84)
MEAN_RADIUS_M = 6_371_008.8
# Lower bound on the length of a degree of latitude in all supported projections.
MIN_METRES_PER_DEGREE = 110_000.0
# Per-row upper bound on how far a straight projected edge can curve outside its endpoints' bounds in degrees.
EDGE_CURVATURE_MARGIN_DEGREES = "least(90D, radians(pow(xmax - xmin + ymax - ymin, 2)) / 2 / cos(radians(greatest(-ymin, ymax))))"


def _zone_number(longitude: str) -> str:
    return f"int(greatest(1, least(60, floor(({longitude} + 180) / 6) + 1)))"


def zone(longitude: str, latitude: str) -> str:
    """Return the EPSG code of a point's UTM zone, falling back to Web Mercator near the poles."""
    south, north = UTM_LATITUDES
    return f"""CASE WHEN {latitude} > {north} OR {latitude} < {south} THEN {WEB_MERCATOR}
        WHEN {latitude} < 0 THEN {UTM_SOUTH} + {_zone_number(longitude)}
        WHEN {latitude} >= 0 THEN {UTM_NORTH} + {_zone_number(longitude)} END"""


def max_degree_span(distance_m: float, latitude: str) -> tuple[str, str]:
    """Return upper bounds on the degrees of longitude and latitude that a distance spans from a given latitude."""
    lat_span = double(distance_m / MIN_METRES_PER_DEGREE)
    return (
        f"least(360D, {lat_span} / cos(radians(least(abs({latitude}) + {lat_span}, 89.99D))))",
        lat_span,
    )


def utm_zones_within(distance_m: float) -> str:
    """Return all zones that may contain a point within ``distance_m`` of the row's bounds."""
    lon_span, lat_span = max_degree_span(distance_m, "greatest(-ymin, ymax)")
    first_zone = _zone_number(f"xmin - {lon_span}")
    last_zone = _zone_number(f"xmax + {lon_span}")
    min_lat = f"ymin - {lat_span}"
    max_lat = f"ymax + {lat_span}"
    south, north = UTM_LATITUDES
    return f"""concat(
        if({max_lat} >= 0 AND {min_lat} <= {north}, sequence({UTM_NORTH} + {first_zone}, {UTM_NORTH} + {last_zone}), array()),
        if({min_lat} < 0 AND {max_lat} >= {south}, sequence({UTM_SOUTH} + {first_zone}, {UTM_SOUTH} + {last_zone}), array()),
        if({max_lat} > {north} OR {min_lat} < {south}, array({WEB_MERCATOR}), array()))"""


def _transform_shape(transform_fn, shape: str, srid: str) -> Column:
    def transform_batch(shapes: pa.Array, srids: pa.Array) -> pa.Array:
        batch = ShapeBatch.from_arrow(shapes)
        vertex_srids = np.repeat(np.asarray(srids), np.diff(batch.vertex_starts))
        return batch._replace(
            vertices=transform_fn(batch.vertices, vertex_srids)
        ).to_arrow()

    return F.arrow_udf(transform_batch, SHAPE_TYPE)(F.expr(shape), F.expr(srid))


def project_shape(shape: str, srid: str) -> Column:
    """Project a shape from degrees to the given SRID. Neither argument may be null."""
    return _transform_shape(to_metres, shape, srid)


def unproject_shape(shape: str, srid: str) -> Column:
    """Convert a shape from the given SRID back to degrees. Neither argument may be null."""
    return _transform_shape(to_degrees, shape, srid)


def to_cartesian(longitude: str, latitude: str) -> dict[str, str]:
    """Convert a point to Cartesian ``x, y, z`` in metres. Chord lengths preserve great-circle distance ordering."""
    radius = double(MEAN_RADIUS_M)
    return {
        "x": f"{radius} * cos(radians({latitude})) * cos(radians({longitude}))",
        "y": f"{radius} * cos(radians({latitude})) * sin(radians({longitude}))",
        "z": f"{radius} * sin(radians({latitude}))",
    }


def chord_to_arc_m(chord: str) -> str:
    """Convert a chord length to a great-circle distance, rounded to millimetres."""
    diameter = double(2 * MEAN_RADIUS_M)
    return (
        f"round({diameter} * asin(least(1D, {chord} / {diameter})), {METRE_DECIMALS})"
    )


def great_circle_m(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the haversine distance between two points, rounded to millimetres."""
    haversine = f"""pow(sin(radians(({y2}) - ({y1})) / 2), 2)
        + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians(({x2}) - ({x1})) / 2), 2)"""
    return chord_to_arc_m(f"{double(2 * MEAN_RADIUS_M)} * sqrt({haversine})")
