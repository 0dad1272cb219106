"""Convert shapes into valid OGC Simple Features geometries for GIS tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headpond.functions import geometry
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import alias_expressions, evaluate_once
from headpond.kernels import wkb
from headpond.operators.dissolve import union_regions

GEOMETRY_PARTS = ("polygons", "lines", "points")


def with_polygons(shapes: DataFrame) -> DataFrame:
    """Add the ``polygons`` covered by ``rings``, with counter-clockwise shells and no overlaps or self-intersections.

    Most rows stay in the JVM: a single pass proves their ring is simple, or clipping has already set ``cut_ground``.
    The rest, such as winding lakes and lakes with islands, are repaired in batches. ``shapes`` is read twice.
    """
    precomputed = "cut_ground" if "cut_ground" in shapes.columns else "NULL"
    flagged = shapes.selectExpr(
        "*",
        evaluate_once(
            is_plain=f"{precomputed} IS NOT NULL OR ({geometry.is_simple('rings')}) <=> true"
        ),
    )
    polygons_expr = evaluate_once(
        polygons=f"coalesce({precomputed}, {geometry.ring_to_polygons('rings[0]')})"
    )
    regions = "transform(filter(rings, ring -> size(ring) > 2), ring -> array(ring))"
    repaired = flagged.filter("NOT is_plain").withColumn(
        "traced", union_regions(regions)
    )
    valid = flagged.filter("is_plain").selectExpr("*", polygons_expr)
    return valid.union(
        repaired.selectExpr("* EXCEPT (traced)", evaluate_once(polygons="traced"))
    ).drop("is_plain")


def with_geometry_parts(shapes: DataFrame, keep_touching: bool = False) -> DataFrame:
    """Add each shape's ``polygons``, falling back to ``lines`` then ``points`` if it has no area, and recompute bounds.

    With ``keep_touching``, always keep the lines and points left where a shape only touched the clip boundary.
    """
    edges = f"zip_with(ring, {geometry.next_vertices('ring')}, (a, b) -> array(least(a, b), greatest(a, b)))"
    degenerate_rings = f"filter(rings, ring -> size(polygons) = 0 OR ({keep_touching} AND size(ring) < 3))"
    segments = (
        f"array_distinct(flatten(transform({degenerate_rings}, ring -> {edges})))"
    )
    points = f"array_distinct(flatten(filter({degenerate_rings}, ring -> size(array_distinct(ring)) = 1)))"
    return (
        with_polygons(shapes)
        .selectExpr(
            "*", evaluate_once(lines=f"filter({segments}, line -> line[0] != line[1])")
        )
        .selectExpr(
            "*",
            evaluate_once(
                points=f"filter({points}, dot -> {keep_touching} OR size(lines) = 0)"
            ),
        )
        .drop(*BOUNDS_COLUMNS)
        .selectExpr(
            "*",
            evaluate_once(
                vertices="concat(flatten(flatten(polygons)), flatten(lines), points)"
            ),
        )
        .selectExpr(
            "* EXCEPT (vertices)", *alias_expressions(geometry.bounds("vertices"))
        )
    )


def parts_wkb() -> Column:
    """Encode the columns added by :func:`with_geometry_parts` as well-known binary (WKB)."""
    closed_polygons = F.expr(
        "transform(polygons, loops -> transform(loops, loop -> loop || slice(loop, 1, 1)))"
    )
    return F.arrow_udf(wkb.geometry, "binary")(closed_polygons, "lines", "points")


def point_wkb() -> Column:
    """Encode the point ``x, y`` as well-known binary (WKB)."""
    return F.arrow_udf(wkb.point, "binary")(F.struct("x", "y"))
