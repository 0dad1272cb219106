"""Clip shapes to the regions they intersect.

Most shapes lie entirely inside or outside a region and are handled by SQL expressions. Only those that cross a
region's boundary are sent to a Python UDF, together with the nearby section of that boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from headpond.functions import geometry
from headpond.functions.geometry import BOUNDS_COLUMNS, POLYGONS_TYPE, SHAPE_TYPE
from headpond.functions.sql import alias_expressions, evaluate_once
from headpond.kernels import cutting
from headpond.operators.grid import box_join
from headpond.operators.spatial import CELL_DEGREES, REGION_BOUNDS
from headpond.session import materialize

INTERSECTION_TYPE = f"struct<rings: {SHAPE_TYPE}, mass: struct<area: double, x: double, y: double>, ground: {POLYGONS_TYPE}>"

# Fraction of a shape's area retained after clipping; null if its original area was zero.
RETAINED_FRACTION_SQL = f"round(CASE WHEN cut_mass IS NOT NULL THEN cut_share WHEN {geometry.area('rings')} > 0 THEN 1D END, 6)"


def _intersection(shape_column: str, mask_column: str) -> Column:
    """Intersect two shape columns, returning ``rings``, ``mass`` (area and centroid) and ``ground`` (polygons)."""
    return_type = DataType.fromDDL(INTERSECTION_TYPE)
    arrow_type = to_arrow_type(return_type)

    def intersect_batch(shapes: pa.Array, masks: pa.Array) -> pa.Array:
        return cutting.clip(shapes, masks).cast(arrow_type)

    return F.arrow_udf(intersect_batch, return_type)(shape_column, mask_column)


def with_clip_mask(pairs: DataFrame) -> DataFrame:
    """Replace ``outline`` with a clip ``mask``, null unless the shape crosses it. Shapes outside get null ``rings``."""
    mask = geometry.from_edges(geometry.trim_to_box("outline", *BOUNDS_COLUMNS))
    return pairs.selectExpr(
        "*", evaluate_once(place=geometry.classify_containment("outline", "rings"))
    ).selectExpr(
        "* EXCEPT (place, outline, rings)",
        "if(place != 'outside', rings, NULL) AS rings",
        f"if(place = 'across', {mask}, NULL) AS mask",
    )


def clip_to_outline(
    pairs: DataFrame, original_area: str = geometry.area("rings")
) -> DataFrame:
    """Clip each row's ``rings`` to its region's ``outline`` and update its bounds.

    The result is materialized eagerly. Rows that need no clipping bypass the Python UDF.
    """
    return apply_clip_mask(
        materialize(with_clip_mask(pairs).where("rings IS NOT NULL")), original_area
    )


def apply_clip_mask(
    pairs: DataFrame, original_area: str = geometry.area("rings")
) -> DataFrame:
    """Clip the materialized output of :func:`with_clip_mask`. This is the final step of :func:`clip_to_outline`."""
    pairs, subject = pairs.where("rings IS NOT NULL"), geometry.trim_to_box(
        "rings", *REGION_BOUNDS
    )
    passthrough_columns = [
        name
        for name in pairs.columns
        if name not in ("mask", "rings", *BOUNDS_COLUMNS, *REGION_BOUNDS)
    ]
    clipped = (
        pairs.where("mask IS NOT NULL")
        .selectExpr("*", evaluate_once(subject=subject))
        .withColumn("shared", _intersection("subject", "mask"))
        .selectExpr("*", evaluate_once(cut="shared"))
        .where("size(cut.rings) > 0")
        .selectExpr(
            *passthrough_columns,
            "cut.rings AS rings",
            *alias_expressions(geometry.bounds("flatten(cut.rings)")),
            "cut.ground AS cut_ground",
            "cut.mass AS cut_mass",
            f"try_divide(cut.mass.area, {original_area}) AS cut_share",
        )
    )
    return (
        pairs.where("mask IS NULL")
        .select(*passthrough_columns, "rings", *BOUNDS_COLUMNS)
        .unionByName(materialize(clipped), True)
    )


def clip(shapes: DataFrame, regions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per intersecting shape and region, with the attributes of both and their intersection.

    For a clipped shape, ``cut_mass`` holds the remaining area and centroid, and ``cut_share`` the fraction of area
    retained. ``cut_ground`` holds the valid polygons of a multipart result. All three are null for unclipped shapes.
    """
    return clip_to_outline(box_join(shapes, regions, key, CELL_DEGREES))


def clip_large_shapes(
    shapes: DataFrame, regions: DataFrame, region_key: Sequence[str]
) -> DataFrame:
    """Clip shapes that are larger than the regions. Like :func:`clip`, but tiles and trims the shapes instead."""
    shapes_with_area = shapes.selectExpr("*", f"{geometry.area('rings')} AS whole_area")
    pairs = box_join(regions, shapes_with_area, region_key, CELL_DEGREES).selectExpr(
        f"* EXCEPT (rings, outline, {', '.join(BOUNDS_COLUMNS + REGION_BOUNDS)})",
        f"{geometry.from_edges('outline')} AS rings",
        f"{geometry.to_edges('rings')} AS outline",
        *(
            f"{old} AS {new}"
            for old, new in zip(
                BOUNDS_COLUMNS + REGION_BOUNDS, REGION_BOUNDS + BOUNDS_COLUMNS
            )
        ),
    )
    return clip_to_outline(pairs, "whole_area").drop("whole_area")
