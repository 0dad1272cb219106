"""Compute the fraction of each region covered by shapes, counting overlaps once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.functions import geometry
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import evaluate_once
from headpond.operators.clip import clip
from headpond.operators.dissolve import dissolve
from headpond.session import materialize


def coverage_fraction(
    regions: DataFrame, shapes: DataFrame, region_id: str, shape_id: str
) -> DataFrame:
    """Return the fraction (``share``) of each region covered by at least one shape, omitting zero-area regions.

    ``shapes`` must include ``complex_id`` and ``member_count``. No sampling is used, so even thin slivers count.
    Isolated simple rings are measured directly; all other shapes are dissolved first.
    """

    def to_parts(df: DataFrame, complex_id: str, is_isolated: str) -> DataFrame:
        is_plain = f"{is_isolated} AND {geometry.is_simple('rings')}"
        part_key = f"struct({region_id}, {complex_id} AS complex_id) AS part"
        return df.selectExpr(
            part_key, "rings", *BOUNDS_COLUMNS, evaluate_once(is_plain=is_plain)
        )

    regions = regions.select(region_id, "rings", *BOUNDS_COLUMNS)
    clipped_parts = to_parts(
        clip(shapes, regions, [shape_id]), "complex_id", "member_count = 1"
    )
    all_parts = materialize(
        clipped_parts.union(to_parts(regions, "bigint(NULL)", "true"))
    )
    dissolved_areas = dissolve(all_parts.filter("NOT is_plain"), "part").selectExpr(
        "part", geometry.polygons_area("polygons")
    )
    areas = (
        all_parts.filter("is_plain")
        .selectExpr("part", f"{geometry.area('rings')} AS area")
        .union(dissolved_areas)
    )
    totals = areas.groupBy(f"part.{region_id}").agg(
        F.expr("sum(if(part.complex_id IS NULL, 0, area)) AS covered"),
        F.expr("sum(if(part.complex_id IS NULL, area, 0)) AS whole"),
    )
    # Round off floating-point differences caused by nondeterministic summation order.
    return totals.filter("whole > 0").selectExpr(
        region_id, "round(least(1D, covered / whole), 9) AS share"
    )
