"""Spatial grouping: connected water complexes, their dissolved outlines, and dam clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import geometry
from headpond.functions.geometry import BOUNDS_COLUMNS, TOTAL_BOUNDS_EXPRS
from headpond.operators.components import with_component
from headpond.operators.dissolve import extract_boundary, dissolve
from headpond.operators.grouping import density_clusters, intersecting_components
from headpond.operators.salting import skew_safe_join
from headpond.operators.spatial import with_point_bounds
from headpond.session import materialize, resolve_output_dir
from headpond.sources.layers import load_shapes, scan_dams
from headpond.sources.sinks import write_parquet
from headpond.sources.tables import WATERBODIES

CLUSTER_RADIUS_M = 2000.0
MIN_CORE_NEIGHBOURS = 3


def assign_complexes(shapes: DataFrame) -> DataFrame:
    """Add ``complex_id`` and the complex's ``member_count`` to each waterbody shape. Neither lookup is broadcast."""
    components = intersecting_components(shapes, "wb_id")
    member_counts = components.groupBy(F.expr("component AS complex_id")).agg(
        F.expr("count(*) + 1 AS member_count")
    )
    members = with_component(shapes, "wb_id", components.hint("merge"), "complex_id")
    return skew_safe_join(
        members, member_counts.hint("merge"), ["complex_id"], "left"
    ).fillna(1, "member_count")


def connected_waterbodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each waterbody's complex: a connected component of intersecting shapes, identified by its lowest id."""
    return assign_complexes(load_shapes(spark, data_dir, WATERBODIES)).select(
        "wb_id", "complex_id", "member_count"
    )


def dissolve_water_complexes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each complex's dissolved outline, and return its bounds and union area (overlaps count once).

    ``complex_outlines`` holds the shoreline as numbered segments, oriented with the water on the left.
    ``complex_areas`` holds the same area as polygons of bounded size, for rendering the fill on a map.
    """
    is_simple_singleton = (
        f"member_count = 1 AND {geometry.is_simple('rings')} AS is_plain"
    )
    out_dir = resolve_output_dir(spark, out_dir)
    shapes = load_shapes(spark, data_dir, WATERBODIES)
    members = materialize(assign_complexes(shapes).selectExpr("*", is_simple_singleton))
    simple_singletons = members.filter("is_plain").selectExpr(
        "complex_id", "0L", "0L", "NULL", geometry.ring_to_polygons("rings[0]")
    )
    tiles = dissolve(members.filter("NOT is_plain"), "complex_id").union(
        simple_singletons
    )
    tiles_with_area = tiles.selectExpr(
        "*", f"{geometry.polygons_area('polygons')} AS area"
    )
    written_tiles = write_parquet(tiles_with_area, f"{out_dir}/complex_areas")
    write_parquet(
        extract_boundary(written_tiles, "complex_id"), f"{out_dir}/complex_outlines"
    )
    total_areas = written_tiles.groupBy("complex_id").agg(F.expr("sum(area) AS area"))
    complexes = (
        members.groupBy("complex_id", "member_count")
        .agg(*map(F.expr, TOTAL_BOUNDS_EXPRS))
        .join(total_areas, "complex_id", "left")
    )
    return complexes.selectExpr(
        "complex_id",
        "member_count",
        "coalesce(area, 0D) AS union_size",
        *BOUNDS_COLUMNS,
    )


def dam_clusters(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = CLUSTER_RADIUS_M,
    min_neighbours: int = MIN_CORE_NEIGHBOURS,
) -> DataFrame:
    """Return each located dam's density-based cluster, if any, with its bounds as a proposed area of interest."""
    dams = materialize(
        density_clusters(scan_dams(spark, data_dir), "dam_id", radius_m, min_neighbours)
    )
    clustered = dams.filter("cluster_id IS NOT NULL")
    cluster_bounds = (
        with_point_bounds(clustered)
        .groupBy("cluster_id")
        .agg(*map(F.expr, TOTAL_BOUNDS_EXPRS))
    )
    dams_with_bounds = skew_safe_join(
        clustered, cluster_bounds, ["cluster_id"]
    ).unionByName(dams.filter("cluster_id IS NULL"), allowMissingColumns=True)
    return dams_with_bounds.selectExpr(
        "dam_id", "role AS dam_role", "cluster_id", *BOUNDS_COLUMNS
    )
