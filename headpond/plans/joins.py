"""Spatial joins between whole layers, without clipping to areas of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import geometry, projection
from headpond.functions.geometry import BBOX_CENTER_EXPRS
from headpond.operators.clip import RETAINED_FRACTION_SQL, clip
from headpond.operators.matching import match_closest_first
from headpond.operators.nearest import LINK_DISTANCE_M, Proximity, nearest_unbounded
from headpond.operators.salting import skew_safe_join
from headpond.operators.shapes import to_shapes
from headpond.operators.sharing import count_shared_items
from headpond.operators.spatial import (
    CELL_DEGREES,
    point_in_polygon_join,
    meeting,
    find_intersecting_pairs,
)
from headpond.session import run_in_parallel, materialize
from headpond.sources.layers import load_shapes, scan_dams, scan_shapes
from headpond.sources.tables import COUNTIES, DAMS, WATERBODIES, read_spread, read_table

REVIEWED_DAMS = 3


def waterbody_dam_proximity(
    spark: SparkSession, data_dir: str, radius_m: float = LINK_DISTANCE_M
) -> Proximity:
    """Build a proximity search over all waterbodies and located dams, measuring in each dam's projection zone."""
    return Proximity(
        load_shapes(spark, data_dir, WATERBODIES),
        scan_dams(spark, data_dir),
        "wb_id",
        "dam_id",
        radius_m,
    )


def waterbody_county_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join waterbodies to the counties they intersect."""
    raw_waterbodies = read_spread(spark, data_dir, WATERBODIES).select(
        "wb_id", "gnis_name", "rings"
    )
    waterbodies, counties = run_in_parallel(
        spark,
        lambda: materialize(to_shapes(raw_waterbodies, keep_shapeless=True)),
        lambda: load_shapes(spark, data_dir, COUNTIES, "county_name", "geoid"),
    )
    joined = meeting(
        waterbodies.filter("rings IS NOT NULL"),
        counties,
        ["wb_id"],
        keep_unmatched=True,
    )
    joined = joined.unionByName(
        waterbodies.filter("rings IS NULL"), allowMissingColumns=True
    )
    return joined.select("wb_id", "county_id", "gnis_name", "county_name", "geoid")


def dam_county_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join dams to the counties that cover their points."""
    dams = read_table(spark, data_dir, DAMS).select("dam_id", "dam_name", "x", "y")
    joined = point_in_polygon_join(
        dams,
        load_shapes(spark, data_dir, COUNTIES, "county_name", "geoid"),
        ["dam_id"],
        keep_unmatched=True,
    )
    return joined.select("dam_id", "county_id", "dam_name", "county_name", "geoid")


def nearest_waterbody_left(
    spark: SparkSession, data_dir: str, max_distance_m: float = LINK_DISTANCE_M
) -> DataFrame:
    """Left join dams to their nearest waterbodies within ``max_distance_m``, including ties."""
    nearest = waterbody_dam_proximity(spark, data_dir, max_distance_m).nearest_shapes()
    nearest_with_names = nearest.join(
        read_table(spark, data_dir, WATERBODIES).select("wb_id", "gnis_name"), "wb_id"
    )
    srid = f"if({geometry.is_valid_lon_lat('x', 'y')}, {projection.zone('x', 'y')}, NULL) AS srid"
    joined = read_table(spark, data_dir, DAMS).join(
        nearest_with_names, "dam_id", "left"
    )
    return joined.selectExpr(
        "dam_id", "wb_id", "gnis_name", srid, "distance_m AS dist_m"
    )


def nearest_dam_whole_layer(
    spark: SparkSession, data_dir: str, max_distance_m: float = LINK_DISTANCE_M
) -> DataFrame:
    """Return each waterbody's nearest dams in range. A link is mutual if no other waterbody is closer to that dam."""
    proximity = waterbody_dam_proximity(spark, data_dir, max_distance_m)
    min_distances = proximity.first_shapes().selectExpr(
        "dam_id", "distance_m AS closest_m"
    )
    links = skew_safe_join(proximity.nearest_points(), min_distances, ["dam_id"])
    return links.selectExpr(
        "wb_id", "dam_id", "distance_m", "distance_m <= closest_m AS is_mutual"
    )


def nearest_three_dams(
    spark: SparkSession, data_dir: str, max_distance_m: float = LINK_DISTANCE_M
) -> DataFrame:
    """Return each waterbody's three nearest dams and the total count in range, for reviewing ambiguous links."""
    proximity = waterbody_dam_proximity(spark, data_dir, max_distance_m)
    ranked_dams = proximity.first_points(REVIEWED_DAMS).join(
        proximity.points_in_reach(), "wb_id"
    )
    return ranked_dams.selectExpr(
        "wb_id", "place", "dam_id", "distance_m", "in_reach AS dams_in_reach"
    )


def nearest_dam_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dam nearest to each waterbody's bounding box center by great-circle distance, with no radius limit."""
    centers = scan_shapes(spark, data_dir, WATERBODIES).selectExpr(
        "wb_id", f"{BBOX_CENTER_EXPRS[0]} AS x", f"{BBOX_CENTER_EXPRS[1]} AS y"
    )
    return nearest_unbounded(centers, scan_dams(spark, data_dir), "wb_id", "dam_id")


def one_to_one_links(
    spark: SparkSession, data_dir: str, max_distance_m: float = LINK_DISTANCE_M
) -> DataFrame:
    """Greedily match waterbodies and dams one-to-one, closest pairs first."""
    shapes = load_shapes(spark, data_dir, WATERBODIES)
    dams = scan_dams(spark, data_dir)
    return match_closest_first(shapes, dams, "wb_id", "dam_id", max_distance_m)


def waterbody_county_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each waterbody in each county it intersects, and flag the county with the largest share."""
    waterbodies, counties = run_in_parallel(
        spark,
        lambda: load_shapes(spark, data_dir, WATERBODIES, "areasqkm"),
        lambda: load_shapes(spark, data_dir, COUNTIES),
    )
    shares = clip(waterbodies, counties, ["wb_id"]).selectExpr(
        "wb_id", "county_id", "areasqkm", f"{RETAINED_FRACTION_SQL} AS share"
    )
    return shares.selectExpr(
        "* EXCEPT (areasqkm)",
        "share * areasqkm AS apportioned_sqkm",
        "row_number() OVER (PARTITION BY wb_id ORDER BY share DESC, county_id) = 1 AS is_main",
    )


def county_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of counties that touch or share a waterbody, with the number of shared waterbodies."""
    waterbodies, counties = run_in_parallel(
        spark,
        lambda: load_shapes(spark, data_dir, WATERBODIES),
        lambda: load_shapes(spark, data_dir, COUNTIES),
    )
    waterbody_counties, touching_pairs = run_in_parallel(
        spark,
        lambda: materialize(
            meeting(waterbodies, counties, ["wb_id"]).select("wb_id", "county_id")
        ),
        lambda: find_intersecting_pairs(counties, "county_id", 4 * CELL_DEGREES),
    )
    return (
        count_shared_items(waterbody_counties, "county_id", "wb_id")
        .unionByName(touching_pairs, allowMissingColumns=True)
        .groupBy("county_id", F.expr("other_id AS other_county_id"))
        .agg(
            F.expr("any(shared IS NULL) AS touching"),
            F.expr("coalesce(sum(shared), 0) AS shared_waterbodies"),
        )
    )
