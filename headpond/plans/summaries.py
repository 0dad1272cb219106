"""Summary reports over the full layers and their links: by county, basin, owner, search radius and grid cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions.geometry import BBOX_CENTER_EXPRS
from headpond.functions.sql import finite_or_null, finite_sum, normalize_text, let
from headpond.operators.coverage import coverage_fraction
from headpond.operators.nearest import Proximity
from headpond.operators.ranking import exact_median, top_n_per_group
from headpond.operators.spatial import point_in_polygon_join, meeting
from headpond.plans.complexes import assign_complexes
from headpond.plans.joins import waterbody_dam_proximity
from headpond.session import run_in_parallel, materialize
from headpond.sources.layers import load_shapes, scan_dams, scan_shapes
from headpond.sources.tables import COUNTIES, DAMS, WATERBODIES, read_table

SWEEP_RADII_M = (100, 500, 1000, 2000, 5000, 10000, 20000)
GRID_CELLS_PER_DEGREE = (1, 8, 64)
SITES_PER_COUNTY = 5
LINKS_PER_STRATUM = 20
SHORE_BAND_M = 100
NEAR_BAND_M = 1000

WATER_DENSITY_SQL = """
WITH shapes AS (
    SELECT areasqkm, flatten(list_filter(rings, lambda ring: len(ring) >= 3
               AND len(list_filter(ring, lambda v: abs(v[1]) <= 180 AND abs(v[2]) <= 89)) = len(ring))) AS vertices,
           list_transform(vertices, lambda v: v[1]) AS xs, list_transform(vertices, lambda v: v[2]) AS ys
    FROM waterbodies
), places AS (
    SELECT (list_min(xs) + list_max(xs)) / 2 AS x, (list_min(ys) + list_max(ys)) / 2 AS y, areasqkm, true AS is_water
    FROM shapes WHERE len(vertices) > 0
    UNION ALL
    SELECT x, y, NULL, false FROM dams WHERE abs(x) <= 180 AND abs(y) <= 89
)
SELECT n AS cells_per_degree, CAST(floor(x * n) AS INT) AS cell_x, CAST(floor(y * n) AS INT) AS cell_y,
       count(*) FILTER (is_water) AS waterbody_count, count(*) FILTER (NOT is_water) AS dam_count,
       coalesce(sum(areasqkm) FILTER (isfinite(areasqkm)), 0) AS water_sqkm
FROM (SELECT *, unnest([1, 8, 64]) AS n FROM places)
GROUP BY ALL
"""


def _aggregate(
    df: DataFrame, group_columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    return df.groupBy(*group_columns).agg(*map(F.expr, agg_exprs))


def county_water_dam_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's waterbody count, stated water area, and total, linked and high-hazard dam counts."""
    waterbodies, counties = run_in_parallel(
        spark,
        lambda: load_shapes(spark, data_dir, WATERBODIES, "areasqkm"),
        lambda: load_shapes(spark, data_dir, COUNTIES),
    )
    dams = scan_dams(spark, data_dir, f"{normalize_text('hazard')} = 'high' AS is_high")
    waterbody_counties, dam_counties, linked_dams = run_in_parallel(
        spark,
        lambda: meeting(waterbodies, counties, ["wb_id"]),
        lambda: point_in_polygon_join(dams, counties, ["dam_id"]),
        Proximity(waterbodies, dams, "wb_id", "dam_id").first_shapes,
    )
    water_totals = _aggregate(
        waterbody_counties,
        ["county_id"],
        "count(*) AS waterbody_count",
        f"{finite_sum('areasqkm')} AS water_sqkm",
    )
    dam_totals = _aggregate(
        dam_counties.join(linked_dams, "dam_id", "left"),
        ["county_id"],
        "count(*) AS dam_count",
        "count(wb_id) AS linked_dam_count",
        "count_if(is_high) AS high_hazard_count",
    )
    all_counties = read_table(spark, data_dir, COUNTIES).select("county_id", "geoid")
    return (
        all_counties.join(water_totals, "county_id", "left")
        .join(dam_totals, "county_id", "left")
        .fillna(0)
    )


def basin_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drainage basin's waterbody, linked waterbody and dam counts, and its median link distance."""
    # Wrap the join key in a struct so that a null basin code still matches.
    waterbodies = read_table(spark, data_dir, WATERBODIES).selectExpr(
        "wb_id", "struct(huc8) AS basin", f"{finite_or_null('areasqkm')} AS area"
    )
    nearest_dams = waterbody_dam_proximity(spark, data_dir).nearest_points()
    links = materialize(nearest_dams.join(waterbodies.drop("area"), "wb_id"))
    linked_waterbodies = links.select("basin", "wb_id", "distance_m").distinct()
    summary = _aggregate(
        waterbodies,
        ["basin"],
        "count(*) AS waterbody_count",
        "min(if(area IS NULL, NULL, struct(-area, wb_id))).wb_id AS largest_wb_id",
    )
    return (
        summary.join(
            exact_median(linked_waterbodies, ["basin"], "distance_m"), "basin", "left"
        )
        .join(
            _aggregate(links, ["basin"], "count(DISTINCT dam_id) AS dams"),
            "basin",
            "left",
        )
        .selectExpr(
            "basin.huc8",
            "waterbody_count",
            "coalesce(total, 0) AS linked_count",
            "coalesce(dams, 0) AS dam_count",
            "median AS median_distance_m",
            "largest_wb_id",
        )
    )


def link_radius_sweep(
    spark: SparkSession, data_dir: str, radii_m: Sequence[int] = SWEEP_RADII_M
) -> DataFrame:
    """Count the waterbodies of each type that would be linked at each radius, using one search at the largest."""
    waterbodies = load_shapes(spark, data_dir, WATERBODIES, "ftype")
    nearest_dams = Proximity(
        waterbodies, scan_dams(spark, data_dir), "wb_id", "dam_id", max(radii_m)
    ).nearest_points()
    links = _aggregate(
        nearest_dams, ["wb_id"], "min(distance_m) AS distance_m", "count(*) AS pairs"
    )
    waterbodies_by_radius = (
        waterbodies.select("wb_id", "ftype")
        .join(links, "wb_id", "left")
        .selectExpr("*", f"explode(array({', '.join(map(str, radii_m))})) AS radius_m")
    )
    return _aggregate(
        waterbodies_by_radius,
        ["radius_m", "ftype"],
        "count(*) AS waterbody_count",
        "count_if(distance_m <= radius_m) AS linked_count",
        "sum(if(distance_m <= radius_m, pairs, 0)) AS pair_count",
        "avg(if(distance_m <= radius_m, distance_m, NULL)) AS mean_distance_m",
    )


def top_sites_per_county(
    spark: SparkSession, data_dir: str, count: int = SITES_PER_COUNTY
) -> DataFrame:
    """Return each county's largest waterbodies that have a dam in range, with the nearest dam and its owner."""
    with_positive_area = scan_shapes(
        spark, data_dir, WATERBODIES, "gnis_name", "areasqkm"
    ).filter(f"{finite_or_null('areasqkm')} > 0")
    waterbodies, counties = run_in_parallel(
        spark,
        lambda: materialize(with_positive_area),
        lambda: load_shapes(spark, data_dir, COUNTIES),
    )
    dams = scan_dams(spark, data_dir, "owner_names")
    waterbody_counties, nearest_dams = run_in_parallel(
        spark,
        lambda: meeting(waterbodies, counties, ["wb_id"]),
        Proximity(waterbodies, dams, "wb_id", "dam_id").first_points,
    )
    top_sites = top_n_per_group(
        waterbody_counties.join(nearest_dams.drop("place"), "wb_id"),
        ["county_id"],
        ["areasqkm DESC", "wb_id"],
        count,
    )
    return top_sites.join(dams, "dam_id").select(
        "county_id",
        "place",
        "wb_id",
        "gnis_name",
        "areasqkm",
        "dam_id",
        "owner_names",
        "distance_m",
    )


def water_by_owner_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate linked dams, waterbodies and water area by the nearest dam's state and each of its owner types."""
    parsed_types_expr = f"array_remove(array_distinct(transform(split(owner_types, ';'), item -> {normalize_text('item')})), '')"
    owner_types_expr = let(
        "kinds", parsed_types_expr, "if(size(kinds) > 0, kinds, array('unknown'))"
    )
    dams = read_table(spark, data_dir, DAMS).selectExpr(
        "dam_id", "state_name", f"explode({owner_types_expr}) AS owner_type"
    )
    areas = read_table(spark, data_dir, WATERBODIES).select("wb_id", "areasqkm")
    links = (
        waterbody_dam_proximity(spark, data_dir)
        .nearest_points()
        .join(areas, "wb_id")
        .join(dams, "dam_id")
    )
    group_columns = ["state_name", "owner_type"]
    members = links.selectExpr(
        *group_columns,
        "stack(2, true, dam_id, NULL, false, wb_id, areasqkm) AS (is_dam, id, areasqkm)",
    )
    return _aggregate(
        members.distinct(),
        group_columns,
        "count_if(is_dam) AS dam_count",
        "count_if(NOT is_dam) AS waterbody_count",
        f"{finite_sum('areasqkm')} AS water_sqkm",
    )


def approx_link_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the distance from linked waterbodies to their nearest dam, by dam state."""
    links = (
        waterbody_dam_proximity(spark, data_dir)
        .first_points()
        .join(read_table(spark, data_dir, DAMS), "dam_id")
    )
    quantiles = _aggregate(
        links,
        ["state_name"],
        "count(*) AS link_count",
        "percentile_approx(distance_m, array(0.5, 0.9, 0.99), 10000) AS q",
    )
    return quantiles.selectExpr(
        "state_name", "link_count", "q[0] AS p50_m", "q[1] AS p90_m", "q[2] AS p99_m"
    )


def link_review_sample(
    spark: SparkSession, data_dir: str, size: int = LINKS_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Sample links for manual review, stratified by waterbody type and distance band.

    Links are ranked by a seeded hash of their IDs, so the sample is deterministic.
    """
    band_expr = f"""CASE WHEN distance_m <= {SHORE_BAND_M} THEN 'shore'
                    WHEN distance_m <= {NEAR_BAND_M} THEN 'near' ELSE 'far' END"""
    nearest_dams = (
        waterbody_dam_proximity(spark, data_dir)
        .nearest_points()
        .join(read_table(spark, data_dir, WATERBODIES), "wb_id")
    )
    links = materialize(
        nearest_dams.selectExpr(
            f"struct(ftype, {band_expr} AS band) AS stratum",
            "wb_id",
            "dam_id",
            "distance_m",
        )
    )
    sample = top_n_per_group(
        links,
        ["stratum"],
        [f"xxhash64(wb_id, dam_id, {seed:d})", "wb_id", "dam_id"],
        size,
    )
    return sample.join(
        _aggregate(links, ["stratum"], "count(*) AS stratum_size"), "stratum"
    ).selectExpr(
        "stratum.*", "place AS draw_no", "stratum_size", "wb_id", "dam_id", "distance_m"
    )


def water_density_grid(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: Sequence[int] = GRID_CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate waterbodies, water area and dams per grid cell, at several resolutions in one pass."""
    waterbodies = scan_shapes(spark, data_dir, WATERBODIES, "areasqkm")
    points = waterbodies.selectExpr(
        f"{BBOX_CENTER_EXPRS[0]} AS x",
        f"{BBOX_CENTER_EXPRS[1]} AS y",
        "areasqkm",
        "true AS is_water",
    ).union(scan_dams(spark, data_dir).selectExpr("x", "y", "NULL", "false"))
    points_by_resolution = points.selectExpr(
        "*",
        f"explode(array({', '.join(map(str, cells_per_degree))})) AS cells_per_degree",
    )
    cells = points_by_resolution.selectExpr(
        "*", *(f"int(floor({axis} * cells_per_degree)) AS cell_{axis}" for axis in "xy")
    )
    return _aggregate(
        cells,
        ["cells_per_degree", "cell_x", "cell_y"],
        "count_if(is_water) AS waterbody_count",
        "count_if(NOT is_water) AS dam_count",
        f"{finite_sum('areasqkm')} AS water_sqkm",
    )


def approx_water_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each county covered by water, to nine decimal places, counting overlaps once."""
    waterbodies, counties = run_in_parallel(
        spark,
        lambda: materialize(
            assign_complexes(load_shapes(spark, data_dir, WATERBODIES))
        ),
        lambda: load_shapes(spark, data_dir, COUNTIES, "geoid"),
    )
    coverage = counties.join(
        coverage_fraction(counties, waterbodies, "county_id", "wb_id"),
        "county_id",
        "left",
    )
    return coverage.selectExpr(
        "county_id", "geoid", "coalesce(share, 0D) AS water_share"
    )
