"""Data quality reports on the records that the per-area tables drop or misassign under their own rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions.sql import string_array_literal
from headpond.operators.salting import skew_safe_join
from headpond.plans import layouts
from headpond.plans.joins import waterbody_dam_proximity
from headpond.plans.linking import CLEAN_PAIR_KEY, SITE_KEY
from headpond.plans.stored_links import StoredLinks
from headpond.session import run_in_parallel


def empty_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per request and table of a full run, whether it has rows and, if not, the first empty input blocking it."""
    links = StoredLinks.read(spark, data_dir, tables=())
    run_log, pairs = run_in_parallel(
        spark, lambda: links.log, lambda: links.proximity.first_points()
    )
    checks = {
        "no_waterbody_in_area": links.waterbodies,
        "no_dam_in_area": links.dams,
        "no_pair_in_reach": pairs,
    }
    passed_checks = reduce(
        DataFrame.union,
        (df.selectExpr("aoi_id", f"'{name}' AS gate") for name, df in checks.items()),
    )
    waterbody_check, dam_check, _ = checks
    table_checks = {
        layouts.WATERBODY_COUNTY: [waterbody_check],
        layouts.DAM_EXPORT: [dam_check],
        layouts.VIABILITY: [dam_check],
    }
    map_entries = ", ".join(
        f"'{layout.name}', {string_array_literal(table_checks.get(layout, checks))}"
        for layout in links.exports()
    )
    return (
        run_log.join(
            passed_checks.groupBy("aoi_id").agg(F.expr("collect_set(gate) AS passed")),
            "aoi_id",
            "left",
        )
        .selectExpr("*", f"explode(map({map_entries})) AS (table_name, gates)")
        .selectExpr(
            "*",
            "coalesce(reason, get(array_except(gates, coalesce(passed, array())), 0)) AS stopped_by",
        )
        .selectExpr(
            "aoi_id", "table_name", "stopped_by IS NULL AS has_rows", "stopped_by"
        )
    )


def _summarise_duplicates(
    df: DataFrame, key: Sequence[str], *extra_aggs: str
) -> DataFrame:
    agg_exprs = (
        "min(wb_id) AS wb_id",
        "min_by(dam_id, struct(wb_id, dam_id)) AS dam_id",
        "count(*) AS pair_count",
    )
    return df.groupBy(*key).agg(*map(F.expr, (*agg_exprs, *extra_aggs)))


def dedup_pair_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained pair, pair count and minimum distance for each deduplicated row of the cleaned pair table."""
    kept_distance_expr = "min_by(distance_m, struct(wb_id, dam_id)) AS kept_distance_m"
    pairs = StoredLinks.read(spark, data_dir, [layouts.CLEAN_PAIRS]).named_pairs()
    return _summarise_duplicates(
        pairs,
        CLEAN_PAIR_KEY,
        kept_distance_expr,
        "min(distance_m) AS closest_distance_m",
    )


def dedup_template_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site template row's retained pair and the number of pairs sharing its name, centroid and owner."""
    return _summarise_duplicates(
        StoredLinks.read(spark, data_dir, [layouts.SITE_TEMPLATE]).sites(), SITE_KEY
    )


def unlinked_waterbodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clipped waterbodies missing from each area's pair table, with any dam missed because of clipping."""
    links = StoredLinks.read(spark, data_dir, tables=())
    area_pairs, unclipped_pairs = run_in_parallel(
        spark,
        lambda: links.proximity.first_points(),
        lambda: waterbody_dam_proximity(spark, data_dir).first_points(),
    )
    areas_with_dams = links.dams.selectExpr("aoi_id", "true AS has_dams").distinct()
    unlinked = links.waterbodies.select("aoi_id", "wb_id").join(
        area_pairs, ["aoi_id", "wb_id"], "left_anti"
    )
    flagged = skew_safe_join(unlinked, areas_with_dams, ["aoi_id"], "left")
    return skew_safe_join(flagged, unclipped_pairs, ["wb_id"], "left").selectExpr(
        "aoi_id",
        "wb_id",
        "if(has_dams, 'too_far', 'no_dam_in_area') AS reason",
        "dam_id AS missed_dam_id",
        "distance_m AS missed_distance_m",
    )


def county_overwrite_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per area, the dams that the final viability table assigns to the wrong county."""
    links = StoredLinks.read(spark, data_dir, [layouts.WATERBODY_COUNTY])
    dam_counties, first_counties = run_in_parallel(
        spark, links.dam_counties, links.first_waterbody_counties
    )
    area_counties = links.area_counties(first_counties).selectExpr(
        "aoi_id", "county_id AS chosen_county_id"
    )
    # A dam has one row per covering county, or a single row with a null county, so it matches at most once.
    return (
        skew_safe_join(dam_counties, area_counties, ["aoi_id"])
        .groupBy("aoi_id", "chosen_county_id")
        .agg(
            F.expr("count(DISTINCT dam_id) AS dam_count"),
            F.expr("count(DISTINCT county_id) AS dam_county_count"),
            F.expr(
                "count(DISTINCT dam_id) - count_if(county_id <=> chosen_county_id) AS misassigned_dams"
            ),
        )
    )
