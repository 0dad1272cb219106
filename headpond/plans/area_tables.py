"""Entry points that build individual link job tables for all requests, write them as CSV and return them.

Output is written under ``out_dir``, or under a new subdirectory of the shared directory if it is not given.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions.geometry import TOTAL_BOUNDS_EXPRS
from headpond.operators.nearest import LINK_DISTANCE_M
from headpond.plans import layouts
from headpond.plans.landed_links import LandedLinks, build_run_log
from headpond.plans.layouts import TableLayout
from headpond.plans.stored_links import StoredLinks
from headpond.session import run_in_parallel, materialize, resolve_output_dir
from headpond.sources import responses
from headpond.sources.geoparquet import write_layer
from headpond.sources.layers import scan_requests
from headpond.sources.sinks import read_csv, write_csv, write_json


def _export(df: DataFrame, layout: TableLayout, out_dir: str | None) -> DataFrame:
    write_csv(
        layout.with_headings(df),
        f"{resolve_output_dir(df.sparkSession, out_dir)}/{layout.name}",
    )
    return df


def waterbody_county_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each area's clipped waterbodies with the counties they intersect within it, or nulls if there are none."""
    links = StoredLinks.read(spark, data_dir, [layouts.WATERBODY_COUNTY])
    return _export(links.waterbody_county_table(), layouts.WATERBODY_COUNTY, out_dir)


def dam_export_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the dams inside or on the boundary of each area. The CSV includes all attributes and the point as WKT."""
    df = _export(
        StoredLinks.read(spark, data_dir).dam_table(), layouts.DAM_EXPORT, out_dir
    )
    return df.selectExpr(
        "aoi_id",
        "dam_id",
        "federal_id",
        "dam_name",
        "x",
        "y",
        "geometry AS geometry_wkt",
    )


def nearest_dam_inner(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_distance_m: float = LINK_DISTANCE_M,
) -> DataFrame:
    """Export each clipped waterbody with its nearest dams in the same area, including ties.

    The CSV includes the attributes of both sides and the clipped shape as WKT.
    """
    links = StoredLinks.read(spark, data_dir, max_distance_m=max_distance_m)
    df = _export(links.raw_pair_table(), layouts.RAW_PAIRS, out_dir)
    return df.select(
        "aoi_id", "wb_id", "dam_id", "gnis_name", "dam_name", "srid", "distance_m"
    )


def pair_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the waterbody-dam pairs as nine human-readable columns, deduplicated by area and name pair."""
    links = StoredLinks.read(spark, data_dir, [layouts.CLEAN_PAIRS])
    return _export(materialize(links.clean_pair_table()), layouts.CLEAN_PAIRS, out_dir)


def dataset_template_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the site inventory template, prefilled with each linked waterbody's name, centroid and dam owner."""
    links = StoredLinks.read(spark, data_dir, [layouts.SITE_TEMPLATE])
    return _export(
        materialize(links.site_template_table()), layouts.SITE_TEMPLATE, out_dir
    )


def viability_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each area's dams with their covering counties and nearest clipped waterbodies."""
    links = StoredLinks.read(spark, data_dir, [layouts.DRAFT_VIABILITY])
    return _export(
        materialize(links.draft_viability_table()), layouts.DRAFT_VIABILITY, out_dir
    )


def county_overwrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the final viability table, which assigns every dam the county of its area's first waterbody."""
    links = StoredLinks.read(
        spark, data_dir, [layouts.DRAFT_VIABILITY, layouts.WATERBODY_COUNTY]
    )
    return _export(materialize(links.viability_table()), layouts.VIABILITY, out_dir)


def landed_waterbody_county_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the waterbody-county table from landed responses, regardless of their field names."""
    df = materialize(LandedLinks.read(spark, data_dir).waterbody_county_table())
    return _export(df, layouts.WATERBODY_COUNTY, out_dir)


def landed_pair_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned waterbody-dam table from landed responses."""
    return _export(
        materialize(LandedLinks.read(spark, data_dir).clean_pair_table()),
        layouts.CLEAN_PAIRS,
        out_dir,
    )


def landed_template_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the site inventory template from landed responses and return the populated columns."""
    df = _export(
        materialize(LandedLinks.read(spark, data_dir).site_template_table()),
        layouts.SITE_TEMPLATE,
        out_dir,
    )
    return df.select(
        "aoi_id",
        "wb_no",
        "dam_no",
        "name_of_water_body",
        "longitude",
        "latitude",
        "water_owner",
    )


def landed_viability_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the final viability table from landed responses."""
    return _export(
        materialize(LandedLinks.read(spark, data_dir).viability_table()),
        layouts.VIABILITY,
        out_dir,
    )


def column_order_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the viability table from landed responses, before counties are overwritten.

    All 14 columns appear in their published order. Columns missing from a request's responses are left blank.
    """
    df = materialize(LandedLinks.read(spark, data_dir).draft_viability_table())
    return _export(df, layouts.DRAFT_VIABILITY, out_dir)


def csv_sinks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write only the six CSV tables from the stored layers and return per-request row counts from the written files."""
    out_dir = resolve_output_dir(spark, out_dir)

    def export_and_read_back(
        layout: TableLayout, build_table: Callable[[], DataFrame]
    ) -> DataFrame:
        _export(build_table(), layout, out_dir)
        written = read_csv(spark, f"{out_dir}/{layout.name}", "aoi_id bigint")
        return written.selectExpr("aoi_id", f"'{layout.name}' AS table_name")

    exports = StoredLinks.read(spark, data_dir).exports(with_layers=False)
    tables = run_in_parallel(
        spark, *(partial(export_and_read_back, *export) for export in exports.items())
    )
    return (
        reduce(DataFrame.union, tables)
        .groupBy("aoi_id", "table_name")
        .agg(F.expr("count(*) AS row_count"))
    )


def run_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the run log as JSON Lines.

    Each record says whether a request's responses allow a run, with their feature counts or the failure reason.
    """
    current_responses = responses.read_current_responses(spark, data_dir)
    run_log = materialize(
        build_run_log(
            scan_requests(spark, data_dir),
            responses.explode_features(current_responses),
        )
    )
    write_json(run_log, f"{resolve_output_dir(spark, out_dir)}/run_log")
    return run_log


def layer_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the two map layers as GeoParquet, then read them back and summarise each per request."""
    out_dir = resolve_output_dir(spark, out_dir)
    links = StoredLinks.read(spark, data_dir)
    waterbodies, dams = run_in_parallel(
        spark,
        lambda: write_layer(
            links.waterbody_layer(), f"{out_dir}/{layouts.WATERBODY_LAYER}"
        ),
        lambda: write_layer(links.dam_layer(), f"{out_dir}/{layouts.DAM_LAYER}"),
    )
    features = waterbodies.selectExpr(
        "aoi_id",
        f"'{layouts.WATERBODY_LAYER}' AS layer_name",
        "wb_id AS source_id",
        "srid",
        "bbox.*",
    ).union(
        dams.selectExpr("aoi_id", f"'{layouts.DAM_LAYER}'", "dam_id", "srid", "bbox.*")
    )
    agg_exprs = (
        "count(*) AS feature_count",
        "count(DISTINCT source_id) AS source_count",
        "max(srid) AS srid",
        *TOTAL_BOUNDS_EXPRS,
    )
    return features.groupBy("aoi_id", "layer_name").agg(*map(F.expr, agg_exprs))


def csv_readback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the waterbody-county and viability tables, and return their rows as read back from the CSV files."""
    out_dir = resolve_output_dir(spark, out_dir)
    links = StoredLinks.read(
        spark, data_dir, [layouts.WATERBODY_COUNTY, layouts.DRAFT_VIABILITY]
    )

    def export_and_read_back(df: DataFrame, layout: TableLayout) -> DataFrame:
        return read_csv(
            spark, f"{out_dir}/{layout.name}", _export(df, layout, out_dir).schema
        )

    waterbodies, dams = run_in_parallel(
        spark,
        lambda: export_and_read_back(
            links.waterbody_county_table(), layouts.WATERBODY_COUNTY
        ),
        lambda: export_and_read_back(
            links.draft_viability_table(), layouts.DRAFT_VIABILITY
        ),
    )

    def align_schema(
        df: DataFrame, source_table: str, dam_id_expr: str, name_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{source_table}' AS source_table",
            "aoi_id",
            f"{dam_id_expr} AS dam_id",
            "wb_id",
            "county_id",
            f"{name_column} AS feature_name",
            "waterbody_areasqkm",
            "county_name",
            "county_geoid",
        )

    return align_schema(
        waterbodies, "waterbody_county_table", "bigint(NULL)", "waterbody_name"
    ).union(align_schema(dams, "viability_table", "dam_id", "dam_name"))
