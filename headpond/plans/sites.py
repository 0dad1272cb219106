"""Site inventory over the full layers: one record per dammed site, and the dimensions of each waterbody."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import geometry, projection
from headpond.functions.geometry import BBOX_CENTER_EXPRS, TOTAL_BOUNDS_EXPRS
from headpond.functions.sql import finite_or_null, normalize_text, evaluate_once
from headpond.kernels import calipers
from headpond.kernels.batches import ShapeBatch
from headpond.operators.nearest import LINK_DISTANCE_M, Proximity
from headpond.operators.ranking import first_per_group
from headpond.operators.salting import skew_safe_join
from headpond.operators.spatial import meeting
from headpond.operators.validity import with_polygons
from headpond.plans.complexes import assign_complexes
from headpond.session import run_in_parallel, materialize, resolve_output_dir
from headpond.sources.layers import load_shapes, scan_dams, scan_shapes
from headpond.sources.sinks import write_csv, write_parquet
from headpond.sources.tables import COUNTIES, WATERBODIES, read_table

MIN_AREA_SQM = 1
MIN_WIDTH_M = 0.01


def _most_frequent_value(members: DataFrame, column: str) -> DataFrame:
    """Return each site's most frequent non-blank value of ``column``, breaking ties by lowest ``wb_id``."""
    grouped = members.filter(f"{normalize_text(column)} != ''").groupBy(
        "site_id", column
    )
    value_counts = grouped.agg(
        F.expr("count(*) AS votes"), F.expr("min(wb_id) AS lowest")
    )
    return first_per_group(value_counts, ["site_id"], ["votes DESC", "lowest"]).select(
        "site_id", column
    )


def site_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_distance_m: float = LINK_DISTANCE_M,
) -> DataFrame:
    """Return one row per waterbody complex with a dam in range: its name, type, counties, nearest dam and owner.

    Writes the result as the CSV ``site_inventory``, each site's waterbodies as ``site_members``, and the excluded
    waterbodies, with the reason, as ``waterbodies_left_out``.
    """
    out_dir, shapes = resolve_output_dir(spark, out_dir), load_shapes(
        spark, data_dir, WATERBODIES
    )
    dams = scan_dams(spark, data_dir, "owner_names AS water_owner")
    attributes = read_table(spark, data_dir, WATERBODIES).select(
        "wb_id", "gnis_name", "ftype"
    )
    members, nearest_dams, waterbody_counties = run_in_parallel(
        spark,
        lambda: materialize(
            assign_complexes(shapes).drop("rings").join(attributes, "wb_id")
        ),
        Proximity(shapes, dams, "wb_id", "dam_id", max_distance_m).first_points,
        lambda: meeting(
            shapes, load_shapes(spark, data_dir, COUNTIES, "geoid"), ["wb_id"]
        ).select("wb_id", "geoid"),
    )
    members = members.withColumnRenamed("complex_id", "site_id")
    site_dams = first_per_group(
        nearest_dams.drop("place").join(members, "wb_id"),
        ["site_id"],
        ["distance_m", "dam_id"],
    )
    geoids = (
        waterbody_counties.join(members, "wb_id")
        .groupBy("site_id")
        .agg(F.expr("sort_array(collect_set(geoid)) AS geoids"))
    )
    inventory = materialize(
        site_dams.select("site_id", "member_count", "dam_id", "distance_m")
        .join(dams, "dam_id")
        .join(
            members.groupBy("site_id").agg(*map(F.expr, TOTAL_BOUNDS_EXPRS)), "site_id"
        )
        .join(_most_frequent_value(members, "gnis_name"), "site_id", "left")
        .join(_most_frequent_value(members, "ftype"), "site_id", "left")
        .join(geoids, "site_id", "left")
        .selectExpr(
            "site_id",
            "member_count",
            "gnis_name AS site_name",
            "ftype AS site_type",
            f"{BBOX_CENTER_EXPRS[0]} AS longitude",
            f"{BBOX_CENTER_EXPRS[1]} AS latitude",
            "concat_ws(';', geoids) AS county_geoids",
            "dam_id",
            "distance_m",
            "water_owner",
        )
    )
    member_dams = skew_safe_join(
        members.select("site_id", "wb_id"),
        inventory.select("site_id", "dam_id"),
        ["site_id"],
        "left",
    )
    excluded = attributes.join(member_dams, "wb_id", "left").filter("dam_id IS NULL")
    reason_expr = "if(site_id IS NULL, 'no_shape', 'no_dam_in_reach') AS reason"
    run_in_parallel(
        spark,
        lambda: write_csv(inventory, f"{out_dir}/site_inventory"),
        lambda: write_parquet(
            member_dams.filter("dam_id IS NOT NULL").drop("dam_id"),
            f"{out_dir}/site_members",
        ),
        lambda: write_parquet(
            excluded.selectExpr("wb_id", reason_expr), f"{out_dir}/waterbodies_left_out"
        ),
    )
    return inventory


def waterbody_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each waterbody's area, shoreline, length, width and ratio of stated to measured area.

    Shapes are projected to the zone of their bounding box centre. Length is the maximum distance between two
    vertices, and width is that of the narrowest enclosing strip. A shape spanning a quarter of the globe cannot be
    projected to its zone and gets null measurements. No shuffle is needed.
    """

    def compute_length_and_width(rings: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            calipers.compute_diameter_and_width(ShapeBatch.from_arrow(rings)),
            ["length", "width"],
        )

    has_finite_coordinates = "array_max(transform(flatten(metres), v -> abs(v.x) + abs(v.y))) < double('inf')"
    projected = (
        scan_shapes(spark, data_dir, WATERBODIES, "areasqkm")
        .selectExpr(
            "wb_id",
            "areasqkm",
            "rings",
            f"{projection.zone(*BBOX_CENTER_EXPRS)} AS srid",
        )
        .withColumn("metres", projection.project_shape("rings", "srid"))
        .selectExpr(
            "wb_id",
            "areasqkm",
            "srid",
            evaluate_once(rings=f"if({has_finite_coordinates}, metres, array())"),
        )
    )
    measured = (
        with_polygons(materialize(projected))
        .withColumn(
            "extent",
            F.arrow_udf(
                compute_length_and_width, "struct<length: double, width: double>"
            )("rings"),
        )
        .selectExpr("*", evaluate_once(sqm=geometry.polygons_area("polygons")))
    )
    measurement_exprs = {
        "measured_sqkm": f"if(sqm < {MIN_AREA_SQM}, 0, sqm / 1e6)",
        "shoreline_m": geometry.perimeter("rings"),
        "length_m": "extent.length",
        "width_m": f"if(extent.width < {MIN_WIDTH_M}, 0, extent.width)",
    }
    return measured.selectExpr(
        "wb_id",
        "srid",
        *(
            f"if(size(rings) > 0, {expr}, NULL) AS {name}"
            for name, expr in measurement_exprs.items()
        ),
        f"try_divide({finite_or_null('areasqkm')}, measured_sqkm) AS stated_ratio",
    )
