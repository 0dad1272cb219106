"""Detect and repair invalid rings before they reach a join or a mapping tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headpond.functions import geometry, repair, wkt
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import alias_expressions, evaluate_once
from headpond.operators.shapes import find_self_intersections, to_shapes
from headpond.operators.validity import GEOMETRY_PARTS, with_geometry_parts
from headpond.session import run_in_parallel, materialize, resolve_output_dir
from headpond.sources.layers import read_polygon_layers
from headpond.sources.sinks import write_parquet
from headpond.sources.tables import WATERBODIES, read_spread, read_table


def geometry_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rings and ring defects per waterbody and county, and quarantine rows with no usable ring."""
    features = read_polygon_layers(spark, data_dir)
    unusable_features = features.filter(f"NOT {geometry.has_usable_ring('rings')}")
    write_parquet(
        unusable_features, f"{resolve_output_dir(spark, out_dir)}/quarantine/shapes"
    )

    key_columns = ["layer_name", "feature_id"]
    with_ring_count = features.selectExpr(
        *key_columns, "coalesce(array_size(rings), 0) AS ring_count", "rings"
    )
    shapes = materialize(
        to_shapes(with_ring_count, keep_shapeless=True).drop(*BOUNDS_COLUMNS)
    )
    self_intersections = find_self_intersections(
        shapes.selectExpr(*key_columns, "posexplode(rings) AS (ring_no, ring)"),
        [*key_columns, "ring_no"],
    )
    ring_predicates = {
        "usable_rings": "true",
        "unclosed_rings": geometry.is_unclosed("ring"),
        "stuttering_rings": geometry.has_consecutive_duplicates("ring"),
    }
    count_exprs = {
        name: f"coalesce(array_size(filter(rings, ring -> {predicate})), 0)"
        for name, predicate in ring_predicates.items()
    }
    return (
        shapes.selectExpr(*key_columns, "ring_count", *alias_expressions(count_exprs))
        .join(self_intersections.groupBy(*key_columns).count(), key_columns, "left")
        .selectExpr(
            "* EXCEPT (count)",
            "int(coalesce(count, 0)) AS crossing_rings",
            "usable_rings > 0 AS has_shape",
        )
    )


def placed_waterbodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every waterbody with its usable ``rings``, including those reprojected from its survey grid.

    ``was_in_metres`` flags rows with a reprojected ring. ``lost`` lists the rejected rings with their index and reason.
    Only the few rows with a ring in metres are joined to the grids.
    """
    waterbodies = read_spread(spark, data_dir, WATERBODIES)
    grids = read_table(spark, data_dir, "waterbody_grids")
    needs_grid = (
        f"coalesce(exists(rings, listed -> {repair.is_in_metres('listed')}), false)"
    )
    with_grid = waterbodies.filter(needs_grid).join(
        grids.select("wb_id", *repair.GRID_COLUMNS), "wb_id", "left"
    )
    indexed_rings_expr = "transform(placed, (part, i) -> struct(i AS ring_no, part.problem AS reason, rings[i] AS ring))"
    return materialize(
        with_grid.unionByName(
            waterbodies.filter(f"NOT {needs_grid}"), allowMissingColumns=True
        )
        .selectExpr(
            "*",
            evaluate_once(
                placed=f"transform(coalesce(rings, array()), listed -> {repair.georeference_ring('listed')})"
            ),
        )
        .selectExpr(
            f"* EXCEPT (rings, placed, {', '.join(repair.GRID_COLUMNS)})",
            f"filter({indexed_rings_expr}, part -> part.reason IS NOT NULL) AS lost",
            "exists(placed, part -> part.was_in_metres AND part.problem IS NULL) AS was_in_metres",
            "filter(placed, part -> part.problem IS NULL).ring AS rings",
        )
    )


def get_rejected_rings(georeferenced: DataFrame) -> DataFrame:
    """Return the rings rejected by :func:`placed_waterbodies`, unmodified, with the rejection reason."""
    return georeferenced.selectExpr("wb_id", "inline(lost)")


def repair_invalid_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair and write every waterbody's geometry, and return the repairs applied to each.

    Writes a ``waterbodies`` table to ``out_dir`` that the other jobs can read, with the geometry also included as WKT.
    Coordinates are never imputed: a ring that cannot be georeferenced goes to ``quarantine/rings`` with the reason.

    ``status`` is 'valid', 'repaired' or 'unrepairable' (no rings remain, and the geometry is null). ``repairs``
    is a comma-separated list of the steps applied:

    * ``closed``, ``deduplicated``: a ring was unclosed, or had consecutive duplicate vertices;
    * ``dropped_ring``: a ring was quarantined;
    * ``flattened``: the rings have zero area, so the geometry collapses to lines or, failing that, points;
    * ``merged_rings``: overlapping rings were unioned. As elsewhere in this library, holes are treated as filled;
    * ``reprojected``: a ring in metres was converted using the waterbody's survey grid;
    * ``untangled``: a self-intersecting or self-overlapping ring was rebuilt as simple polygons covering the same area.
    """
    out_dir, georeferenced = resolve_output_dir(spark, out_dir), placed_waterbodies(
        spark, data_dir
    )
    is_rebuilt = f"size(polygons) > 0 AND NOT ({repair.has_same_rings('flatten(polygons)', 'rings')})"
    repair_conditions = {
        "closed": f"exists(rings, ring -> {geometry.is_unclosed('ring')})",
        "deduplicated": f"exists(rings, ring -> {geometry.has_consecutive_duplicates('ring')})",
        "dropped_ring": "size(lost) > 0",
        "flattened": "size(rings) > 0 AND size(polygons) = 0",
        "merged_rings": f"size(rings) > 1 AND {is_rebuilt}",
        "reprojected": "was_in_metres",
        "untangled": f"size(rings) = 1 AND {is_rebuilt}",
    }
    repair_labels = ", ".join(
        f"if({condition}, '{label}', NULL)"
        for label, condition in repair_conditions.items()
    )
    # A ring list cannot represent holes, so keep the existing rings if any polygon has one.
    output_rings_expr = "if(size(polygons) > 0 AND forall(polygons, loops -> size(loops) = 1), flatten(polygons), rings)"
    closed_rings_expr = f"transform({output_rings_expr}, part -> part || slice(part, 1, int({geometry.is_unclosed('part')})))"
    repaired = with_geometry_parts(georeferenced).selectExpr(
        f"* EXCEPT (rings, lost, was_in_metres, {', '.join(GEOMETRY_PARTS)})",
        f"{geometry.to_coordinate_lists(closed_rings_expr)} AS rings",
        f"concat_ws(',', {repair_labels}) AS repairs",
        "CASE WHEN xmin IS NULL THEN 'unrepairable' WHEN repairs != '' THEN 'repaired' ELSE 'valid' END AS status",
        "size(polygons) AS polygon_count",
        f"{geometry.polygons_area('polygons')} AS size",
        f"{wkt.parts_wkt(*GEOMETRY_PARTS)} AS geometry_wkt",
    )
    written, _ = run_in_parallel(
        spark,
        lambda: write_parquet(repaired, f"{out_dir}/{WATERBODIES}.parquet"),
        lambda: write_parquet(
            get_rejected_rings(georeferenced), f"{out_dir}/quarantine/rings"
        ),
    )
    return written.select(
        "wb_id",
        "status",
        "repairs",
        "polygon_count",
        "size",
        *BOUNDS_COLUMNS,
        "geometry_wkt",
        "rings",
    )
