"""Impute missing hazard class, storage and waterbody type in the source tables using the spatial links.

Each job also writes a one-line JSON report of model performance on held-out rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions.sql import normalize_text, string_array_literal
from headpond.operators import learning
from headpond.operators.nearest import Proximity
from headpond.operators.shapes import explode_edges
from headpond.operators.spatial import point_in_polygon_join
from headpond.plans.joins import waterbody_dam_proximity
from headpond.session import run_in_parallel, resolve_output_dir
from headpond.sources.layers import load_shapes, scan_dams
from headpond.sources.sinks import write_json
from headpond.sources.tables import COUNTIES, DAMS, WATERBODIES, read_table

HAZARD_CLASSES = ("Low", "Significant", "High")
# Predicted log storage is clamped to +/- this limit, so storage is finite and positive for any input.
LOG_STORAGE_LIMIT = 40

_DAM_NUMERIC_FEATURES = (
    "ln(height_ft)",
    "ln(water_sqkm)",
    "ln(1 + water_distance_m)",
    "tanh((year_completed - 1960D) / 100)",
)


def _dams_with_nearest_waterbody(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dam with the reported area of and distance to its nearest waterbody, if one is within range."""
    nearest = (
        waterbody_dam_proximity(spark, data_dir)
        .first_shapes()
        .join(read_table(spark, data_dir, WATERBODIES), "wb_id")
    )
    waterbody_metrics = nearest.selectExpr(
        "dam_id", "areasqkm AS water_sqkm", "distance_m AS water_distance_m"
    )
    return read_table(spark, data_dir, DAMS).join(waterbody_metrics, "dam_id", "left")


def hazard_class_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each dam's hazard class from its size, county population and nearest waterbody."""
    dams, dam_counties = run_in_parallel(
        spark,
        lambda: _dams_with_nearest_waterbody(spark, data_dir),
        lambda: point_in_polygon_join(
            scan_dams(spark, data_dir),
            load_shapes(spark, data_dir, COUNTIES, "population"),
            ["dam_id"],
        ),
    )
    populations = dam_counties.groupBy("dam_id").agg(
        F.expr("max(population) AS population")
    )
    examples = dams.join(populations, "dam_id", "left").select(
        "dam_id",
        F.expr(
            f"if(array_contains({string_array_literal(HAZARD_CLASSES)}, hazard), hazard, NULL) AS known"
        ),
        learning.feature_vector(
            [*_DAM_NUMERIC_FEATURES, "ln(storage_acft)", "ln(population)"]
        ),
    )
    predictions = learning.cross_val_classify(
        examples, "dam_id", partial(LogisticRegression, regParam=0.001, maxIter=25)
    )
    write_json(
        learning.accuracy_report(predictions),
        f"{resolve_output_dir(spark, out_dir)}/hazard_class_report",
    )
    return predictions.selectExpr(
        "dam_id",
        "known AS known_hazard",
        f"coalesce(predicted, '{HAZARD_CLASSES[0]}') AS predicted_hazard",
    )


def storage_imputation_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each dam's storage in acre-feet from its height and nearest waterbody, fitting on a log scale."""
    valid_storage_expr = (
        "if(storage_acft > 0 AND storage_acft < double('inf'), storage_acft, NULL)"
    )
    examples = _dams_with_nearest_waterbody(spark, data_dir).select(
        "dam_id",
        F.expr(f"{valid_storage_expr} AS known_storage"),
        F.expr(f"ln({valid_storage_expr}) AS label"),
        learning.feature_vector(_DAM_NUMERIC_FEATURES, [normalize_text("purpose")]),
    )
    predictions = learning.cross_val_regress(
        examples, "dam_id", partial(LinearRegression, regParam=0.01, solver="normal")
    )
    write_json(
        learning.rmse_report(predictions),
        f"{resolve_output_dir(spark, out_dir)}/storage_report",
    )
    clamped_expr = (
        f"greatest(-{LOG_STORAGE_LIMIT}, least({LOG_STORAGE_LIMIT}, prediction))"
    )
    return predictions.selectExpr(
        "dam_id", "known_storage", f"exp({clamped_expr}) AS predicted_storage"
    )


def _compute_outline_metrics(shapes: DataFrame) -> DataFrame:
    """Compute each waterbody's area, perimeter, vertex count and edge alignment in a local planar projection."""
    rings = shapes.selectExpr(
        "wb_id",
        "xmin",
        "cos(radians(ymin)) AS narrowing",
        "posexplode(rings) AS (ring_no, ring)",
    )
    edges = (
        explode_edges(rings)
        .filter("a != b")
        .selectExpr(
            "*",
            "(b.x - a.x) * narrowing AS dx",
            "b.y - a.y AS dy",
            "hypot(dx, dy) AS length",
        )
    )
    ring_aggs = (
        "abs(sum((a.x + b.x - 2 * xmin) * narrowing * dy)) / 2 AS area",
        "sum(length) AS shore",
        "count(*) AS vertices",
        "hypot(sum(try_divide(dx * dx - dy * dy, length)), sum(try_divide(2 * dx * dy, length))) AS aligned",
    )
    ring_metrics = edges.groupBy("wb_id", "ring_no").agg(*map(F.expr, ring_aggs))
    waterbody_aggs = (
        f"sum({name}) AS {name}" for name in ("area", "shore", "vertices", "aligned")
    )
    return ring_metrics.groupBy("wb_id").agg(
        F.expr("count(*) AS ring_count"), *map(F.expr, waterbody_aggs)
    )


def waterbody_type_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each waterbody's type using only its outline and its distance to the nearest dam."""
    shapes = load_shapes(spark, data_dir, WATERBODIES, "ftype")
    nearest = Proximity(
        shapes, scan_dams(spark, data_dir), "wb_id", "dam_id"
    ).first_points()
    feature_exprs = (
        "ln(area)",
        "try_divide(shore, sqrt(area))",
        "try_divide(aligned, shore)",
        "vertices",
        "ring_count",
        "distance_m",
    )
    # Assign duplicate outlines to the same fold to prevent leakage between training and held-out rows.
    examples = (
        shapes.selectExpr("wb_id", "ftype AS known", "xxhash64(rings) AS outline")
        .join(_compute_outline_metrics(shapes), "wb_id", "left")
        .join(nearest, "wb_id", "left")
        .select("wb_id", "known", "outline", learning.feature_vector(feature_exprs))
    )
    make_classifier = partial(
        RandomForestClassifier,
        numTrees=8,
        maxDepth=6,
        featureSubsetStrategy="all",
        minInstancesPerNode=3,
        seed=1,
    )
    predictions = learning.cross_val_classify(examples, "outline", make_classifier)
    write_json(
        learning.accuracy_report(predictions),
        f"{resolve_output_dir(spark, out_dir)}/waterbody_type_report",
    )
    return predictions.selectExpr(
        "wb_id", "known AS ftype", "predicted AS predicted_ftype"
    )
