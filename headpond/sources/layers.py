"""Read stored layers and requests in the format that the spatial operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headpond.operators.areas import build_areas, validate_requests
from headpond.operators.shapes import filter_valid_coordinates, to_shapes
from headpond.session import materialize
from headpond.sources.tables import (
    COUNTIES,
    DAMS,
    WATERBODIES,
    get_id_column,
    read_spread,
    read_table,
)


def scan_shapes(
    spark: SparkSession, data_dir: str, layer: str, *columns: str
) -> DataFrame:
    """Read the ID, given columns, ``rings`` and bounds of a polygon layer's rows that have a valid shape."""
    return to_shapes(
        read_spread(spark, data_dir, layer).selectExpr(
            get_id_column(layer), *columns, "rings"
        )
    )


def load_shapes(
    spark: SparkSession, data_dir: str, layer: str, *columns: str
) -> DataFrame:
    """Materialize the result of :func:`scan_shapes` for steps that read it more than once."""
    return materialize(scan_shapes(spark, data_dir, layer, *columns))


def read_polygon_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both polygon layers into ``layer_name, feature_id``, ``attributes`` as JSON, and raw ``rings``."""
    waterbodies, counties = (
        read_spread(spark, data_dir, layer).selectExpr(
            f"'{layer}' AS layer_name",
            f"{get_id_column(layer)} AS feature_id",
            f"to_json(struct(* EXCEPT ({get_id_column(layer)}, rings)), map('timeZone', 'UTC')) AS attributes",
            "rings",
        )
        for layer in (WATERBODIES, COUNTIES)
    )
    return waterbodies.union(counties)


def scan_dams(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``dam_id``, the given columns, ``x`` and ``y`` for dams with valid coordinates."""
    return filter_valid_coordinates(read_table(spark, data_dir, DAMS)).selectExpr(
        "dam_id", *columns, "x", "y"
    )


def scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate all requests."""
    return validate_requests(read_spread(spark, data_dir, "aoi_requests"))


def load_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the area of interest for each valid request."""
    return materialize(build_areas(scan_requests(spark, data_dir)))
