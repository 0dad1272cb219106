"""Outputs for downstream tools: published map layers and a spatial store for single-area queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import double, alias_expressions
from headpond.operators.areas import (
    build_areas,
    build_single_request,
    rejected_requests,
)
from headpond.operators.shapes import with_bounds
from headpond.operators.spatial import REGION_BOUNDS, intersects_box_sql
from headpond.plans.layouts import DAM_LAYER, WATERBODY_LAYER
from headpond.plans.shape_quality import get_rejected_rings, placed_waterbodies
from headpond.plans.stored_links import StoredLayers, StoredLinks
from headpond.session import run_in_parallel, resolve_output_dir
from headpond.sources.geoparquet import write_layer
from headpond.sources.layers import scan_requests
from headpond.sources.place_store import SpatialLayerStore
from headpond.sources.sinks import write_parquet
from headpond.sources.tables import DAMS, LAYERS, WATERBODIES, get_id_column


def publish_map_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair, clip and link the layers for all requests, write both map layers as GeoParquet, and read them back.

    A clipped waterbody is written as polygons, falling back to lines and then points if it has no area. Invalid
    requests and rings that cannot be georeferenced are written to ``quarantine`` with a rejection reason.
    """
    out_dir, requests = resolve_output_dir(spark, out_dir), scan_requests(
        spark, data_dir
    )
    georeferenced = placed_waterbodies(spark, data_dir)
    valid_waterbodies = with_bounds(
        georeferenced.filter("size(rings) > 0").drop("lost", "was_in_metres")
    )
    links = StoredLinks(
        requests,
        StoredLayers(spark, data_dir, replaced={WATERBODIES: valid_waterbodies}),
    )
    waterbodies, dams, *_ = run_in_parallel(
        spark,
        lambda: write_layer(
            links.waterbody_layer(keep_contacts=False), f"{out_dir}/{WATERBODY_LAYER}"
        ),
        lambda: write_layer(links.dam_layer(), f"{out_dir}/{DAM_LAYER}"),
        lambda: write_parquet(
            rejected_requests(requests), f"{out_dir}/quarantine/requests"
        ),
        lambda: write_parquet(
            get_rejected_rings(georeferenced), f"{out_dir}/quarantine/rings"
        ),
    )
    geometry_columns = ("geometry", "srid", "dimension", "covered_size", "bbox.*")
    return waterbodies.selectExpr(
        "aoi_id",
        f"'{WATERBODY_LAYER}' AS layer_name",
        "wb_id AS feature_id",
        "county_id",
        *geometry_columns,
    ).union(
        dams.selectExpr(
            "aoi_id",
            f"'{DAM_LAYER}'",
            "dam_id",
            "NULL",
            "geometry",
            "srid",
            "0",
            "0D",
            "bbox.*",
        )
    )


def read_area(
    spark: SparkSession,
    store_dir: str,
    bbox: Sequence[float] | None = None,
    buffer: str | None = None,
) -> dict[str, DataFrame]:
    """Read each layer's features that intersect the envelope of the buffered ``bbox``, using only an existing store."""
    envelope = (
        build_areas(build_single_request(spark, bbox, buffer))
        .select(*BOUNDS_COLUMNS)
        .first()
    )
    envelope_df = spark.range(1, numPartitions=1).selectExpr(
        *alias_expressions(dict(zip(BOUNDS_COLUMNS, map(double, envelope))))
    )
    region_exprs = alias_expressions(dict(zip(REGION_BOUNDS, map(double, envelope))))

    def read_layer(layer: str) -> DataFrame:
        candidates = SpatialLayerStore(spark, store_dir).near(layer, envelope_df)
        return (
            candidates
            if layer == DAMS
            else candidates.selectExpr("*", *region_exprs)
            .filter(intersects_box_sql())
            .drop(*REGION_BOUNDS)
        )

    return dict(
        zip(
            LAYERS,
            run_in_parallel(spark, *(partial(read_layer, layer) for layer in LAYERS)),
        )
    )


def store_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bbox: Sequence[float] | None = None,
    buffer: str | None = None,
) -> DataFrame:
    """Create or overwrite a spatial store of the three layers in ``out_dir``, and return each feature's block.

    ``in_area`` flags the features that :func:`read_area` returns for ``bbox`` and ``buffer``.
    """
    store = SpatialLayerStore(spark, resolve_output_dir(spark, out_dir)).build(data_dir)

    def list_features(layer: str, area_features: DataFrame) -> DataFrame:
        id_column = get_id_column(layer)
        return (
            store.read(layer)
            .join(
                area_features.selectExpr(id_column, "true AS found"), id_column, "left"
            )
            .selectExpr(
                f"'{layer}' AS layer_name",
                f"{id_column} AS feature_id",
                "block_id",
                *BOUNDS_COLUMNS,
                "found IS NOT NULL AS in_area",
            )
        )

    return reduce(
        DataFrame.union,
        (
            list_features(*item)
            for item in read_area(spark, store.path, bbox, buffer).items()
        ),
    )
