"""Spatially partitioned storage for the three layers, so that queries on a few areas read only nearby features.

Each layer is split into slices from west to east, and each slice into blocks from south to north, all of roughly
equal size. Each block is a partition directory, and an index holds the block bounds. Within a block, features are
sorted along a Hilbert curve in small row groups, so a read can skip most row groups even in the blocks it opens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import geometry, projection
from headpond.functions.curves import hilbert_key
from headpond.functions.geometry import (
    BOUNDS_COLUMNS,
    BBOX_CENTER_EXPRS,
    TOTAL_BOUNDS_EXPRS,
)
from headpond.functions.sql import double
from headpond.operators.grid import box_join
from headpond.operators.shapes import to_shapes
from headpond.operators.spatial import CELL_DEGREES
from headpond.session import run_in_parallel, materialize
from headpond.sources import folders
from headpond.sources.sinks import write_parquet
from headpond.sources.tables import DAMS, LAYERS, SCHEMAS, read_spread

STORE_FOLDER = "layer_store"
BLOCK_BYTES = 64 * 2**20
ROW_GROUP_FEATURES = 4096
# Even a small layer is split into FEWEST_BLOCKS blocks, or as many as MIN_BLOCK_ROWS allows.
FEWEST_BLOCKS = 36
MIN_BLOCK_ROWS = 80
# Features above this multiple of the 99th-percentile extent would inflate block bounds, so they are stored separately.
OVERSIZE_FACTOR = 8
# Above this many blocks, a read relies on Parquet statistics for data skipping instead of explicit block paths.
MAX_NAMED_BLOCKS = 10_000

# Number of quantiles to pick slice boundaries from. They are computed in the same pass as the feature count.
_EASTINGS = 600
_EXTENT_EXPR = "greatest(xmax - xmin, ymax - ymin)"
# Coordinates rarely repeat, so Parquet would build dictionaries for them only to discard them.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in (
        *BOUNDS_COLUMNS,
        "rings.list.element.list.element.x",
        "rings.list.element.list.element.y",
    )
}
_INDEX_SCHEMA = "block_id string, xmin double, ymin double, xmax double, ymax double, bow double, features bigint"


def _with_shape_and_bounds(rows: DataFrame, layer: str) -> DataFrame:
    """Add the shape and bounds to each row. Rows without a shape get null bounds and keep raw rings in ``_listed``."""
    if layer == DAMS:
        has_valid_coords = geometry.is_valid_lon_lat("x", "y")
        return rows.selectExpr(
            "*",
            *(
                f"if({has_valid_coords}, {bound[0]}, NULL) AS {bound}"
                for bound in BOUNDS_COLUMNS
            ),
        )
    shapes = to_shapes(rows.withColumn("_listed", F.col("rings")), keep_shapeless=True)
    return shapes.withColumn("_listed", F.expr("if(rings IS NULL, _listed, NULL)"))


def _split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split features into valid shapes with their bounds, and invalid rows in their original form."""
    invalid_rows = (
        features.filter("xmin IS NULL")
        .drop("rings", *BOUNDS_COLUMNS)
        .withColumnRenamed("_listed", "rings")
    )
    return features.filter("xmin IS NOT NULL").drop("_listed"), invalid_rows


def _partition_into_blocks(shapes: DataFrame, size_in_bytes: int) -> DataFrame:
    probabilities = ", ".join(double(i / _EASTINGS) for i in range(_EASTINGS))
    count, p99_extent, x_quantiles = shapes.selectExpr(
        "count(*)",
        f"percentile_approx({_EXTENT_EXPR}, 0.99)",
        f"percentile_approx({BBOX_CENTER_EXPRS[0]}, array({probabilities}))",
    ).first()
    num_blocks = max(
        1, min(FEWEST_BLOCKS, count // MIN_BLOCK_ROWS), size_in_bytes // BLOCK_BYTES
    )
    num_slices = math.isqrt(num_blocks)
    boundaries = (
        [x_quantiles[i * _EASTINGS // num_slices] for i in range(num_slices)]
        if count
        else [0]
    )
    slice_expr = f"size(filter(array({', '.join(map(double, boundaries))}), cut -> cut <= {BBOX_CENTER_EXPRS[0]}))"
    sliced = shapes.selectExpr(
        "*",
        f"if({_EXTENT_EXPR} > {double(OVERSIZE_FACTOR * (p99_extent or 0))}, 0, {slice_expr}) AS _slice",
        f"{BBOX_CENTER_EXPRS[1]} AS _northing",
    )
    range_columns = ["_slice", "_northing", "xmin", shapes.columns[0]]
    partitioned = sliced.repartitionByRange(num_blocks, *range_columns)
    with_block_id = partitioned.withColumn(
        "block_id", F.expr("format_string('x%dy%d', _slice, spark_partition_id())")
    )
    # Precompute the Hilbert key as a column, because a sort re-evaluates expressions for every comparison.
    with_sort_key = with_block_id.selectExpr(
        "* EXCEPT (_slice, _northing)", f"{hilbert_key(*BBOX_CENTER_EXPRS)} AS _along"
    )
    return with_sort_key.sortWithinPartitions("block_id", "_along").drop("_along")


class SpatialLayerStore:
    """Stores each layer's ``features`` (attributes, geometry and bounds), ``blocks`` index and ``quarantine`` table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def build(self, data_dir: str, layers: Sequence[str] = LAYERS) -> SpatialLayerStore:
        """Build the given layers from ``data_dir``, overwriting any stored versions."""
        if layers:
            run_in_parallel(
                self.spark,
                *(partial(self._build_layer, data_dir, layer) for layer in layers),
            )
        return self

    def update(
        self, data_dir: str, layers: Sequence[str] = LAYERS
    ) -> SpatialLayerStore:
        """Build only the layers that are missing or whose source files have changed."""
        stale_layers = [
            layer
            for layer in layers
            if not folders.is_committed(self.spark, self._seal(data_dir, layer))
        ]
        return self.build(data_dir, stale_layers)

    def _seal(self, data_dir: str, layer: str) -> str:
        return f"{self.path}/{layer}/features/_from-{folders.fingerprint_path(self.spark, f'{data_dir}/{layer}.parquet')}"

    def _build_layer(self, data_dir: str, layer: str) -> None:
        commit_path = self._seal(data_dir, layer)
        size = folders.size_in_bytes(self.spark, f"{data_dir}/{layer}.parquet")
        features = _with_shape_and_bounds(
            read_spread(self.spark, data_dir, layer), layer
        )
        shapes, invalid_rows = _split(materialize(features))
        path = f"{self.path}/{layer}/features"
        options = {
            "parquet.block.row.count.limit": ROW_GROUP_FEATURES,
            **_NO_DICTIONARY_OPTIONS,
        }
        stored_features, _ = run_in_parallel(
            self.spark,
            lambda: write_parquet(
                _partition_into_blocks(shapes, size), path, ["block_id"], **options
            ),
            lambda: write_parquet(invalid_rows, f"{self.path}/{layer}/quarantine"),
        )
        agg_exprs = (
            *TOTAL_BOUNDS_EXPRS,
            f"max({projection.EDGE_CURVATURE_MARGIN_DEGREES}) AS bow",
            "count(*) AS features",
        )
        write_parquet(
            stored_features.groupBy("block_id").agg(*map(F.expr, agg_exprs)),
            f"{self.path}/{layer}/blocks",
        )
        folders.commit(self.spark, commit_path)

    def read(self, layer: str, block_ids: Sequence[str] | None = None) -> DataFrame:
        """Read a layer's features, optionally from only the given blocks. Files in other blocks are not listed."""
        root = f"{self.path}/{layer}/features"
        shapes, _ = _split(
            _with_shape_and_bounds(
                self.spark.read.schema(SCHEMAS[layer]).parquet(), layer
            )
        )
        schema = shapes.schema.add("block_id", "string")
        paths = (
            [root]
            if block_ids is None
            else [f"{root}/block_id={block_id}" for block_id in block_ids]
        )
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths)

    def near(self, layer: str, boxes: DataFrame, projected: bool = False) -> DataFrame:
        """Return a superset of the features whose bounds overlap any of ``boxes``, pruning non-overlapping blocks.

        With ``projected``, bounds are expanded to cover the curvature of edges that are straight in projected metres.
        """
        count, *total_bounds = boxes.selectExpr("count(*)", *TOTAL_BOUNDS_EXPRS).first()
        if not count:
            return self.read(layer, [])
        index = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.path}/{layer}/blocks"
        )
        index = index.selectExpr(
            "block_id",
            f"if({projected}, bow, 0D) AS margin",
            *geometry.expand_bounds("margin"),
        )
        blocks = index.filter(geometry.overlaps_bbox(total_bounds))
        if count > 1:
            overlapping_blocks = box_join(
                boxes.select(*BOUNDS_COLUMNS), blocks, BOUNDS_COLUMNS, 8 * CELL_DEGREES
            )
            blocks = overlapping_blocks.select("block_id", "margin").distinct()
        margins = dict(blocks.select("block_id", "margin").take(MAX_NAMED_BLOCKS + 1))
        if len(margins) > MAX_NAMED_BLOCKS:
            return self.read(layer).filter(
                geometry.overlaps_bbox(
                    total_bounds, blocks.selectExpr("max(margin)").first()[0]
                )
            )
        return self.read(layer, sorted(margins)).filter(
            geometry.overlaps_bbox(total_bounds, max(margins.values(), default=0))
        )
