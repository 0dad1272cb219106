"""Plan what to fetch: the queries for each request, and quadtree tiles that stay under a service's record cap."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions.geometry import BOUNDS_COLUMNS, round_degrees
from headpond.functions.projection import WGS84
from headpond.operators.grid import box_join
from headpond.operators.spatial import (
    CELL_DEGREES,
    OVERLAPS_REGION,
    REGION_BOUNDS,
    with_point_bounds,
)
from headpond.session import run_in_parallel, materialize
from headpond.sources.layers import load_areas, scan_dams, scan_shapes
from headpond.sources.responses import RECORD_CAP
from headpond.sources.tables import DAMS, LAYERS, WATERBODIES, get_id_column

RECORD_CAPS = (RECORD_CAP, 200)
MAX_SPLITS = 12
SPLITS_PER_PASS = 4

# Parameters shared by every envelope query to a feature service: all fields, geometry in degrees, JSON output.
QUERY_PARAMETERS = {
    "where": "1=1",
    "geometryType": "esriGeometryEnvelope",
    "spatialRel": "esriSpatialRelIntersects",
    "outFields": "*",
    "returnGeometry": "true",
    "outSR": WGS84,
    "f": "json",
}

_TILE_KEY = ("aoi_id", "tile_path")


def _split_into_quadrants(tiles: DataFrame) -> DataFrame:
    """Split each tile into four rows: 0 south-west, 1 south-east, 2 north-west, 3 north-east."""
    mid_x = "(region_xmin + region_xmax) / 2"
    mid_y = "(region_ymin + region_ymax) / 2"
    return tiles.selectExpr("*", "explode(sequence(0, 3)) AS quarter").selectExpr(
        f"* EXCEPT (quarter, tile_path, {', '.join(REGION_BOUNDS)})",
        "tile_path || string(quarter) AS tile_path",
        f"if(quarter IN (1, 3), {mid_x}, region_xmin) AS region_xmin",
        f"if(quarter IN (2, 3), {mid_y}, region_ymin) AS region_ymin",
        f"if(quarter IN (0, 2), {mid_x}, region_xmax) AS region_xmax",
        f"if(quarter IN (0, 1), {mid_y}, region_ymax) AS region_ymax",
    )


def _count_tile_features(tile_features: DataFrame, cap: int) -> DataFrame:
    """Count the features in every tile whose parent reaches ``cap``.

    Each pass expands several quadtree levels, so the result may also include other tiles.
    """
    counts, levels = [], [tile_features]
    for depth in range(SPLITS_PER_PASS, MAX_SPLITS + 1, SPLITS_PER_PASS):
        for _ in range(SPLITS_PER_PASS):
            tile_features = _split_into_quadrants(tile_features).filter(OVERLAPS_REGION)
            levels.append(tile_features)
        tiles = reduce(DataFrame.unionByName, levels).groupBy(
            *_TILE_KEY, *REGION_BOUNDS
        )
        counts.append(materialize(tiles.agg(F.expr("count(*) AS feature_count"))))
        tiles_to_split = counts[-1].filter(
            f"length(tile_path) = {depth + 1} AND feature_count >= {cap}"
        )
        if depth == MAX_SPLITS or tiles_to_split.isEmpty():
            break
        tile_features = materialize(
            tile_features.join(tiles_to_split, list(_TILE_KEY), "left_semi")
        )
        levels = []
    return reduce(DataFrame.union, counts)


def plan_tiles(
    envelopes: DataFrame, boxes: DataFrame, key: Sequence[str], caps: Sequence[int]
) -> DataFrame:
    """Return the quadtree leaf tiles for each envelope and cap, including empty tiles."""
    counts = _count_tile_features(
        materialize(
            box_join(boxes, envelopes, key, CELL_DEGREES).selectExpr(
                "*", "'r' AS tile_path"
            )
        ),
        min(caps),
    )
    can_split = f"length(tile_path) <= {MAX_SPLITS}"
    parents = counts.filter(
        f"feature_count >= {min(caps)} AND {can_split}"
    ).withColumnRenamed("feature_count", "parent_count")
    children = _split_into_quadrants(parents).withColumnsRenamed(
        dict(zip(REGION_BOUNDS, BOUNDS_COLUMNS))
    )
    roots = envelopes.selectExpr(
        "*", "'r' AS tile_path", f"{max(caps)}L AS parent_count"
    )
    return (
        roots.unionByName(children)
        .join(counts.select(*_TILE_KEY, "feature_count"), list(_TILE_KEY), "left")
        .fillna(0, "feature_count")
        .selectExpr("*", f"explode(array({', '.join(map(str, caps))})) AS record_cap")
        .filter(
            f"parent_count >= record_cap AND NOT (feature_count >= record_cap AND {can_split})"
        )
        .select("aoi_id", "record_cap", "tile_path", "feature_count", *BOUNDS_COLUMNS)
    )


def service_queries(
    spark: SparkSession, data_dir: str, record_cap: int = RECORD_CAP
) -> DataFrame:
    """Build query strings for all features intersecting each valid request's envelope: one per layer, tile and page.

    Tiles are planned from the stored layers so that each stays under the cap. Pagination is only needed where
    features are too dense to separate by splitting tiles.
    """
    envelopes = load_areas(spark, data_dir).drop("rings")
    tile_json = f"to_json(struct({', '.join(BOUNDS_COLUMNS)}, struct({WGS84} AS wkid) AS spatialReference))"
    base_query = urlencode({**QUERY_PARAMETERS, "resultRecordCount": record_cap})

    def build_layer_queries(layer: str) -> DataFrame:
        boxes = (
            with_point_bounds(scan_dams(spark, data_dir))
            if layer == DAMS
            else scan_shapes(spark, data_dir, layer)
        )
        key = get_id_column(layer)
        tiles = plan_tiles(
            envelopes,
            materialize(boxes.select(key, *BOUNDS_COLUMNS)),
            [key],
            [record_cap],
        )
        return tiles.selectExpr(
            "*", f"explode(sequence(0, feature_count div {record_cap})) AS page"
        ).selectExpr(
            "aoi_id",
            f"'{layer}' AS layer_name",
            "tile_path",
            "page",
            f"'{base_query}&resultOffset=' || (page * {record_cap}) || '&geometry=' || url_encode({tile_json}) AS query",
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, *(partial(build_layer_queries, layer) for layer in LAYERS)
        ),
    )


def fetch_tile_plan(
    spark: SparkSession, data_dir: str, record_caps: Sequence[int] = RECORD_CAPS
) -> DataFrame:
    """Split each valid request's envelope into tiles that each intersect fewer waterbody bounding boxes than the cap."""
    envelopes, boxes = run_in_parallel(
        spark,
        lambda: load_areas(spark, data_dir).drop("rings"),
        lambda: materialize(scan_shapes(spark, data_dir, WATERBODIES).drop("rings")),
    )
    tiles = plan_tiles(envelopes, boxes, ["wb_id"], record_caps)
    return tiles.selectExpr(
        "aoi_id",
        "record_cap",
        "tile_path",
        "feature_count",
        *round_degrees(*BOUNDS_COLUMNS),
    )
