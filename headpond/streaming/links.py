"""Streaming jobs that link incoming requests and dam edits to the stored layers.

Each micro-batch uses the same operators as the batch jobs and reads only the blocks near its rows from the
spatially partitioned layers in ``store_dir``. The store is built on first use and reused by later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import projection
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import utc_week
from headpond.operators.areas import build_areas, validate_requests
from headpond.operators.nearest import LINK_DISTANCE_M, Proximity
from headpond.operators.shapes import filter_valid_coordinates
from headpond.operators.spatial import point_in_polygon_join, with_point_bounds
from headpond.plans.stored_links import StoredLayers, StoredLinks
from headpond.session import run_in_parallel, materialize
from headpond.sources.layers import scan_requests
from headpond.sources.place_store import STORE_FOLDER, SpatialLayerStore
from headpond.sources.tables import COUNTIES, WATERBODIES, read_stream, read_table
from headpond.streaming.runner import StreamingJobStore

REQUEST_LOG_SCHEMA = """aoi_id bigint, is_valid boolean, waterbody_count bigint, dam_count bigint, pair_count bigint,
                        max_distance_m double"""
EDIT_LINK_SCHEMA = "edit_id bigint, county_id bigint, wb_id bigint, dam_id bigint, geoid string, dist_m double"
AREA_EDIT_SCHEMA = "aoi_id bigint, week_start date, dam_id bigint, edits bigint, last_edited_at timestamp"


def _read_deduplicated_upserts(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream upserts deduplicated by ``edit_id``, however late a duplicate arrives. All edit IDs are kept in state."""
    edits = read_stream(spark, data_dir, "dam_edits", files_per_batch).filter(
        "edit_kind = 'upsert'"
    )
    return edits.select("edit_id", "dam_id", "edited_at", "x", "y").dropDuplicates(
        ["edit_id"]
    )


def stream_request_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Append each incoming request's waterbody-dam pairs and log entry, and return the log."""
    job_store = StreamingJobStore(spark, out_dir, "request_links")
    layer_store = SpatialLayerStore(
        spark, store_dir or f"{job_store.path}/{STORE_FOLDER}"
    )

    def process_batch(requests: DataFrame) -> dict[str, DataFrame]:
        links = StoredLinks(
            validate_requests(requests),
            StoredLayers(spark, data_dir, store=layer_store.update(data_dir)),
        )
        pairs = materialize(links.pairs_without_shapes())
        tagged_rows = (
            pairs.selectExpr("aoi_id", "'pair' AS kind", "distance_m")
            .union(links.waterbodies.selectExpr("aoi_id", "'waterbody'", "NULL"))
            .union(links.dams.selectExpr("aoi_id", "'dam'", "NULL"))
            .union(
                links.requests.selectExpr(
                    "aoi_id", "if(problem IS NULL, 'valid', 'invalid')", "NULL"
                )
            )
        )
        request_log = tagged_rows.groupBy("aoi_id").agg(
            F.expr("any(kind = 'valid') AS is_valid"),
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_count")
                for kind in ("waterbody", "dam", "pair")
            ),
            F.expr("max(distance_m) AS max_distance_m"),
        )
        return {
            "pairs": pairs.select(
                "aoi_id", "wb_id", "dam_id", "distance_m", "waterbody", "dam"
            ),
            "log": request_log,
        }

    job_store.drain(
        read_stream(spark, data_dir, "aoi_requests", files_per_batch), process_batch
    )
    return job_store.read("log", REQUEST_LOG_SCHEMA)


def stream_dam_edit_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Append each incoming upsert with its covering counties and nearest waterbodies, and return the table."""
    job_store = StreamingJobStore(spark, out_dir, "dam_edit_links")
    layer_store = SpatialLayerStore(
        spark, store_dir or f"{job_store.path}/{STORE_FOLDER}"
    )

    def join_counties(edits: DataFrame) -> DataFrame:
        layer_store.update(data_dir, [COUNTIES])
        counties = layer_store.near(
            COUNTIES, with_point_bounds(filter_valid_coordinates(edits))
        ).select("county_id", "geoid", "rings", *BOUNDS_COLUMNS)
        return materialize(
            point_in_polygon_join(edits, counties, ["edit_id"], keep_unmatched=True)
        )

    def find_nearest_waterbodies(edits: DataFrame) -> DataFrame:
        layer_store.update(data_dir, [WATERBODIES])
        dx, dy = projection.max_degree_span(LINK_DISTANCE_M, "y")
        search_boxes = (
            filter_valid_coordinates(edits)
            .selectExpr(f"x - {dx}", f"y - {dy}", f"x + {dx}", f"y + {dy}")
            .toDF(*BOUNDS_COLUMNS)
        )
        return Proximity(
            layer_store.near(WATERBODIES, search_boxes, projected=True),
            edits,
            "wb_id",
            "edit_id",
        ).nearest_shapes()

    def process_batch(edits: DataFrame) -> dict[str, DataFrame]:
        with_counties, nearest = run_in_parallel(
            edits.sparkSession,
            lambda: join_counties(edits),
            lambda: find_nearest_waterbodies(edits),
        )
        return {
            "linked_edits": with_counties.join(
                nearest, "edit_id", "left"
            ).withColumnRenamed("distance_m", "dist_m")
        }

    job_store.drain(
        _read_deduplicated_upserts(spark, data_dir, files_per_batch), process_batch
    )
    return job_store.read("linked_edits", EDIT_LINK_SCHEMA)


def stream_stale_areas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count, per request and week, the upserts made in its area after the request, which make its outputs stale."""
    request_times = read_table(spark, data_dir, "aoi_requests").select(
        "aoi_id", "requested_at"
    )
    areas = materialize(
        build_areas(scan_requests(spark, data_dir)).join(request_times, "aoi_id")
    )

    def process_batch(edits: DataFrame) -> dict[str, DataFrame]:
        invalidating_edits = point_in_polygon_join(edits, areas, ["edit_id"]).filter(
            "edited_at > requested_at"
        )
        edits_by_dam = invalidating_edits.groupBy(
            "aoi_id", F.expr(f"{utc_week('edited_at')} AS week_start"), "dam_id"
        )
        return {
            "area_edits": edits_by_dam.agg(
                F.expr("count(*) AS edits"), F.expr("max(edited_at) AS last_edited_at")
            )
        }

    job_store = StreamingJobStore(spark, out_dir, "stale_areas")
    job_store.drain(
        _read_deduplicated_upserts(spark, data_dir, files_per_batch), process_batch
    )
    return (
        job_store.read("area_edits", AREA_EDIT_SCHEMA)
        .groupBy("aoi_id", "week_start")
        .agg(
            F.expr("sum(edits) AS edit_count"),
            F.expr("count(DISTINCT dam_id) AS dam_count"),
            F.expr("max(last_edited_at) AS last_edited_at"),
        )
    )
