"""Jobs that audit landed service responses, convert them to feature tables and detect changes between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import geometry, json_values
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import utc_week
from headpond.operators.ranking import first_per_group, assign_chunks, with_lag_lead
from headpond.operators.spatial import REGION_BOUNDS, intersects_box_sql
from headpond.plans.stored_links import StoredLinks
from headpond.session import materialize, resolve_output_dir
from headpond.sources import responses
from headpond.sources.responses import (
    IS_GOOD,
    HAS_BOUNDS,
    RECORD_CAP,
    SERIES_KEY,
    read_responses,
)
from headpond.sources.sinks import write_parquet
from headpond.sources.tables import COUNTIES, DAMS, LAYERS, WATERBODIES, read_table

SKETCH_PRECISION = 14


def feature_scan_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each response's status, feature counts and truncation flag, and quarantine failed responses."""
    responses_with_status = read_responses(spark, data_dir)
    write_parquet(
        responses.get_failed_responses(responses_with_status),
        f"{resolve_output_dir(spark, out_dir)}/quarantine/responses",
    )
    delivery_counts = (
        read_table(spark, data_dir, "feature_responses")
        .groupBy("response_id")
        .agg(F.expr("count(*) AS deliveries"))
    )
    feature_counts = (
        responses.explode_features(responses_with_status)
        .groupBy(
            "response_id",
            "aoi_id",
            "layer_name",
            "status",
            "error_code",
            "limit_exceeded",
        )
        .agg(
            F.expr("count(feature_no) AS feature_count"),
            F.expr(f"count_if({HAS_BOUNDS}) AS kept_count"),
        )
    )
    return feature_counts.join(delivery_counts, "response_id").selectExpr(
        "response_id",
        "aoi_id",
        "layer_name",
        "deliveries",
        "status",
        "error_code",
        "feature_count",
        "kept_count",
        f"limit_exceeded OR feature_count >= {RECORD_CAP} AS truncated",
    )


def scan_polygon_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and list the features of successful waterbody and county responses. The files hold attributes and rings."""
    polygon_responses = read_responses(spark, data_dir, layers=(WATERBODIES, COUNTIES))
    features = responses.build_feature_table(
        responses.get_valid_features(polygon_responses)
    ).drop("x", "y")
    features_with_counts = features.selectExpr(
        "*",
        "size(rings) AS ring_count",
        f"{geometry.vertex_count('rings')} AS vertex_count",
    )
    return write_parquet(
        features_with_counts, f"{resolve_output_dir(spark, out_dir)}/polygon_features"
    ).selectExpr(
        "response_id",
        "feature_no",
        "aoi_id",
        "layer_name",
        "object_id",
        "size(attributes) AS attribute_count",
        "ring_count",
        "vertex_count",
        *BOUNDS_COLUMNS,
    )


def scan_point_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the dam responses as JSON files, then write and list their features with attributes aligned by name."""
    out_dir = resolve_output_dir(spark, out_dir)
    dam_responses = read_table(spark, data_dir, "feature_responses").filter(
        f"layer_name = '{DAMS}'"
    )
    responses.write_landing_json(dam_responses, f"{out_dir}/landed")
    responses_with_status = responses.with_status(
        responses.read_landing_json(spark, f"{out_dir}/landed").dropDuplicates(
            ["response_id"]
        )
    )
    features = responses.build_feature_table(
        responses.get_valid_features(responses_with_status)
    ).drop("rings", *BOUNDS_COLUMNS)
    return write_parquet(features, f"{out_dir}/point_features").selectExpr(
        "response_id",
        "feature_no",
        "aoi_id",
        "object_id",
        "try_element_at(attributes, 'FEDERAL_ID') AS federal_id",
        "size(attributes) AS attribute_count",
        "x",
        "y",
    )


def response_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feature counts between the current response and the stored layer, per request and layer."""
    links = StoredLinks.read(spark, data_dir, tables=())
    expected_counts = (
        links.in_envelopes()
        .groupBy("aoi_id", "layer_name")
        .agg(F.expr("count(*) AS expected"))
    )
    envelopes = links.areas.select("aoi_id", *BOUNDS_COLUMNS).toDF(
        "aoi_id", *REGION_BOUNDS
    )
    current_responses = (
        responses.read_current_responses(spark, data_dir, layers=LAYERS)
        .filter(IS_GOOD)
        .join(envelopes, "aoi_id")
    )
    features = responses.explode_features(current_responses).selectExpr(
        "*", f"if({HAS_BOUNDS}, {intersects_box_sql()}, NULL) AS inside"
    )
    group_keys = ["aoi_id", "layer_name", "response_id"]
    landed_counts = (
        features.groupBy(*group_keys, "inside", "object_id")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "sum(if(inside, if(object_id IS NULL, count, 1), 0)) AS landed_count"
            ),
            F.expr("sum(if(NOT inside, count, 0)) AS outside_count"),
        )
    )
    return landed_counts.join(
        expected_counts, ["aoi_id", "layer_name"], "left"
    ).selectExpr(
        "* EXCEPT (expected)",
        "coalesce(expected, 0) AS expected_count",
        "expected_count - landed_count AS shortfall",
    )


def _normalise_attributes(attributes: str) -> str:
    """Return SQL for the non-null attributes sorted by name, with numbers and nested JSON in canonical form."""
    # Keep the integer part as a string to distinguish integers that exceed double precision.
    entry_expr = f"""named_struct('name', e.key, 'number', {json_values.number('e.value')}, 'text',
        if({json_values.variant_kind('e.value')} = 'number', string(try_cast(e.value AS decimal(38, 0))), to_json(e.value)))"""
    return f"sort_array(transform(filter(map_entries({attributes}), e -> NOT is_variant_null(e.value)), e -> {entry_expr}))"


def _refetched_features(successful_responses: DataFrame) -> DataFrame:
    """Return the last occurrence of each object id in every response that has a ``previous`` or ``next`` response."""
    order_by = ["fetched_at", "response_id"]
    chunked = assign_chunks(
        materialize(successful_responses.select(*SERIES_KEY, *order_by)),
        SERIES_KEY,
        order_by,
    )
    adjacent_ids = with_lag_lead(chunked, SERIES_KEY, order_by, "response_id").select(
        "response_id", "previous", "next"
    )
    refetched = successful_responses.join(
        adjacent_ids.filter("previous IS NOT NULL OR next IS NOT NULL"), "response_id"
    )
    features = responses.get_valid_features(refetched).filter("object_id IS NOT NULL")
    content_exprs = (
        "feature_no",
        "rings",
        f"{_normalise_attributes('attributes')} AS attributes",
    )
    normalised_features = features.selectExpr(
        *SERIES_KEY, *adjacent_ids.columns, "object_id", *content_exprs
    )
    return first_per_group(
        normalised_features, ["response_id", "object_id"], ["feature_no DESC"]
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features added, removed or changed between consecutive successful responses, per request and layer."""
    features = materialize(
        _refetched_features(read_responses(spark, data_dir).filter(IS_GOOD))
    )
    join_keys = ["response_id", "object_id", *SERIES_KEY, "previous_response_id"]

    def select_snapshot(
        later_id_column: str, earlier_id_column: str, prefix: str
    ) -> DataFrame:
        snapshot = features.select(
            later_id_column,
            "object_id",
            *SERIES_KEY,
            earlier_id_column,
            "rings",
            "attributes",
        )
        return snapshot.dropna(subset=[later_id_column, earlier_id_column]).toDF(
            *join_keys, f"{prefix}rings", f"{prefix}attributes"
        )

    change_kind_expr = """CASE WHEN old_rings IS NULL THEN 'added' WHEN rings IS NULL THEN 'removed'
        WHEN rings != old_rings AND attributes != old_attributes THEN 'both'
        WHEN rings != old_rings THEN 'geometry' WHEN attributes != old_attributes THEN 'attributes' END"""
    joined = select_snapshot("response_id", "previous", "").join(
        select_snapshot("next", "response_id", "old_"), join_keys, "full"
    )
    return joined.selectExpr(*join_keys, f"{change_kind_expr} AS change_kind").filter(
        "change_kind IS NOT NULL"
    )


def approx_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched features per layer and week, with weekly and cumulative HyperLogLog distinct counts."""
    features = responses.get_valid_features(read_responses(spark, data_dir)).filter(
        "object_id IS NOT NULL"
    )
    weekly_sketches = features.groupBy(
        "layer_name", F.expr(f"{utc_week('fetched_at')} AS week_start")
    ).agg(
        F.expr("count(*) AS feature_count"),
        F.expr(f"hll_sketch_agg(object_id, {SKETCH_PRECISION}) AS sketch"),
    )
    cumulative_sketch_expr = (
        "hll_union_agg(sketch) OVER (PARTITION BY layer_name ORDER BY week_start)"
    )
    return weekly_sketches.selectExpr(
        "* EXCEPT (sketch)",
        "hll_sketch_estimate(sketch) AS distinct_in_week",
        f"hll_sketch_estimate({cumulative_sketch_expr}) AS distinct_so_far",
    )
