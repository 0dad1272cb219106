"""Streaming jobs over incoming service responses.

A response may be redelivered or arrive days late and must still count exactly once, so these jobs set no watermark.
Their state holds only ids and timestamps, never payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import geometry
from headpond.functions.sql import MICROS_PER_SECOND, alias_expressions, utc_day
from headpond.operators.ranking import first_per_group
from headpond.session import materialize
from headpond.sources import responses
from headpond.sources.buckets import BucketedTable
from headpond.sources.responses import IS_GOOD, HAS_BOUNDS, RESPONSE_COLUMNS
from headpond.sources.tables import LAYERS, read_stream
from headpond.streaming.runner import StreamingJobStore

FETCH_DEADLINE_SECONDS = 3600


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new response's features to its layer table, quarantine failed responses, and return daily totals."""

    def ingest_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        exploded = materialize(responses.explode_features(batch_df))
        features = responses.build_feature_table(exploded.filter(HAS_BOUNDS))
        response_stats = exploded.groupBy(*RESPONSE_COLUMNS, "status").agg(
            F.expr(f"count_if({HAS_BOUNDS}) AS features"),
            F.expr(f"coalesce(sum({geometry.vertex_count('rings')}), 0) AS vertices"),
        )
        layers = {layer: features.filter(f"layer_name = '{layer}'") for layer in LAYERS}
        return {
            **layers,
            "quarantine": responses.get_failed_responses(batch_df),
            "receipts": response_stats,
        }

    store = StreamingJobStore(spark, out_dir, "response_ingest")
    response_stream = read_stream(spark, data_dir, "feature_responses", files_per_batch)
    store.drain(
        responses.with_status(response_stream.dropDuplicates(["response_id"])),
        ingest_batch,
    )
    response_stats = store.read(
        "receipts",
        "layer_name string, fetched_at timestamp, status string, features bigint, vertices bigint",
    )
    return response_stats.groupBy(
        "layer_name", F.expr(f"{utc_day('fetched_at')} AS fetch_day")
    ).agg(
        F.expr("count(*) AS response_count"),
        F.expr(f"count_if(NOT {IS_GOOD}) AS failed_count"),
        F.expr("sum(features) AS feature_count"),
        F.expr("sum(vertices) AS vertex_count"),
    )


def stream_fetch_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each request's latest response per layer and its status: 'failed', 'waiting' or 'ready' to link.

    The ``status`` table has one row per request. Each micro-batch upserts the changed requests, rewriting only
    their buckets, and appends their new rows to the ``changes`` table.
    """
    response_stream = read_stream(
        spark, data_dir, "feature_responses", files_per_batch
    ).filter(F.col("layer_name").isin(*LAYERS))
    metadata = responses.with_status(response_stream).selectExpr(
        *RESPONSE_COLUMNS, f"{IS_GOOD} AS is_good"
    )
    latest_exprs = alias_expressions(
        {
            layer: f"max(if(layer_name = '{layer}', struct(fetched_at, response_id, is_good), NULL))"
            for layer in LAYERS
        }
    )
    state = metadata.dropDuplicates(["response_id"]).groupBy("aoi_id")
    state = state.agg(
        *map(
            F.expr,
            (
                *latest_exprs,
                "count(*) AS response_count",
                "max(fetched_at) AS last_fetched_at",
            ),
        )
    )
    all_good = " AND ".join(f"{layer}.is_good" for layer in LAYERS)
    statuses = state.selectExpr(
        "aoi_id",
        f"CASE {all_good} WHEN true THEN 'ready' WHEN false THEN 'failed' ELSE 'waiting' END AS status",
        *(f"{layer}.response_id AS {layer}_response_id" for layer in LAYERS),
        "response_count",
        "last_fetched_at",
    )
    store = StreamingJobStore(spark, out_dir, "fetch_status")
    table = BucketedTable(spark, f"{store.path}/status", ["aoi_id"])

    def upsert_statuses(updates: DataFrame) -> dict[str, DataFrame]:
        table.update(
            updates,
            lambda existing: existing.join(updates, "aoi_id", "left_anti").union(
                updates
            ),
        )
        return {"changes": updates}

    store.drain(statuses, upsert_statuses, mode="update")
    return table.read(statuses.schema).drop("bucket")


def stream_overdue_fetches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """For each request and layer, return the first successful response within an hour, or flag the fetch as overdue.

    Each expected fetch is written when its request arrives, and each on-time response when the stream-stream join
    matches it. New requests are therefore reported immediately, and late-arriving data still clears the overdue flag.
    """
    deadline = FETCH_DEADLINE_SECONDS * MICROS_PER_SECOND
    requests = read_stream(spark, data_dir, "aoi_requests", files_per_batch)
    expected = requests.select(
        "aoi_id",
        F.explode(F.lit(list(LAYERS))).alias("layer_name"),
        F.unix_micros("requested_at").alias("asked"),
    )
    valid = responses.with_status(
        read_stream(spark, data_dir, "feature_responses", files_per_batch)
    ).filter(IS_GOOD)
    received = valid.selectExpr(
        "aoi_id", "layer_name", "response_id", "unix_micros(fetched_at) AS fetched"
    )
    # Including the hour in the join key reduces state store skew from frequently refetched requests.
    on_time = (
        expected.selectExpr(
            "*",
            f"explode(sequence(asked div {deadline}, (asked + {deadline}) div {deadline})) AS hour",
        )
        .join(
            received.selectExpr("*", f"fetched div {deadline} AS hour"),
            ["aoi_id", "layer_name", "hour"],
        )
        .filter(f"fetched BETWEEN asked AND asked + {deadline}")
        .selectExpr("aoi_id", "layer_name", "response_id", "fetched - asked AS waited")
    )
    store = StreamingJobStore(spark, out_dir, "overdue_fetches")
    store.drain(
        on_time.unionByName(expected.drop("asked"), allowMissingColumns=True),
        lambda events: {"fetches": events},
    )
    events = store.read(
        "fetches", "aoi_id bigint, layer_name string, response_id bigint, waited bigint"
    )
    return first_per_group(
        events, ["aoi_id", "layer_name"], ["waited NULLS LAST", "response_id"]
    ).selectExpr(
        "* EXCEPT (waited)",
        f"waited div {MICROS_PER_SECOND} AS wait_seconds",
        "response_id IS NULL AS overdue",
    )
