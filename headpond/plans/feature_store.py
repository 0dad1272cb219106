"""Maintain a deduplicated copy of each layer by upserting overlapping and repeated fetches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.session import run_in_parallel, materialize, resolve_output_dir
from headpond.sources import responses
from headpond.sources.buckets import BucketedTable
from headpond.sources.sinks import write_parquet
from headpond.sources.tables import read_spread, split_by_time

LOAD_CUTOFFS = (datetime(2025, 2, 15, tzinfo=UTC),)

_KEY_COLUMNS = ("layer_name", "object_id")
_VERSION_COLUMNS = ("fetched_at", "response_id", "feature_no")
_CONTENT_COLUMNS = ("attributes", "rings", "x", "y", *BOUNDS_COLUMNS)


def _get_latest_versions(
    versions: DataFrame, group_key: Sequence[str], count_expr: str
) -> DataFrame:
    """Return the latest version per group. Aggregating instead of ranking also reduces hot keys before the shuffle."""
    latest_expr = f"max_by(struct({', '.join(_VERSION_COLUMNS + _CONTENT_COLUMNS)}), struct({', '.join(_VERSION_COLUMNS)})) AS last"
    merged = versions.groupBy(*group_key).agg(
        *map(
            F.expr,
            (
                latest_expr,
                "min(first_seen) AS first_seen",
                f"{count_expr} AS sightings",
            ),
        )
    )
    return merged.selectExpr(*_KEY_COLUMNS, "last.*", "first_seen", "sightings")


class FeatureStore:
    """A bucketed ``features`` table, plus each load's ingested response ids (``replies``) and ``quarantine`` rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = BucketedTable(spark, f"{path}/features", _KEY_COLUMNS)

    def loads(self, table_name: str) -> list[str]:
        """Return the partition paths of ``replies`` or ``quarantine`` for all committed loads."""
        return [
            f"{self.path}/{table_name}/load={load + 1}"
            for load in range(self.table.version())
        ]

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch of responses and return all stored features. Only buckets with incoming rows are rewritten.

        The store tracks ingested response ids, so loads are idempotent and may arrive in any order. Features without
        an object id cannot be merged and are quarantined.
        """
        ingested_ids = self.spark.read.schema("response_id bigint").parquet(
            *self.loads("replies")
        )
        new_responses = batch.dropDuplicates(["response_id"]).join(
            ingested_ids, "response_id", "left_anti"
        )
        features = materialize(
            responses.build_feature_table(
                responses.get_valid_features(responses.with_status(new_responses))
            )
        )
        keyed_features = features.filter("object_id IS NOT NULL").selectExpr(
            "*", "fetched_at AS first_seen"
        )
        partition = f"load={self.table.version() + 1}"
        updates, *_ = run_in_parallel(
            self.spark,
            lambda: materialize(
                _get_latest_versions(
                    keyed_features, [*_KEY_COLUMNS, "response_id"], "1L"
                )
            ),
            lambda: write_parquet(
                new_responses.select("response_id"), f"{self.path}/replies/{partition}"
            ),
            lambda: write_parquet(
                features.filter("object_id IS NULL"),
                f"{self.path}/quarantine/{partition}",
            ),
        )
        self.table.update(
            updates,
            lambda existing: _get_latest_versions(
                existing.union(updates), _KEY_COLUMNS, "sum(sightings)"
            ),
        )
        return self.table.read(updates.schema)


def feature_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert all responses into the store in batches split by ``fetched_at``, and return the stored features."""
    store = FeatureStore(spark, f"{resolve_output_dir(spark, out_dir)}/feature_store")
    for batch in split_by_time(
        read_spread(spark, data_dir, "feature_responses"), "fetched_at", cutoffs
    ):
        features = store.merge(batch)
    return features.select(
        *_KEY_COLUMNS,
        "response_id",
        "feature_no",
        "first_seen",
        "sightings",
        *BOUNDS_COLUMNS,
    )
