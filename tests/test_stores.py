"""Test versioned tables and idempotent, order-independent merges."""

import random

import numpy as np
import pytest

from headpond.plans import feature_store, map_layers
from headpond.plans.feature_store import FeatureStore
from headpond.sources.buckets import BucketedTable
from headpond.sources.place_store import SpatialLayerStore
from headpond.sources.tables import read_table, split_by_time
from tests import world
from tests.brute_force import plane
from tests.compare import assert_columns, assert_rows, explain_plan


def test_feature_store_merge_is_idempotent_and_order_independent(
    spark, world_dir, brute_force, tmp_path
):
    store = FeatureStore(spark, str(tmp_path))
    responses_df = read_table(spark, world_dir, "feature_responses")
    early_df, late_df = split_by_time(
        responses_df, "fetched_at", feature_store.LOAD_CUTOFFS
    )
    for batch_df in (late_df, early_df, responses_df):
        features_df = store.merge(batch_df)
    stored_df = features_df.select(
        "layer_name",
        "object_id",
        "response_id",
        "feature_no",
        "first_seen",
        "sightings",
    )
    assert_rows(
        stored_df.toArrow(), [row[:6] for row in brute_force.feature_store_upsert()]
    )
    assert spark.read.parquet(*store.loads("quarantine")).count() == sum(
        f.object_id is None for response in brute_force.good for f in response.kept
    )


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_update_rewrites_only_affected_buckets_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def merge_totals(changes_df):
        table = BucketedTable(spark, str(tmp_path / "sums"), ["id"])
        table.update(
            changes_df,
            lambda stored_df: stored_df.union(changes_df)
            .groupBy("id")
            .sum("total")
            .toDF("id", "total"),
        )

    merge_totals(spark.range(0, 100_000, 10_000).selectExpr("id", "1L AS total"))
    mtimes_before = get_parquet_mtimes(tmp_path / "sums")
    update_df = spark.range(1).selectExpr("id", "5L AS total")
    with monkeypatch.context() as patch:
        patch.setattr(BucketedTable, "_finish", lambda table: None)
        merge_totals(update_df)
    assert get_parquet_mtimes(tmp_path / "sums") == mtimes_before
    BucketedTable(spark, str(tmp_path / "sums"), ["id"])
    assert (
        len(mtimes_before) == 10
        and len(mtimes_before.items() - get_parquet_mtimes(tmp_path / "sums").items())
        == 1
    )
    assert sorted(
        row.total for row in spark.read.parquet(str(tmp_path / "sums")).collect()
    ) == [1] * 9 + [6]


def test_spatial_store_holds_each_feature_once_and_supports_aoi_queries(
    spark, world_dir, brute_force, tmp_path
):
    area = brute_force.areas[2]
    result_df = map_layers.store_layers(
        spark, world_dir, str(tmp_path), area.request.bbox, area.request.buffer_text
    )
    expected = [
        (layer, row.id, *row.box, row in brute_force.fetched[area.id, layer])
        for layer, rows in brute_force.layers.items()
        for row in rows
    ]
    assert_columns("layer_store_by_place", result_df.toArrow())
    assert_rows(result_df.drop("block_id").toArrow(), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "dams" / "quarantine"))
    assert {row.dam_id for row in quarantined_df.collect()} == {
        dam.id for dam in brute_force.all_dams if not dam.shape
    }


def test_blocks_are_compact_and_pruned_by_bbox(spark, tmp_path):
    rng = random.Random(0)
    corners = [
        (rng.gauss(0, stddev), rng.gauss(0, stddev)) for stddev in [0.05, 15, 15] * 1100
    ]
    lakes = [
        {"wb_id": i, "rings": [world.make_square_ring(x, y, 0.01 if i % 500 else 20)]}
        for i, (x, y) in enumerate(corners)
    ]
    world.write_tables(tmp_path, waterbodies=lakes)
    store = SpatialLayerStore(spark, str(tmp_path / "store")).update(
        str(tmp_path), ["waterbodies"]
    )
    blocks = spark.read.parquet(
        str(tmp_path / "store" / "waterbodies" / "blocks")
    ).collect()
    candidate_counts = [
        sum(
            block.features
            for block in blocks
            if plane.boxes_overlap(block[1:5], corner * 2)
        )
        for corner in corners
    ]
    assert (
        len(lakes) / len(blocks) >= 50 and np.mean(candidate_counts) < len(lakes) / 10
    )

    bboxes = [(-20.0, -20.0, -19.0, -19.0), (18.0, 18.0, 19.0, 19.0)]
    nearby_df = store.near(
        "waterbodies",
        spark.createDataFrame(
            bboxes, "xmin double, ymin double, xmax double, ymax double"
        ),
    )
    expected_ids = {
        block.block_id
        for block in blocks
        if any(plane.boxes_overlap(block[1:5], bbox) for bbox in bboxes)
    }
    assert {file.split("/")[-2] for file in nearby_df.inputFiles()} == {
        f"block_id={block_id}" for block_id in expected_ids
    }
    assert "LessThanOrEqual(xmin,19.0)" in explain_plan(nearby_df)

    mtimes_before = get_parquet_mtimes(tmp_path / "store")
    assert (
        store.update(str(tmp_path), ["waterbodies"])
        and get_parquet_mtimes(tmp_path / "store") == mtimes_before
    )
    world.write_tables(tmp_path, waterbodies=lakes[:7])
    assert store.update(str(tmp_path), ["waterbodies"]).read("waterbodies").count() == 7
