"""Test the physical plan properties that jobs rely on to scale."""

import re
from types import SimpleNamespace

import numpy as np
import pytest

from headpond import session
from headpond.operators.salting import skew_safe_join
from headpond.plans import dam_quality, joins, replies, requests, summaries
from headpond.plans.stored_links import StoredLinks
from headpond.sources import tables
from headpond.sources.place_store import SpatialLayerStore
from headpond.streaming import links
from tests.brute_force import plane
from tests.compare import explain_plan, run_concurrently

JOBS_WITHOUT_PYTHON_UDFS = [
    joins.waterbody_county_left,
    joins.dam_county_left,
    joins.county_neighbours,
    dam_quality.duplicate_dam_pairs,
    replies.approx_distinct_features,
]


@pytest.mark.parametrize("jobs, may_use_arrow", [(JOBS_WITHOUT_PYTHON_UDFS, False)])
def test_all_stages_use_equi_joins_and_no_row_wise_python_udfs(
    spark, world_dir, stages, jobs, may_use_arrow
):
    plans = "".join(
        run_concurrently(lambda job: explain_plan(job(spark, world_dir)), jobs) + stages
    )
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plans
    )
    assert stages and ("Arrow" in plans) == may_use_arrow


def test_top_n_limit_is_applied_before_shuffle(spark, world_dir):
    assert "row_number(), 5, Partial" in explain_plan(
        summaries.top_sites_per_county(spark, world_dir)
    )


def test_scans_prune_unused_columns(spark, world_dir):
    plan = explain_plan(joins.dam_county_left(spark, world_dir))
    assert "ReadSchema: struct<dam_id:bigint,dam_name:string,x:double,y:double>" in plan


def test_only_nearby_waterbodies_are_materialized_and_only_clipped_ones_use_udf(
    spark, world_dir, brute_force, stages, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_BYTES_PER_CORE", 0)
    stored_links = StoredLinks.read(spark, world_dir)
    search_bboxes = [
        np.add(area.box, [-0.25, -0.25, 0.25, 0.25])
        for area in brute_force.areas.values()
    ]
    nearby_ids = {
        w.id
        for w in brute_force.waterbodies
        if any(plane.boxes_overlap(w.box, bbox) for bbox in search_bboxes)
    }
    assert (
        {row.wb_id for row in stored_links.nearby_waterbodies.collect()}
        <= nearby_ids
        < {w.id for w in brute_force.waterbodies}
    )
    assert "Arrow" not in explain_plan(stored_links.waterbodies)
    join_plan, clip_plan = stages[-2:]
    assert "Arrow" not in join_plan and clip_plan.index(
        "isnotnull(mask"
    ) < clip_plan.index("intersect_batch")


@pytest.mark.parametrize(
    "job", [links.stream_request_links, links.stream_dam_edit_links]
)
def test_link_streams_read_store_with_predicate_pushdown(
    spark, world_dir, store_dir, stages, job
):
    job(spark, world_dir, store_dir=store_dir)
    scans = re.findall(r"Location: .*waterbodies.*\n(?:.+\n)*", "".join(stages))
    assert scans and all(
        "/features/block_id=" in scan and "LessThanOrEqual(xmin," in scan
        for scan in scans
    )


@pytest.fixture(scope="module")
def store_dir(spark, world_dir, tmp_path_factory):
    return (
        SpatialLayerStore(spark, str(tmp_path_factory.mktemp("store")))
        .build(world_dir)
        .path
    )


def test_aqe_splits_hot_key_in_skew_safe_join_but_not_plain_join(spark):
    aqe_spark = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        aqe_spark.conf.set(f"spark.sql.adaptive.{setting}", "2k")
    aqe_spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    aqe_spark.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = aqe_spark.range(0, 60_000, 1, 4).selectExpr(
        "id", "if(id < 500, id, 0) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    plain_df = skewed_df.join(counts_df, "key")
    salted_df = skew_safe_join(skewed_df, counts_df, ["key"])
    assert plain_df.toArrow().sort_by("id") == salted_df.toArrow().sort_by("id")
    assert "skew=true" in explain_plan(salted_df) and "skew=true" not in explain_plan(
        plain_df
    )
    assert "Generate" not in explain_plan(salted_df)


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.resolve_output_dir(spark)


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
