"""Test that reads scan only the required data: layer row groups, CSV ranges, selected responses and deltas."""

import json
import math
import random
import re
from itertools import pairwise

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from headpond.functions.curves import hilbert_key
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.sources import place_store, responses, tables
from tests import world
from tests.compare import explain_plan, count_scanned_rows


def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(spark):
    cells = spark.range(32 * 32).selectExpr("id div 32 AS column", "id % 32 AS row")
    key_expr = hilbert_key(
        "(column + 0.5D) * 360 / 32 - 180", "(row + 0.5D) * 360 / 32 - 180", levels=5
    )
    sorted_cells = sorted(cells.selectExpr(key_expr, "*").collect())
    assert [cell[0] for cell in sorted_cells] == list(range(32 * 32))
    assert all(
        math.dist(cell[1:], next_cell[1:]) == 1
        for cell, next_cell in pairwise(sorted_cells)
    )


@pytest.fixture(scope="module")
def spots():
    rng = random.Random(0)
    return [
        {"dam_id": n, "x": rng.uniform(-120, -110), "y": rng.uniform(30, 40)}
        for n in range(20_000)
    ]


def test_spatial_store_skips_row_groups_within_a_block(
    spark, spots, tmp_path, monkeypatch
):
    monkeypatch.setattr(place_store, "ROW_GROUP_FEATURES", 100)
    monkeypatch.setattr(place_store, "FEWEST_BLOCKS", 4)
    world.write_table(tmp_path, "dams", spots)
    store = place_store.SpatialLayerStore(spark, str(tmp_path / "store")).build(
        str(tmp_path), ["dams"]
    )
    bbox = spark.range(1).selectExpr(
        "-115.2D AS xmin", "34.8D AS ymin", "-114.8D AS xmax", "35.2D AS ymax"
    )
    expected_ids = {
        dam["dam_id"]
        for dam in spots
        if abs(dam["x"] + 115) <= 0.2 and abs(dam["y"] - 35) <= 0.2
    }
    for max_named_blocks in (100, 1):
        monkeypatch.setattr(place_store, "MAX_NAMED_BLOCKS", max_named_blocks)
        nearby_dams = store.near("dams", bbox)
        assert {
            row.dam_id for row in nearby_dams.collect()
        } == expected_ids and count_scanned_rows(nearby_dams) <= len(spots) / 10


@pytest.mark.parametrize("bitmap_fits", [True, False])
def test_deduplicates_responses_by_id_and_timestamp(
    spark, brute_force, tmp_path, monkeypatch, bitmap_fits
):
    monkeypatch.setattr(tables, "SMALL_BYTES_PER_CORE", 0)
    monkeypatch.setattr(tables, "MAX_BITMAP_WORDS", 100 * bitmap_fits)
    response_rows = world.build()["feature_responses"]
    world.write_table(tmp_path, "feature_responses", response_rows * 3)
    world.write_table(tmp_path, "feature_responses", response_rows[::-2], "again")
    all_df = responses.read_responses(spark, str(tmp_path))
    current_df = responses.read_current_responses(spark, str(tmp_path))
    for df, expected in (
        (all_df, brute_force.replies),
        (current_df, brute_force.current.values()),
    ):
        exchange_inputs = re.findall(
            r"\) (?:Broadcast)?Exchange\nInput.*", explain_plan(df)
        )
        assert (
            exchange_inputs and ("payload" in "".join(exchange_inputs)) != bitmap_fits
        )
        assert sorted(df.select("response_id", "status").collect()) == sorted(
            (r.id, r.status) for r in expected
        )


def test_strided_hilbert_key_matches_stepwise_key(spark):
    points = spark.range(2000).selectExpr(
        "id * 0.1799D - 180 AS x", "id * 37 % 178 - 89.1D AS y"
    )
    strided = hilbert_key("x", "y")
    stepwise = hilbert_key("x", "y", levels=25)
    assert "sequence(21, 0, -3)" in strided and "sequence(24, 0, -1)" in stepwise
    assert points.filter(f"{strided} = {stepwise} div 4").count() == 2000
