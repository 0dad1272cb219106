"""Test intersection checks and map layer publishing in Spark for long, complex polygon boundaries."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from headpond.functions import geometry
from headpond.kernels import cutting, overlay
from headpond.operators.shapes import with_bounds
from headpond.operators.validity import with_polygons
from headpond.plans import map_layers
from tests import well_known, world
from tests.brute_force import plane
from tests.compare import explain_plan
from tests.test_tracing import (
    SHAPE_TYPE,
    total_polygon_area,
    make_jagged_shape,
    listed,
    make_spiral_shape,
)


def make_shapes_df(spark, **columns):
    table = pa.table(
        {name: pa.array(shapes, SHAPE_TYPE) for name, shapes in columns.items()}
    )
    return spark.createDataFrame(table.append_column("id", pa.array(range(len(table)))))


def make_parallel_shores(count, gap):
    """Build two shapes with parallel, wavy diagonal shorelines of ``count`` vertices each."""
    shore = np.linspace(0, 1, count) * (1 + 1j) + 0.05j * np.sin(
        np.linspace(0, 20, count)
    )
    return [listed(np.append(shore, 1 - 1j))], [listed(np.append(shore + gap * 1j, 2j))]


def test_edge_candidates_scale_near_linearly_for_parallel_boundaries(spark):
    left, right = zip(
        *(make_parallel_shores(count, 0.1 / count) for count in (1000, 16_000))
    )
    edges_df = make_shapes_df(spark, own=left, other=right).selectExpr(
        "id",
        *(f"flatten({geometry.to_edges(side)}) AS {side}" for side in ("own", "other")),
    )
    leaves = geometry.edge_candidates("own", "other")
    pair_counts_df = edges_df.selectExpr(
        "id",
        f"aggregate({leaves}, 0L, (sum, leaf) -> sum + size(leaf.own) * size(leaf.other))",
    )
    (_, small_count), (_, large_count) = sorted(pair_counts_df.collect())
    assert small_count < 1000**2 / 20 and large_count < 20 * small_count


def test_detects_single_touch_point_between_long_boundaries(spark):
    rng, cases = random.Random(0), []
    for count in [rng.randint(3, 700) for _ in range(40)]:
        [left], [right] = make_parallel_shores(count, 0.1 / count)
        touch_idx = rng.randrange(count)
        cases += [
            ([left], [right]),
            ([left], [[*right[:touch_idx], left[touch_idx], *right[touch_idx + 1 :]]]),
        ]
    df = with_bounds(
        make_shapes_df(spark, **dict(zip(("rings", "other"), zip(*cases))))
    )
    result_df = df.selectExpr("id", geometry.meets(geometry.to_edges("other"), "rings"))
    assert [intersects for _, intersects in sorted(result_df.collect())] == [
        False,
        True,
    ] * 40


def test_simple_shapes_bypass_python_udf(spark, tmp_path):
    make_shapes_df(
        spark, rings=[[make_jagged_shape(30)], [make_spiral_shape(200)], [], None]
    ).write.parquet(str(tmp_path / "shapes"))
    df = with_polygons(spark.read.parquet(str(tmp_path / "shapes")))
    native_plan, udf_plan = re.split(
        r"\n *\+- ", explain_plan(df).split("Union", 1)[1].split("\n\n")[0], maxsplit=1
    )
    assert "Python" not in native_plan and "ArrowEvalPython" in udf_plan
    assert sorted(
        df.selectExpr("id", "size(flatten(flatten(polygons)))").collect()
    ) == [*enumerate([30, 200, 0, 0])]


def test_spiral_lakes_and_lakes_with_islands_are_published_without_overlay(
    spark, tmp_path, monkeypatch
):
    island = make_jagged_shape(9, 0.001, -119.96 + 0.04j + 0.0163)
    lakes = [
        [make_spiral_shape(600)],
        [make_spiral_shape(600), island],
        [island, make_jagged_shape(600)],
    ]
    bboxes = [
        (-121.0, -1.0, -119.0, 1.0),
        (-121.0, 0.0401, -119.0, 1.0),
        (-119.9801, 0.0301, -119.9436, 0.0601),
    ]
    world.write_tables(
        tmp_path,
        waterbodies=[{"wb_id": i, "rings": rings} for i, rings in enumerate(lakes)],
        aoi_requests=[
            {"aoi_id": i, "bbox": bbox, "buffer_text": "0"}
            for i, bbox in enumerate(bboxes)
        ],
    )
    monkeypatch.setattr(cutting, "overlay", None)
    published = map_layers.publish_map_layers(spark, str(tmp_path)).collect()
    assert len(published) == 9
    for row in published:
        expected = overlay.union_regions(
            [[ring] for ring in lakes[row.feature_id]],
            plane.box_ring(bboxes[row.aoi_id]),
        )
        assert row.covered_size == pytest.approx(total_polygon_area(expected), rel=1e-9)
        assert len(well_known.read(row.geometry)) == len(expected)
