"""Test the outputs of the input maintenance jobs: the fetch backlog and the cleaned dam register."""

import json
import random
import shutil
from collections import Counter
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from headpond.operators import boxes
from headpond.plans import backlog, clean_register
from headpond.sources.layers import scan_dams
from headpond.sources.tables import LAYERS
from tests import world
from tests.brute_force import BruteForce, plane
from tests.compare import assert_rows


def read_parquet_rows(path, *columns):
    return list(
        zip(*pq.read_table(path, columns=list(columns) or None).to_pydict().values())
    )


def test_subtract_boxes_returns_each_uncovered_cell_once_with_dense_tiles(
    spark, monkeypatch
):
    def make_random_boxes(count):
        corners = [
            (rng.choice("ab"), rng.randint(-30, 30), rng.randint(-30, 30))
            for _ in range(count)
        ]
        return [
            (kind, x, y, x + rng.randint(1, 25), y + rng.randint(1, 25))
            for kind, x, y in corners
        ]

    def count_cells(rows):
        return Counter(
            cell
            for kind, w, s, e, n in rows
            for cell in product(kind, range(w, e), range(s, n))
        )

    monkeypatch.setattr(boxes, "BOXES_PER_TILE", 6)
    monkeypatch.setattr(boxes, "TILE_SIZES", [6, 4, 2, 0])
    rng = random.Random(0)
    schema = "kind string, west bigint, south bigint, east bigint, north bigint"
    requested_boxes = make_random_boxes(60) * 2 + [("c", 0, 0, 9, 9)]
    covering_boxes = make_random_boxes(30)
    uncovered_df = boxes.subtract_boxes(
        spark.createDataFrame(requested_boxes, schema),
        spark.createDataFrame(covering_boxes, schema),
        ["kind"],
    )
    assert count_cells(uncovered_df.collect()) == Counter(
        count_cells(requested_boxes).keys() - count_cells(covering_boxes).keys()
    )


def test_backlog_lists_each_gap_once_and_treats_boundaries_as_covered(spark, tmp_path):
    fetched_boxes = [[0, 0, 2, 2], [2, 0, 4, 2], [0, 0, 2, 2], [1, 3, 2, 4]]
    pending_boxes = [
        [1, 1, 3, 2],
        [1, 1, 5, 5],
        [0, 2.5, 3, 4.5],
        [1, 2, 3, 2 + 1e-9],
        [3, 0.5, 6, 0.5 + 1e-9],
    ]
    requests = [
        {"aoi_id": n, "bbox": box, "buffer_text": "0"}
        for n, box in enumerate(fetched_boxes + pending_boxes * 2)
    ]
    # Synthetic responses. The last one is flagged as truncated.
    base_response = {
        "layer_name": "dams",
        "fetched_at": world.START_TIME,
        "http_status": 200,
    }
    payloads = [
        {
            "features": [
                {"attributes": {"OBJECTID": n % 2}, "geometry": {"x": 2, "y": 2}}
            ]
        }
        for n in range(3)
    ]
    payloads += [{}, {"exceededTransferLimit": True}]
    responses = [
        base_response | {"response_id": n, "aoi_id": n, "payload": json.dumps(payload)}
        for n, payload in enumerate(payloads)
    ]
    world.write_tables(tmp_path, aoi_requests=requests, feature_responses=responses * 2)
    expected = BruteForce(tmp_path)
    result = backlog.fetch_backlog(spark, str(tmp_path), str(tmp_path)).toArrow()
    assert_rows(result, expected.fetch_backlog())
    dam_rows = sorted(row for row in expected.fetch_backlog() if row[1] == "dams")
    assert [row[2] for row in dam_rows[:9]] == ["own"] * 4 + [
        "reuse",
        "fetch",
        "fetch",
        "reuse",
        "fetch",
    ]
    assert dam_rows[8][3:] == (None, 4, 0.5, 6, 0.5, 0) and dam_rows[5][3:] == (
        0.75,
        1,
        1,
        5,
        5,
        2,
    )

    for layer in LAYERS:
        fetch_boxes = [
            row[1:]
            for row in read_parquet_rows(tmp_path / "fetch_boxes")
            if row[0] == layer
        ]
        gaps = [
            part for request in expected.areas for part in expected.gap(request, layer)
        ]
        assert not any(plane.without_boxes(gap, fetch_boxes) for gap in gaps)
        assert not any(plane.without_boxes(box, gaps) for box in fetch_boxes)
        for box_a, box_b in combinations(fetch_boxes, 2):
            assert sum(
                map(plane.box_area, plane.without_boxes(box_a, [box_b]))
            ) == pytest.approx(plane.box_area(box_a))
    complete_responses = read_parquet_rows(
        tmp_path / "complete_responses", "source_id", "response_id"
    )
    reusable_sources = read_parquet_rows(tmp_path / "reusable", "aoi_id", "source_id")
    assert sorted(
        (request, response)
        for request, source_id in reusable_sources
        for response_source_id, response in complete_responses
        if response_source_id == source_id
    ) == [
        (request, response.id)
        for request in expected.areas
        for response in expected.reusable(request, "dams")
    ]


def test_clean_register_merges_transitive_and_colocated_duplicates_and_is_valid_input(
    spark, world_dir, tmp_path
):
    shutil.copytree(world_dir, tmp_path, dirs_exist_ok=True)
    attribute_coords = {"longitude": -120.2, "latitude": 35.3}
    dams = [
        {
            "dam_id": 1,
            "x": 0.0,
            "y": 0.0,
            "dam_name": " ",
            "federal_id": "a1",
            **attribute_coords,
        },
        {
            "dam_id": 2,
            "x": -120.2,
            "y": 35.302,
            "dam_name": "Mill Dam",
            "federal_id": "A1 ",
        },
        {"dam_id": 3, "x": -120.2, "y": 35.304, "dam_name": "mil dam", "hazard": "Low"},
        {"dam_id": 4, "dam_name": "Mill Dam", "longitude": 35.3, "latitude": -12.2},
        {"dam_id": 5, **attribute_coords},
    ]
    dams += [
        {
            "dam_id": 10 + n,
            "x": 9.0,
            "y": 9.0,
            "dam_name": "Pile",
            "federal_id": f"p{n}",
        }
        for n in range(3000)
    ]
    world.write_table(tmp_path, "dams", dams)
    world.write_table(
        tmp_path, "dam_edits", [{"edit_id": 1, "dam_id": 5, "edit_kind": "purge"}] * 2
    )
    out_dir = tmp_path / "clean"
    transitive_cluster, unlocated_dam, singleton_dam, colocated_cluster = sorted(
        clean_register.clean_dam_register(spark, str(tmp_path), str(out_dir)).collect()
    )
    assert transitive_cluster[:9] == (
        1,
        [1, 2, 3],
        "a1",
        "Mill Dam",
        None,
        "Low",
        -120.2,
        35.302,
        "mapped",
    )
    assert (
        unlocated_dam.x,
        unlocated_dam.point_source,
        singleton_dam.point_source,
    ) == (None, "none", "typed") and singleton_dam.county_id is not None
    assert colocated_cluster.member_ids == list(range(10, 3010))
    assert sorted(
        row.dam_id for row in scan_dams(spark, str(out_dir), "owner_names").collect()
    ) == [1, 5, 10]
    assert sorted(read_parquet_rows(out_dir / "dam_entries"))[:7] == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (10, 10),
        (11, 10),
    ]
    assert read_parquet_rows(out_dir / "quarantine" / "dams", "dam_id") == [(4,)]
    assert read_parquet_rows(out_dir / "quarantine" / "edits", "edit_kind") == [
        ("purge",)
    ]
