"""Test output geometry: validity of repaired shapes and map layers, boundaries without tile seams, and reprojection."""

import json
import re
import shutil
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from headpond.operators import dissolve
from headpond.plans import area_tables, complexes, layouts, map_layers, shape_quality
from tests import well_known, world
from tests.brute_force import plane
from tests.brute_force.sites import covered_area, rings_in_degrees
from tests.compare import assert_columns


def parse_wkt_rings(wkt):
    return [
        [tuple(map(float, pair.split())) for pair in ring.split(",")]
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    ]


def test_repaired_shapes_are_valid_preserve_coverage_and_can_be_exported(
    spark, world_dir, brute_force, tmp_path
):
    shutil.copytree(
        world_dir,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("waterbodies.parquet"),
    )
    result_df = shape_quality.repair_invalid_shapes(
        spark, world_dir, str(tmp_path / "data")
    )
    assert_columns("repair_invalid_shapes", result_df.toArrow())
    repaired = {row.wb_id: row for row in result_df.collect()}
    assert len(repaired) == len(brute_force.all_waterbodies)
    for waterbody in brute_force.all_waterbodies:
        row, rings = repaired[waterbody.id], rings_in_degrees(
            waterbody, brute_force.grids[waterbody.id]
        )
        assert (
            (row.status == "unrepairable") == (row.geometry_wkt is None) == (not rings)
        )
        for wkt_ring in parse_wkt_rings(row.geometry_wkt) if row.polygon_count else ():
            assert (
                wkt_ring[0] == wkt_ring[-1]
                and len(set(wkt_ring)) == len(wkt_ring) - 1 >= 3
                and plane.moments(wkt_ring)[0] > 0
            )
            assert all(
                plane.is_valid_coordinate(*vertex) for vertex in wkt_ring
            ) and not any(plane.crossing_pairs(plane.ring_edges(wkt_ring)))
        if rings:
            assert [
                row.size,
                covered_area(plane.get_usable_rings(row.rings)),
            ] == pytest.approx([covered_area(rings)] * 2)
            assert all(
                plane.covers_point(parse_wkt_rings(row.geometry_wkt), vertex)
                for ring in rings
                for vertex in ring
            )
    steps = {step for row in repaired.values() for step in row.repairs.split(",")}
    assert steps == {
        "",
        *"closed deduplicated dropped_ring flattened merged_rings reprojected untangled".split(),
    }

    area_tables.layer_sink(spark, str(tmp_path / "data"), str(tmp_path / "maps"))
    exported = pq.read_table(tmp_path / "maps" / layouts.WATERBODY_LAYER).to_pylist()
    assert len(exported) == sum(
        row[1] == layouts.WATERBODY_LAYER for row in brute_force.published
    )
    for row in exported:
        assert well_known.validate_and_compute_area(
            well_known.read(row["geometry"])
        ) == pytest.approx(row["covered_size"])


def test_rings_in_metres_are_reprojected_or_quarantined(spark, tmp_path):
    projected_rings = [world.make_square_ring(-13_360_000.0, 4_190_000.0, 500.0)]
    out_dir = tmp_path / "out"
    overrides = [
        {},
        {"false_easting": world.NAN},
        {"metres_per_lat": 0.0},
        {"metres_per_lon": 111.2},
    ]
    tables = {
        "waterbodies": [{"wb_id": i, "rings": projected_rings} for i in range(5)]
        + [{"wb_id": 5, "rings": [[], [None] * 3]}],
        "waterbody_grids": [
            {"wb_id": i} | world.GRID | override for i, override in enumerate(overrides)
        ],
        "dams": [{"dam_id": 1, "x": -120.0, "y": 35.0}],
    }
    for aoi_id in (1, 2):
        world.write_tables(
            tmp_path,
            **tables,
            aoi_requests=[{"aoi_id": aoi_id, "bbox": [-121.0, 34.0, -119.0, 36.0]}],
        )
        published_df = map_layers.publish_map_layers(spark, str(tmp_path), str(out_dir))
    assert sorted(
        published_df.select("aoi_id", "feature_id", "xmin", "ymin").collect()
    ) == [(2, 0, -120.05, 35.1), (2, 1, -120.0, 35.0)]
    assert sorted(
        spark.read.parquet(str(out_dir / "quarantine" / "rings")).drop("ring").collect()
    ) == [
        (1, 0, "unknown_grid"),
        (2, 0, "unknown_grid"),
        (3, 0, "off_the_globe"),
        (4, 0, "unknown_grid"),
        (5, 0, "too_few_vertices"),
        (5, 1, "bad_vertex"),
    ]
    for layer in (layouts.WATERBODY_LAYER, layouts.DAM_LAYER):
        [file] = (out_dir / layer).glob("*.parquet")
        geo_metadata = json.loads(pq.read_metadata(file).metadata[b"geo"])
        assert geo_metadata["columns"][geo_metadata["primary_column"]]["crs"]["id"] == {
            "authority": "EPSG",
            "code": 4326,
        }


def test_dissolved_boundary_is_independent_of_tiling(spark, tmp_path, monkeypatch):
    squares = [world.make_square_ring(i / 4, i / 4, 0.5) for i in range(7)] + [
        world.make_square_ring(0.0, 1.0, 0.5)
    ]
    lakes = [{"wb_id": i, "rings": [ring]} for i, ring in enumerate(squares, 2000)]
    world.write_tables(tmp_path, waterbodies=world.build()["waterbodies"] + lakes)

    def dissolve_and_measure(vertices_per_union):
        monkeypatch.setattr(dissolve, "VERTICES_PER_UNION", vertices_per_union)
        complex_rows = complexes.dissolve_water_complexes(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        segments = pq.read_table(tmp_path / "out" / "complex_outlines").to_pylist()
        assert len({(row["complex_id"], row["stretch_no"]) for row in segments}) == len(
            segments
        )
        lengths, areas = Counter(), Counter()
        for row in segments:
            path = np.array(
                [complex(vertex["x"], vertex["y"]) for vertex in row["path"]]
            )
            lengths[row["complex_id"]] += abs(np.diff(path)).sum()
            areas[row["complex_id"]] += (
                path[:-1].conj() * np.diff(path)
            ).imag.sum() / 2
        assert all(
            areas[row.complex_id] == pytest.approx(row.union_size, abs=1e-10)
            for row in complex_rows
        )
        return dict(lengths), len(segments)

    (untiled_lengths, untiled_count), (tiled_lengths, tiled_count) = (
        dissolve_and_measure(10_000),
        dissolve_and_measure(12),
    )
    assert (
        tiled_lengths == pytest.approx(untiled_lengths, abs=1e-9)
        and tiled_count > untiled_count
    )
