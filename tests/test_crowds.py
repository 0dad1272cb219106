"""Test the code paths for skewed or large inputs by lowering their thresholds on synthetic data."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from headpond.operators import (
    clouds,
    components,
    grid,
    grouping,
    matching,
    salting,
    search,
    similarity,
)
from headpond.operators.components import connected_components
from headpond.plans import area_tables, complexes, fetch_tiles, joins, requests
from headpond.plans.summaries import county_water_dam_summary
from headpond.streaming.links import stream_dam_edit_links
from tests import world
from tests.brute_force import BruteForce, plane
from tests.brute_force.layers import edit_distance
from tests.brute_force.tables import label_connected_components
from tests.compare import assert_queries, assert_rows, explain_plan

SEARCH_JOBS = [
    joins.nearest_dam_whole_layer,
    joins.nearest_three_dams,
    joins.nearest_dam_unbounded,
    complexes.dam_clusters,
    area_tables.viability_table,
]


def spy_on(monkeypatch, target, name):
    """Patch a function to record its return values, and return the list they are appended to."""
    original, results = getattr(target, name), []
    monkeypatch.setattr(
        target, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_edits_in_dense_lake_region_avoid_all_pairs_comparison(
    spark, tmp_path, monkeypatch
):
    rng, dense_count = random.Random(8), 600

    def generate_points(sparse_count):
        dense_points = [
            (rng.uniform(3.1, 3.15), rng.uniform(40.1, 40.15))
            for _ in range(dense_count)
        ]
        return enumerate(
            dense_points
            + [(rng.uniform(0, 7), rng.uniform(37, 44)) for _ in range(sparse_count)]
        )

    def collect_links():
        return sorted(map(repr, stream_dam_edit_links(spark, str(tmp_path)).collect()))

    lakes = [
        {"wb_id": i, "rings": [world.make_square_ring(x, y, 0.0005)]}
        for i, (x, y) in generate_points(4000)
    ]
    edits = [
        {"edit_id": i, "dam_id": i, "edit_kind": "upsert", "x": x, "y": y}
        for i, (x, y) in generate_points(2000)
    ]
    world.write_tables(tmp_path, waterbodies=lakes, dam_edits=edits, counties=[])
    baseline_links = collect_links()

    # The sparse points keep the overall pairs-per-row ratio below the threshold for using a grid.
    limits = {
        "GRID_PAIRS_PER_ROW": 60,
        "MAX_GROUP_PAIRS": 10_000,
        "CROWD_PAIRS": 10_000,
        "LEAF_TARGETS": 32,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(search, name, limit, raising=False)
    cogroups = spy_on(monkeypatch, search.CoGroups, "bounded")
    assert collect_links() == baseline_links and len(baseline_links) >= len(edits)
    pair_dfs = (groups.left.join(groups.right, groups.key) for groups in cogroups)
    assert (
        dense_count
        <= sum(
            df.filter(f"greatest(wb_id, edit_id) < {dense_count}").count()
            for df in pair_dfs
        )
        < dense_count**2 / 4
    )


def test_pairs_from_nearly_touching_clusters_are_balanced_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(salting, "ROWS_PER_PART", 8)
    triangles = [
        [[0.0, 0.0], [0.009, 0.0], [0.0, 0.009]],
        [[0.01, 0.01], [0.001, 0.01], [0.01, 0.001]],
    ]
    world.write_tables(
        tmp_path,
        waterbodies=[{"wb_id": i, "rings": [triangles[i % 2]]} for i in range(200)],
    )
    pair_dfs = spy_on(monkeypatch, grouping, "pair_up")
    assert_rows(
        complexes.connected_waterbodies(spark, str(tmp_path)).toArrow(),
        [(i, i % 2, 100) for i in range(200)],
    )
    assert pair_dfs[0].count() == 10_000 and largest_task_share(pair_dfs[0]) < 0.7


def test_pairs_of_long_names_with_shared_prefix_are_balanced_across_partitions(
    spark, monkeypatch
):
    names = spark.range(1000).selectExpr(
        "1 AS cell", "repeat('Upper Mill ', 2) || md5(string(id)) AS name"
    )
    pair_dfs = spy_on(monkeypatch, similarity, "pair_up")
    similarity.find_similar_texts(names, ["cell"], "name")
    assert (
        largest_task_share(
            pair_dfs[0].filter("signature = xxhash64(54, 0, left(name, 18))")
        )
        < 0.7
    )


def test_service_queries_cover_all_records_when_cap_is_exceeded(
    spark, world_dir, brute_force
):
    table = fetch_tiles.service_queries(spark, world_dir, record_cap=12).toArrow()
    assert_queries(table, brute_force, cap=12)
    assert max(map(len, brute_force.fetched.values())) > 100


@pytest.mark.parametrize("pairs_per_part", [60, 10_000])
def test_matching_handles_many_equidistant_dams(
    spark, tmp_path, monkeypatch, pairs_per_part
):
    monkeypatch.setattr(matching, "PAIRS_PER_PART", pairs_per_part)
    rng = random.Random(6)
    points = [(-118.5, 35.5), (-118.499, 35.5)] * 4 + [
        (-118.5, 35.501),
        (-118.47, 35.52),
    ]
    covering_rings = [world.make_square_ring(-118.51, 35.49, 0.02)] * 7
    rings = covering_rings + [
        world.make_random_ring(
            rng, rng.uniform(-118.56, -118.44), rng.uniform(35.45, 35.55), 0.002
        )
        for _ in range(45)
    ]
    world.write_tables(
        tmp_path,
        dams=[
            {"dam_id": i, "x": x, "y": y}
            for i, (x, y) in enumerate(rng.sample(points * 5, 50))
        ],
        waterbodies=[
            {"wb_id": i, "rings": [ring]}
            for i, ring in enumerate(rng.sample(rings, len(rings)))
        ],
    )
    assert_rows(
        joins.one_to_one_links(spark, str(tmp_path)).toArrow(),
        BruteForce(tmp_path).one_to_one_links(),
    )


@pytest.mark.parametrize("fits_a_task", [True, False])
def test_matching_handles_dense_dam_cluster_spanning_two_zones(
    spark, tmp_path, monkeypatch, fits_a_task
):
    monkeypatch.setattr(clouds, "CLOUD_SITES", 10)
    monkeypatch.setattr(clouds, "MAX_CLOUD_VERTICES", 10**6 if fits_a_task else 100)
    candidate_lists = spy_on(monkeypatch, matching, "_lists")
    rng = random.Random(7)

    def sample_point(stddev):
        return rng.gauss(-114, stddev), rng.gauss(35.55, stddev)

    points = (
        [sample_point(0.0003) for _ in range(70)]
        + [sample_point(0.0003)] * 15
        + [sample_point(0.2) for _ in range(40)]
    )
    rings = [
        world.make_random_ring(rng, *sample_point(stddev), 0.001)
        for stddev in [0.02] * 110 + [0.2] * 60
    ]
    world.write_tables(
        tmp_path,
        dams=[
            {"dam_id": i, "x": x, "y": y}
            for i, (x, y) in enumerate(rng.sample(points, len(points)))
        ],
        waterbodies=[
            {"wb_id": i, "rings": [ring]} for i, ring in enumerate(rings + rings[:9])
        ],
    )
    assert_rows(
        joins.one_to_one_links(spark, str(tmp_path)).toArrow(),
        BruteForce(tmp_path).one_to_one_links(),
    )
    assert (
        all(extended_df.isEmpty() for extended_df in candidate_lists[1:]) == fits_a_task
    )


def test_tiles_stop_splitting_at_max_depth(spark, tmp_path):
    rings = [world.make_square_ring(0.3, 0.7, 1e-5)] * 3 + [
        world.make_square_ring(0.4, 0.4, 0.2),
        world.make_square_ring(0.5, 0.1, 0.01),
    ]
    aoi_requests = [
        {"aoi_id": i, "bbox": [x, 0.0, x + 1, 1.0], "buffer_text": "0"}
        for i, x in enumerate((0.0, 5.0))
    ]
    world.write_tables(
        tmp_path,
        aoi_requests=aoi_requests,
        waterbodies=[{"wb_id": i, "rings": [ring]} for i, ring in enumerate(rings)],
    )
    table = fetch_tiles.fetch_tile_plan(spark, str(tmp_path), (5, 3)).toArrow()
    assert_rows(table, BruteForce(tmp_path).fetch_tile_plan((5, 3)))
    assert max(map(len, table["tile_path"].to_pylist())) == fetch_tiles.MAX_SPLITS + 1


def test_components_merge_long_chains_across_partitions(spark, many_tasks):
    nodes = random.Random(1).sample(range(-500, 5000), 700)
    edges = [*pairwise(nodes[:400]), *((nodes[-1], node) for node in nodes[400:])]
    result = connected_components(
        spark.createDataFrame(
            random.Random(2).sample(edges, len(edges)), "a long, b long"
        )
    )
    assert_rows(
        result.toArrow(),
        [
            pair
            for pair in label_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )


@pytest.mark.parametrize("are_few", [True, False])
def test_components_shuffle_only_above_edge_threshold(
    spark, many_tasks, stages, monkeypatch, are_few
):
    if not are_few:
        monkeypatch.setattr(components, "FEW_LINKS", 10)
    nodes = random.Random(1).sample(range(-500, 5000), 700)
    edges = [*pairwise(nodes[:400]), *((nodes[-1], node) for node in nodes[400:])]
    result = connected_components(
        spark.createDataFrame(
            random.Random(2).sample(edges, len(edges)), "a long, b long"
        )
    )
    assert_rows(
        result.toArrow(),
        [
            pair
            for pair in label_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )
    assert ("Exchange" not in "".join(stages)) == are_few


def test_finds_similar_texts_in_large_group(spark):
    rng, texts = random.Random(3), set()
    for length in (1, 2, 5, 31, 32, 33, 34, 35, 70):
        chars = rng.choices("ab湖𠮷", k=length)
        for _ in range(9):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choices(
                "ab湖𠮷", k=rng.randrange(2)
            )
            texts.add("".join(chars) or "a")
    assert len(texts) > similarity.MAX_BRUTE_FORCE_TEXTS
    result = similarity.find_similar_texts(
        spark.createDataFrame([(1, t) for t in texts], "cell int, name string"),
        ["cell"],
        "name",
    )
    assert_rows(
        result.toArrow(),
        [(1, a, b) for a in texts for b in texts if edit_distance(a, b) <= 2],
    )


@pytest.mark.parametrize("keep_unmatched", [False, True])
@pytest.mark.parametrize(
    "copies, widest, parts",
    [(1, 600, "_feature_parts"), (1, 40, "_feature_parts"), (300, 3, "_region_parts")],
)
def test_box_join_handles_hot_cell_and_mixed_box_sizes(
    spark, monkeypatch, keep_unmatched, copies, widest, parts
):
    monkeypatch.setattr(grid, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(grid, "task_count", lambda spark: 40)
    rng = random.Random(4)
    hot_cells = spy_on(monkeypatch, grid._Grid, "hot_cells")

    def generate_boxes(count, extent, sizes):
        corners = [
            (rng.uniform(-extent, extent), rng.uniform(0, extent), rng.choice(sizes))
            for _ in range(count)
        ]
        return [(x, y, x + size, y + size / 2) for x, y, size in corners]

    features = list(
        enumerate(
            generate_boxes(150, 900, [0, 0.3, 7, 400]) + [(0.5, 0.5, 0.6, 0.6)] * 450
        )
    )
    regions = list(
        enumerate(
            generate_boxes(40, 300, [0, 2, widest]) + [(0.6, 0.6, 0.9, 0.9)] * copies
        )
    )
    schema_suffix = "int, xmin double, ymin double, xmax double, ymax double"
    joined = grid.box_join(
        spark.createDataFrame(
            [(i, *box) for i, box in features], f"feature {schema_suffix}"
        ),
        spark.createDataFrame(
            [(i, *box) for i, box in regions], f"region {schema_suffix}"
        ),
        ["feature"],
        1.0,
        keep_unmatched=keep_unmatched,
    )
    expected = [
        (i, j)
        for i, a in features
        for j in [j for j, b in regions if plane.boxes_overlap(a, b)]
        or [None] * keep_unmatched
    ]
    assert_rows(joined.select("feature", "region").toArrow(), expected)
    assert hot_cells[0].filter(
        f"{parts} > 1 AND _cell_x = 0 AND _cell_y = 0"
    ).count() and parts in explain_plan(joined)
