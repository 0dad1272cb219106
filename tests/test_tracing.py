"""Test batched clipping and union against the exact overlay. Grid-aligned rings make degenerate intersections common."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from headpond.kernels import cutting, overlay, rings
from tests import well_known
from tests.brute_force import plane
from tests.test_kernels import BOXES, DETERMINISTIC_SETTINGS, RINGS

SHAPE_TYPE = cutting.POLYGONS_ARROW_TYPE.value_type


def listed(points):
    return list(zip(points.real.tolist(), points.imag.tolist()))


def scribble(seed):
    """Generate a random, possibly self-intersecting ring in general position."""
    rng = random.Random(seed)
    return [
        (rng.uniform(-120, -119.92), rng.uniform(0, 0.08))
        for _ in range(rng.randint(3, 8))
    ]


def make_jagged_shape(count, radius=0.04, center=-119.96 + 0.04j, seed=0):
    radii = radius * np.random.default_rng(seed).uniform(0.6, 1, count)
    return listed(
        center + radii * np.exp(2j * np.pi * (np.arange(count) + 0.1) / count)
    )


def make_spiral_shape(count, seed=0):
    """Generate a narrow three-turn spiral ring whose orientation depends on the seed."""
    radii = np.linspace(0.1, 1, count // 2)
    directions = np.exp(1j * (6 * np.pi * radii + seed))
    boundary = np.append(radii * directions, ((radii + 0.15) * directions)[::-1])
    return listed(-119.96 + 0.04j + 0.04 * boundary)[:: 1 if seed % 2 else -1]


SEEDS = st.integers(0, 10**6)
SIMPLE_SHAPES = SEEDS.map(lambda seed: make_spiral_shape(80, seed)) | SEEDS.map(
    lambda seed: make_jagged_shape(5 + seed % 40, seed=seed)
)
ALL_SHAPES = SIMPLE_SHAPES | SEEDS.map(scribble) | RINGS | BOXES


def plain(value):
    return (
        tuple(value.values())
        if isinstance(value, dict)
        else value and list(map(plain, value))
    )


def united(groups, windows=None):
    window_array = pa.array(windows or [None] * len(groups), SHAPE_TYPE)
    return plain(
        cutting.union_groups(
            pa.array(groups, cutting.POLYGONS_ARROW_TYPE), window_array
        ).to_pylist()
    )


def clipped(pairs):
    return cutting.clip(
        *(pa.array([pair[side] for pair in pairs], SHAPE_TYPE) for side in (0, 1))
    ).to_pylist()


def assert_same_rings(actual, expected):
    """Assert that the rings have the same vertices in the same order, ignoring the starting vertex."""
    assert Counter(map(len, actual)) == Counter(map(len, expected))
    for ring in map(np.array, actual):
        candidates = (np.array(other) for other in expected if len(other) == len(ring))
        aligned = (
            np.roll(other, -np.hypot(*(other - ring[0]).T).argmin(), axis=0)
            for other in candidates
        )
        assert any(np.allclose(ring, other, rtol=0, atol=1e-12) for other in aligned)


def assert_same_polygons(actual, expected):
    assert_same_rings(
        *([ring for polygon in side for ring in polygon] for side in (actual, expected))
    )
    assert sorted(sorted(map(len, polygon)) for polygon in actual) == sorted(
        sorted(map(len, p)) for p in expected
    )


def total_polygon_area(polygons):
    return sum(
        float(plane.moments(ring)[0]) for polygon in polygons for ring in polygon
    )


@pytest.fixture
def no_overlay(monkeypatch):
    monkeypatch.setattr(cutting, "overlay", None)


def assert_clips_are_exact(pairs):
    for (shape, mask), result in zip(pairs, clipped(pairs), strict=True):
        expected_rings, (area, *centroid) = overlay.intersect(shape, mask)
        assert_same_rings(plain(result["rings"]), expected_rings)
        assert result["mass"].pop("area") == pytest.approx(area, abs=1e-14)
        assert list(result["mass"].values()) == pytest.approx(centroid, abs=1e-10)
        if footprint := plain(result["ground"]):
            assert total_polygon_area(footprint) == pytest.approx(
                total_polygon_area(
                    overlay.union_regions([[ring] for ring in expected_rings])
                ),
                abs=1e-13,
            )


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.tuples(*[st.lists(ALL_SHAPES, min_size=1, max_size=2)] * 2), max_size=4)
)
def test_clip_matches_overlay_for_any_shapes_and_masks(pairs):
    assert_clips_are_exact(pairs)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.tuples(
            SIMPLE_SHAPES,
            BOXES
            | SEEDS.map(
                lambda seed: make_jagged_shape(30, 0.05, -119.95 + 0.03j, seed)
            ),
        ),
        max_size=4,
    )
)
def test_clips_simple_rings_in_general_position_without_overlay_fallback(pairs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cutting, "overlay", None)
        patch.setattr(cutting, "VERTICES_PER_STEP", 150)
        patch.setattr(rings, "PAIRS_PER_STEP", 200)
        assert_clips_are_exact([([ring], [mask]) for ring, mask in pairs])


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.lists(st.lists(ALL_SHAPES, min_size=1, max_size=2), max_size=3),
            st.none() | BOXES,
        ),
        max_size=3,
    )
)
def test_union_matches_overlay_for_any_regions_and_windows(groups):
    actual = united(
        [regions for regions, _ in groups],
        [window and [window] for _, window in groups],
    )
    for (regions, window), polygons in zip(groups, actual, strict=True):
        assert total_polygon_area(polygons) == pytest.approx(
            total_polygon_area(overlay.union_regions(regions, window)), abs=1e-13
        )
        assert sorted(map(len, polygons)) == sorted(
            map(len, overlay.union_regions(regions, window))
        )


def test_batched_union_of_overlapping_and_self_intersecting_rings_is_valid(no_overlay):
    groups = [
        [[scribble(10 * seed + i)] for i in range(1 + seed % 3)] for seed in range(300)
    ]
    actual = united(groups)
    for regions, polygons in zip(groups, actual):
        assert_same_polygons(polygons, overlay.union_regions(regions))
    for polygons in actual[:60]:
        assert (
            well_known.validate_and_compute_area(
                [(2, [ring + ring[:1] for ring in polygon]) for polygon in polygons]
            )
            > 0
        )
    assert sum(len(polygon) > 1 for polygons in actual for polygon in polygons) > 20


def test_consecutive_duplicate_geometries_are_traced_once(monkeypatch):
    lake = [[make_spiral_shape(2000)], [make_jagged_shape(9, 0.001)]]
    pond = [[make_jagged_shape(30)]]
    edge_counts = []
    original_tracing = cutting.Tracing
    [expected_lake], [expected_pond] = united([lake]), united([pond])
    monkeypatch.setattr(
        cutting,
        "Tracing",
        lambda batch, *args: edge_counts.append(len(batch.a))
        or original_tracing(batch, *args),
    )
    assert united([lake] * 20 + [pond, [], [], pond, pond]) == [expected_lake] * 20 + [
        expected_pond,
        [],
        [],
        expected_pond,
        expected_pond,
    ]
    assert sum(edge_counts) == 2009 + 2 * 30


def test_deduplication_distinguishes_rows_by_rings_regions_and_windows():
    outer = plane.box_ring((0, 0, 4, 4))
    inner = plane.box_ring((1, 1, 3, 3))
    groups = [
        [[outer, inner]],
        [[outer], [inner]],
        [[outer + inner]],
        [[outer]],
        [[outer]],
        [[outer]],
        [[inner]],
    ]
    windows = [None] * 4 + [[plane.box_ring((2, 2, 5, 5))]] * 3
    actual = united(groups, windows)
    assert actual == [
        united([group], [window])[0] for group, window in zip(groups, windows)
    ]
    assert [total_polygon_area(polygons) for polygons in actual[:2] + actual[3:]] == [
        12,
        16,
        16,
        4,
        4,
        1,
    ]


def test_assigns_hole_to_smallest_enclosing_shell(no_overlay):
    nested_rings = [
        make_jagged_shape(12 + depth, 0.04 / 2**depth) for depth in range(4)
    ]
    [polygons] = united([[nested_rings]])
    assert sorted([len(ring) for ring in polygon] for polygon in polygons) == [
        [12, 13],
        [14, 15],
    ]


@pytest.mark.parametrize(
    "lake",
    [make_spiral_shape(2000), make_jagged_shape(2000)],
    ids=["winding", "jagged"],
)
def test_unions_and_clips_multi_ring_shape_without_overlay_fallback(lake, no_overlay):
    island = make_jagged_shape(9, 0.001, -119.96 + 0.04j + 0.0163)
    pond = make_jagged_shape(9, 0.001, -119.9 + 0.04j)
    shape = [island, lake + lake[:1], pond]
    [polygons], mask = united([[[ring] for ring in shape]]), plane.box_ring(
        (-121, 0.0401, -119, 1)
    )
    assert sorted(sorted(shell) for [shell] in polygons) == sorted(
        map(sorted, [lake, pond])
    )
    [clip_result] = clipped([(shape, [mask])])
    assert len(clip_result["rings"]) == len(clip_result["ground"]) + 1
    assert_same_polygons(
        plain(clip_result["ground"]), overlay.union_regions([[lake], [pond]], mask)
    )


@pytest.mark.parametrize(
    "shape",
    [
        lambda count: [make_spiral_shape(count)],
        lambda count: [make_jagged_shape(count), make_jagged_shape(9, 0.001)],
        lambda count: [
            make_jagged_shape(8, 0.4, complex(*divmod(i * 7919 % (count // 8), 64)), i)
            for i in range(count // 8)
        ],
    ],
    ids=["winding", "jagged", "ponds"],
)
def test_bbox_comparisons_grow_no_faster_than_n_log_n(shape, no_overlay, monkeypatch):
    comparison_counts = Counter()
    original_boxes_meet = rings._boxes_meet
    monkeypatch.setattr(
        rings,
        "_boxes_meet",
        lambda *args: comparison_counts.update({count: len(args[-1])})
        or original_boxes_meet(*args),
    )
    for count in (2000, 32_000):
        [polygons] = united([[[ring] for ring in shape(count)]])
        assert sum(len(shell) for [shell] in polygons) == count
    assert (
        comparison_counts[32_000]
        < 16 * np.log(32_000) / np.log(2000) * comparison_counts[2000]
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(ALL_SHAPES, min_size=1, max_size=3), ALL_SHAPES)
def test_overlay_intersection_search_matches_brute_force(shape, mask):
    def run_overlay():
        return overlay.union_regions(
            [[ring] for ring in shape], mask
        ), overlay.intersect(shape, [mask])

    default_result = run_overlay()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rings, "FEW_SEGMENTS", 0)
        hierarchical_result = run_overlay()
        patch.setattr(
            overlay,
            "close_segments",
            lambda a, b: [np.stack(np.triu_indices(len(a), 1))],
        )
        assert default_result == hierarchical_result == run_overlay()


@pytest.mark.parametrize("count", [2000, 16_000])
def test_union_of_touching_rings_needs_few_orientation_tests_per_edge(
    count, monkeypatch
):
    lake = make_jagged_shape(count)
    call_counts = Counter()
    original_turn = overlay._turn
    shared_vertex = max(lake)
    pond = [
        shared_vertex,
        (shared_vertex[0] + 0.01, shared_vertex[1] - 0.001),
        (shared_vertex[0] + 0.01, shared_vertex[1] + 0.001),
    ]
    monkeypatch.setattr(
        overlay,
        "_turn",
        lambda *points: call_counts.update(turns=1) or original_turn(*points),
    )
    [polygons] = united([[[lake], [pond]]])
    assert sorted(sorted(shell) for [shell] in polygons) == sorted(
        map(sorted, [lake, pond])
    )
    assert 0 < call_counts["turns"] < 10 * count
