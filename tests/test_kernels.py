"""Test kernels against slower, independent implementations. Lattice rings make shared edges and vertices common."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headpond.kernels import (
    calipers,
    chains,
    distance,
    greedy,
    overlay,
    thinning,
    utm,
    wkb,
)
from headpond.kernels.batches import ShapeBatch
from tests import well_known, world
from tests.brute_force import plane
from tests.brute_force.tables import group_by_key

LATTICE = st.integers(0, 5).map(lambda step: -120 + step / 64)
RINGS = st.lists(
    st.tuples(LATTICE, LATTICE.map(lambda v: v + 120)), min_size=3, max_size=7
)
BOXES = st.tuples(
    *[st.lists(LATTICE, min_size=2, max_size=2, unique=True).map(sorted)] * 2
).map(
    lambda ranges: plane.box_ring(
        (ranges[0][0], ranges[1][0] + 120, ranges[0][1], ranges[1][1] + 120)
    )
)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
VERTEX_TYPE = pa.struct({"x": pa.float64(), "y": pa.float64()})


def make_shapes(shapes):
    return ShapeBatch.from_arrow(pa.array(shapes, pa.list_(pa.list_(VERTEX_TYPE))))


@DETERMINISTIC_SETTINGS
@given(st.lists(RINGS, min_size=1, max_size=2), st.lists(BOXES, min_size=1, max_size=4))
def test_intersection_matches_exact_clipping(shape, boxes):
    rings, (area, *centroid) = overlay.intersect(shape, boxes)
    expected = plane.ClippedShape(shape, boxes)
    assert bool(rings) == bool(expected.pieces)
    if rings:
        expected_area, expected_centroid = expected.size_and_centroid()
        assert plane.bounds(rings) == pytest.approx(expected.box, abs=1e-12)
        assert area == pytest.approx(expected_area, abs=1e-18)
        assert centroid == (
            pytest.approx(expected_centroid, abs=1e-10)
            if expected_area
            else [None, None]
        )
        covered_area = sum(
            plane.swept_area(
                [ring, *boxes], lambda windings: windings[0] % 2 and windings[1:].any()
            )
            for ring in shape
        )
        assert sum(float(plane.moments(ring)[0]) for ring in rings) == pytest.approx(
            covered_area, abs=1e-13
        )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.lists(RINGS, max_size=2), max_size=5))
def test_calipers_match_brute_force(shapes):
    for shape, diameter, width in zip(
        shapes, *calipers.compute_diameter_and_width(make_shapes(shapes))
    ):
        points = np.array([complex(*vertex) for ring in shape for vertex in ring])
        vectors = [a - b for a in points for b in points if a != b]
        assert diameter == pytest.approx(max(map(abs, vectors), default=0))
        assert width == pytest.approx(
            min((np.ptp((points / vec).imag) * abs(vec) for vec in vectors), default=0)
        )


def test_convex_hull_takes_few_passes_on_long_arc_with_outlier(monkeypatch):
    calls, original_cross = [], calipers.cross
    monkeypatch.setattr(
        calipers, "cross", lambda *args: calls.append(1) or original_cross(*args)
    )
    arc = [(x, x * x) for x in np.linspace(0, 1, 32_000)]
    [diameter], _ = calipers.compute_diameter_and_width(
        make_shapes([[[*arc, (2.0, -1000.0)]]])
    )
    assert diameter == pytest.approx(np.hypot(1, 1001)) and len(calls) < 20


def test_wkb_round_trips():
    ring = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.5), (0.0, 0.0)]
    line = [(2.0, 2.0), (3.0, 3.0)]
    point = (4.0, -4.0)
    polygons = pa.array(
        [[[ring], [ring, ring]], [], [], [[ring]]],
        pa.list_(pa.list_(pa.list_(VERTEX_TYPE))),
    )
    lines = pa.array([[], [line], [], [line]], polygons.type.value_type)
    points = pa.array([[], [], [point], []], pa.list_(VERTEX_TYPE))
    assert list(
        map(well_known.read, wkb.geometry(polygons, lines, points).to_pylist())
    ) == [
        [(2, [ring]), (2, [ring, ring])],
        [(1, [line])],
        [(0, [[point]])],
        [(2, [ring]), (1, [line])],
    ]
    assert (
        wkb.point(pa.array([(1.0, 2.0)], VERTEX_TYPE))[0].as_py().hex()
        == "0101000000000000000000f03f0000000000000040"
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(RINGS, min_size=1, max_size=7))
def test_union_area_counts_overlaps_once(rings):
    polygons = overlay.union_regions([[ring] for ring in rings])
    area = sum(
        float(plane.moments(ring)[0]) for polygon in polygons for ring in polygon
    )
    assert area == pytest.approx(
        plane.swept_area(rings, lambda windings: (windings % 2).any()), abs=1e-13
    )


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(-9, 9), st.integers(-3, 3)), min_size=3, max_size=20
        ),
        min_size=1,
        max_size=3,
    )
)
def test_simplification_keeps_fewest_vertices_within_tolerance(rings):
    column = pa.array(
        [rings], pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
    )
    for ring, indices in zip(rings, thinning.kept_vertices(column, 2.37)[0].as_py()):
        points = np.array([complex(*vertex) for vertex in ring])
        assert all(
            plane.point_segment_distances(points[a], points[b], points[a:b]).max()
            <= 2.37
            for a, b in zip(indices, indices[1:])
        )
        assert (indices[0], indices[-1], len(indices)) == (
            0,
            len(ring) - 1,
            plane.min_vertex_count(ring, 2.37),
        )


def test_reads_empty_shapes_when_spark_omits_ring_offsets():
    vertices = pa.array([], pa.struct({"x": pa.float64(), "y": pa.float64()}))
    rings = pa.Array.from_buffers(
        pa.list_(vertices.type), 0, [None, None], children=[vertices]
    )
    offsets = pa.py_buffer(np.zeros(3, np.int32))
    shapes = pa.Array.from_buffers(
        pa.list_(rings.type), 2, [None, offsets], children=[rings]
    )
    assert list(map(ShapeBatch.from_arrow(shapes).rings_of, range(2))) == [[], []]


@pytest.mark.parametrize("parts", [1, 2, 3])
def test_partitioned_matches_are_subset_of_global_greedy_matches(parts):
    for rng in map(random.Random, range(400)):
        queues = {
            points[0]: points
            for points in group_by_key(range(8), lambda _: rng.randrange(4)).values()
        }
        pairs = sorted(
            (rng.randrange(3), shape, site)
            for shape in range(7)
            for site in queues
            if rng.random() < 0.7
        )
        expected = []
        for match in sorted(
            (dist, shape, point)
            for dist, shape, site in pairs
            for point in queues[site]
        ):
            if all(
                match[1] != shape and match[2] != point for _, shape, point in expected
            ):
                expected.append(match)

        point_iters, partition_ids = {
            site: iter(points) for site, points in queues.items()
        }, [rng.randrange(parts) for _ in pairs]
        assigned_points, actual = [
            next(point_iters[site], queues[site][-1]) for _, _, site in pairs
        ], []
        for partition_id in range(parts):
            rows = [
                (*pair, point, blocked_side)
                for pair, point, owner_partition_id in zip(
                    pairs, assigned_points, partition_ids
                )
                for blocked_side in (
                    [""] if owner_partition_id == partition_id else ["shape", "site"]
                )
            ]
            for batch in greedy.settle(
                [pa.record_batch(list(zip(*rows)), names=list("abcde"))]
            ):
                actual += zip(*batch.to_pydict().values())
        assert (
            expected[0] in actual
            and set(actual) <= set(expected)
            and (parts > 1 or actual == expected)
        )


@pytest.mark.parametrize(
    "srid, meridian", [(32611, -117), (32754, 141), (32660, 177), (3857, 0)]
)
def test_projection_matches_reference_and_round_trips(srid, meridian):
    rng = np.random.default_rng(0)
    degrees = meridian + rng.uniform(-15, 15, 500) + 1j * rng.uniform(-85, 85, 500)
    metres = utm.to_metres(degrees, srid)
    assert (
        abs(
            metres - plane.project(np.stack([degrees.real, degrees.imag], 1), srid)
        ).max()
        < 1e-6
    )
    assert abs(utm.to_degrees(metres, srid) - degrees).max() < 1e-11


def test_union_of_lake_and_island_clipped_by_same_edge_is_valid():
    mask = [(-121.3, 34.1), (-118.7, 35.9), (-121.0, 36.0)]
    for rng in map(random.Random, range(300)):
        shape = [
            list(map(tuple, world.make_random_ring(rng, -120.0, 35.0, radius)))
            for radius in (0.05, 0.01)
        ]
        polygons = overlay.union_regions(
            [[ring] for ring in overlay.intersect(shape, [mask])[0]]
        )
        area = well_known.validate_and_compute_area(
            [(2, [ring + ring[:1] for ring in polygon]) for polygon in polygons]
        )
        assert area == pytest.approx(
            overlay.intersect(shape[:1], [mask])[1][0], rel=1e-9
        )


def make_point_cloud_tables(positions, rings, is_inner=lambda x: True):
    """Build the shape and point input tables for a point cloud task from positions and rings keyed by ID."""
    window = {"west": -np.inf, "south": -np.inf, "east": np.inf, "north": np.inf}
    shapes = [
        {
            "shape": i,
            "rings": [[{"x": x, "y": y} for x, y in ring]],
            "is_inner": is_inner(max(ring)[0]),
            **window,
        }
        for i, ring in rings.items()
    ]
    points = [
        {
            "point": i,
            "x": x,
            "y": y,
            "srid": 32611 + (x >= -114),
            "is_inner": is_inner(x),
            "is_start": True,
        }
        for i, (x, y) in positions.items()
    ]
    return pa.Table.from_pylist(shapes), pa.Table.from_pylist(points)


@pytest.mark.parametrize("seed", range(8))
def test_mutual_matches_equal_greedy_and_are_subset_on_partial_input(seed):
    rng, radius_m = random.Random(seed), 400

    def make_lattice_point():
        return -114 + rng.randint(-12, 12) / 1024, 35 + rng.randint(0, 4) / 1024

    def find_matches(*tables):
        return set(
            zip(*chains.find_mutual_matches(*tables, radius_m).to_pydict().values())
        )

    positions = {i: make_lattice_point() for i in range(rng.randint(60, 120))}
    rings = {
        i: world.make_square_ring(*make_lattice_point(), rng.choice([0.5, 1, 2]) / 1024)
        for i in range(90)
    }
    pair_columns = map(
        np.concatenate,
        zip(
            *distance.near_pairs(
                *make_point_cloud_tables(positions, rings), radius_m, 10**6, False
            )
        ),
    )
    expected = set()
    for dist, shape, point in sorted(
        (dist, shape, point) for shape, point, dist in zip(*pair_columns)
    ):
        if all(shape != match[1] and point != match[2] for match in expected):
            expected.add((dist, shape, point))
    assert find_matches(*make_point_cloud_tables(positions, rings)) == expected

    west_positions = {
        i: position for i, position in positions.items() if position[0] < -113.996
    }
    west_rings = {i: ring for i, ring in rings.items() if min(ring)[0] < -113.996}
    assert (
        set()
        < find_matches(
            *make_point_cloud_tables(west_positions, west_rings, lambda x: x < -114.001)
        )
        < expected
    )


def test_point_cloud_distance_computations_scale_subquadratically(monkeypatch):
    original_measure = distance.Zone.measure
    distance_counts = []
    rng = random.Random(0)

    def measure_spy(zone, shapes, points):
        distance_counts[-1] += len(shapes)
        return original_measure(zone, shapes, points)

    monkeypatch.setattr(distance.Zone, "measure", measure_spy)
    for size in (500, 2000):
        positions = {
            i: (rng.uniform(-117, -116.999), rng.uniform(35, 35.001))
            for i in range(size)
        }
        rings = {
            i: world.make_square_ring(
                rng.gauss(-117, 0.02), rng.gauss(35, 0.02), 0.0005
            )
            for i in range(3 * size)
        }
        distance_counts.append(0)
        assert (
            len(
                chains.find_mutual_matches(
                    *make_point_cloud_tables(positions, rings), 10_000
                )
            )
            == size
        )
    assert distance_counts[1] < 12 * distance_counts[0]
