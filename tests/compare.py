"""Compare job output with expected rows, ignoring row order."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path
from urllib.parse import parse_qsl

import numpy as np
from pyspark.sql.pandas.types import from_arrow_schema

from tests import well_known
from tests.brute_force import plane
from tests.brute_force.tables import group_by_key

DEGREE_COLUMNS = {"longitude", "latitude", "xmin", "ymin", "xmax", "ymax"}
EXPECTED_COLUMNS = json.loads(Path(__file__).with_name("columns.json").read_text())


def run_concurrently(func, items):
    """Run independent jobs in a thread pool, since on small inputs each spends most of its time waiting."""
    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(func, items))


def explain_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _values_match(column, found, expected):
    if found is None or expected is None:
        return found is expected
    if column == "geometry_wkt":
        return found[:7] == expected[:7] and list(
            map(float, found[7:-1].split())
        ) == list(map(float, expected[7:-1].split()))
    if column.startswith("distinct_"):
        return abs(found - expected) <= max(2, 0.05 * expected)
    if not isinstance(found, float):
        return found == expected
    tolerance = (
        1.01e-3
        if column.endswith("_m")
        else (
            1.01e-7
            if column in DEGREE_COLUMNS
            else 1.01e-6 if "share" in column else 1e-15
        )
    )
    return math.isclose(found, expected, rel_tol=1e-10, abs_tol=tolerance) or (
        math.isnan(found) and math.isnan(expected)
    )


def assert_rows(table, expected):
    """Assert that an Arrow table matches the expected rows, after sorting both by their non-float values."""

    def sort_key(row):
        return [str(value) for value in row if not isinstance(value, float)]

    actual = sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=sort_key
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, table.column_names, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def assert_columns(job_name, table):
    """Check a job's output schema. Downstream consumers rely on its column names, order and types."""
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in from_arrow_schema(table.schema)
    )
    assert columns == EXPECTED_COLUMNS[job_name]


def assert_quantiles(table, brute_force):
    by_state = group_by_key(
        (pairs[0] for pairs in brute_force.by_waterbody.values()),
        lambda pair: pair[2].state_name,
    )
    assert_rows(
        table.select(["state_name", "link_count"]),
        [(state, len(links)) for state, links in by_state.items()],
    )
    for row in table.to_pylist():
        distances = np.array(
            [distance for distance, _, _ in by_state[row["state_name"]]]
        )
        for quantile, estimate in (
            (0.5, row["p50_m"]),
            (0.9, row["p90_m"]),
            (0.99, row["p99_m"]),
        ):
            assert estimate in distances
            assert (distances < estimate).mean() <= quantile + 0.005 and (
                distances <= estimate
            ).mean() >= quantile - 0.005


def assert_sample(table, brute_force):
    strata = group_by_key(
        brute_force.links,
        lambda link: (
            link[1].ftype,
            "shore" if link[0] <= 100 else "near" if link[0] <= 1000 else "far",
        ),
    )
    samples = group_by_key(table.to_pylist(), lambda row: (row["ftype"], row["band"]))
    assert samples.keys() == strata.keys()
    for stratum, rows in samples.items():
        links = {(row["distance_m"], row["wb_id"], row["dam_id"]) for row in rows}
        assert links <= {(distance, w.id, d.id) for distance, w, d in strata[stratum]}
        assert len(links) == min(20, len(strata[stratum]))
        assert sorted((row["draw_no"], row["stratum_size"]) for row in rows) == [
            (i + 1, len(strata[stratum])) for i in range(len(links))
        ]


def assert_water_cover(table, brute_force):
    assert_rows(
        table.select(["county_id", "geoid"]),
        [(c.id, c.geoid) for c in brute_force.counties],
    )
    estimates = dict(
        zip(table["county_id"].to_pylist(), table["water_share"].to_pylist())
    )
    for county in brute_force.counties:
        expected_share = brute_force.water_share(county)
        assert abs(estimates[county.id] - expected_share) <= (
            0.001 + 0.1 * expected_share if brute_force.waterbodies_in[county.id] else 0
        ), county.id


def assert_simplified_rings(table, brute_force):
    rings = {
        (layer, row.id, ring_no): plane.get_usable_rings([ring])[0]
        for layer in ("waterbodies", "counties")
        for row in brute_force.layers[layer]
        for ring_no, ring in enumerate(row.rings)
        if plane.is_usable_ring(ring)
    }
    assert_rows(
        table.drop("kept_vertices"), [(*key, len(ring)) for key, ring in rings.items()]
    )
    for row in table.to_pylist():
        ring, indices = (
            rings[row["layer_name"], row["feature_id"], row["ring_no"]],
            row["kept_vertices"],
        )
        points = np.array([complex(*vertex) for vertex in ring])
        assert indices == sorted({0, *indices, len(ring) - 1}) and len(indices) >= min(
            4, len(ring)
        )
        assert all(
            plane.point_segment_distances(points[a], points[b], points[a:b]).max()
            <= 0.0005
            for a, b in pairwise(indices)
        )
        assert len(ring) > 60 or len(indices) == plane.min_vertex_count(
            ring, 0.0005 - 1e-12
        )


def assert_queries(table, brute_force, cap=5000):
    """Simulate each query against a service with a record limit and assert that no features are missing or extra."""
    fetched = {key: set() for key in brute_force.fetched}
    for row in table.to_pylist():
        params = dict(parse_qsl(row["query"]))
        *box, spatial_reference = json.loads(params["geometry"]).values()
        assert (params["where"], params["outFields"], params["resultRecordCount"]) == (
            "1=1",
            "*",
            str(cap),
        )
        assert spatial_reference == {"wkid": 4326}
        matches = brute_force.layers[row["layer_name"]].meeting([plane.box_ring(box)])
        fetched[row["aoi_id"], row["layer_name"]] |= {
            match.id for match in matches[int(params["resultOffset"]) :][:cap]
        }
    assert fetched == {
        key: {row.id for row in rows} for key, rows in brute_force.fetched.items()
    }
    assert {
        (row["aoi_id"], row["layer_name"]) for row in table.to_pylist()
    } == fetched.keys()


def assert_published(table, brute_force):
    assert_rows(
        table.drop(["geometry", "covered_size"]),
        [row[:-1] for row in brute_force.published],
    )
    expected_areas = {row[:4]: row[-1] for row in brute_force.published}
    for row in table.to_pylist():
        parts = well_known.read(row["geometry"])
        assert {dimension for dimension, _ in parts} == {row["dimension"]}
        assert (
            plane.bounds([path for _, paths in parts for path in paths])
            == tuple(row.values())[-4:]
        )
        for area in (
            well_known.validate_and_compute_area(parts),
            expected_areas[tuple(row.values())[:4]],
        ):
            assert math.isclose(row["covered_size"], area, rel_tol=1e-9, abs_tol=1e-14)


def assert_dimensions(table, brute_force):
    """Compare waterbody dimensions with the reference values using a looser tolerance.

    The two projection implementations differ by nanometres, which affects the ninth digit of a small waterbody's area.
    """
    actual = sorted(tuple(row.values()) for row in table.to_pylist())
    expected = list(brute_force.waterbody_dimensions())
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-6, atol=1e-9
    )


def count_scanned_rows(df):
    """Execute the query and return the output row count of its largest file scan."""
    df = df.select("*")
    df.collect()

    def get_scan_row_counts(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return get_scan_row_counts(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return get_scan_row_counts(plan.plan())
        if node_type == "FileSourceScanExec":
            return [plan.metrics().apply("numOutputRows").value()]
        return [
            count
            for i in range(plan.children().size())
            for count in get_scan_row_counts(plan.children().apply(i))
        ]

    return max(get_scan_row_counts(df._jdf.queryExecution().executedPlan()))
