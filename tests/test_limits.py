"""Test edge cases: distance thresholds, huge and tiny areas, empty tables, and quarantined records."""

import pyarrow.parquet as pq
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from headpond.operators import learning
from headpond.plans import (
    area_tables,
    complexes,
    joins,
    replies,
    requests,
    shape_quality,
    sites,
    summaries,
)
from tests import world
from tests.brute_force import BruteForce, plane
from tests.compare import assert_rows, run_concurrently


def test_distance_limit_is_inclusive_at_millimetre_precision(spark, tmp_path):
    tip = [-118.0, 35.0]
    projected = plane.project([tip], 32611) + [10_000.0004, 10_000.0006]
    dams = [
        {"dam_id": i, "x": x, "y": y}
        for i, (x, y) in enumerate(plane.unproject(projected, 32611, tip))
    ]
    world.write_tables(
        tmp_path,
        waterbodies=[{"wb_id": 7, "rings": [[tip, [-118.1, 35.01], [-118.1, 34.99]]]}],
        dams=dams,
    )
    result_df = joins.nearest_waterbody_left(spark, str(tmp_path)).select(
        "dam_id", "wb_id", "dist_m"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 7, 10_000.0),
        (1, None, None),
    ]


def test_extreme_requests_do_not_affect_other_requests(spark, tmp_path):
    tables = world.build()
    strips = [
        {
            "xmin": -120.2 + i / 400,
            "ymin": 35.1,
            "xmax": -120.199 + i / 400,
            "ymax": 35.3,
        }
        for i in range(200)
    ]
    extreme_requests = [
        {"aoi_id": 101, "bbox": [-180.0, -89.0, 180.0, 89.0], "buffer_text": "0"},
        {"aoi_id": 102, "bbox": [-87.0, -1.0, 93.0, 0.0], "buffer_text": "5 km"},
        {
            "aoi_id": 103,
            "bbox": [-120.0, 35.0, -119.9, 35.1],
            "buffer_text": "1e308 km",
        },
        {
            "aoi_id": 104,
            "bbox": [-119.8, 35.4, -119.8 + 1e-13, 35.4 + 1e-13],
            "buffer_text": "1e-9 m",
        },
        {"aoi_id": 105, "rects": strips, "buffer_text": "0"},
    ]
    world.write_tables(
        tmp_path, **tables | {"aoi_requests": tables["aoi_requests"][:3]}
    )
    brute_force = BruteForce(tmp_path)
    world.write_table(tmp_path, "aoi_requests", extreme_requests, "extremes")
    pairs_df = area_tables.nearest_dam_inner(spark, str(tmp_path))
    assert_rows(
        pairs_df.filter("aoi_id < 100").toArrow(), brute_force.nearest_dam_inner()
    )
    assert {row.aoi_id for row in pairs_df.filter("aoi_id > 100").collect()} >= {
        101,
        103,
        105,
    }


def test_nearest_dam_keeps_waterbodies_when_dams_table_is_empty(spark, tmp_path):
    world.write_tables(
        tmp_path,
        waterbodies=[{"wb_id": 1, "rings": [world.make_square_ring(1.0, 2.0, 0.1)]}],
    )
    assert_rows(
        joins.nearest_dam_unbounded(spark, str(tmp_path)).toArrow(), [(1, None, None)]
    )


def test_invalid_records_are_quarantined(spark, world_dir, brute_force, tmp_path):
    jobs = (
        requests.aoi_buffer,
        replies.feature_scan_audit,
        shape_quality.geometry_audit,
    )
    run_concurrently(lambda job: job(spark, world_dir, str(tmp_path)), jobs)
    polygons = brute_force.all_waterbodies + brute_force.all_counties
    expected = {
        ("requests", "aoi_id"): [
            (r.aoi_id,)
            for r in brute_force.requests
            if r.aoi_id not in brute_force.areas
        ],
        ("responses", "status", "payload"): [
            (r.status, r.payload) for r in brute_force.replies if not r.is_good
        ],
        ("shapes", "feature_id"): [(row.id,) for row in polygons if not row.shape],
    }
    for (table, *columns), rows in expected.items():
        assert_rows(
            pq.read_table(tmp_path / "quarantine" / table, columns=columns), rows
        )


def test_buffers_are_not_truncated_or_dropped(spark, tmp_path):
    cases = [
        ([-120.0, 35.0, -119.9, 35.1], km)
        for km in (400, 2000, 5000, 6000, 9000, 1e305)
    ]
    cases += [
        ([-87.0, -1.0, 93.0, 0.0], 5),
        ([-170.0, 10.0, 170.0, 20.0], 1),
        ([0.0, 78.0, 1.0, 88.9], 300),
    ]
    rows = [
        {"aoi_id": i, "bbox": bbox, "buffer_text": str(km)}
        for i, (bbox, km) in enumerate(cases)
    ]
    world.write_tables(tmp_path, aoi_requests=rows)
    envelopes = [
        row[2:6]
        for row in sorted(requests.aoi_envelope(spark, str(tmp_path)).collect())
    ]
    assert len(set(envelopes)) == len(cases)
    for ((west, south, east, north), km), (xmin, ymin, xmax, ymax) in zip(
        cases, envelopes
    ):
        assert (
            xmin < west
            and east < xmax
            and ymin <= max(-89, south - km / 115)
            and min(89, north + km / 115) <= ymax
        )
    requests.aoi_buffer(spark, str(tmp_path), str(tmp_path / "out"))
    warned_aoi_ids = set(
        pq.read_table(tmp_path / "out" / "buffer_notices")["aoi_id"].to_pylist()
    )
    assert {4, 5, 6, 7, 8} <= warned_aoi_ids and not warned_aoi_ids & {0, 1}


def test_water_cover_includes_thin_strips_at_any_position(spark, tmp_path):
    """Every second county has an overlapping copy of its strip, offset by a sixth of the strip's height."""
    counties = [
        {"county_id": i, "rings": [world.make_square_ring(-120.0 + 2 * i, 35.0, 1.0)]}
        for i in range(40)
    ]
    ymins = [
        (i, 35.8987 - 0.0213 * i + offset)
        for i in range(40)
        for offset in (0, 0.0006)[: 1 + i % 2]
    ]
    strips = [
        list(map(list, plane.box_ring((-120.0 + 2 * i, y, -119.0 + 2 * i, y + 0.0036))))
        for i, y in ymins
    ]
    waterbodies = [{"wb_id": i, "rings": [strip]} for i, strip in enumerate(strips)]
    world.write_tables(tmp_path, counties=counties, waterbodies=waterbodies)
    actual = summaries.approx_water_cover(spark, str(tmp_path)).toArrow()
    assert_rows(actual, [(i, None, 0.0042 if i % 2 else 0.0036) for i in range(40)])


def test_classifier_learns_rare_labels(spark):
    df = spark.range(130 * 12).selectExpr(
        "id", "string(id % 130) AS known", "id % 130 AS number"
    )
    one_hot = array_to_vector(
        F.expr("transform(sequence(0, 129), i -> 50D * int(i = number))")
    )
    classified_df = learning.cross_val_classify(
        df.withColumn("features", one_hot), "id", NaiveBayes
    )
    assert (
        classified_df.filter("predicted = known").select("known").distinct().count()
        == 130
    )
