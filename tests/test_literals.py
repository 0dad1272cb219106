"""Test cases with hand-computed expected values. The malformed payloads are synthetic."""

from headpond.plans import dam_quality, summaries
from headpond.sources import responses
from tests import world
from tests.compare import assert_rows
from tests.world import NAN, START_TIME


def classify_payloads(spark, payloads):
    rows = [
        (i, 1, "dams", START_TIME, 200, payload) for i, payload in enumerate(payloads)
    ]
    return responses.with_status(
        spark.createDataFrame(
            rows, [*responses.RESPONSE_COLUMNS, "http_status", "payload"]
        )
    )


def test_crafted_payloads_cannot_bypass_validation(spark):
    expected = {
        '{"features":[]}],"x":[1': ("malformed", None),
        '{"features":[]}],"complete":true}garbage': ("malformed", None),
        '{},{"seal":"0"}]}': ("malformed", None),
        '{}],"sealed":[{"seal":"0"},{}': ("malformed", None),
        '{"error":{"code":400,"code":401}}': ("service_error", 401),
        '{"error":"{\\"code\\":400}"}': ("service_error", None),
        '{"seal":1,"exceededTransferLimit":{"a":1,"a":2}}': ("good", None),
    }
    actual = (
        classify_payloads(spark, expected)
        .orderBy("response_id")
        .select("status", "error_code")
        .collect()
    )
    assert actual == list(expected.values())


def test_irregular_attribute_does_not_affect_other_attributes(spark):
    attributes = r"""{"OBJECTID":7,"N":{"a":1,"a":2},"Q\"":"8","E":"","B":"\\","Z":null,"R":2.50}"""
    payloads = [
        f'{{"features":[{{"attributes":{attributes_json},"geometry":{{"x":1,"y":2}}}}]}}'
        for attributes_json in (attributes, attributes.replace("7", '"7"'))
    ]
    first, second = sorted(
        responses.build_feature_table(
            responses.get_valid_features(classify_payloads(spark, payloads))
        ).collect()
    )
    expected = {
        "OBJECTID": "7",
        "N": '{"a":1,"a":2}',
        'Q"': "8",
        "E": "",
        "B": "\\",
        "Z": None,
        "R": "2.5",
    }
    assert (first.object_id, first.x, first.attributes) == (7, 1.0, expected)
    assert (second.object_id, second.attributes) == (None, expected)


def test_grid_cells_round_down(spark, tmp_path):
    rings = [world.make_square_ring(-0.2, 0.0, 0.2)]
    lakes = [
        {"wb_id": i, "areasqkm": area, "rings": rings}
        for i, area in enumerate((2.5, NAN))
    ]
    world.write_tables(
        tmp_path,
        waterbodies=lakes,
        dams=[{"dam_id": 1, "x": -0.01, "y": 0.12}, {"dam_id": 2}],
    )
    expected = [
        (1, -1, 0, 2, 1, 2.5),
        (8, -1, 0, 2, 1, 2.5),
        (64, -7, 6, 2, 0, 2.5),
        (64, -1, 7, 0, 1, 0.0),
    ]
    assert_rows(summaries.water_density_grid(spark, str(tmp_path)).toArrow(), expected)


def test_coordinate_audit_assigns_first_matching_status(spark, tmp_path):
    """A degree along the equator is 111,195.080 m on the sphere."""
    reported = [
        (90.0, 0.0),
        (0.0, 0.0),
        (NAN, 0.0),
        (-90.0, 0.0),
        (91.0, 0.0),
        (0.0, 90.0),
    ]
    dams = [
        {"dam_id": i, "x": 90.0, "y": 0.0, "longitude": x, "latitude": y}
        for i, (x, y) in enumerate(reported)
    ]
    world.write_tables(
        tmp_path, dams=[*dams, {"dam_id": 6, "longitude": 1.0, "latitude": 1.0}]
    )
    statuses = ["ok", "missing", "missing", "wrong_sign", "off", "swapped", "unlocated"]
    offsets = [0.0, None, None, 20_015_114.442, 111_195.080, None, None]
    assert_rows(
        dam_quality.dam_coordinate_audit(spark, str(tmp_path)).toArrow(),
        zip(range(7), statuses, offsets),
    )
