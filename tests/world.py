"""Generate a small synthetic test dataset covering the edge cases that the jobs must handle.

All names, IDs and payloads are fictional, and malformed values are intentional.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headpond.sources.tables import SCHEMAS

NAN = float("nan")
START_TIME = datetime(2025, 2, 3, tzinfo=UTC)
EDGE_CASE_NAMES = [
    None,
    None,
    "",
    "NA",
    "None",
    "nan",
    " Mill Pond ",
    "mill  pond",
    'Lake, "Old" 2\\3',
    "Upper\nLower",
    "a\r\nb\r",
    "Hu 湖𠮷",
    "#1",
]
# Four rectangles that enclose a gap around (-119.625, 35.125).
FRAME_RECTS = [
    (-119.66, 35.09, -119.59, 35.11),
    (-119.66, 35.14, -119.59, 35.16),
    (-119.66, 35.09, -119.64, 35.16),
    (-119.61, 35.09, -119.59, 35.16),
]
GRID = {
    "false_easting": -1_355_000.0,
    "false_northing": 680_000.0,
    "metres_per_lon": 1e5,
    "metres_per_lat": 1e5,
}


def write_table(data_dir, name, rows, part="part-0"):
    """Write one Parquet part file to a table. Columns missing from a row are written as null."""
    path = Path(data_dir) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path / f"{part}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write every table in SCHEMAS. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))


def make_square_ring(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def make_random_ring(rng, x, y, radius, num_vertices=9):
    polar_coords = [
        (math.tau * i / num_vertices, radius * rng.uniform(0.4, 1))
        for i in range(num_vertices)
    ]
    ring = [
        [
            round(x + distance * math.cos(angle), 6),
            round(y + distance * math.sin(angle), 6),
        ]
        for angle, distance in polar_coords
    ]
    return ring + ring[:1]


def random_position(rng):
    """Return a random (longitude, latitude) in the main test region, which spans two UTM zones."""
    return round(rng.uniform(-120.3, -119.5), 6), round(rng.uniform(34.95, 35.5), 6)


def counties(rng):
    shapes = [
        [make_square_ring(-120.25 + 0.25 * i, 35 + 0.25 * j, 0.25)]
        for i in range(3)
        for j in range(2)
    ]
    shapes[0] += [
        make_square_ring(-120.1875, 35.0625, 0.0625)[::-1],
        make_square_ring(-120.375, 35, 0.0625),
    ]
    shapes += [
        [make_square_ring(-120.1875, 35.0625, 0.0625)],
        shapes[1],
        [make_square_ring(-119.628, 35.122, 0.005)],
        [make_random_ring(rng, -119.9, 35.3, 0.15, 150)],
        [[[-0.2, -0.2], [0.2, 0.2], [0.2, -0.2], [-0.2, 0.2]]],
        [[[-120.1, 35.1], [-119.9, 35.1], [-120.0, 35.1]]],
        None,
        [[[-120.0, 35.0], [-119.0, 36.0]]],
    ]
    names = ["Alder County", "alder", "Béla  County", None, "", "County"]
    return [
        {
            "county_id": 100 - i,
            "geoid": f"0{6001 + i}",
            "county_name": names[i % 6],
            "population": 1000 * i,
            "rings": rings,
        }
        for i, rings in enumerate(shapes)
    ]


def waterbodies(rng):
    shapes = [
        [make_random_ring(rng, *random_position(rng), rng.choice([0.002, 0.01, 0.03]))]
        for _ in range(70)
    ]
    shapes += [
        [make_square_ring(-120.0625 + i / 256, 35.25 + i % 2 / 256, 1 / 256)]
        for i in range(24)
    ]
    shapes += [[make_random_ring(rng, -120.2, 35.45, 0.004)] for _ in range(8)]
    shapes += [shapes[0]] * 3
    shapes += [
        [make_square_ring(-119.65, 35.1, 0.05)],
        [
            make_random_ring(rng, -119.8, 35.4, 0.06, 120),
            make_square_ring(-119.805, 35.395, 0.01)[::-1],
        ],
        [
            make_square_ring(-120.12, 35.12, 0.004),
            make_square_ring(-119.7, 35.02, 0.004),
        ],
        [make_square_ring(-120.125 - 1 / 64, 35.125, 1 / 64)],
        [make_square_ring(-120.125 - 1 / 64, 35.0625 - 1 / 64, 1 / 64)],
        [[[-120.14, 35.2], [-120.1, 35.23], [-120.1, 35.19], [-120.14, 35.21]]],
        [[[-120.14, 35.16], [-120.11, 35.16], [-120.12, 35.16]]],
        [[[-120.125, 35.1875]] * 3],
        [
            [
                [-120.05, 35.15, 7.0],
                [-120.04, 35.15, None],
                [-120.04, 35.15],
                [-120.04, 35.16],
            ]
        ],
        [
            [[-120.06, 35.17], [None, 35.17], [-120.05, 35.18], [-120.05, 35.17]],
            None,
            [],
        ],
        [[[-120.06, 35.17], [NAN, 35.17], [-120.05], None]],
        [make_square_ring(-13_360_000.0, 4_190_000.0, 500.0)],
        [make_random_ring(rng, 0.0, 0.0, 0.02)],
        [make_random_ring(rng, 0.1, -0.03, 0.01)],
        [make_random_ring(rng, -170.0, 84.01, 0.005)],
        [make_random_ring(rng, 179.95, -16.0, 0.01)],
        None,
        [],
    ]
    rng.shuffle(shapes)
    rows = [
        {
            "wb_id": i,
            "huc8": rng.choice(["001", "002", "1", None]),
            "gnis_name": rng.choice(EDGE_CASE_NAMES),
            "ftype": rng.choice(
                ["LakePond", "LakePond", "LakePond", "Reservoir", None]
            ),
            "fcode": rng.choice([39000, None]),
            "areasqkm": rng.choice(
                [None, NAN, math.inf, 0.0, 2.5, 1e-7, *(rng.random() for _ in range(6))]
            ),
            "fdate": rng.choice([None, START_TIME + timedelta(i)]),
            "rings": rings,
        }
        for i, rings in enumerate(shapes, 1)
    ]
    return rows + [
        row | {"wb_id": 1000 + row["wb_id"], "fdate": START_TIME} for row in rows[:12]
    ]


def dams(rng):
    points = [random_position(rng) for _ in range(45)]
    points += [
        (-120.2 + rng.uniform(0, 0.05), 35.3 + rng.uniform(0, 0.05)) for _ in range(20)
    ]
    points += [
        points[0],
        points[0],
        (points[0][0] + 0.001, points[0][1]),
        (-120.0, 35.25),
        (-120.125, 35.125),
        (-120.0, 35.1),
    ]
    points += [
        (-119.8, 35.4),
        (-119.645, 35.105),
        (-119.625, 35.125),
        (-120.15, 35.1),
        (0.0, 0.0),
        (0.01, -0.03),
        (-0.05, 0.02),
    ]
    points += [
        (-170.0, 83.99),
        (-170.02, 84.012),
        (-179.5, -16.0),
        (20.01, 20.01),
        (None, 35.0),
        (NAN, NAN),
        (-13e6, 4e6),
    ]
    rng.shuffle(points)
    rows = []
    for i, (x, y) in enumerate(points, 1):
        attribute_coords = rng.choice(
            [
                (x, y),
                (x, y),
                (y, x),
                (x and -x, y),
                (0.0, 0.0),
                (None, y),
                (NAN, y),
                (x, y + 0.01),
                (500.0, y),
            ]
        )
        rows.append(
            {
                "dam_id": i,
                "federal_id": rng.choice([None, " ", "ZQ1", " zq1", f"ZQ{i}"]),
                "dam_name": rng.choice([*EDGE_CASE_NAMES, "Mill Pont", "Hu 海"]),
                "owner_names": rng.choice([None, "", "Town, Inc."]),
                "owner_types": rng.choice(
                    [None, " ; ", "Private", "private; State ;PRIVATE"]
                ),
                "county_name": rng.choice(
                    [None, " ", "ALDER", "Béla county", "Bela", "county"]
                ),
                "state_name": rng.choice([None, "Upland", "upland"]),
                "hazard": rng.choice([None, "Low", "High", " HIGH", "Undetermined"]),
                "height_ft": rng.choice([None, NAN, 0.0, 12.0, 80.0, math.inf]),
                "storage_acft": rng.choice([None, NAN, -1.0, 30.0, 900.0]),
                "longitude": attribute_coords[0],
                "latitude": attribute_coords[1],
                "x": x,
                "y": y,
            }
        )
    duplicates = [
        {"dam_name": "Mill Pond ", "federal_id": "a"},
        {"dam_name": "mil pont"},
        {"dam_name": "Weir", "federal_id": "A"},
    ]
    return rows + [
        duplicate | {"dam_id": 100 + i, "x": -119.55, "y": 35.3 + i / 1000}
        for i, duplicate in enumerate(duplicates * 2)
    ]


def requests(rng):
    def make_rects(*boxes):
        return [
            box and dict(zip(("xmin", "ymin", "xmax", "ymax"), box)) for box in boxes
        ]

    main_bbox = [-120.125, 35.0625, -119.875, 35.25]
    request_specs = [
        (main_bbox, None, "0 km"),
        (main_bbox, make_rects((0.0, 0.0, 1.0, 1.0)), " 1.5  KM "),
        ([-119.75, 35.45, -119.85, 35.38], None, None),
        (None, make_rects(*FRAME_RECTS), "\t"),
        (None, make_rects(*FRAME_RECTS, FRAME_RECTS[0]), "100 Meters around"),
        (
            None,
            make_rects(
                (-120.25, 35.25, -120.125, 35.375),
                (-120.125, 35.375, -120.0, 35.5),
                (-119.6, 35.3, -119.5, 35.4),
            ),
            "-2",
        ),
        ([-0.06, -0.05, 0.11, 0.03], None, ".5 mi"),
        ([-170.1, 83.98, -169.9, 84.04], None, "1e3 m"),
        ([20.0, 20.0, 20.1, 20.1], None, ""),
        (
            None,
            make_rects(
                (-120.2, 34.7, -120.19, 34.71), (-120.001, 35.099, -119.999, 35.101)
            ),
            "0",
        ),
        (None, [], "2 kilometres"),
        ([-135.0, 20.0, -105.0, 50.0], None, "0 m"),
        (main_bbox, None, "0"),
    ]
    request_specs += [
        ([x, y, x + 0.12, y + 0.1], None, "1 km")
        for x, y in (random_position(rng) for _ in range(7))
    ]
    request_specs += [
        (main_bbox, None, buffer_text)
        for buffer_text in ("5km", "2,5 km", "5 ft", "NaN", "1e999", "1d", " 5")
    ]
    request_specs += [
        (box, None, None)
        for box in (
            [],
            main_bbox[:3],
            [*main_bbox[:3], None],
            [*main_bbox[:3], NAN],
            [1.0, 2.0, 1.0, 3.0],
            [5e5, 4e6, 6e5, 5e6],
        )
    ]
    request_specs += [(None, make_rects(FRAME_RECTS[0], None), None)]
    return [
        {
            "aoi_id": i,
            "requested_at": START_TIME + timedelta(days=i),
            "bbox": bbox,
            "rects": rects,
            "buffer_text": buffer_text,
        }
        for i, (bbox, rects, buffer_text) in enumerate(request_specs, 1)
    ]


FIELD_STYLES = {
    "waterbodies": [
        {
            "OBJECTID": "wb_id",
            "GNIS_ID": "huc8",
            "GNIS_NAME": "gnis_name",
            "FTYPE": "ftype",
            "FCODE": "fcode",
            "AREASQKM": "areasqkm",
        },
        {
            "objectid": "wb_id",
            "gnis_name": "gnis_name",
            "ftype": "fcode",
            "AREA_ACRES": "huc8",
            "NAME": "ftype",
        },
        {"Depth": "areasqkm", "GnisName": "gnis_name"},
    ],
    "counties": [
        {
            "OBJECTID": "county_id",
            "STATE_NAME": "geoid",
            "NAME": "county_name",
            "FIPS": "geoid",
            "CNTY_FIPS": "population",
        },
        {"OBJECTID": "county_id", "GNIS_NAME": "county_name"},
        {"name": "county_name", "GEO_ID": "geoid", "STATE": "geoid"},
    ],
    "dams": [
        {
            "OBJECTID": "dam_id",
            "NAME": "dam_name",
            "FEDERAL_ID": "federal_id",
            "OWNER_TYPES": "owner_types",
            "LATITUDE": "latitude",
        },
        {
            "OBJECTID": "dam_id",
            "Name": "hazard",
            "name": "dam_name",
            "ownerNames": "owner_names",
            "STATE": "state_name",
        },
        {
            "DAMNM": "dam_name",
            "LONG_DD": "longitude",
            "COUNTYSTATE": "county_name",
            "river_right": "hazard",
        },
    ],
}

EDGE_CASE_FEATURES = """[null, 7, {}, {"attributes": null, "geometry": {"x": -120.05, "y": 35.2}}, {"attributes": {"A": 1}},
    {"attributes": [1], "geometry": {"x": -120, "y": 35, "rings": [[[-120, 35], [-119.99, 35], [-120, 35.01]]]}},
    {"geometry": {"x": "-120.05", "y": "NaN", "rings": [[["-120", 35], [-119.9, 35], [-120, 35.1]]]}},
    {"geometry": {"x": true, "y": 35, "rings": {"a": 1}}}, {"geometry": "here"},
    {"attributes": {"OBJECTID": "9", "error": true, "B": 1, "NAME": {"k": [1, "2"]}, "B": "two", "FCODE": 0.0005},
     "geometry": {"x": -120.06, "y": 35.21,
                  "rings": [5, "ring", [[1, 2], [true, 3], [4, 4]], [[1, 2], {"x": 1}, [4, 4]],
                            [[-120.06, 35.2, "z"], [-120.05, 35.2, {"m": 1}], [-120.05, 35.21]]]}},
    {"attributes": {"ObjectId": 5.0, "OBJECTID": 6},
     "geometry": {"x": 200, "y": 0, "rings": [[[0, 0], [1, 0], [0, 1]]]}}]"""

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "<html>Busy</html>",
    '{"features": [{"attributes": {',
    '{"features": []} trailing',
    '{"features": []}{"features": []}',
    '{"features": []},{"features": []}',
    '[{"features": []}]',
    "{'features': []}",
    '{"features": [NaN]}',
    '{"error": {"code": 498, "message": "made up"}}',
    '{"error": {"code": "498"}, "exceededTransferLimit": true}',
    '{"error": null, "features": []}',
    '{"error": "text"}',
    " {} ",
    '{"features": {"a": 1}, "exceededTransferLimit": "true", "unread": "x"}',
    '{"features": null, "exceededTransferLimit": true, "Error": 1}',
    json.dumps({"features": [{}] * 5000}),
]


def generate_responses(rng, layers):
    def make_payload(layer, field_mapping):
        features = []
        for row in rng.choices(layers[layer], k=len(layers[layer])):
            attributes = [
                (name, row.get(column))
                for name, column in field_mapping.items()
                if rng.random() < 0.95
            ]
            y_offset = rng.choice([0] * 9 + [0.001])
            geometry = (
                {"x": row["x"], "y": row["y"] + y_offset}
                if layer == "dams"
                else {"rings": row["rings"]}
            )
            features.append(
                {
                    "attributes": dict(attributes[:: rng.choice([1, 1, -1])]),
                    "geometry": geometry,
                }
            )
        return (
            json.dumps({"features": features})
            .replace("NaN", "null")
            .replace("Infinity", "null")
        )

    response_specs = [
        (i, layer, 60, 200, make_payload(layer, field_mappings[i % 3]))
        for i in range(1, 11)
        for layer, field_mappings in FIELD_STYLES.items()
    ]
    response_specs += [
        (i, layer, delay_seconds, 200, make_payload(layer, field_mappings[0]))
        for i, delay_seconds in ((3, 60), (3, 9e4), (13, 3600))
        for layer, field_mappings in FIELD_STYLES.items()
    ]
    response_specs += [
        (13, layer, 3600.5, 304, f'{{"features": {EDGE_CASE_FEATURES}}}')
        for layer in (*FIELD_STYLES, "roads")
    ]
    response_specs += [
        (14, "waterbodies", -1, 200, "{}"),
        (15, "counties", 0, 200, "{}"),
        (16, "roads", 5, 200, "{}"),
        (21, "dams", 1.7, 200, "{}"),
    ]
    response_specs += [
        (6, "counties", 70, 200, "{}"),
        (8, "counties", 70, None, "{}"),
        (9, "dams", 70, 503, "{}"),
    ]
    response_specs += [
        (999, "dams", i, 200, payload) for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    rows = [
        {
            "response_id": i,
            "aoi_id": aoi_id,
            "layer_name": layer,
            "fetched_at": START_TIME
            + timedelta(days=aoi_id % 100, seconds=delay_seconds),
            "http_status": status,
            "payload": payload,
        }
        for i, (aoi_id, layer, delay_seconds, status, payload) in enumerate(
            response_specs, 1
        )
    ]
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def edits(rng, dam_rows):
    points = [random_position(rng) for _ in range(5)] + [
        (None, None),
        (NAN, 35.0),
        (-120.0, 35.25),
    ]
    rows = []
    for i in range(1, 161):
        dam_id = rng.choice([1, 1, rng.randrange(1, 40), rng.randrange(200, 210)])
        x, y = rng.choice(
            points[4:7]
            if dam_id == 1
            else (
                points + [(dam_rows[dam_id - 1]["x"], dam_rows[dam_id - 1]["y"])] * 4
                if dam_id < 40
                else points
            )
        )
        edited_at = START_TIME + timedelta(hours=12 * rng.randrange(60))
        rows.append(
            {
                "edit_id": i,
                "dam_id": dam_id,
                "edit_kind": rng.choice(
                    ["upsert"] * 7 + ["delete", "delete", "UPSERT", None]
                ),
                "edited_at": edited_at,
                "landed_at": edited_at + timedelta(days=rng.choice([0, 0, 20])),
                "dam_name": rng.choice([None, None, "Weir"]),
                "x": x,
                "y": y,
            }
        )
    return rows + rows[::9]


def build(seed=5):
    """Generate the rows for all tables, keyed by table name."""
    rng = random.Random(seed)
    layers = {
        "waterbodies": waterbodies(rng),
        "counties": counties(rng),
        "dams": dams(rng),
    }
    return layers | {
        "aoi_requests": requests(rng),
        "feature_responses": generate_responses(rng, layers),
        "dam_edits": edits(rng, layers["dams"]),
        "waterbody_grids": [
            {"wb_id": row["wb_id"]} | GRID for row in layers["waterbodies"]
        ],
    }
