"""Data quality checks on the dam register: county mismatches, coordinate entry errors and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import projection
from headpond.functions.geometry import is_valid_lon_lat
from headpond.functions.projection import great_circle_m
from headpond.functions.sql import double, normalize_text
from headpond.operators.grid import AXES_3D
from headpond.operators.salting import pair_up
from headpond.operators.search import explode_grid_cells
from headpond.operators.similarity import is_similar, find_similar_texts
from headpond.operators.spatial import point_in_polygon_join
from headpond.session import materialize
from headpond.sources.layers import load_shapes, scan_dams
from headpond.sources.tables import COUNTIES, DAMS, read_table

COORDINATE_TOLERANCE_M = 100
DUPLICATE_DISTANCE_M = 250.0
MATCH_COLUMNS = (
    f"nullif({normalize_text('federal_id')}, '') AS code",
    f"nullif({normalize_text('dam_name')}, '') AS name",
)

_HAVERSINE_SQL = """round(2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians({3} - {1}) / 2), 2)
    + cos(radians({1})) * cos(radians({3})) * pow(sin(radians({2} - {0}) / 2), 2)))), 3)"""
_OFFSET_SQL = (
    "CASE WHEN located AND abs({0}) <= 180 AND abs({1}) <= 89 THEN "
    + _HAVERSINE_SQL
    + " END"
)

COORDINATE_AUDIT_SQL = f"""
WITH flagged AS (
    SELECT *, coalesce(abs(x) <= 180 AND abs(y) <= 89, false) AS located,
           longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude)
               OR (longitude = 0 AND latitude = 0) AS missing
    FROM dams
), offsets AS (
    SELECT *, {_OFFSET_SQL.format("longitude", "latitude", "x", "y")} AS typed,
              {_OFFSET_SQL.format("latitude", "longitude", "x", "y")} AS swapped,
              {_OFFSET_SQL.format("(-longitude)", "latitude", "x", "y")} AS negated
    FROM flagged
)
SELECT dam_id,
       CASE WHEN NOT located THEN 'unlocated' WHEN missing THEN 'missing' WHEN typed <= 100 THEN 'ok'
            WHEN swapped <= 100 THEN 'swapped' WHEN negated <= 100 THEN 'wrong_sign' ELSE 'off' END AS status,
       CASE WHEN NOT missing THEN typed END AS offset_m
FROM offsets
"""

DUPLICATE_DAMS_SQL = rf"""
WITH tidy AS MATERIALIZED (
    SELECT dam_id, x, y,
           nullif(lower(trim(regexp_replace(federal_id, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')), '') AS code,
           nullif(lower(trim(regexp_replace(dam_name, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')), '') AS name
    FROM dams WHERE abs(x) <= 180 AND abs(y) <= 89
), near AS MATERIALIZED (
    SELECT a.dam_id, b.dam_id AS other_dam_id, {_HAVERSINE_SQL.format("a.x", "a.y", "b.x", "b.y")} AS distance_m,
           coalesce(a.code = b.code, false) AS same_federal_id, a.name, b.name AS other_name
    FROM tidy a JOIN tidy b ON a.dam_id < b.dam_id AND abs(a.y - b.y) < 0.003
), compared AS (
    -- levenshtein counts bytes, so each non-ASCII character is first replaced by an unused ASCII one.
    SELECT *, regexp_replace(name || other_name, '[[:ascii:]]', '', 'g') AS wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS spare,
           coalesce(levenshtein(translate(name, wide, spare), translate(other_name, wide, spare)) <= 2, false)
               AS similar_name
    FROM near WHERE distance_m <= 250
)
SELECT dam_id, other_dam_id, distance_m, same_federal_id, similar_name
FROM compared WHERE same_federal_id OR similar_name
"""


def dam_county_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dam's stated county matches a county that covers its point."""
    normalized_name = (
        rf"regexp_replace({normalize_text('county_name')}, r' county\z', '')"
    )
    dams = read_table(spark, data_dir, DAMS).selectExpr(
        "dam_id",
        "x",
        "y",
        f"{normalized_name} AS stated",
        f"{is_valid_lon_lat('x', 'y')} AS is_located",
    )
    dam_counties = point_in_polygon_join(
        dams,
        load_shapes(spark, data_dir, COUNTIES, f"{normalized_name} AS actual"),
        ["dam_id"],
        keep_unmatched=True,
    )
    per_dam = dam_counties.groupBy("dam_id", "stated", "is_located").agg(
        F.expr("int(count(county_id)) AS covering_count"),
        F.expr("min(county_id) AS first_covering"),
        F.expr("min(if(stated = actual, county_id, NULL)) AS first_matching"),
    )
    return per_dam.selectExpr(
        "dam_id",
        """CASE WHEN NOT is_located THEN 'unlocated' WHEN covering_count = 0 THEN 'no_county'
                WHEN coalesce(stated, '') = '' THEN 'unstated'
                WHEN first_matching IS NOT NULL THEN 'match' ELSE 'mismatch' END AS status""",
        "CASE status WHEN 'match' THEN first_matching WHEN 'mismatch' THEN first_covering END AS county_id",
        "covering_count",
    )


def dam_coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dam's typed coordinates with its mapped point, detecting swapped axes or a wrong longitude sign."""

    def offset_sql(longitude: str, latitude: str) -> str:
        both_valid = (
            f"{is_valid_lon_lat('x', 'y')} AND {is_valid_lon_lat(longitude, latitude)}"
        )
        return (
            f"if({both_valid}, {great_circle_m(longitude, latitude, 'x', 'y')}, NULL)"
        )

    is_missing = """longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude)
        OR (longitude = 0 AND latitude = 0)"""
    status = f"""CASE WHEN NOT {is_valid_lon_lat('x', 'y')} THEN 'unlocated' WHEN {is_missing} THEN 'missing'
        WHEN offset_m <= {COORDINATE_TOLERANCE_M} THEN 'ok'
        WHEN {offset_sql('latitude', 'longitude')} <= {COORDINATE_TOLERANCE_M} THEN 'swapped'
        WHEN {offset_sql('-longitude', 'latitude')} <= {COORDINATE_TOLERANCE_M} THEN 'wrong_sign' ELSE 'off' END"""
    offsets = read_table(spark, data_dir, DAMS).selectExpr(
        "*",
        f"if({is_missing}, NULL, {offset_sql('longitude', 'latitude')}) AS offset_m",
    )
    return offsets.selectExpr("dam_id", f"{status} AS status", "offset_m")


def duplicate_dam_pairs(
    spark: SparkSession, data_dir: str, max_distance_m: float = DUPLICATE_DISTANCE_M
) -> DataFrame:
    """Return pairs of nearby dams with the same federal id or similar names."""
    return find_probable_duplicates(
        scan_dams(spark, data_dir, *MATCH_COLUMNS), max_distance_m
    )


def find_probable_duplicates(dams: DataFrame, max_distance_m: float) -> DataFrame:
    """Return nearby pairs of located ``dams`` (dam_id, code, name, x, y) with the same code or similar names.

    Candidates are blocked by grid cell and joined on code or through a table of similar names, avoiding a cross join.
    """
    position = projection.to_cartesian("x", "y")
    cell_size = 4 * max(max_distance_m, 1)
    radius = double(max_distance_m + 0.001)
    cell_key = [f"cell_{axis}" for axis in AXES_3D]
    is_own_cell = " AND ".join(
        f"cell_{axis} = floor({coord} / {double(cell_size)})"
        for axis, coord in position.items()
    )
    dam_cells = explode_grid_cells(
        dams,
        cell_size,
        {
            axis: (f"{coord} - {radius}", f"{coord} + {radius}")
            for axis, coord in position.items()
        },
    )
    dam_cells = materialize(dam_cells.selectExpr("*", f"{is_own_cell} AS is_home"))
    own_cells = dam_cells.filter("is_home")
    name_matches = own_cells.join(
        find_similar_texts(dam_cells, cell_key, "name"), [*cell_key, "name"]
    )
    probes = name_matches.selectExpr(
        "* EXCEPT (other_name)", "true AS similar_name", "other_name AS sought"
    ).unionByName(own_cells.selectExpr("*", "false AS similar_name", "code AS sought"))
    candidates = dam_cells.selectExpr(
        *cell_key,
        *(f"{column} AS other_{column}" for column in dams.columns),
        "stack(2, true, name, false, code) AS (similar_name, sought)",
    )
    pairs = pair_up(probes, candidates, [*cell_key, "similar_name", "sought"], "dam_id")
    # Deduplicate pairs that match on both name and code by keeping the name match.
    is_canonical_pair = f"dam_id < other_dam_id AND (similar_name OR NOT {is_similar('name', 'other_name')})"
    pair_distances = pairs.filter(is_canonical_pair).selectExpr(
        "dam_id",
        "other_dam_id",
        f"{great_circle_m('x', 'y', 'other_x', 'other_y')} AS distance_m",
        "coalesce(code = other_code, false) AS same_federal_id",
        "similar_name",
    )
    return pair_distances.filter(f"distance_m <= {double(max_distance_m)}")
