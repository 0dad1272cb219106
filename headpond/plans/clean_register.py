"""Clean and deduplicate the raw dam register into a dam layer ready for linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions.geometry import is_valid_lon_lat
from headpond.functions.sql import normalize_text
from headpond.operators.components import connected_components, with_component
from headpond.operators.salting import skew_safe_join
from headpond.operators.spatial import point_in_polygon_join
from headpond.plans.dam_quality import (
    DUPLICATE_DISTANCE_M,
    MATCH_COLUMNS,
    find_probable_duplicates,
)
from headpond.plans.dam_register import IS_KNOWN_KIND, edited_dams
from headpond.session import run_in_parallel, materialize, resolve_output_dir
from headpond.sources.layers import load_shapes
from headpond.sources.sinks import write_parquet
from headpond.sources.tables import COUNTIES, DAMS, read_table

_LOCATION_COLUMNS = ("x", "y", "point_source", "county_id", "county_geoid")


def _placed(dams: DataFrame, counties: DataFrame) -> DataFrame:
    """Resolve each dam's point and assign the covering county with the lowest id.

    Uses the mapped point, falling back to the typed coordinates if they lie in a county.
    """
    is_mapped = f"{is_valid_lon_lat('x', 'y')} AND NOT (x = 0 AND y = 0) AS is_mapped"
    candidates = dams.selectExpr("*", is_mapped).withColumns(
        {
            "x": F.expr("if(is_mapped, x, longitude)"),
            "y": F.expr("if(is_mapped, y, latitude)"),
        }
    )
    county_aggs = F.expr("min(county_id) AS county_id"), F.expr(
        "min_by(geoid, county_id) AS county_geoid"
    )
    dam_counties = (
        point_in_polygon_join(
            candidates.select("dam_id", "x", "y"), counties, ["dam_id"]
        )
        .groupBy("dam_id")
        .agg(*county_aggs)
    )
    source_expr = "CASE WHEN is_mapped THEN 'mapped' WHEN county_id IS NOT NULL THEN 'typed' ELSE 'none' END AS point_source"
    classified = candidates.join(dam_counties, "dam_id", "left").selectExpr(
        "* EXCEPT (is_mapped)", source_expr
    )
    return classified.withColumns(
        {axis: F.expr(f"if(point_source = 'none', NULL, {axis})") for axis in "xy"}
    )


def _link_duplicate_dams(dams: DataFrame, max_distance_m: float) -> DataFrame:
    """Return edges that yield the same connected components as the full set of probable duplicate pairs.

    Dams that share a point and a name, or a point and a federal id, are linked to the lowest id in their group, and
    only that representative is compared with other dams. This keeps the edge count linear in the group size.
    """
    match_keys = dams.filter("x IS NOT NULL").selectExpr(
        "dam_id", "x", "y", *MATCH_COLUMNS
    )
    match_keys = match_keys.selectExpr(
        "dam_id", "x", "y", "stack(2, true, name, false, code) AS (is_name, mark)"
    ).dropna()
    group_key = ["x", "y", "is_name", "mark"]
    groups = materialize(
        match_keys.groupBy(*group_key).agg(F.expr("min(dam_id) AS first_id"))
    )
    representatives = groups.selectExpr(
        "first_id AS dam_id",
        "if(is_name, NULL, mark) AS code",
        "if(is_name, mark, NULL) AS name",
        "x",
        "y",
    )
    group_edges = (
        skew_safe_join(match_keys, groups, group_key)
        .filter("first_id < dam_id")
        .select("first_id", "dam_id")
    )
    return group_edges.union(
        find_probable_duplicates(representatives, max_distance_m).select(
            "dam_id", "other_dam_id"
        )
    )


def clean_dam_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_distance_m: float = DUPLICATE_DISTANCE_M,
) -> DataFrame:
    """Apply all edits, recover missing points, merge duplicates, and assign each entry its covering county.

    An entry is a connected component of probable duplicates, identified by its lowest dam id. Each attribute comes
    from the lowest-id member that has a value, and the point from the lowest-id member, preferring mapped ones.

    Writes the entries with a point to ``out_dir`` as a ``dams`` table for the link runs, along with ``dam_entries``,
    which maps each dam to its entry. Entries without a point, and edits of unknown kinds, go to ``quarantine``.
    """
    out_dir, edits = resolve_output_dir(spark, out_dir), read_table(
        spark, data_dir, "dam_edits"
    )
    dams, counties, _ = run_in_parallel(
        spark,
        lambda: materialize(edited_dams(spark, data_dir)),
        lambda: load_shapes(spark, data_dir, COUNTIES, "geoid"),
        lambda: write_parquet(
            edits.filter(f"NOT {IS_KNOWN_KIND}").distinct(),
            f"{out_dir}/quarantine/edits",
        ),
    )
    resolved_dams = materialize(_placed(dams, counties))
    components = connected_components(
        _link_duplicate_dams(resolved_dams, max_distance_m)
    )
    members = with_component(resolved_dams, "dam_id", components, "entry_id")

    def first_non_empty_sql(column: str, dtype: str) -> str:
        has_value = (
            f"{normalize_text(column)} != ''"
            if dtype == "string"
            else f"{column} IS NOT NULL"
        )
        return f"min_by({column}, dam_id) FILTER (WHERE {has_value}) AS {column}"

    merged = members.groupBy("entry_id").agg(
        F.expr("sort_array(collect_list(dam_id)) AS member_ids"),
        F.expr(
            f"min_by(struct({', '.join(_LOCATION_COLUMNS)}), struct(point_source != 'mapped', dam_id)) AS place"
        ),
        *(
            F.expr(first_non_empty_sql(column, dtype))
            for column, dtype in dams.dtypes
            if column not in ("dam_id", *_LOCATION_COLUMNS)
        ),
    )
    entries = materialize(
        merged.selectExpr("entry_id AS dam_id", "* EXCEPT (entry_id, place)", "place.*")
    )
    run_in_parallel(
        spark,
        lambda: write_parquet(
            entries.filter("x IS NOT NULL"), f"{out_dir}/{DAMS}.parquet"
        ),
        lambda: write_parquet(
            entries.filter("x IS NULL"), f"{out_dir}/quarantine/dams"
        ),
        lambda: write_parquet(
            members.select("dam_id", "entry_id"), f"{out_dir}/dam_entries"
        ),
    )
    return entries.select(
        "dam_id",
        "member_ids",
        "federal_id",
        "dam_name",
        "owner_types",
        "hazard",
        *_LOCATION_COLUMNS,
    )
