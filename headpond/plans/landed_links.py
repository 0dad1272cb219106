"""Linking job for landed service responses, where each request has its own features and field names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import fields
from headpond.functions.geometry import BOUNDS_COLUMNS, covers_point
from headpond.functions.sql import alias_expressions
from headpond.operators.areas import build_areas
from headpond.operators.clip import clip_to_outline
from headpond.operators.nearest import LINK_DISTANCE_M
from headpond.operators.spatial import with_point_bounds, join_on_region_id
from headpond.plans.layouts import (
    CLEAN_PAIRS,
    DRAFT_VIABILITY,
    SITE_TEMPLATE,
    WATERBODY_COUNTY,
    TableLayout,
)
from headpond.plans.linking import AreaLinks
from headpond.session import computed_once, run_in_parallel, materialize
from headpond.sources import responses
from headpond.sources.layers import scan_requests
from headpond.sources.responses import IS_GOOD, HAS_BOUNDS
from headpond.sources.tables import COUNTIES, DAMS, LAYERS, WATERBODIES, read_spread

_NUMERIC_COLUMNS = {"waterbody_areasqkm", "dam_latitude", "dam_longitude"}


def _field_rules() -> dict[TableLayout, dict[str, str]]:
    """Return the SQL expressions that resolve source field names, keyed by table layout and column.

    The expressions expect each request's field lists in columns named after their layers.
    """
    waterbody_rules, county_rules, dam_rules = (
        fields.resolve_export_fields(layer, layer) for layer in LAYERS
    )
    viability_waterbody_rules, viability_county_rules = (
        fields.resolve_viability_fields(layer, layer)
        for layer in (WATERBODIES, COUNTIES)
    )
    viability_dam_rules = fields.resolve_viability_dam_fields(DAMS)
    return {
        WATERBODY_COUNTY: {
            "waterbody_name": waterbody_rules["name"],
            "nhd_ftype": waterbody_rules["ftype"],
            "nhd_fcode": waterbody_rules["fcode"],
            "waterbody_areasqkm": waterbody_rules["area"],
            "county_name": county_rules["name"],
            "county_geoid": county_rules["geoid"],
        },
        CLEAN_PAIRS: {
            "waterbody_name": waterbody_rules["name"],
            "waterbody_ftype": waterbody_rules["ftype"],
            "waterbody_areasqkm": waterbody_rules["area"],
            **{f"dam_{target}": rule for target, rule in dam_rules.items()},
        },
        SITE_TEMPLATE: {
            "name_of_water_body": fields.match_exact_field(
                WATERBODIES, fields.TEMPLATE_NAME_FIELDS
            ),
            "water_owner": fields.match_exact_field(DAMS, fields.TEMPLATE_OWNER_FIELDS),
        },
        DRAFT_VIABILITY: {
            "dam_county_from_nid": viability_dam_rules.pop("county"),
            **{f"dam_{target}": rule for target, rule in viability_dam_rules.items()},
            "waterbody_gnis_name": viability_waterbody_rules["name"],
            "waterbody_type": viability_waterbody_rules["ftype"],
            "waterbody_areasqkm": viability_waterbody_rules["area"],
            "county_name": viability_county_rules["name"],
            "county_geoid": viability_county_rules["geoid"],
        },
    }


def build_run_log(validated_requests: DataFrame, features: DataFrame) -> DataFrame:
    """Return each request's status and the feature counts of its current responses, up to the first failed layer."""
    # A layer's count is null if its response is missing or failed.
    count_exprs = {
        layer: f"sum(if(layer_name = '{layer}' AND {IS_GOOD}, int({HAS_BOUNDS}), NULL))"
        for layer in LAYERS
    }
    feature_counts = features.groupBy("aoi_id").agg(
        F.expr("true AS fetched"), *map(F.expr, alias_expressions(count_exprs))
    )
    reason_expr = f"""CASE WHEN problem IS NOT NULL THEN 'invalid_request'
        WHEN fetched IS NULL THEN 'not_fetched'
        WHEN {WATERBODIES} IS NULL THEN 'waterbody_query_failed'
        WHEN {WATERBODIES} = 0 THEN 'no_waterbodies'
        WHEN {COUNTIES} IS NULL THEN 'county_query_failed'
        WHEN {DAMS} IS NULL THEN 'dam_query_failed' END"""
    return (
        validated_requests.join(feature_counts, "aoi_id", "left")
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "aoi_id",
            "reason IS NULL AS ok",
            f"if(problem IS NULL, coalesce({WATERBODIES}, 0), 0) AS nhd_count",
            f"if(reason IS NULL OR reason = 'dam_query_failed', {COUNTIES}, 0) AS county_count",
            f"if(reason IS NULL, {DAMS}, 0) AS nid_count",
            "reason",
        )
    )


class LandedLinks(AreaLinks):
    """Links for requests whose three current responses succeeded. A feature's ID is its position in the response."""

    wb_id, county_id, dam_id = "wb_no", "county_no", "dam_no"
    county_scope = ("aoi_id",)

    def __init__(
        self,
        validated_requests: DataFrame,
        all_responses: DataFrame,
        current_responses: DataFrame,
        max_distance_m: float = LINK_DISTANCE_M,
    ):
        super().__init__(validated_requests, max_distance_m)
        self.replies = all_responses
        self.current = current_responses

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, max_distance_m: float = LINK_DISTANCE_M
    ) -> LandedLinks:
        """Create an instance from all requests and responses in a data directory."""
        all_responses = read_spread(spark, data_dir, "feature_responses")
        return cls(
            scan_requests(spark, data_dir),
            all_responses,
            responses.read_current_responses(spark, data_dir),
            max_distance_m,
        )

    @computed_once
    def listed(self) -> DataFrame:
        return materialize(responses.explode_features(self.current))

    @computed_once
    def log(self) -> DataFrame:
        return materialize(build_run_log(self.requests, self.listed))

    @computed_once
    def areas(self) -> DataFrame:
        """Return the areas of requests marked `ok` in the run log."""
        run_log, valid_areas = run_in_parallel(
            self.spark,
            lambda: self.log,
            lambda: materialize(build_areas(self.requests)),
        )
        return valid_areas.join(run_log.filter("ok"), "aoi_id", "left_semi")

    @computed_once
    def field_lists(self) -> DataFrame:
        """Return one row per request, with a column of response field names for each layer."""
        return materialize(responses.pivot_fields_by_layer(self.listed))

    def _features(
        self, layer: str, id_column: str, attributes_column: str, *geometry_columns: str
    ) -> DataFrame:
        layer_features = self.listed.filter(f"layer_name = '{layer}' AND {HAS_BOUNDS}")
        return layer_features.selectExpr(
            "aoi_id",
            f"feature_no AS {id_column}",
            f"attributes AS {attributes_column}",
            *geometry_columns,
        )

    @computed_once
    def waterbodies(self) -> DataFrame:
        def clip_waterbodies() -> DataFrame:
            areas = self.areas
            polygons = self._features(
                WATERBODIES, self.wb_id, "waterbody", "rings", *BOUNDS_COLUMNS
            )
            return clip_to_outline(join_on_region_id(polygons, areas, "aoi_id"))

        # Compute the field lists in parallel with clipping, since every output table needs them next.
        clipped, _ = run_in_parallel(
            self.spark, clip_waterbodies, lambda: self.field_lists
        )
        return clipped

    @computed_once
    def dams(self) -> DataFrame:
        areas = self.areas
        points = self._features(DAMS, self.dam_id, "dam", "x", "y")
        dams_in_area = join_on_region_id(
            with_point_bounds(points), areas, "aoi_id"
        ).filter(covers_point("outline", "x", "y"))
        return materialize(dams_in_area.select(*points.columns))

    @property
    def counties(self) -> DataFrame:
        return self._features(
            COUNTIES, self.county_id, "county", "rings", *BOUNDS_COLUMNS
        )

    def describe(self, links: DataFrame, layout: TableLayout) -> DataFrame:
        rules = _field_rules()[layout]
        resolved_fields = self.field_lists.selectExpr(
            "aoi_id", f"struct({', '.join(alias_expressions(rules))}) AS picked"
        )
        value_exprs = {}
        for column in rules:
            extract_value = (
                responses.number_value
                if column in _NUMERIC_COLUMNS
                else responses.text_value
            )
            value_exprs[column] = extract_value(
                _attribute_source(column), f"picked.{column}"
            )
        return links.join(resolved_fields, "aoi_id").selectExpr(
            "*", *alias_expressions(value_exprs)
        )

    def all_attributes(self, column: str) -> str:
        return f"to_json({column}) AS {column}_attributes"

    def failed_replies(self) -> DataFrame:
        return responses.get_failed_responses(
            responses.with_status(self.replies)
        ).dropDuplicates(["response_id"])


def _attribute_source(column: str) -> str:
    """Return the name of the feature attributes column that an output column is read from."""
    if column.startswith("dam_") or column == "water_owner":
        return "dam"
    return "county" if column.startswith("county_") else "waterbody"
