"""Profile the fields of each landed response and resolve the source fields for the link tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from headpond.functions import fields
from headpond.session import materialize
from headpond.sources import responses
from headpond.sources.responses import read_current_responses, read_responses
from headpond.sources.tables import COUNTIES, DAMS, LAYERS, WATERBODIES

LAYER_JOINS = ((WATERBODIES, COUNTIES), (WATERBODIES, DAMS), (DAMS, COUNTIES))


def _rules_to_map_sql(rules: Mapping[str, str]) -> str:
    return (
        "map("
        + ", ".join(f"'{target}', {rule}" for target, rule in rules.items())
        + ")"
    )


def _case_by_layer_sql(exprs_by_layer: Mapping[str, str]) -> str:
    return (
        "CASE layer_name "
        + " ".join(
            f"WHEN '{layer}' THEN {expr}" for layer, expr in exprs_by_layer.items()
        )
        + " END"
    )


def _resolve_reply_fields(
    spark: SparkSession, data_dir: str, rules: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    field_names = responses.get_field_names(
        responses.explode_features(read_responses(spark, data_dir, layers=list(rules)))
    )
    field_map_expr = _case_by_layer_sql(
        {layer: _rules_to_map_sql(layer_rules) for layer, layer_rules in rules.items()}
    )
    resolved_fields = field_names.selectExpr(
        "*", f"explode({field_map_expr}) AS (target, field_name)"
    )
    return resolved_fields.select("response_id", "target", "layer_name", "field_name")


def response_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each successful response's fields in order, with their present and populated counts and value type."""
    field_stats = responses.compute_field_statistics(
        responses.get_valid_features(read_responses(spark, data_dir))
    )
    exploded = field_stats.selectExpr(
        "*", "posexplode(fields) AS (field_no, field)"
    ).selectExpr("*", "field.*")
    value_kind_expr = """CASE filled_count WHEN 0 THEN 'empty'
        WHEN number_count THEN 'number' WHEN text_count THEN 'text' ELSE 'mixed' END"""
    return exploded.selectExpr(
        "response_id",
        "field_name",
        "layer_name",
        "field_no",
        "present_count",
        "filled_count",
        f"{value_kind_expr} AS value_kind",
    )


def attribute_stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid feature's name and, for dams, owner as in the export tables. Nulls are preserved."""
    valid_features = materialize(
        responses.get_valid_features(read_responses(spark, data_dir))
    )
    rules = {layer: fields.resolve_export_fields(layer, "fields") for layer in LAYERS}
    resolved_fields = responses.get_field_names(valid_features).selectExpr(
        "response_id",
        f"{_case_by_layer_sql({layer: layer_rules['name'] for layer, layer_rules in rules.items()})} AS name_field",
        f"{_case_by_layer_sql({DAMS: rules[DAMS]['owner']})} AS owner_field",
    )
    text_exprs = (
        f"{responses.text_value('attributes', f'{name}_field')} AS {name}"
        for name in ("name", "owner")
    )
    return valid_features.join(resolved_fields, "response_id").selectExpr(
        "response_id", "feature_no", "layer_name", *text_exprs
    )


def join_suffixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the output columns of each request's three joins, suffixing field names that appear on both sides."""
    join_map_expr = _rules_to_map_sql(
        {
            f"{left}_{right}": fields.joined_columns(left, right)
            for left, right in LAYER_JOINS
        }
    )
    return (
        responses.pivot_fields_by_layer(
            responses.explode_features(read_current_responses(spark, data_dir))
        )
        .selectExpr("aoi_id", f"explode({join_map_expr}) AS (join_name, joined)")
        .selectExpr("aoi_id", "join_name", "posexplode(joined) AS (column_no, column)")
        .selectExpr("aoi_id", "join_name", "column_no", "column.*")
    )


def resolve_candidate_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each export column's source field per successful response, trying candidate names in order."""
    return _resolve_reply_fields(
        spark,
        data_dir,
        {layer: fields.resolve_export_fields(layer, "fields") for layer in LAYERS},
    )


def resolve_column_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the viability table's county and waterbody columns to the first matching field per successful response."""
    return _resolve_reply_fields(
        spark,
        data_dir,
        {
            layer: fields.resolve_viability_fields(layer, "fields")
            for layer in (WATERBODIES, COUNTIES)
        },
    )


def resolve_side_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's dam fields for the viability table, as named in the response and the dam-county join."""
    dam_rules = fields.resolve_viability_dam_fields(DAMS)
    joined_rules = fields.resolve_viability_dam_fields("joined")
    struct_exprs = ", ".join(
        f"struct('{target}', {dam_rules[target]}, {joined_rules[target]})"
        for target in dam_rules
    )
    return (
        responses.pivot_fields_by_layer(
            responses.explode_features(
                read_current_responses(spark, data_dir, layers=(DAMS, COUNTIES))
            )
        )
        .filter(f"{DAMS} IS NOT NULL AND {COUNTIES} IS NOT NULL")
        .selectExpr(
            "*", f"{fields.joined_columns(DAMS, COUNTIES)}.joined_name AS joined"
        )
        .selectExpr(
            "aoi_id",
            f"inline(array({struct_exprs})) AS (target, own_field, joined_field)",
        )
    )
