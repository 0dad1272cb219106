"""Read landed feature-service responses, classify their status, and parse the successful ones into feature rows.

Payloads are parsed with an explicit schema. A response that does not match it is reparsed feature by feature, so one
malformed feature never causes the others to be lost. ``attributes`` is a map from name to VARIANT, in source order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import geometry, json_values
from headpond.functions.sql import let, alias_expressions, evaluate_once
from headpond.operators.ranking import first_per_group
from headpond.sources.tables import (
    COUNTIES,
    DAMS,
    LAYERS,
    RAW_RINGS_TYPE,
    ROW_ADDRESS_COLUMNS,
    SCHEMAS,
    WATERBODIES,
    read_spread,
)

# Maximum number of features that a service returns per query.
RECORD_CAP = 5000
LIMIT_FLAG = "exceededTransferLimit"

RESPONSE_COLUMNS = ("response_id", "aoi_id", "layer_name", "fetched_at")
SERIES_KEY = ("aoi_id", "layer_name")
IS_GOOD = "status = 'good'"
HAS_BOUNDS = "xmin IS NOT NULL"

SEALED_SCHEMA = "sealed array<map<string, string>>, unread string"
REPLY_SCHEMA = f"""
    features array<struct<
        attributes: map<string, variant>, geometry: struct<rings: {RAW_RINGS_TYPE}, x: variant, y: variant>>>,
    unread string"""
LENIENT_REPLY_SCHEMA = "features array<string>"
LENIENT_GEOMETRY_SCHEMA = "geometry struct<rings: variant, x: variant, y: variant>"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"
_LANDING_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _from_json_expr(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _lenient_attributes_expr(feature: str) -> str:
    """Build SQL that parses a feature's attributes individually. Values that VARIANT rejects are kept as JSON text.

    Parsing values as text loses their types, so a copy with every string prefixed by a quote is parsed to find strings.
    """
    marked_json = (
        rf"""regexp_replace({feature}, r'"((?:[^"\\]++|\\.)*+)"', r'"\\"$1"')"""
    )
    is_string = """startswith(try_element_at(filter(marks, mark -> mark.key = '"' || name), -1).value, '"')"""
    value = f"coalesce(if({is_string}, NULL, try_parse_json(coalesce(raw, 'null'))), cast(raw AS variant))"
    marked_attributes, raw_attributes = (
        f"{_from_json_expr(json_expr, f'{field} map<string, string>')}.{field}"
        for json_expr, field in (
            (marked_json, '`"attributes`'),
            (feature, "attributes"),
        )
    )
    return let(
        "marks",
        f"map_entries({marked_attributes})",
        f"transform_values({raw_attributes}, (name, raw) -> {value})",
    )


def _features(payload: str) -> str:
    lenient_rings = f"""transform(try_variant_get(loose.geometry.rings, '$', 'array<array<array<variant>>>'),
        ring -> transform(ring, vertex -> transform(vertex, value -> {json_values.number('value')})))"""
    feature = f"""named_struct('attributes', {_lenient_attributes_expr('listed')},
        'geometry', named_struct('rings', {lenient_rings}, 'x', loose.geometry.x, 'y', loose.geometry.y))"""
    fallback = f"""transform({_from_json_expr(payload, LENIENT_REPLY_SCHEMA)}.features,
        listed -> {let('loose', _from_json_expr('listed', LENIENT_GEOMETRY_SCHEMA), feature)})"""
    return let(
        "typed",
        _from_json_expr(payload, REPLY_SCHEMA),
        f"if(typed.unread IS NULL, typed.features, {fallback})",
    )


def _deduplicate_attributes(attributes: str) -> str:
    """Build SQL that deduplicates attributes by name, keeping each name's first position and last value."""
    names = f"array_distinct(map_keys({attributes}))"
    last_entries = f"transform({names}, name -> element_at(filter(map_entries({attributes}), e -> e.key = name), -1))"
    return f"coalesce(if(size({names}) = size({attributes}), {attributes}, map_from_entries({last_entries})), map())"


def text_value(attributes: str, field: str) -> str:
    """Build SQL that extracts an attribute as text, or an empty string if the response has no such field."""
    return f"if({field} IS NULL, '', {json_values.text(f'try_element_at({attributes}, {field})')})"


def number_value(attributes: str, field: str) -> str:
    """Build SQL that extracts an attribute as a number."""
    return json_values.number(f"try_element_at({attributes}, {field})")


def _read_latest_responses(
    spark: SparkSession,
    data_dir: str,
    layers: Sequence[str] | None,
    group_by: Sequence[str],
) -> DataFrame:
    """Read each group's latest response, deduplicated. Ranking uses IDs and timestamps, so it shuffles no payloads."""

    def filter_layers(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("layer_name").isin(*layers)) if layers else rows

    def select_latest(responses: DataFrame) -> DataFrame:
        return first_per_group(
            filter_layers(responses),
            group_by,
            ["fetched_at DESC", "response_id DESC", *ROW_ADDRESS_COLUMNS],
        )

    return with_status(
        filter_layers(read_spread(spark, data_dir, "feature_responses", select_latest))
    )


def read_responses(
    spark: SparkSession, data_dir: str, layers: Sequence[str] | None = None
) -> DataFrame:
    """Read all responses with their status, deduplicated by ``response_id``."""
    return _read_latest_responses(spark, data_dir, layers, ["response_id"])


def read_current_responses(
    spark: SparkSession, data_dir: str, layers: Sequence[str] | None = None
) -> DataFrame:
    """Read the latest response for each request and layer, with its status."""
    return _read_latest_responses(spark, data_dir, layers, SERIES_KEY)


def write_landing_json(responses: DataFrame, folder: str) -> None:
    """Write responses as JSON lines. The payload stays a string because it may not be valid JSON."""
    responses.write.mode("overwrite").options(**_LANDING_OPTIONS).json(folder)


def read_landing_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by :func:`write_landing_json`."""
    return (
        spark.read.schema(SCHEMAS["feature_responses"])
        .options(mode="FAILFAST", **_LANDING_OPTIONS)
        .json(folder)
    )


def with_status(responses: DataFrame) -> DataFrame:
    """Add ``status``, the service's ``error_code``, and ``limit_exceeded`` (whether it reported a truncated result)."""
    # The parser stops after the first JSON value, so wrap the payload to make it read trailing content too. The
    # sentinels on both sides are the payload's own hash, so a payload cannot close the wrapper and forge them.
    wrapped = """concat('{"sealed":[{"seal":"', _seal, '"},', payload, ',{"seal":"', _seal, '"}]}')"""
    sentinels = (
        "transform(array(0, 2), i -> try_element_at(get(_parsed.sealed, i), 'seal'))"
    )
    is_single_object = f"_parsed.unread IS NULL AND size(_parsed.sealed) = 3 AND {sentinels} = array(_seal, _seal)"
    error_code = let(
        "code",
        _from_json_expr("payload", "error struct<code: variant>") + ".error.code",
        json_values.variant_to_bigint("code"),
    )
    limit_flag = (
        f"to_json({_from_json_expr('payload', f'{LIMIT_FLAG} variant')}.{LIMIT_FLAG})"
    )
    return (
        responses.selectExpr("*", evaluate_once(_seal="string(xxhash64(payload))"))
        .selectExpr("*", evaluate_once(_parsed=_from_json_expr(wrapped, SEALED_SCHEMA)))
        .selectExpr(
            "* EXCEPT (_seal, _parsed)",
            f"if({is_single_object}, map_keys(get(_parsed.sealed, 1)), NULL) AS members",
            """CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 399 THEN 'http_error'
                    WHEN members IS NULL THEN 'malformed'
                    WHEN array_contains(members, 'error') THEN 'service_error' ELSE 'good' END AS status""",
        )
        .selectExpr(
            "* EXCEPT (members)",
            f"if(status = 'service_error', try_cast({error_code} AS int), NULL) AS error_code",
            f"{IS_GOOD} AND array_contains(members, '{LIMIT_FLAG}') AND {limit_flag} <=> 'true' AS limit_exceeded",
        )
    )


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the failed responses with the columns needed to debug them."""
    return responses.filter(f"NOT {IS_GOOD}").select(
        *RESPONSE_COLUMNS, "http_status", "status", "error_code", "payload"
    )


def explode_features(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per feature. Any other response gets one row with null ``feature_no``.

    A feature is *valid* (``HAS_BOUNDS``) if its geometry has bounds. ``rings`` holds only its usable rings. A
    dam has ``x, y`` and a single-vertex ring, so that all layers can be processed the same way.
    """
    x, y = (json_values.number(f"feature.geometry.{axis}") for axis in "xy")
    point = f"filter(array(array(struct({x} AS x, {y} AS y))), ring -> {geometry.is_valid_lon_lat('ring[0].x', 'ring[0].y')})"
    shape = f"""CASE WHEN layer_name = '{DAMS}' THEN {point}
        WHEN layer_name IN ('{WATERBODIES}', '{COUNTIES}') THEN {geometry.to_shape('feature.geometry.rings')} END"""
    id_field = "get(filter(map_keys(attributes), name -> length(name) = 8 AND name RLIKE '(?i)objectid'), 0)"
    object_id = let(
        "id",
        f"try_element_at(attributes, {id_field})",
        json_values.variant_to_bigint("id"),
    )
    features = f"posexplode_outer(if({IS_GOOD}, {_features('payload')}, NULL)) AS (feature_no, feature)"
    return (
        responses.selectExpr("* EXCEPT (payload)", features)
        .selectExpr(
            "* EXCEPT (feature)",
            f"{_deduplicate_attributes('feature.attributes')} AS attributes",
            evaluate_once(rings=shape),
        )
        .selectExpr("*", *alias_expressions(geometry.bounds("flatten(rings)")))
        .selectExpr(
            "*",
            f"if(layer_name = '{DAMS}', xmin, NULL) AS x",
            f"if(layer_name = '{DAMS}', ymin, NULL) AS y",
            f"{object_id} AS object_id",
        )
    )


def get_valid_features(responses: DataFrame) -> DataFrame:
    """Return the features of successful responses that have a valid shape."""
    return explode_features(responses.filter(IS_GOOD)).filter(HAS_BOUNDS)


def build_feature_table(valid_features: DataFrame) -> DataFrame:
    """Convert valid features to the storage schema, with attributes as a map from name to string."""
    attributes = f"transform_values(attributes, (name, value) -> {json_values.text('value')}) AS attributes"
    return valid_features.selectExpr(
        *RESPONSE_COLUMNS,
        "feature_no",
        "object_id",
        attributes,
        "rings",
        "x",
        "y",
        *geometry.BOUNDS_COLUMNS,
    )


def compute_field_statistics(features: DataFrame) -> DataFrame:
    """Compute ``fields`` per response: its valid features' attribute names in first-seen order, with counts."""
    attributes = features.selectExpr(
        *RESPONSE_COLUMNS,
        "feature_no",
        f"posexplode_outer(if({HAS_BOUNDS}, attributes, NULL)) AS (place, field_name, value)",
    ).selectExpr("*", f"{json_values.variant_kind('value')} AS kind")
    agg_exprs = {
        "first_seen": "min(shiftleft(bigint(feature_no), 32) + place)",
        "present_count": "count(*)",
        "filled_count": "count(kind)",
        "number_count": "count_if(kind = 'number')",
        "text_count": "count_if(kind = 'text')",
    }
    field_stats = attributes.groupBy(*RESPONSE_COLUMNS, "field_name").agg(
        *map(F.expr, alias_expressions(agg_exprs))
    )
    entry = f"if(field_name IS NULL, NULL, struct({', '.join(agg_exprs)}, field_name))"
    return field_stats.groupBy(*RESPONSE_COLUMNS).agg(
        F.expr(f"sort_array(collect_list({entry})) AS fields")
    )


def get_field_names(features: DataFrame) -> DataFrame:
    """Return the ordered field names of each successful response as ``fields``."""
    return compute_field_statistics(features.filter(IS_GOOD)).selectExpr(
        *RESPONSE_COLUMNS, "fields.field_name AS fields"
    )


def pivot_fields_by_layer(features: DataFrame) -> DataFrame:
    """Pivot current responses' field names to a row per request and a column per layer, null unless successful."""
    layer_exprs = alias_expressions(
        {layer: f"max(if(layer_name = '{layer}', fields, NULL))" for layer in LAYERS}
    )
    return get_field_names(features).groupBy("aoi_id").agg(*map(F.expr, layer_exprs))
