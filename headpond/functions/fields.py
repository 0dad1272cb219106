"""Resolve target columns to the source field names used in a service response.

Each response has its own schema, so the matching rules are expressions over an array of field names. They
return the name as spelled in the response, or null if nothing matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from headpond.functions.sql import let, string_array_literal

# Candidate field names for each column of the waterbody-county and waterbody-dam tables, in priority order.
EXPORT_CANDIDATES = {
    "waterbodies": {
        "name": ("GNIS_NAME", "WATERBODY_NAME", "NAME"),
        "ftype": ("FTYPE", "FEATURE_TYPE"),
        "fcode": ("FCODE",),
        "area": ("AREASQKM", "AREA_SQKM", "AREASQKM10", "AREA"),
    },
    "counties": {
        "name": ("NAME", "COUNTY_NAME"),
        "geoid": (
            "GEOID",
            "GEOID20",
            "GEOID10",
            "CNTY_FIPS",
            "COUNTYFIPS",
            "FIPS",
            "FIPS_CODE",
        ),
    },
    "dams": {
        "name": ("DAM_NAME", "NAME", "DAMNM", "STRUCTNAME"),
        "state": ("STATE", "ST_ABBREV"),
        "county": ("COUNTY", "COUNTY_NAME"),
        "purpose": ("PURPOSE", "PRIMARY_PURPOSE"),
        "owner": ("OWNER", "OWNER_NAME", "OWNERS", "OWNER_TYPES"),
    },
}
# GNIS (gazetteer) fields never contain a county name.
EXPORT_EXCLUDED_SUBSTRINGS = {("counties", "name"): "GNIS"}

# Candidate field names for each dam column of the viability table, in priority order.
VIABILITY_DAM_CANDIDATES = {
    "name": ("NAME",),
    "river": ("RIVER_OR_STREAM", "RIVER"),
    "latitude": ("LATITUDE", "LAT"),
    "longitude": ("LONGITUDE", "LON", "LONG"),
    "county": ("COUNTYS", "COUNTY"),
    "state": ("STATE",),
    "owner_types": ("OWNER_TYPES", "OWNER_TYPE"),
    "primary_owner_type": ("PRIMARY_OWNER_TYPE",),
    "federal_id": ("FEDERAL_ID",),
}

# Case-sensitive field names accepted by the site template, in priority order.
TEMPLATE_NAME_FIELDS = ("gnis_name", "GNIS_NAME")
TEMPLATE_OWNER_FIELDS = (
    "owner",
    "ownerNames",
    "OWNER",
    "OWNER_TYPES",
    "PRIMARY_OWNER_TYPE",
)


def _first_matching_field(fields: str, condition: str) -> str:
    return f"get(filter({fields}, field -> {condition}), 0)"


def _match_candidates(
    fields: str, candidates: Sequence[str], fallback_condition: str
) -> str:
    """Return the first match, trying case-insensitive equality and then ``fallback_condition`` for each candidate."""
    exact_matches = f"filter({fields}, field -> upper(field) = wanted)"
    fallback_matches = f"filter({fields}, field -> {fallback_condition})"
    return f"get(flatten(transform({string_array_literal(candidates)}, wanted -> {exact_matches} || {fallback_matches})), 0)"


def match_exact_field(fields: str, candidates: Sequence[str]) -> str:
    return f"get(array_intersect({string_array_literal(candidates)}, {fields}), 0)"


def resolve_export_fields(layer: str, fields: str) -> dict[str, str]:
    """Resolve a layer's export columns, trying a full and then a substring match for each candidate in order."""
    field_exprs = {}
    for target, candidates in EXPORT_CANDIDATES[layer].items():
        excluded = EXPORT_EXCLUDED_SUBSTRINGS.get((layer, target))
        allowed_fields = (
            f"filter({fields}, field -> NOT contains(upper(field), '{excluded}'))"
            if excluded
            else fields
        )
        field_exprs[target] = _match_candidates(
            allowed_fields, candidates, "contains(upper(field), wanted)"
        )
    return field_exprs


def resolve_viability_dam_fields(fields: str) -> dict[str, str]:
    """Resolve the viability table's dam columns, ignoring ``_right`` fields from the other side of a join.

    When names differ only in case, the first sets the match priority and the last is returned.
    """
    dam_fields = f"filter({fields}, field -> NOT endswith(upper(field), '_RIGHT'))"
    field_exprs = {}
    for target, candidates in VIABILITY_DAM_CANDIDATES.items():
        preferred_match = _match_candidates(
            dam_fields, candidates, "startswith(upper(field), wanted || '_')"
        )
        substring_match = _first_matching_field(
            dam_fields,
            f"replace(upper(field), '_') RLIKE '{'|'.join(candidates).replace('_', '')}'",
        )
        last_case_variant = _first_matching_field(
            f"reverse({fields})", "upper(field) = upper(found)"
        )
        field_exprs[target] = let(
            "found",
            f"coalesce({preferred_match}, {substring_match})",
            last_case_variant,
        )
    return field_exprs


def resolve_viability_fields(layer: str, fields: str) -> dict[str, str]:
    """Resolve each county or waterbody column of the viability table to the first field matching its pattern."""
    if layer == "counties":
        return {
            "name": _first_matching_field(
                fields, "replace(upper(field), '_') RLIKE 'NAME'"
            ),
            "geoid": _first_matching_field(
                fields, "replace(upper(field), '_') RLIKE 'GEOID|FIPS'"
            ),
        }
    exact_match = _match_candidates(fields, ("GNIS_NAME", "WATERBODY_NAME"), "false")
    substring_match = _first_matching_field(
        fields, "contains(upper(field), 'GNIS') AND contains(upper(field), 'NAME')"
    )
    return {
        "name": f"coalesce({exact_match}, {substring_match})",
        "ftype": _first_matching_field(
            fields, "upper(field) RLIKE 'FTYPE|FEATURE_TYPE'"
        ),
        "area": _first_matching_field(
            fields, "upper(field) RLIKE 'AREASQKM|AREA_SQKM'"
        ),
    }


def joined_columns(left: str, right: str) -> str:
    """Return ``array<struct<side, field_name, joined_name>>``, suffixing colliding names with their join side."""

    def build_side_columns(side: str, fields: str, other_fields: str) -> str:
        joined_name = (
            f"if(array_contains({other_fields}, field), field || '_{side}', field)"
        )
        return f"transform({fields}, field -> named_struct('side', '{side}', 'field_name', field, 'joined_name', {joined_name}))"

    return f"concat({build_side_columns('left', left, right)}, {build_side_columns('right', right, left)})"
