"""Type-aware extraction of JSON values stored as VARIANT. A plain cast would coerce "06029" to a number."""

from __future__ import annotations

_KIND_BY_TYPE_PREFIX = """map('STR', 'text', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
                'BOO', 'other', 'ARR', 'other', 'OBJ', 'other')"""


def variant_kind(value: str) -> str:
    """Classify a value as 'text', 'number' or 'other' by its type name prefix. Return null for JSON null."""
    return (
        f"try_element_at({_KIND_BY_TYPE_PREFIX}, left(schema_of_variant({value}), 3))"
    )


def number(value: str) -> str:
    return f"if({variant_kind(value)} = 'number', try_variant_get({value}, '$', 'double'), NULL)"


def variant_to_bigint(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'BIGINT', try_variant_get({value}, '$', 'bigint'), NULL)"


def text(value: str) -> str:
    """Return strings unchanged and serialize other values as JSON text.

    A plain cast would shorten 286.0 to 286, and can turn 0.0005 into 5.0E-4.
    """
    as_double = f"try_cast({value} AS double)"
    fixed_point = rf"regexp_replace(string(try_cast({as_double} AS decimal(38, 21))), r'(?<=\d)0+$', '')"
    return f"""CASE WHEN left(schema_of_variant({value}), 3) NOT IN ('DEC', 'DOU') THEN string({value})
        WHEN abs({as_double}) BETWEEN 1e-4 AND 1e16 THEN {fixed_point}
        WHEN {as_double} = 0 THEN '0.0' ELSE string({value}) END"""
