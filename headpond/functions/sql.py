"""Helpers for composing Spark SQL expressions.

The functions in this package take and return SQL strings for use in ``selectExpr``, ``where`` or
``F.expr``. Each expression is then sent to the JVM in a single call instead of one call per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def double(value: float) -> str:
    """Format a DOUBLE literal; a bare ``0.5`` would be parsed as DECIMAL."""
    return f"{float(value)!r}D"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an array literal of escaped strings."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "array(" + ", ".join(f"'{value}'" for value in escaped) + ")"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry, in order."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(**expressions: str) -> str:
    """Select expensive expressions as columns so that each is evaluated once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions into it. It does
    not push filters through a generator, so these columns are emitted by a single-row generator.
    """
    return f"inline(array(struct({', '.join(alias_expressions(expressions))})))"


def finite_or_null(value: str) -> str:
    """Return the value, or null if it is NaN or infinite."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def finite_sum(value: str) -> str:
    """Build an aggregate that sums the finite values, returning 0 if there are none."""
    return f"coalesce(sum({finite_or_null(value)}), 0D)"


def normalize_text(text: str) -> str:
    """Lowercase and trim text, collapsing consecutive ASCII whitespace to a single space."""
    return rf"lower(trim(regexp_replace({text}, r'\s+', ' ')))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"


def utc_week(timestamp: str) -> str:
    """Return the Monday that starts a timestamp's UTC week."""
    day = utc_day(timestamp)
    return f"date_sub({day}, weekday({day}))"
