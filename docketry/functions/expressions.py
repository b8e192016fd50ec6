"""SQL literals, membership predicates and lookups in static code lists."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

Constant = str | int | float | date | datetime | None


def literal(value: Constant) -> str:
    """Render a SQL literal. A ``datetime`` becomes a ``TIMESTAMP_LTZ``, assuming UTC if naive."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ'{value.replace(tzinfo=value.tzinfo or UTC).isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else f"{value:d}"


def listed(values: Iterable[Constant]) -> str:
    """Render ``values`` as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def is_in(value: str, allowed_values: Iterable[Constant]) -> str:
    """Build an ``IN`` predicate, which evaluates to null if ``value`` is null."""
    return f"({value} IN ({listed(allowed_values)}))"


def holds(condition: str) -> str:
    """Wrap ``condition`` so that null evaluates to false."""
    return f"(({condition}) IS TRUE)"


def any_true(conditions: Iterable[str]) -> str:
    """Deduplicate the conditions and combine them with ``OR``."""
    return (
        "("
        + " OR ".join(f"({condition})" for condition in dict.fromkeys(conditions))
        + ")"
    )


def first_match(conditions: Mapping[str, str], default: str | None = None) -> str:
    """Build a ``CASE`` returning the first name whose condition is true, else ``default``."""
    branches = " ".join(
        f"WHEN {expr} THEN {literal(name)}" for name, expr in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def map_to_group(
    value: str, groups: Mapping[str, Iterable[Constant]], default: str | None = None
) -> str:
    """Map ``value`` to the name of the first group containing it, else ``default``."""
    return first_match(
        {name: is_in(value, group) for name, group in groups.items()}, default
    )


def map_value(value: str, mapping: Mapping[str, str]) -> str:
    """Look up ``value`` in ``mapping``, returning null if the key is missing."""
    entries = ", ".join(map(listed, mapping.items()))
    return f"try_element_at(map({entries}), {value})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key, for use in ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]
