"""Predicates and attributes derived from a hearing's type code."""

from docketry import codes
from docketry.functions.expressions import map_to_group, is_in


def has_type(*type_codes: int) -> str:
    """Build a predicate matching hearings of any of the given types."""
    return is_in("id_tipo_audiencia", type_codes)


def category_of(hearing_type: str) -> str:
    """Map a hearing type to its rule category, or null if no rule covers it."""
    return map_to_group(hearing_type, codes.TYPES_BY_CATEGORY)


IS_EVALUATED = has_type(*codes.EVALUATED_TYPES)
CATEGORY = category_of("id_tipo_audiencia")
VARIANT = map_to_group("id_tipo_audiencia", codes.TYPES_BY_VARIANT)
PROCEDURE = map_to_group(
    "id_tipo_audiencia", codes.TYPES_BY_PROCEDURE, codes.ORDINARY_PROCEDURE
)
