"""Case-insensitive text predicates.

Matching is sensitive to accents, Unicode normalization form and whitespace. Regular expressions are
used because ``ILIKE`` first makes a lowercase copy of each docket text, which can be many kilobytes.
"""

from docketry.functions.expressions import any_true, literal


def contains(text: str, *phrases: str) -> str:
    """Build a predicate checking that ``text`` contains any of the phrases."""
    return _matches_regex(text, _regex_alternation(*phrases))


def starts_with(text: str, *prefixes: str) -> str:
    """Build a predicate checking that ``text`` starts with any of the prefixes."""
    return _matches_regex(text, rf"\A{_regex_alternation(*prefixes)}")


def starts_with_then_contains(text: str, prefix: str, phrase: str) -> str:
    """Build a predicate for text that starts with ``prefix`` and contains ``phrase`` after it."""
    # Prefilter on the first letter's raw bytes so most rows skip decoding for the regex.
    initials = (prefix[0].upper(), prefix[0].lower())
    prefilter = any_true(
        f"startswith({text}, {literal(initial)})" for initial in initials
    )
    matches = _matches_regex(
        text, rf"\A{_regex_alternation(prefix)}.*?{_regex_alternation(phrase)}"
    )
    return f"({prefilter} AND {matches})"


def _regex_alternation(*phrases: str) -> str:
    return "(?:" + "|".join(rf"\Q{phrase}\E" for phrase in phrases) + ")"


def _matches_regex(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal('(?ius)' + pattern)})"
