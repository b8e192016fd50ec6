"""Predicates that classify docket entries (movements) in ``tb_processo_evento``."""

from docketry import codes
from docketry.functions.expressions import is_in
from docketry.functions.text import contains, starts_with_then_contains

TEXT_COLUMN = "ds_texto_final_externo"


def has_code(*event_codes: int) -> str:
    """Build a predicate matching movements with any of the given event codes."""
    return is_in("id_evento", event_codes)


# A decision ends the case; a referral sends it to the judge for a decision. Both count as rulings.
IS_DECISION = has_code(*codes.DECISION_CODES)
IS_REFERRAL = f"({has_code(codes.SENT_TO_JUDGE)} AND {contains(TEXT_COLUMN, codes.RULING_KEYWORD)})"
IS_RULING = f"({IS_DECISION} OR {IS_REFERRAL})"
MAY_BE_RULING = has_code(*codes.DECISION_CODES, codes.SENT_TO_JUDGE)

IS_SETTLEMENT = has_code(codes.SETTLEMENT)
IS_DISMISSAL = has_code(*codes.NO_MERITS_CODES)
IS_INCOMPETENCE = has_code(*codes.INCOMPETENCE_CODES)

# Older predicates that rely on free-text matching.
MATCHES_REFERRAL_TEXT = starts_with_then_contains(
    TEXT_COLUMN, codes.REFERRAL_PREFIX, codes.RULING_KEYWORD
)
MATCHES_DILIGENCE_TEXT = f"({has_code(codes.DOCUMENT_SENT)} AND {contains(TEXT_COLUMN, *codes.DILIGENCE_DOCUMENTS)})"
