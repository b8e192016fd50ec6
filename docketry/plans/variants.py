"""Proposed changes to disputed rules. Each variant makes one change to the current rule set."""

from dataclasses import replace

from docketry import codes
from docketry.functions.movements import IS_DISMISSAL
from docketry.plans import milestones
from docketry.plans.milestones import Milestone
from docketry.plans.rules import (
    CURRENT_RULES,
    DECISION_LIST,
    DEFAULT_RULE,
    Rule,
    next_hearing_has_type,
)

_DIRECT_RESOLUTION = Rule(
    "R3e",
    "single_session AND mj AND NOT md",
    codes.EFFECTIVE,
    "UNA resolvida sem nova audiência",
)
_NEXT_IS_LATER_STAGE = next_hearing_has_type(
    *codes.SINGLE_SESSION_TYPES,
    *codes.EVIDENCE_TYPES,
    *codes.CLOSING_TYPES,
    *codes.JUDGMENT_TYPES,
    *codes.CONCILIATION_TYPES,
)


def _exclude_cancelled(milestone: Milestone) -> Milestone:
    return milestone.narrowed(
        "kept", f"cd_status_audiencia IS DISTINCT FROM '{codes.CANCELLED}'"
    )


def _exclude_dismissals(milestone: Milestone) -> Milestone:
    return milestone.narrowed("on_merits", f"NOT {IS_DISMISSAL}")


def _replace_rule_condition(code: str, condition: str) -> tuple[Rule, ...]:
    return tuple(
        replace(rule, condition=condition) if rule.code == code else rule
        for rule in DECISION_LIST
    )


VARIANTS = {
    # A single-session hearing that resolves the case is effective without a follow-up hearing.
    "una_direta": replace(
        CURRENT_RULES, rules=(*DECISION_LIST[:-1], _DIRECT_RESOLUTION, DEFAULT_RULE)
    ),
    # Count every booked exam, regardless of its status.
    "pericia_marcada": replace(CURRENT_RULES, exam=milestones.ANY_EXAM),
    # Cancelled hearings do not count as successors.
    "sem_canceladas": replace(
        CURRENT_RULES,
        next_hearing=_exclude_cancelled(milestones.NEXT_HEARING),
        closing_booked=_exclude_cancelled(milestones.CLOSING_BOOKED),
        judgment_booked=_exclude_cancelled(milestones.JUDGMENT_BOOKED),
    ),
    # Dismissals without a decision on the merits do not count as rulings.
    "so_merito": replace(
        CURRENT_RULES,
        ruling=_exclude_dismissals(milestones.RULING),
        last_ruling=_exclude_dismissals(milestones.LAST_RULING),
    ),
    # A successor makes an initial hearing effective only if it belongs to a later case stage.
    "inicial_restrita": replace(
        CURRENT_RULES,
        rules=_replace_rule_condition(
            "R2", f"opening AND ({_NEXT_IS_LATER_STAGE} OR sa)"
        ),
    ),
}
