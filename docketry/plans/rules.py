"""The current rule set: input signals and the ordered decision list that maps them to a label."""

from dataclasses import dataclass

from docketry import codes
from docketry.codes import EFFECTIVE, POSTPONED
from docketry.functions.expressions import (
    any_true,
    first_match,
    map_to_group,
    holds,
    is_in,
    map_value,
)
from docketry.functions.hearing_types import has_type
from docketry.plans import milestones
from docketry.plans.milestones import Milestone


@dataclass(frozen=True)
class Rule:
    """A decision list entry. ``condition`` is a SQL predicate over the signals and ``TERMS``."""

    code: str
    condition: str
    label: str
    reason: str


def next_hearing_has_type(*types: int) -> str:
    """Return a SQL predicate that checks for a next hearing with one of the given types."""
    return holds(is_in("id_tipo_audiencia_proxima", types))


# Named predicates that rule conditions can use alongside the signals. They are never null.
TERMS = {
    "opening": has_type(*codes.INITIAL_HEARING_TYPES),
    "single_session": has_type(*codes.SINGLE_SESSION_TYPES),
    "evidence": has_type(*codes.EVIDENCE_TYPES),
    "judged_in_session": has_type(*codes.EVIDENCE_AND_JUDGMENT_TYPES),
    "has_next": "id_tipo_audiencia_proxima IS NOT NULL",
    "rebooked": any_true(
        f"{has_type(*types)} AND {next_hearing_has_type(*types)}"
        for types in codes.EVALUATED_CATEGORIES.values()
    ),
    "split": (
        f"{has_type(*codes.SINGLE_SESSION_TYPES)} "
        f"AND {next_hearing_has_type(*codes.EVIDENCE_TYPES, *codes.CLOSING_TYPES)}"
    ),
}

DEFAULT_RULE = Rule("R9", "true", POSTPONED, "Nenhum sinal de avanço")

# Rules are evaluated in order, and the first match determines the label.
DECISION_LIST = (
    Rule("R0", "inc", EFFECTIVE, "Incompetência declarada na janela"),
    Rule("R1", "rebooked", POSTPONED, "Remarcada na mesma categoria"),
    Rule("R1.5", "judged_in_session", EFFECTIVE, "Julgamento no próprio ato"),
    Rule(
        "R2",
        "opening AND (has_next OR sa)",
        EFFECTIVE,
        "Inicial com sequência ou sentença",
    ),
    Rule(
        "R3a",
        "split AND md AND enc",
        EFFECTIVE,
        "UNA dividida, com diligência e encerramento",
    ),
    Rule(
        "R3b",
        "split AND mj AND NOT md",
        EFFECTIVE,
        "UNA dividida, a caminho do julgamento",
    ),
    Rule("R3c", "split", POSTPONED, "UNA dividida sem justificativa"),
    Rule("R3d", "single_session AND has_next", EFFECTIVE, "UNA seguida de outra etapa"),
    Rule(
        "R4",
        "evidence AND md AND enc",
        EFFECTIVE,
        "Instrução com diligência e encerramento",
    ),
    Rule(
        "R4a",
        "evidence AND md AND mj",
        EFFECTIVE,
        "Instrução com diligência e julgamento",
    ),
    Rule("R4b", "evidence AND mj", EFFECTIVE, "Instrução a caminho do julgamento"),
    Rule("R4c", "evidence AND enc", POSTPONED, "Encerramento marcado sem diligência"),
    Rule("R4d", "evidence AND has_next", EFFECTIVE, "Instrução seguida de outra etapa"),
    DEFAULT_RULE,
)

DECIDED_BY_DEFAULT = f"regra_aplicada = '{DEFAULT_RULE.code}'"

# The fact table's audit flags and their SQL conditions, in the order they are hashed.
AUDIT_FLAGS = {
    "flg_incompetencia": "inc",
    "flg_inicial_com_subsequente": "opening AND has_next",
    "flg_mesma_categoria_redesignada": "rebooked",
    "flg_una_bipartite": "split",
    "flg_diligencia_na_janela": "md",
    "flg_encerramento_instrucao_na_janela": "enc",
    "flg_julgamento_na_janela": "mj",
    "flg_tipo8_instrucao_julgamento": "judged_in_session",
    "flg_pericias_ativas_na_janela": "pe",
}
_FLAG_CHARS_SQL = ", ".join(
    f"if({condition}, 't', 'f')" for condition in AUDIT_FLAGS.values()
)
SIGNAL_HASH = f"md5(concat({_FLAG_CHARS_SQL}))"


@dataclass(frozen=True)
class RuleSet:
    """A decision list and the milestones its signals are derived from.

    The defaults define the current rule set; use ``dataclasses.replace`` to create a variant.
    """

    rules: tuple[Rule, ...] = DECISION_LIST
    incompetence: Milestone = milestones.INCOMPETENCE
    ruling: Milestone = milestones.RULING
    last_ruling: Milestone = milestones.LAST_RULING
    dispatch: Milestone = milestones.DISPATCH
    exam: Milestone = milestones.ACTIVE_EXAM
    next_hearing: Milestone = milestones.NEXT_HEARING
    closing_booked: Milestone = milestones.CLOSING_BOOKED
    judgment_booked: Milestone = milestones.JUDGMENT_BOOKED

    @property
    def needs(self) -> list[Milestone]:
        """The milestones required by ``signals``."""
        return [value for value in vars(self).values() if isinstance(value, Milestone)]

    @property
    def signals(self) -> dict[str, str]:
        """SQL expressions for the next hearing's type and six non-null flags.

        ``inc``: lack of jurisdiction in the window. ``sa``: a ruling at any time after the start.
        ``pe``: an exam booked in the window. ``md``: ``pe``, or a diligence document in the window.
        ``enc``: a closing hearing booked in time. ``mj``: a ruling in the window, or a judgment
        or conciliation hearing booked in time.
        """
        return {
            "id_tipo_audiencia_proxima": f"{self.next_hearing.name}.id_tipo_audiencia",
            "inc": self.incompetence.in_window,
            "sa": holds(f"{self.last_ruling.name} > dt_audiencia"),
            "pe": self.exam.in_window,
            "md": f"{self.exam.in_window} OR {self.dispatch.in_window}",
            "enc": self.closing_booked.booked_in_time,
            "mj": f"{self.ruling.in_window} OR {self.judgment_booked.booked_in_time}",
        }

    @property
    def deciding_rule(self) -> str:
        """SQL expression for the code of the first matching rule."""
        return first_match({rule.code: rule.condition for rule in self.rules})

    def label(self, rule_code_expr: str = "regra_aplicada") -> str:
        """Return a SQL expression that maps a rule code to its label."""
        postponed_codes = [rule.code for rule in self.rules if rule.label == POSTPONED]
        return map_to_group(
            rule_code_expr, {POSTPONED: postponed_codes}, default=EFFECTIVE
        )

    @property
    def reason(self) -> str:
        """SQL expression for the reason text of the applied rule."""
        return map_value(
            "regra_aplicada", {rule.code: rule.reason for rule in self.rules}
        )


CURRENT_RULES = RuleSet()
