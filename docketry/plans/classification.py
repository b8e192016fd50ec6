"""Labelling held hearings as effective or postponed, by the current or the legacy rule."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import start_of_day
from docketry.functions.expressions import (
    any_true,
    first_match,
    literal,
    alias_expressions,
)
from docketry.period import Period
from docketry.plans import calendar, milestones, population
from docketry.plans.calendar import closed_windows, due_hearings
from docketry.plans.milestones import Milestone, with_milestones
from docketry.plans.rules import CURRENT_RULES, TERMS, RuleSet
from docketry.sources.tables import Sources

# The legacy window ends at the start of the fifth day after the hearing.
LEGACY_WINDOW_DAYS = 5
LEGACY_WINDOW_END = start_of_day(f"date_add(date(dt_audiencia), {LEGACY_WINDOW_DAYS})")
LEGACY_MILESTONES = (milestones.LEGACY_OUTCOME, milestones.LEGACY_BOOKING)

# Reasons for deferring the classification of a due hearing.
NO_DEADLINE = "SEM_LIMITE"
WINDOW_OPEN = "JANELA_ABERTA"

REPORT_COLUMNS = {
    "id_processo_audiencia": "bigint",
    "nr_processo": "string",
    "id_processo": "bigint",
    "id_orgao_julgador": "bigint",
    "dt_audiencia": "timestamp_ntz",
    "tipo_audiencia": "string",
    "modalidade": "string",
    "ds_classe_judicial": "string",
    "magistrado": "string",
    "status": "string",
    "fase": "string",
    "dt_ult_mov": "date",
    "dta_ref": "string",
}


def closed_with_milestones(
    sources: Sources,
    period: Period,
    required_milestones: Sequence[Milestone],
    hearings: DataFrame | None = None,
) -> DataFrame:
    """Return hearings whose window has closed, with context, window and the required milestones.

    ``hearings`` are the rows of the hearing table to evaluate, by default all of them. Their
    milestones always come from ``sources``.
    """
    due_df = due_hearings(
        population.select_candidate_hearings(sources, period, hearings), period
    )
    return closed_windows(
        with_milestones(due_df, sources, period, required_milestones), sources, period
    )


def due_with_milestones(
    sources: Sources,
    period: Period,
    required_milestones: Sequence[Milestone],
    hearings: DataFrame | None = None,
) -> DataFrame:
    """Like ``closed_with_milestones``, but include hearings with an open window or no deadline."""
    due_df = due_hearings(
        population.select_candidate_hearings(sources, period, hearings), period
    )
    enriched_df = with_milestones(due_df, sources, period, required_milestones)
    return calendar.with_window(enriched_df, sources, calendar.years_of(due_df))


def classify(
    sources: Sources,
    period: Period,
    book: RuleSet = CURRENT_RULES,
    *,
    also: Sequence[Milestone] = (),
    hearings: DataFrame | None = None,
) -> DataFrame:
    """Label hearings by a decision list, keeping all the columns that the decision depends on.

    A hearing whose window is still open, or has no deadline, is deferred rather than labelled
    from missing signals. ``also`` lists extra milestones to compute in the same pass.
    """
    return classify_hearings(
        closed_with_milestones(sources, period, [*book.needs, *also], hearings), book
    )


def classify_due(
    sources: Sources,
    period: Period,
    book: RuleSet = CURRENT_RULES,
    *,
    hearings: DataFrame | None = None,
    gathered: DataFrame | None = None,
) -> DataFrame:
    """Like ``classify``, but also return deferred hearings, with the reason in ``retencao``.

    The rule and label of a deferred hearing are not yet meaningful. Pass the period's precomputed
    ``due_with_milestones`` result as ``gathered`` to skip reading the sources.
    """
    if gathered is None:
        gathered = due_with_milestones(sources, period, book.needs, hearings)
    deferral_reasons = {
        NO_DEADLINE: "dt_limite_janela IS NULL",
        WINDOW_OPEN: f"NOT {calendar.is_window_closed(period.as_of)}",
    }
    return classify_hearings(gathered, book).selectExpr(
        "*", f"{first_match(deferral_reasons)} AS retencao"
    )


def classify_hearings(hearings: DataFrame, book: RuleSet = CURRENT_RULES) -> DataFrame:
    """Add signals, terms, ``regra_aplicada`` and ``status``, given windows and milestones."""
    return apply_rules(hearings.selectExpr("*", *alias_expressions(book.signals)), book)


def apply_rules(signals_df: DataFrame, book: RuleSet = CURRENT_RULES) -> DataFrame:
    """Run the step of ``classify_hearings`` that needs only a hearing's type and signals."""
    return (
        signals_df.selectExpr("*", *alias_expressions(TERMS))
        .selectExpr("*", f"{book.deciding_rule} AS regra_aplicada")
        .selectExpr("*", f"{book.label()} AS status")
    )


def classify_legacy(
    sources: Sources,
    period: Period,
    outcome_milestones: Sequence[Milestone] = LEGACY_MILESTONES,
    *,
    hearings: DataFrame | None = None,
) -> DataFrame:
    """Label hearings by the legacy rule: effective if any milestone occurred within five days."""
    candidates_df = population.select_candidate_hearings(sources, period, hearings)
    due_df = population.held(
        candidates_df, period, population.due_for_legacy_rule(period.as_of)
    )
    enriched_df = with_milestones(due_df, sources, period, outcome_milestones)
    labelled_df = enriched_df.selectExpr(
        "*", f"{legacy_label(outcome_milestones)} AS status"
    )
    return population.with_context(labelled_df, sources)


def legacy_label(outcome_milestones: Sequence[Milestone] = LEGACY_MILESTONES) -> str:
    """Build the SQL expression for the legacy label from the given milestone columns."""
    any_in_window = any_true(
        f"{milestone.name} <= {LEGACY_WINDOW_END}" for milestone in outcome_milestones
    )
    return first_match({codes.EFFECTIVE: any_in_window}, default=codes.POSTPONED)


def report_select_exprs(as_of: date) -> list[str]:
    """Return the report's select expressions for any rule version; ``dt_ult_mov`` is left null."""
    computed_columns = {
        "dt_ult_mov": "CAST(NULL AS DATE)",
        "dta_ref": literal(as_of.isoformat()),
    }
    return alias_expressions(
        {name: computed_columns.get(name, name) for name in REPORT_COLUMNS}
    )
