"""Compare legacy and current labels and evaluate the release criteria.

A *diff* has one row per hearing labelled by either version, with ``class_v1``, ``class_v2`` and
``tipo_delta``. It can be built from two stored results, or directly from the sources in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.expressions import (
    first_match,
    holds,
    literal,
    alias_expressions,
)
from docketry.functions.hearing_types import IS_EVALUATED, has_type
from docketry.functions.ratios import percent
from docketry.operators.combine import (
    aggregate,
    aggregate_to_rows,
    top_per_key,
    filter_without_pushdown,
    with_percent_of_total,
)
from docketry.operators.sampling import stratified_sample_approx
from docketry.period import Period
from docketry.plans import calendar, milestones, population
from docketry.plans.classification import (
    LEGACY_MILESTONES,
    classify_hearings,
    legacy_label,
)
from docketry.plans.milestones import Milestone, with_milestones
from docketry.plans.rules import CURRENT_RULES
from docketry.sources.schemas import HEARINGS
from docketry.sources.scratch import write_with_metrics
from docketry.sources.tables import Sources

UNCHANGED = "Igual"
CHANGED = "Mudou"

# The legacy rule labels extra hearing types, so metrics are reported with and without them.
SCOPES = {"todos": "true", "avaliados": IS_EVALUATED}

# A label transition affecting more than this many hearings needs investigation.
SIGNIFICANT_TRANSITION_THRESHOLD = 100

# Checks that a new rule version must pass before release.
RELEASE_CRITERIA = {
    "ok_volume": "pct_volume BETWEEN 98 AND 102",
    "ok_igual": "pct_igual > 90",
    "ok_mudou": "pct_mudou < 10",
    "ok_taxa": "abs(delta_pct_efetiva) <= 5",
}

_DELTA = first_match(
    {
        "Novo em v2": "class_v1 IS NULL",
        "Removido em v2": "class_v2 IS NULL",
        UNCHANGED: "class_v1 = class_v2",
    },
    default=CHANGED,
)
_EFFECTIVE = literal(codes.EFFECTIVE)


def diff_results(legacy_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Build the diff of two results, each containing hearing id, type, date and ``status``."""
    return (
        legacy_df.alias("v1")
        .join(current_df.alias("v2"), "id_processo_audiencia", "full")
        .selectExpr(
            "id_processo_audiencia",
            "coalesce(v2.id_tipo_audiencia, v1.id_tipo_audiencia) AS id_tipo_audiencia",
            "coalesce(v2.dt_audiencia, v1.dt_audiencia) AS dt_audiencia",
            "v1.status AS class_v1",
            "v2.status AS class_v2",
        )
        .selectExpr("*", f"{_DELTA} AS tipo_delta")
    )


def diff_from_sources(
    sources: Sources,
    period: Period,
    *,
    also: Sequence[Milestone] = (),
    hearings: DataFrame | None = None,
) -> DataFrame:
    """Build the diff, with all evidence for the current label, in one pass over case histories."""
    current_due = population.due_for_current_rule(period.as_of)
    legacy_due = population.due_for_legacy_rule(period.as_of)
    candidates_df = population.select_candidate_hearings(sources, period, hearings)
    due_df = population.held(candidates_df, period, f"{current_due} OR {legacy_due}")
    required_milestones = [*CURRENT_RULES.needs, *LEGACY_MILESTONES, *also]
    enriched_df = with_milestones(due_df, sources, period, required_milestones)
    has_current_label = f"{current_due} AND {calendar.is_window_closed(period.as_of)}"
    classified_df = classify_hearings(
        calendar.with_window(enriched_df, sources, calendar.closable_years(period))
    )
    comparison_df = classified_df.selectExpr(
        "*",
        f"if({legacy_due}, {legacy_label()}, NULL) AS class_v1",
        f"if({has_current_label}, status, NULL) AS class_v2",
    )
    labelled_df = filter_without_pushdown(
        comparison_df, "class_v1 IS NOT NULL OR class_v2 IS NOT NULL"
    )
    return labelled_df.selectExpr("*", f"{_DELTA} AS tipo_delta")


def count_deltas(diff_df: DataFrame) -> DataFrame:
    """Return the count and percentage of unchanged, changed, new and removed hearings."""
    return with_percent_of_total(aggregate(diff_df, ["tipo_delta"], qtd="count(*)"))


def count_label_transitions(diff_df: DataFrame) -> DataFrame:
    """Count hearings per label transition, including transitions to or from a null label."""
    has_both_labels = "class_v1 IS NOT NULL AND class_v2 IS NOT NULL"
    counts_df = aggregate(
        diff_df, ["class_v1", "class_v2"], qtd=f"count_if(tipo_delta != '{UNCHANGED}')"
    )
    return counts_df.filter("qtd > 0").selectExpr(
        "*",
        f"{has_both_labels} AND qtd > {SIGNIFICANT_TRANSITION_THRESHOLD} AS fl_significativa",
    )


def summarize_versions(diff_df: DataFrame) -> DataFrame:
    """Compute each version's total, label counts and effective rate over its own population."""
    aggs_by_version = {
        version: {
            "total": f"count(class_{version})",
            "efetivas": f"count_if(class_{version} = {_EFFECTIVE})",
            "adiadas": f"count_if(class_{version} != {_EFFECTIVE})",
        }
        for version in ("v1", "v2")
    }
    return aggregate_to_rows(diff_df, "versao", aggs_by_version).selectExpr(
        "*", f"{percent('efetivas', 'total').rounded} AS pct_efetiva"
    )


def evaluate_release_criteria(diff_df: DataFrame) -> DataFrame:
    """Return a go/no-go decision per scope. Checks use the rounded metrics and fail on null."""
    conditions = {
        "hearings": "true",
        "qtd_v1": "class_v1 IS NOT NULL",
        "qtd_v2": "class_v2 IS NOT NULL",
        "effective_v1": f"class_v1 = {_EFFECTIVE}",
        "effective_v2": f"class_v2 = {_EFFECTIVE}",
        "same": f"tipo_delta = '{UNCHANGED}'",
        "changed": f"tipo_delta = '{CHANGED}'",
    }
    rate_change = percent("effective_v2", "qtd_v2") - percent("effective_v1", "qtd_v1")
    return (
        count_per_scope(diff_df, conditions)
        .selectExpr(
            "escopo",
            "qtd_v1",
            "qtd_v2",
            f"{percent('qtd_v2', 'qtd_v1').rounded} AS pct_volume",
            f"{percent('same', 'hearings').rounded} AS pct_igual",
            f"{percent('changed', 'hearings').rounded} AS pct_mudou",
            f"{rate_change.rounded} AS delta_pct_efetiva",
        )
        .selectExpr(
            "*",
            *alias_expressions(
                {name: holds(expr) for name, expr in RELEASE_CRITERIA.items()}
            ),
        )
        .selectExpr(
            "*", f"if({' AND '.join(RELEASE_CRITERIA)}, 'GO', 'NO-GO') AS decisao"
        )
    )


def count_per_scope(hearings: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Count the rows matching each condition, returning one row per scope (``escopo``)."""
    aggs_by_scope = {
        scope: {
            name: f"count_if({in_scope} AND {expr})"
            for name, expr in conditions.items()
        }
        for scope, in_scope in SCOPES.items()
    }
    return aggregate_to_rows(hearings, "escopo", aggs_by_scope)


def get_latest_changes(diff_df: DataFrame, limit: int) -> DataFrame:
    """Return the most recent hearings whose label changed, with the rule that now applies."""
    changed_df = filter_without_pushdown(diff_df, "class_v1 != class_v2")
    order_by = "dt_audiencia DESC, id_processo_audiencia"
    return top_per_key(changed_df, [], order_by, limit, "rn").selectExpr(
        "id_processo_audiencia",
        "rn",
        "id_tipo_audiencia",
        "dt_audiencia",
        "class_v1",
        "class_v2",
        "regra_aplicada",
    )


def get_label_change_evidence(sources: Sources, period: Period) -> DataFrame:
    """Return evidence for newly postponed initial hearings and newly effective single sessions."""
    hearings_df = sources[HEARINGS].filter(
        has_type(*codes.INITIAL_HEARING_TYPES, *codes.SINGLE_SESSION_TYPES)
    )
    diff_df = diff_from_sources(
        sources, period, also=[milestones.SUCCESSOR_COUNT], hearings=hearings_df
    )
    changed_df = filter_without_pushdown(
        diff_df, f"class_v1 != class_v2 AND opening = (class_v1 = {_EFFECTIVE})"
    )
    return changed_df.selectExpr(
        "id_processo_audiencia",
        "if(opening, 'regressao', 'melhoria') AS grupo",
        "nr_processo",
        "dt_audiencia",
        "coalesce(successors, 0) AS qtd_subsequentes",
        "id_tipo_audiencia_proxima",
        "successor.dt_marcacao AS dt_marcacao_proxima",
        "bigint(md) AS qtd_diligencias",
        "regra_aplicada",
    )


def estimate_change_rate(
    sources: Sources, period: Period, size: int, seed: int
) -> DataFrame:
    """Estimate the label change rate per category, sampling about ``size`` hearings from each.

    The calendar alone determines which hearings get both labels, so only the case histories of
    sampled hearings are shuffled.
    """
    due_df = calendar.due_hearings(sources[HEARINGS], period).filter(
        population.due_for_legacy_rule(period.as_of)
    )
    eligible_df = calendar.closed_windows(due_df, sources, period).selectExpr(
        "categoria", *population.AS_HEARING_ROW
    )
    aggs = {
        name: f"count_if(categoria = {literal(name)})"
        for name in codes.EVALUATED_CATEGORIES
    }
    candidates_df, totals = write_with_metrics(eligible_df, aggs)
    totals = {name: total for name, total in totals.items() if total}

    stratified_df = stratified_sample_approx(
        candidates_df, "categoria", "id_processo_audiencia", totals, size, seed
    )
    sample_df, metrics = write_with_metrics(
        stratified_df.drop("categoria"), {"rows": "count(*)"}
    )
    diff_df = diff_from_sources(
        sources.narrowed_to(sample_df, metrics["rows"]), period, hearings=sample_df
    )
    estimates_df = aggregate(
        diff_df,
        ["categoria"],
        qtd_amostra="count(*)",
        pct_mudou=percent("count_if(class_v1 != class_v2)", "count(*)").rounded,
        pct_efetiva_v2=percent(
            f"count_if(class_v2 = {_EFFECTIVE})", "count(*)"
        ).rounded,
    )
    population_counts_df = aggregate(
        candidates_df, ["categoria"], qtd_populacao="count(*)"
    )
    return population_counts_df.join(estimates_df, "categoria")
