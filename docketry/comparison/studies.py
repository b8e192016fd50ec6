"""Analysis of the classification rules: coverage per rule and potential gaps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import start_of_day
from docketry.functions.expressions import first_match, literal, alias_expressions
from docketry.functions.hearing_types import has_type
from docketry.functions.ratios import percent
from docketry.operators.combine import (
    aggregate,
    aggregate_to_rows,
    filter_without_pushdown,
    with_percent_of_total,
)
from docketry.operators.intervals import aggregate_daily_events
from docketry.operators.sampling import stratified_sample_exact
from docketry.period import Period
from docketry.plans import calendar, milestones, population
from docketry.plans.classification import (
    apply_rules,
    classify,
    classify_due,
    closed_with_milestones,
)
from docketry.plans.rules import CURRENT_RULES, DECIDED_BY_DEFAULT, RuleSet
from docketry.sources.schemas import MOVEMENTS
from docketry.sources.scratch import write_table
from docketry.sources.tables import Sources

_IS_EFFECTIVE = f"status = {literal(codes.EFFECTIVE)}"

# Case resolutions within the window, in priority order; the first match is used.
_RESOLUTIONS = {
    "acordo": milestones.SETTLEMENT,
    "arquivamento": milestones.ABSENCE,
    "sentenca": milestones.SENTENCE,
    "conclusao": milestones.REFERRAL,
}


def count_hearings_per_rule(sources: Sources, period: Period) -> DataFrame:
    """Count due hearings per category and applied rule, or deferral reason if there is one."""
    labelled = classify_due(sources, period)
    group_keys = ["categoria", "coalesce(retencao, regra_aplicada) AS regra"]
    return with_percent_of_total(
        aggregate(labelled, group_keys, qtd="count(*)"), within="categoria"
    )


def count_disputed_hearings(sources: Sources, period: Period) -> DataFrame:
    """Return one row counting the hearings affected by each of four disputed business rules."""
    in_legacy_report = population.due_for_legacy_rule(period.as_of)
    return classify(sources, period, also=[milestones.DISMISSAL]).selectExpr(
        f"count_if(opening AND NOT {_IS_EFFECTIVE} AND successor IS NULL AND {in_legacy_report}) "
        "AS qtd_inicial_sem_subsequente",
        f"count_if(evidence AND {DECIDED_BY_DEFAULT}) AS qtd_instrucao_omissao",
        f"count_if({_IS_EFFECTIVE} AND {milestones.DISMISSAL.in_window}) AS qtd_terminativa",
        f"count_if({_IS_EFFECTIVE} AND pe) AS qtd_pericia_ativa",
    )


def sample_per_rule(labelled: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of hearings per rule, with each rule's total count."""
    hearings = write_table(
        labelled.selectExpr(
            "id_processo_audiencia", "regra_aplicada", "nr_processo", "status"
        )
    )
    totals = aggregate(hearings, ["regra_aplicada"], qtd_na_regra="count(*)")
    sample = stratified_sample_exact(
        hearings, "regra_aplicada", "id_processo_audiencia", size, seed
    )
    return sample.join(totals, "regra_aplicada").selectExpr(
        *hearings.columns, "qtd_na_regra"
    )


def count_direct_resolutions(sources: Sources, period: Period) -> DataFrame:
    """Count single sessions postponed by default, grouped by case resolution within the window."""
    sessions = population.select_candidate_hearings(sources, period).filter(
        has_type(*codes.SINGLE_SESSION_TYPES)
    )
    labelled = classify(
        sources, period, also=[*_RESOLUTIONS.values()], hearings=sessions
    )
    resolution = first_match(
        {name: milestone.in_window for name, milestone in _RESOLUTIONS.items()},
        "nenhum",
    )
    group_key = f"if({DECIDED_BY_DEFAULT}, {resolution}, NULL) AS desfecho"
    counts = aggregate(labelled, [group_key], qtd="count(*)")
    return with_percent_of_total(counts, "pct_una").filter("desfecho IS NOT NULL")


def count_label_changes_per_variant(
    sources: Sources, period: Period, variants: Mapping[str, RuleSet]
) -> DataFrame:
    """Count the labels that each rule variant would change.

    All variants share one scan of the case histories. Hearings are pre-aggregated by type and
    signals, so the rules are evaluated on only a small number of distinct combinations.
    """
    rule_sets = [CURRENT_RULES, *variants.values()]
    hearings = closed_with_milestones(
        sources, period, [m for rule_set in rule_sets for m in rule_set.needs]
    )
    signals = dict.fromkeys(
        signal for rule_set in rule_sets for signal in rule_set.signals.values()
    )
    signal_columns = {signal: f"signal_{index}" for index, signal in enumerate(signals)}
    group_keys = [
        "id_tipo_audiencia",
        *(f"{signal} AS {name}" for signal, name in signal_columns.items()),
    ]
    combinations = aggregate(hearings, group_keys, hearings="count(*)")
    for index, rule_set in enumerate(rule_sets):
        signal_aliases = alias_expressions(
            {name: signal_columns[signal] for name, signal in rule_set.signals.items()}
        )
        combinations = apply_rules(
            combinations.selectExpr("*", *signal_aliases), rule_set
        ).selectExpr(*combinations.columns, f"{_IS_EFFECTIVE} AS effective_{index}")

    def sum_hearings_if(condition: str) -> str:
        return f"coalesce(sum(hearings) FILTER (WHERE {condition}), 0)"

    metrics_by_variant = {
        name: {
            "qtd_efetiva": sum_hearings_if(f"effective_{index}"),
            "qtd_para_efetiva": sum_hearings_if(
                f"effective_{index} AND NOT effective_0"
            ),
            "qtd_para_adiada": sum_hearings_if(
                f"effective_0 AND NOT effective_{index}"
            ),
        }
        for index, name in enumerate(variants, start=1)
    }
    return aggregate_to_rows(combinations, "variante", metrics_by_variant)


def count_overlooked_movements(sources: Sources, period: Period) -> DataFrame:
    """Count hearings postponed by default, per category and movement code found in their window.

    Hearings are pre-aggregated by case and window, so the cost of a collective case scales with
    its number of days rather than its number of hearings.
    """
    window_keys = ["categoria", "id_processo", "dt_audiencia", "dt_fim_janela"]
    default_hearings = filter_without_pushdown(
        classify(sources, period), DECIDED_BY_DEFAULT
    ).selectExpr(
        "categoria",
        "id_processo",
        "date(dt_audiencia) AS dt_audiencia",
        "dt_fim_janela",
    )
    windows = calendar.as_windows(
        write_table(aggregate(default_hearings, window_keys, hearings="count(*)"))
    )
    movements = sources.since(MOVEMENTS, period.first_day).filter(
        f"dt_atualizacao BETWEEN {start_of_day(period.first_day)} AND {start_of_day(period.as_of)} "
        "AND id_evento IS NOT NULL"
    )
    daily_events = aggregate_daily_events(
        movements, "id_processo", "dt_atualizacao", ["id_evento"]
    )
    matches = windows.join(daily_events, "dt_atualizacao").selectExpr(
        *window_keys, "hearings", "id_evento"
    )

    counts = aggregate(
        matches.distinct(), ["categoria", "id_evento"], qtd_audiencias="sum(hearings)"
    )
    totals = aggregate(windows.rows, ["categoria"], total="sum(hearings)")
    return counts.join(totals, "categoria").selectExpr(
        *counts.columns, f"{percent('qtd_audiencias', 'total').rounded} AS pct"
    )
