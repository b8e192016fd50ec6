"""The events supporting each label, so that it can be audited against the source system."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from docketry import codes
from docketry.functions.dates import last_second_of_day
from docketry.functions.expressions import literal, alias_expressions
from docketry.functions.hearing_types import PROCEDURE
from docketry.operators.combine import aggregate
from docketry.operators.intervals import aggregate_daily_events
from docketry.period import Period
from docketry.plans import milestones
from docketry.plans.calendar import as_windows, closed_windows, due_hearings
from docketry.plans.classification import classify, closed_with_milestones
from docketry.plans.exams import unexpired_exams
from docketry.plans.histories import diligence_dispatches
from docketry.sources.schemas import DISPATCHES, HEARINGS
from docketry.sources.tables import Sources

_EXAM = "Perícia"

_MOVEMENT_FLAGS = {
    "fl_conclusao_sentenca": milestones.REFERRAL,
    "fl_homologacao_acordo": milestones.SETTLEMENT,
    "fl_sentenca": milestones.SENTENCE,
    "fl_sentenca_terminativa": milestones.DISMISSAL,
    "fl_incompetencia": milestones.INCOMPETENCE,
}
_BOOKING_FLAGS = {
    "fl_encerramento_instrucao": milestones.CLOSING_BOOKED,
    "fl_julgamento_designado": milestones.JUDGMENT_BOOKED,
}
_OUTCOME_MILESTONES = [*_MOVEMENT_FLAGS.values(), *_BOOKING_FLAGS.values()]
_OUTCOME_FLAGS = {
    **{flag: milestone.in_window for flag, milestone in _MOVEMENT_FLAGS.items()},
    **{flag: milestone.booked_in_time for flag, milestone in _BOOKING_FLAGS.items()},
}

_DILIGENCE_NAMES = {
    "Ofício": milestones.OFFICIAL_LETTER,
    "Carta": milestones.LETTER_TO_COURT,
    "Mandado": milestones.WARRANT,
    _EXAM: milestones.ACTIVE_EXAM,
}
_DILIGENCE_COUNTS = {
    "qtd_oficio": codes.OFFICIAL_LETTER,
    "qtd_carta": codes.LETTER_TO_COURT,
    "qtd_mandado": codes.WARRANT,
    "qtd_pericia": _EXAM,
}


def outcome_flags(sources: Sources, period: Period) -> DataFrame:
    """Flag the outcome and booking types that fall inside each closed hearing window."""
    hearings_df = closed_with_milestones(sources, period, _OUTCOME_MILESTONES)
    return hearings_df.selectExpr(
        "id_processo_audiencia", *alias_expressions(_OUTCOME_FLAGS)
    )


def diligence_counts(sources: Sources, period: Period) -> DataFrame:
    """Count the diligences of each type that fall inside each closed hearing window."""
    since = period.first_day
    dispatches_df = diligence_dispatches(
        sources.since(DISPATCHES, since), sources
    ).selectExpr(
        "id_processo_trf AS id_processo", "dt_criacao_expediente AS dt_ato", "documento"
    )
    exams_df = (
        unexpired_exams(sources, period.as_of, since)
        .distinct()
        .selectExpr(
            "id_processo_trf AS id_processo",
            "dt_marcacao AS dt_ato",
            f"'{_EXAM}' AS documento",
        )
    )
    # Group events after a day's last whole second separately: a window ending then excludes them.
    group_exprs = [
        "documento",
        f"dt_ato > {last_second_of_day('date(dt_ato)')} AS after_hours",
    ]
    daily_counts_df = aggregate_daily_events(
        dispatches_df.union(exams_df),
        "id_processo",
        "dt_ato",
        group_exprs,
        acts="count(*)",
    )

    hearings_df = closed_windows(
        due_hearings(sources.since(HEARINGS, since), period), sources, period
    )
    count_exprs = {
        name: f"sum(if(documento = {literal(kind)}, acts, 0))"
        for name, kind in _DILIGENCE_COUNTS.items()
    }
    joined_df = as_windows(hearings_df).join(daily_counts_df, "dt_ato", "left")
    return aggregate(joined_df, ["id_processo_audiencia"], **count_exprs)


def label_evidence(sources: Sources, period: Period, run_id: str) -> DataFrame:
    """Return each label with its rule, events and court. The judge is intentionally omitted."""
    diligence_exprs = ", ".join(
        f"if({milestone.in_window}, {literal(name)}, NULL)"
        for name, milestone in _DILIGENCE_NAMES.items()
    )
    return (
        classify(
            sources, period, also=[*_OUTCOME_MILESTONES, *_DILIGENCE_NAMES.values()]
        )
        .selectExpr("*", *alias_expressions(_OUTCOME_FLAGS))
        .selectExpr(
            "id_processo_audiencia",
            "id_processo",
            "id_orgao_julgador",
            "dt_audiencia",
            "categoria",
            f"{PROCEDURE} AS rito",
            "status",
            "regra_aplicada",
            "id_tipo_audiencia_proxima",
            "successor.dt_marcacao AS dt_marcacao_proxima",
            f"nullif(concat_ws('/', {diligence_exprs}), '') AS tp_diligencia",
            "fl_encerramento_instrucao",
            "fl_julgamento_designado",
            "fl_conclusao_sentenca",
            "fl_sentenca",
            "fl_homologacao_acordo",
            "fl_incompetencia",
            "dt_limite_janela",
            f"{literal(period.as_of)} AS dt_referencia",
        )
        .withColumn("id_execucao", lit(run_id))
    )
