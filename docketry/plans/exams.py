"""Expert exams whose report is still pending."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import format_day_month_year, days_between, start_of_day
from docketry.functions.expressions import first_match, literal, is_in, map_value
from docketry.operators.combine import aggregate
from docketry.sources.schemas import (
    CASES,
    TABLE_SCHEMAS,
    COURTS,
    EXAMS,
    PEOPLE,
    RECIPIENTS,
)
from docketry.sources.tables import Sources

DUE_DATE_COLUMN = "dt_prazo_legal_parte"

_DELAY_BAND = first_match(
    {
        "sem_prazo": "delay IS NULL",
        "no_prazo": "delay <= 0",
        "ate_30": "delay <= 30",
        "ate_90": "delay <= 90",
    },
    default="mais_de_90",
)


def report_date(as_of: date) -> date:
    """Return the date on which exams are evaluated: the last complete day before ``as_of``."""
    return as_of - timedelta(days=1)


def open_exams(
    sources: Sources, min_due_date: date | None = None, since: date | None = None
) -> DataFrame:
    """Return exams awaiting a report from an identified, duly summoned expert, with the due time.

    If ``min_due_date`` is given, keep only those due on or after that day. Exams booked before
    ``since`` may be pruned. Duplicate source rows are preserved.
    """
    pending_df = sources.since(EXAMS, since).filter(
        is_in("cd_status_pericia", codes.PENDING_EXAM_LABELS)
    )
    recipients_df = (
        sources.since(RECIPIENTS, min_due_date)
        .filter(
            f"{DUE_DATE_COLUMN} >= {start_of_day(min_due_date)}"
            if min_due_date
            else "true"
        )
        .withColumnRenamed("id_processo_parte_expediente", "id_proc_parte_exp_ultimo")
    )
    summons_df = sources.expert_calls()
    experts_df = sources[PEOPLE].filter(
        f"array_contains(documentos.in_principal, '{codes.YES}')"
    )
    return (
        pending_df.join(recipients_df, "id_proc_parte_exp_ultimo")
        .join(summons_df.selectExpr("id_processo_expediente"), "id_processo_expediente")
        .join(
            experts_df.selectExpr("id_usuario AS id_pessoa_perito"), "id_pessoa_perito"
        )
        .selectExpr(*TABLE_SCHEMAS[EXAMS], DUE_DATE_COLUMN)
    )


def unexpired_exams(
    sources: Sources, as_of: date, since: date | None = None
) -> DataFrame:
    """Return open exams that were not overdue on the report date; these count as a diligence."""
    return open_exams(sources, report_date(as_of), since)


def exam_panel(sources: Sources, as_of: date) -> DataFrame:
    """Format open exams for the dashboard, one row per name on the expert's principal documents."""
    specialties_df = sources.code_list("especialidade").selectExpr(
        "codigo AS id_especialidade", "descricao"
    )
    expert_names_df = (
        sources[PEOPLE]
        .selectExpr("id_usuario AS id_pessoa_perito", "ds_login", "inline(documentos)")
        .filter(f"in_principal = '{codes.YES}'")
    )
    return (
        open_exams(sources)
        .join(_select_cases(sources), "id_processo_trf")
        .join(sources[COURTS], "id_orgao_julgador")
        .join(specialties_df, "id_especialidade")
        .join(expert_names_df, "id_pessoa_perito")
        .selectExpr(
            "nr_processo",
            "trim(ds_orgao_julgador) AS orgao_julgador",
            "trim(descricao) AS especialidade",
            "trim(ds_nome_pessoa) AS perito",
            "ds_login AS login_perito",
            f"{format_day_month_year('dt_marcacao')} AS data_marcacao",
            f"{map_value('cd_status_pericia', codes.PENDING_EXAM_LABELS)} AS status_pericia",
            f"{format_day_month_year(DUE_DATE_COLUMN)} AS prazo_entrega",
            f"{format_day_month_year(literal(report_date(as_of)))} AS data_referencia",
        )
        .distinct()
    )


def exam_backlog(sources: Sources, as_of: date) -> DataFrame:
    """Aggregate distinct open exams by the case's court, specialty and delay band."""
    exam_delays_df = (
        open_exams(sources)
        .distinct()
        .join(_select_cases(sources), "id_processo_trf")
        .selectExpr(
            "*",
            f"{days_between(DUE_DATE_COLUMN, literal(report_date(as_of)))} AS delay",
        )
    )
    return aggregate(
        exam_delays_df,
        ["id_orgao_julgador", "id_especialidade", f"{_DELAY_BAND} AS faixa"],
        qtd_pericias="count(*)",
        qtd_peritos="count(DISTINCT id_pessoa_perito)",
        max_atraso="max(delay)",
    )


def _select_cases(sources: Sources) -> DataFrame:
    return sources[CASES].selectExpr(
        "id_processo AS id_processo_trf", "nr_processo", "id_orgao_julgador"
    )
