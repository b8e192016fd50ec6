"""Select the hearings to classify and enrich them with case, court and name columns.

Selection only filters the hearing table. Context is joined afterwards so that intermediate
shuffles carry IDs and timestamps rather than names.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import start_of_day
from docketry.functions.expressions import first_match, literal, alias_expressions
from docketry.functions.hearing_types import IS_EVALUATED, has_type
from docketry.operators.timeline import Probes
from docketry.period import Period
from docketry.sources.schemas import (
    CASES,
    TABLE_SCHEMAS,
    COURTS,
    HEARINGS,
    PEOPLE,
    ROOMS,
)
from docketry.sources.tables import Sources

IS_ASSIGNED = f"cd_processo_status = {literal(codes.ASSIGNED_CASE)}"

# Minimum number of days after a hearing ends before each rule evaluates it.
CURRENT_WAIT_DAYS = 4
LEGACY_WAIT_DAYS = 6

# Select expressions that map a held hearing back to the hearing table's schema.
_SOURCE_NAMES = {
    "id_processo_trf": "id_processo",
    "dt_inicio": "dt_audiencia",
    "cd_status_audiencia": literal(codes.HELD),
}
AS_HEARING_ROW = alias_expressions(
    {name: _SOURCE_NAMES.get(name, name) for name in TABLE_SCHEMAS[HEARINGS]}
)


def select_candidate_hearings(
    sources: Sources, period: Period, hearings: DataFrame | None = None
) -> DataFrame:
    """Return ``hearings`` if provided, otherwise all hearings that may fall in the period."""
    return sources.since(HEARINGS, period.first_day) if hearings is None else hearings


def filter_by_status(hearings: DataFrame, status: str) -> DataFrame:
    """Filter hearings by status and rename their columns to match the reports."""
    return hearings.filter(f"cd_status_audiencia = {literal(status)}").selectExpr(
        "* EXCEPT (cd_status_audiencia, id_processo_trf, dt_inicio)",
        "id_processo_trf AS id_processo",
        "dt_inicio AS dt_audiencia",
    )


def held(hearings: DataFrame, period: Period, condition: str = "true") -> DataFrame:
    """Return hearings held on a date after the watermark that satisfy ``condition``."""
    return filter_by_status(hearings, codes.HELD).filter(
        f"{in_period(period)} AND ({condition})"
    )


def to_start_time_probes(hearings: DataFrame) -> Probes:
    """Build case timeline probes at each hearing's start time from ``filter_by_status`` output."""
    return Probes(hearings, "id_processo", "dt_audiencia", "id_processo_audiencia")


def in_period(period: Period) -> str:
    """Return a SQL predicate for hearings dated after the watermark."""
    return f"dt_audiencia >= {start_of_day(period.first_day)}"


def due_for_current_rule(as_of: date) -> str:
    """Return a SQL predicate for held hearings that are due for the decision list."""
    return f"({IS_EVALUATED} AND {_ended(CURRENT_WAIT_DAYS, as_of)})"


def due_for_legacy_rule(as_of: date) -> str:
    """Return a SQL predicate for held hearings that are due for the legacy rule."""
    return (
        f"(NOT {has_type(*codes.JUDGMENT_TYPES)} AND {_ended(LEGACY_WAIT_DAYS, as_of)})"
    )


def with_context(hearings: DataFrame, sources: Sources) -> DataFrame:
    """Join case, court, judge and lookup names, dropping unmatched rows and unassigned cases."""
    return _join_context(hearings, sources, "inner").filter(IS_ASSIGNED)


def with_optional_context(hearings: DataFrame, sources: Sources) -> DataFrame:
    """Like ``with_context``, but keep every hearing; ``has_`` flags are null when unmatched."""
    return _join_context(hearings, sources, "left")


def case_courts(sources: Sources) -> DataFrame:
    """Return each case's court, skipping nulls. A hearing's court comes from its room instead."""
    cases_with_court = sources[CASES].filter("id_orgao_julgador IS NOT NULL")
    return cases_with_court.selectExpr("id_processo", "id_orgao_julgador")


def _ended(days_ago: int, as_of: date) -> str:
    return f"dt_fim < {start_of_day(as_of - timedelta(days=days_ago - 1))}"


def _join_context(hearings: DataFrame, sources: Sources, how: str) -> DataFrame:
    """Join the context tables. Only the case table is large, and AQE handles skewed case keys."""
    cases = sources[CASES].selectExpr(
        "* EXCEPT (id_orgao_julgador)", "true AS has_case"
    )
    rooms = sources[ROOMS].selectExpr("*", "true AS has_room")
    courts = sources[COURTS].selectExpr(
        "id_orgao_julgador", "id_municipio", "true AS has_court"
    )
    judges = sources[PEOPLE].selectExpr(
        "id_usuario AS id_pessoa_realizador",
        "ds_nome AS magistrado",
        "true AS has_judge",
    )
    classes = sources.code_list("classe_judicial").selectExpr(
        "codigo AS id_classe_judicial",
        "descricao AS ds_classe_judicial",
        "true AS has_class",
    )
    phases = (
        sources.code_list("agrupamento_fase")
        .filter(f"in_ativo = {literal(codes.YES)}")
        .selectExpr(
            "codigo AS id_agrupamento_fase", "descricao AS fase", "true AS has_phase"
        )
    )
    return (
        hearings.join(cases, "id_processo", how)
        .join(rooms, "id_sala_fisica", how)
        .join(courts, "id_orgao_julgador", how)
        .join(judges, "id_pessoa_realizador", how)
        .join(classes, "id_classe_judicial", how)
        .join(phases, "id_agrupamento_fase", how)
        .join(_read_hearing_types(sources), "id_tipo_audiencia", how)
    )


def _read_hearing_types(sources: Sources) -> DataFrame:
    marker = literal(codes.REMOTE_MARKER)
    modality = first_match(
        {codes.REMOTE: f"contains(descricao, {marker})"}, codes.IN_PERSON
    )
    return sources.code_list("tipo_audiencia").selectExpr(
        "codigo AS id_tipo_audiencia",
        f"replace(descricao, {marker}) AS tipo_audiencia",
        f"{modality} AS modalidade",
        "true AS has_type",
    )
