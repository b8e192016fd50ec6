"""Docket activity counts and consistency checks between free text and codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docketry.functions.dates import month_start
from docketry.functions.expressions import holds
from docketry.functions.movements import (
    IS_INCOMPETENCE,
    IS_RULING,
    MATCHES_DILIGENCE_TEXT,
)
from docketry.operators.combine import aggregate, union_all
from docketry.plans.histories import (
    IS_LEGACY_OUTCOME,
    diligence_dispatches,
    with_code_paths,
)
from docketry.plans.population import case_courts
from docketry.sources.schemas import DISPATCHES, MOVEMENTS
from docketry.sources.tables import Sources


def compare_outcome_definitions(sources: Sources) -> DataFrame:
    """Compare the legacy and current outcome definitions per movement code."""
    outcome_flags = with_code_paths(sources[MOVEMENTS], sources).selectExpr(
        "id_evento",
        f"{holds(IS_LEGACY_OUTCOME)} AS v1",
        f"{holds(f'{IS_RULING} OR {IS_INCOMPETENCE}')} AS v2",
    )
    return aggregate(
        outcome_flags,
        ["id_evento"],
        qtd_ambos="count_if(v1 AND v2)",
        qtd_so_v1="count_if(v1 AND NOT v2)",
        qtd_so_v2="count_if(v2 AND NOT v1)",
        qtd_nenhum="count_if(NOT (v1 OR v2))",
    ).filter("qtd_ambos + qtd_so_v1 + qtd_so_v2 > 0")


def compare_diligence_sources(sources: Sources) -> DataFrame:
    """Count case-days per month with a diligence matched by text, dispatch type or both."""
    text_matches = (
        sources[MOVEMENTS]
        .filter(MATCHES_DILIGENCE_TEXT)
        .selectExpr("id_processo", "date(dt_atualizacao) AS day", "false AS typed")
    )
    type_matches = diligence_dispatches(sources[DISPATCHES], sources).selectExpr(
        "id_processo_trf AS id_processo",
        "date(dt_criacao_expediente) AS day",
        "true AS typed",
    )
    case_days = aggregate(
        union_all([text_matches, type_matches]).filter(
            "id_processo IS NOT NULL AND day IS NOT NULL"
        ),
        ["id_processo", "day"],
        by_text="bool_or(NOT typed)",
        by_type="bool_or(typed)",
    )
    return aggregate(
        case_days,
        [f"{month_start('day')} AS mes"],
        qtd_ambos="count_if(by_text AND by_type)",
        qtd_so_texto="count_if(NOT by_type)",
        qtd_so_tipo="count_if(NOT by_text)",
    )


def count_active_cases(sources: Sources) -> DataFrame:
    """Count movements and distinct cases per court and month, with subtotals and a grand total.

    Movements must be pre-aggregated by case and month to join safely with the case table. Since
    each case has one court, counting those rows is exact and cheaper than a cardinality sketch.
    """
    case_months = aggregate(
        sources[MOVEMENTS].filter("dt_atualizacao IS NOT NULL"),
        ["id_processo", f"{month_start('dt_atualizacao')} AS mes"],
        movements="count(*)",
    ).selectExpr(
        "*", "row_number() OVER (PARTITION BY id_processo ORDER BY mes) = 1 AS is_first"
    )
    return (
        case_months.join(case_courts(sources), "id_processo")
        .cube("id_orgao_julgador", "mes")
        .agg(
            expr("sum(movements) AS qtd_movimentos"),
            expr(
                "if(grouping(mes) = 1, count_if(is_first), count(*)) AS qtd_processos_aprox"
            ),
        )
    )
