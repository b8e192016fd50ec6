"""Sanity checks on the calendar, where one incorrect rule shifts the deadlines that follow it."""

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import month_start
from docketry.operators.business_days import business_days_within, with_business_days
from docketry.operators.combine import aggregate, top_per_key
from docketry.period import Period
from docketry.plans import calendar, population
from docketry.sources.schemas import COURTS, HEARINGS, ROOMS
from docketry.sources.tables import Sources

_IS_ACTIVE = f"in_ativo = '{codes.YES}'"


def count_rules_per_year(rules: DataFrame) -> DataFrame:
    """Count active suspension rules (not days) per year; recurring rules have a null year.

    This is a rough count: the scope filter is looser than the one used to compute deadlines.
    """
    suspension_rules = rules.filter(
        f"{_IS_ACTIVE} AND '{codes.YES}' IN (in_suspende_prazo, in_suspende_audiencia) AND "
        f"(id_orgao_julgador IS NULL OR id_estado IS NULL OR id_estado = {codes.HOME_STATE})"
    )
    return aggregate(suspension_rules, ["dt_ano"], qtd_regras="count(*)")


def list_rules_for_year(rules: DataFrame, year: int, limit: int) -> DataFrame:
    """Return the first ``limit`` active rules dated in ``year``, with their flags and scope."""
    order_by = "dt_mes NULLS LAST, dt_dia NULLS LAST, id_calendario_eventos"
    year_rules = rules.filter(f"{_IS_ACTIVE} AND dt_ano = {year:d}")
    return top_per_key(year_rules, [], order_by, limit).selectExpr(
        "id_calendario_eventos",
        "posicao",
        "dt_mes",
        "dt_dia",
        "in_suspende_prazo",
        "in_suspende_audiencia",
        "id_orgao_julgador",
        "id_estado",
        "id_municipio",
    )


def compare_hearings_to_calendar(sources: Sources, period: Period) -> DataFrame:
    """Count business days, and hearings on business and non-business days, per court and month.

    Many hearings on a non-business day suggest an incorrect or misplaced calendar rule.
    """
    held_hearings = population.held(sources[HEARINGS], period)
    court_hearings = held_hearings.join(sources[ROOMS], "id_sala_fisica").join(
        sources[COURTS], "id_orgao_julgador", "left_semi"
    )
    daily_counts = aggregate(
        court_hearings,
        [
            "id_orgao_julgador",
            f"{month_start('dt_audiencia')} AS mes",
            "day(dt_audiencia) AS day",
        ],
        hearings="count(*)",
    )
    closures = calendar.court_closures(sources, calendar.years_of(held_hearings))
    enriched = with_business_days(
        daily_counts, "date_sub(mes, 1)", closures, "id_orgao_julgador"
    )
    is_business_day = (
        f"{business_days_within('day')} > {business_days_within('day - 1')}"
    )
    return aggregate(
        enriched,
        ["id_orgao_julgador", "mes"],
        dias_uteis=f"max({business_days_within('day(last_day(mes))')})",
        qtd_em_dia_util=f"sum(if({is_business_day}, hearings, 0))",
        qtd_em_dia_fechado=f"sum(if({is_business_day}, 0, hearings))",
    )
