"""Court calendars: closure dates per court, and the hearing deadlines derived from them."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import try_make_date, last_second_of_day
from docketry.functions.expressions import listed, literal, is_in
from docketry.functions.hearing_types import CATEGORY
from docketry.operators.business_days import nth_business_day, with_business_days
from docketry.operators.combine import aggregate
from docketry.operators.intervals import Windows
from docketry.period import Period
from docketry.plans import population
from docketry.sources.schemas import CALENDAR, COURTS
from docketry.sources.tables import Sources

WINDOW_BUSINESS_DAYS = 3

# A hearing's deadline. Requires the column added by ``with_court_days``.
DEADLINE = nth_business_day("date(dt_audiencia)", WINDOW_BUSINESS_DAYS)

# A rule in force is active and suspends deadlines or hearings; two flags also accept "true".
_TRUE_VALUES = (codes.YES, "true")
_IN_FORCE = (
    f"{is_in('in_ativo', _TRUE_VALUES)} "
    f"AND ({is_in('in_suspende_prazo', _TRUE_VALUES)} OR in_suspende_audiencia = '{codes.YES}') "
    f"AND (id_estado IS NULL OR id_estado = {codes.HOME_STATE})"
)


def court_closures(
    sources: Sources, years: Collection[int], rule_filter: str = "true"
) -> DataFrame:
    """Return closure date ranges per court in these years, for rules matching ``rule_filter``."""
    rules_df = sources[CALENDAR].filter(f"{_IN_FORCE} AND ({rule_filter})")
    return _expand_rules_by_court(_expand_rules_by_year(rules_df, years), sources)


def blocked_days(sources: Sources, years: Collection[int]) -> DataFrame:
    """Return one row per court and blocked date in these years, with the matching rule count."""
    days_df = court_closures(sources, years).selectExpr(
        "id_orgao_julgador", "explode(sequence(first_day, last_day)) AS dia"
    )
    return aggregate(days_df, ["id_orgao_julgador", "dia"], qtd_regras="count(*)")


def years_of(df: DataFrame, time_col: str = "dt_audiencia") -> list[int]:
    """Collect a column's distinct years, sorted. Mistyped years make the list slightly longer."""
    years_df = (
        df.filter(f"{time_col} IS NOT NULL")
        .selectExpr(f"year(date({time_col}))")
        .distinct()
    )
    return sorted(year for (year,) in years_df.collect())


def closable_years(period: Period) -> range:
    """Return the years of the period that can contain a hearing with a closed window."""
    return range(period.first_day.year, period.as_of.year + 1)


def with_court_days(
    hearings_df: DataFrame,
    sources: Sources,
    years: Collection[int],
    rule_filter: str = "true",
) -> DataFrame:
    """Add the ``business_days`` that follow each hearing. All hearings must fall in ``years``."""
    calendar_years = sorted({*years, *(year + 1 for year in years)})
    closures_df = court_closures(sources, calendar_years, rule_filter)
    return with_business_days(
        hearings_df, "date(dt_audiencia)", closures_df, "id_orgao_julgador"
    )


def with_window(
    held_df: DataFrame, sources: Sources, years: Collection[int]
) -> DataFrame:
    """Add context, category, deadline and the end of the window to held hearings.

    The window is continuous from midnight of the hearing's day: weekends inside it count.
    """
    return (
        with_court_days(population.with_context(held_df, sources), sources, years)
        .selectExpr("*", f"{CATEGORY} AS categoria", f"{DEADLINE} AS dt_limite_janela")
        .selectExpr("*", f"{last_second_of_day('dt_limite_janela')} AS dt_fim_janela")
    )


def as_windows(hearings_df: DataFrame) -> Windows:
    """Wrap the output of ``with_window`` for an interval join with the events of each case."""
    return Windows(hearings_df, "id_processo", "dt_audiencia", "dt_fim_janela")


def is_window_closed(as_of: date) -> str:
    """Return a predicate for whether the deadline has passed; null if there is no deadline."""
    return f"dt_limite_janela < {literal(as_of)}"


def due_hearings(hearings_df: DataFrame, period: Period) -> DataFrame:
    """Filter the hearing table to the rows that the current rule evaluates."""
    return population.held(
        hearings_df, period, population.due_for_current_rule(period.as_of)
    )


def all_windows(sources: Sources, period: Period) -> DataFrame:
    """Return every due hearing with its window, whether closed, open or without a deadline."""
    due_df = due_hearings(population.select_candidate_hearings(sources, period), period)
    return with_window(due_df, sources, years_of(due_df))


def closed_windows(due_df: DataFrame, sources: Sources, period: Period) -> DataFrame:
    """Add windows to the output of ``due_hearings`` and keep the rows whose window has closed."""
    return with_window(due_df, sources, closable_years(period)).filter(
        is_window_closed(period.as_of)
    )


def _expand_rules_by_court(rules_df: DataFrame, sources: Sources) -> DataFrame:
    """Expand each rule to one row per applicable court, identified by ``id_orgao_julgador``.

    A rule's court and municipality must each be null or match the court's. A court thus matches
    at most four scopes, and exploding them turns the condition into an equi-join.
    """
    scopes = ", ".join(
        f"array({court}, {municipality})"
        for court in ("id_orgao_julgador", "NULL")
        for municipality in ("id_municipio", "NULL")
    )
    courts_df = sources[COURTS].selectExpr(
        "id_orgao_julgador", f"explode(array_distinct(array({scopes}))) AS scope"
    )
    return rules_df.selectExpr(
        "* EXCEPT (id_orgao_julgador)",
        "array(id_orgao_julgador, id_municipio) AS scope",
    ).join(courts_df, "scope")


def _expand_rules_by_year(rules_df: DataFrame, years: Collection[int]) -> DataFrame:
    """Expand each rule to one row per given year, with the blocked ``first_day`` and ``last_day``.

    A rule without a year recurs with both ends in the same year. Reversed ranges and invalid
    dates block nothing, so a recurring 29 February applies in leap years only.
    """
    start_year = "coalesce(dt_ano, year)"
    end_year = "if(dt_ano IS NULL, year, coalesce(dt_ano_final, dt_ano))"
    start_date = try_make_date(start_year, "dt_mes", "dt_dia")
    end_date = try_make_date(
        end_year, "coalesce(dt_mes_final, dt_mes)", "coalesce(dt_dia_final, dt_dia)"
    )
    return (
        rules_df.selectExpr(
            "*", f"explode(CAST(array({listed(years)}) AS ARRAY<INT>)) AS year"
        )
        .selectExpr("*", f"{start_date} AS start_day", f"{end_date} AS end_day")
        .filter(f"year BETWEEN {start_year} AND {end_year} AND start_day <= end_day")
        .selectExpr(
            "*",
            "greatest(start_day, make_date(year, 1, 1)) AS first_day",
            "least(end_day, make_date(year, 12, 31)) AS last_day",
        )
    )
