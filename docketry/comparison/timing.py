"""Evaluate the three-business-day window and the effect of court calendars on deadlines."""

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import days_between, whole_seconds_between
from docketry.functions.ratios import percent
from docketry.operators.business_days import business_days_within
from docketry.operators.combine import aggregate
from docketry.period import Period
from docketry.plans import calendar, population
from docketry.plans.histories import with_first_ruling
from docketry.sources.schemas import HEARINGS
from docketry.sources.tables import Sources

# Accuracy for approx_percentile; the relative rank error is about 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_segundos": 0.5, "p90_segundos": 0.9, "p99_segundos": 0.99}


def compute_ruling_day_distribution(sources: Sources, period: Period) -> DataFrame:
    """Count hearings by category and number of business days until their first ruling."""
    due_df = calendar.due_hearings(
        population.select_candidate_hearings(sources, period), period
    )
    years = calendar.years_of(due_df)
    first_ruling_df = with_first_ruling(due_df, sources, period.first_day)
    hearings_df = calendar.with_window(first_ruling_df, sources, years)
    delay_days = business_days_within(days_between("dt_audiencia", "dt_desfecho"))
    counts_df = aggregate(
        hearings_df, ["categoria", f"{delay_days} AS dias_uteis"], qtd="count(*)"
    )
    cum_pct = percent(
        "sum(qtd) OVER (PARTITION BY categoria ORDER BY dias_uteis NULLS LAST)",
        "sum(qtd) OVER (PARTITION BY categoria)",
    )
    return counts_df.selectExpr(
        "*", f"nvl2(dias_uteis, {cum_pct.rounded}, NULL) AS pct_acumulado"
    )


def compute_ruling_delay_quantiles(sources: Sources) -> DataFrame:
    """Estimate p50, p90 and p99 seconds from a held hearing to its first ruling, per type."""
    held_df = population.filter_by_status(sources[HEARINGS], codes.HELD)
    delay_seconds = whole_seconds_between("dt_audiencia", "dt_desfecho")
    percentiles = ", ".join(map(str, _QUANTILES.values()))
    quantiles_df = aggregate(
        with_first_ruling(held_df, sources).filter("dt_desfecho IS NOT NULL"),
        ["id_tipo_audiencia"],
        qtd="count(*)",
        quantiles=f"approx_percentile({delay_seconds}, array({percentiles}), {_QUANTILE_ACCURACY})",
    )
    return quantiles_df.selectExpr(
        "* EXCEPT (quantiles)",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
    )


def compute_municipal_deadline_shifts(sources: Sources, period: Period) -> DataFrame:
    """Compute how much earlier each court's deadlines would be without municipal rules."""
    due_df = calendar.due_hearings(
        population.select_candidate_hearings(sources, period), period
    )
    years = calendar.years_of(due_df)
    base_df = calendar.with_window(due_df, sources, years).selectExpr(
        "id_orgao_julgador", "dt_audiencia", "dt_limite_janela"
    )
    shift_df = calendar.with_court_days(
        base_df, sources, years, "id_municipio IS NULL"
    ).selectExpr("*", f"{calendar.DEADLINE} AS otherwise")
    days_added = "datediff(dt_limite_janela, otherwise)"
    return aggregate(
        shift_df,
        ["id_orgao_julgador"],
        qtd="count(*)",
        qtd_alterados="count_if(dt_limite_janela IS DISTINCT FROM otherwise)",
        dias_acrescidos=f"coalesce(sum({days_added}), 0)",
        max_dias_acrescidos=f"coalesce(max({days_added}), 0)",
    )
