"""Forecast the number of hearings held per court and day.

Hearings are booked weeks ahead, so most near-term volume is already scheduled::

    forecast = existing bookings * share of bookings that are held
             + average daily volume * share of hearings booked at such short notice

Both shares and the average volume are estimated from the 26 weeks before the cutoff. The held
share and average volume are estimated separately for each court's business days and closed days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import days_between, start_of_day
from docketry.functions.expressions import listed, literal
from docketry.operators.business_days import business_days_within, with_business_days
from docketry.operators.combine import aggregate
from docketry.plans.calendar import court_closures
from docketry.sources.schemas import COURTS, HEARINGS, ROOMS
from docketry.sources.scratch import write_with_metrics
from docketry.sources.tables import Sources

_HISTORY_WINDOW = timedelta(weeks=26)

# Pseudo-count of bookings used to smooth each court's held share towards the global share.
_PRIOR_BOOKINGS = 50


def forecast(sources: Sources, cutoff: date, horizon_days: int) -> DataFrame:
    """Return actual and forecast daily volume per court for ``horizon_days`` from ``cutoff`` on."""
    start_date = cutoff - _HISTORY_WINDOW
    end_date = cutoff + timedelta(days=horizon_days - 1)

    def sum_history(expr: str, condition: str = "true") -> str:
        return f"sum(if(dia < {literal(cutoff)} AND {condition}, {expr}, 0))"

    late_shares = ", ".join(
        f"coalesce(try_divide({sum_history('held', f'notice <= {day}')}, {sum_history('held')}), 0)"
        for day in range(horizon_days)
    )
    counts, global_metrics = write_with_metrics(
        _daily_counts(sources, start_date, end_date, cutoff, horizon_days),
        {
            "held_share": f"coalesce(try_divide({sum_history('held')}, {sum_history('booked')}), 1)",
            "late_shares": f"array({late_shares})",
        },
    )

    window = "OVER (PARTITION BY id_orgao_julgador, is_open)"
    held_share = (
        f"({sum_history('held')} {window} + {literal(global_metrics['held_share'] * _PRIOR_BOOKINGS)}) "
        f"/ ({sum_history('booked')} {window} + {_PRIOR_BOOKINGS})"
    )
    avg_volume = (
        f"{sum_history('held')} {window} / greatest({sum_history('1')} {window}, 1)"
    )
    late_share = f"get(array({listed(global_metrics['late_shares'])}), datediff(dia, {literal(cutoff)}))"

    court_day_keys = ["id_orgao_julgador", "dia"]
    daily_totals = aggregate(
        counts, court_day_keys, held="sum(held)", booked="sum(booked)"
    )
    date_spine = (
        _court_days(sources, start_date, end_date)
        .join(daily_totals, court_day_keys, "left")
        .fillna(0)
    )
    return date_spine.selectExpr(
        *court_day_keys,
        "held AS qtd_real",
        f"booked * {held_share} + {avg_volume} * {late_share} AS qtd_prevista",
    ).filter(f"dia >= {literal(cutoff)}")


def _daily_counts(
    sources: Sources, start_date: date, end_date: date, cutoff: date, horizon_days: int
) -> DataFrame:
    """Count hearings held and hearings known at the cutoff, by court, date and days of notice."""
    notice_days = f"least(greatest({days_between('dt_marcacao', 'dt_inicio')}, 0), {horizon_days:d})"
    hearings = sources[HEARINGS].filter(
        f"dt_inicio >= {start_of_day(start_date)} AND dt_inicio < {start_of_day(end_date + timedelta(days=1))}"
    )
    return aggregate(
        hearings.join(sources[ROOMS], "id_sala_fisica"),
        ["id_orgao_julgador", "date(dt_inicio) AS dia", f"{notice_days} AS notice"],
        held=f"count_if(cd_status_audiencia = '{codes.HELD}')",
        booked=f"count_if(least(dt_inicio, dt_marcacao) < {start_of_day(cutoff)})",
    )


def _court_days(sources: Sources, start_date: date, end_date: date) -> DataFrame:
    court_dates = sources[COURTS].selectExpr(
        "id_orgao_julgador",
        f"explode(sequence({literal(start_date)}, {literal(end_date)})) AS dia",
    )
    closures = court_closures(sources, range(start_date.year, end_date.year + 1))
    return with_business_days(
        court_dates, "date_sub(dia, 1)", closures, "id_orgao_julgador"
    ).selectExpr(
        "id_orgao_julgador", "dia", f"{business_days_within('1')} = 1 AS is_open"
    )
