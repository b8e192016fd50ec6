"""Simulate which hearings a series of loads would process or skip, without running the loads.

A load selects the ready hearings dated after the watermark and advances the watermark to the
latest of them. Skipped hearings are dated on or before the existing watermark. After any load, the
watermark is therefore the latest date among *all* hearings ready by then. This running maximum
depends only on the hearings and the calendar, not on the case histories.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from docketry.functions.expressions import literal
from docketry.operators.combine import aggregate
from docketry.period import Period
from docketry.plans import population
from docketry.plans.calendar import closed_windows, due_hearings
from docketry.sources.scratch import write_with_metrics
from docketry.sources.tables import Sources

_HEARING_COLUMNS = [
    "id_processo_audiencia",
    "id_tipo_audiencia",
    "id_orgao_julgador",
    "dt_audiencia",
]
_HEARING_DATE = "date(dt_audiencia)"


def ready_hearings(sources: Sources, period: Period) -> DataFrame:
    """Return the hearings the current rule labels, with the first as-of date each was ``ready``."""
    due = due_hearings(population.select_candidate_hearings(sources, period), period)
    hearings = closed_windows(due, sources, period)
    wait_end = f"date_add(date(dt_fim), {population.CURRENT_WAIT_DAYS})"
    return hearings.selectExpr(
        *_HEARING_COLUMNS,
        "dt_limite_janela",
        f"greatest(date_add(dt_limite_janela, 1), {wait_end}) AS ready",
    )


def with_load_outcome(ready: DataFrame, load_dates: Iterable[date]) -> DataFrame:
    """Add the simulated load outcome to each hearing.

    ``reached`` is the date of the first load whose watermark covers the hearing, and ``loaded``
    is whether that load included it.
    """
    hearings, watermarks = write_with_metrics(
        ready, _build_watermark_aggregates(load_dates)
    )
    when_clauses = " ".join(
        f"WHEN {_HEARING_DATE} <= {literal(watermarks[as_of])} THEN DATE'{as_of}'"
        for as_of in sorted(watermarks)
    )
    with_load_date = hearings.selectExpr("*", f"CASE {when_clauses} END AS reached")
    return with_load_date.selectExpr("*", "reached >= ready AS loaded")


def simulate_nightly_losses(ready: DataFrame, initial_watermark: date) -> DataFrame:
    """Count the loaded and missed hearings per date, assuming a load runs every night.

    The window runs over one row per (ready date, hearing date) pair, so its size is bounded by
    the date range.
    """
    date_pair_counts = aggregate(
        ready, ["ready", f"{_HEARING_DATE} AS day"], hearings="count(*)"
    )
    prior_loads_window = (
        "ORDER BY ready RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    watermark = (
        f"coalesce(max(day) OVER ({prior_loads_window}), {literal(initial_watermark)})"
    )
    return aggregate(
        date_pair_counts.selectExpr("*", f"{watermark} AS watermark"),
        ["ready AS dt_carga"],
        qtd_carregadas="sum(if(day > watermark, hearings, 0))",
        qtd_perdidas="sum(if(day > watermark, 0, hearings))",
        watermark_entrada="max(watermark)",
        watermark_saida="max(greatest(watermark, day))",
    )


def _build_watermark_aggregates(load_dates: Iterable[date]) -> Mapping[str, str]:
    """Build aggregate expressions for the watermark after each load, keyed by load date."""
    return {
        as_of.isoformat(): f"max(if(ready <= {literal(as_of)}, {_HEARING_DATE}, NULL))"
        for as_of in sorted(load_dates)
    }
