"""Successors, booking ranks and rebooking chains for the hearings of a case.

A hearing's *successors* are those of its case that were booked strictly after it started, of any
type or status. A hearing booked after its own start is its own successor. They are counted and
ranked here but never materialized as pairs, which would be quadratic in a collective case.
"""

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import days_between
from docketry.functions.hearing_types import (
    CATEGORY,
    IS_EVALUATED,
    category_of,
    has_type,
)
from docketry.operators.chains import resolve_chains
from docketry.operators.combine import aggregate, skew_join
from docketry.operators.timeline import History, Measure, Probes, look_ahead, look_back
from docketry.period import Period
from docketry.plans import population
from docketry.plans.calendar import due_hearings
from docketry.sources.tables import Sources

# A successor as a sortable struct. Its min is the earliest booking, with ties broken by lowest id.
BOOKING = "struct(dt_marcacao, id_processo_audiencia, id_tipo_audiencia)"

_HEARING_ID = "id_processo_audiencia"
_CASE_ID = "id_processo_trf"
_COUNT = Measure("sum", "1")


def next_bookings(hearings_df: DataFrame) -> DataFrame:
    """Return the successor count and the first successor of each hearing."""
    booking_history = _build_booking_history(
        hearings_df, successor=Measure("min", BOOKING), successors=_COUNT
    )
    return look_ahead(
        Probes(hearings_df, _CASE_ID, "dt_inicio", _HEARING_ID), [booking_history]
    ).selectExpr(
        "id_processo_audiencia",
        "coalesce(successors, 0) AS qtd_subsequentes",
        "successor.id_processo_audiencia AS id_audiencia_proxima",
        "successor.id_tipo_audiencia AS id_tipo_audiencia_proxima",
        "successor.dt_marcacao AS dt_marcacao_proxima",
    )


def booking_ranks(hearings_df: DataFrame) -> DataFrame:
    """Rank the hearings of each case by booking time, and add the previous booking time.

    Ties share a rank. A hearing's successors are those ranked at or after its next hearing, so
    a single ranking orders the successors of all hearings.
    """
    booking_history = _build_booking_history(
        hearings_df, previous=Measure("max", "dt_marcacao"), earlier=_COUNT
    )
    booked_df = hearings_df.filter(
        "id_processo_trf IS NOT NULL AND dt_marcacao IS NOT NULL"
    ).selectExpr("id_processo_audiencia", "id_processo_trf", "dt_marcacao")
    return look_back(
        Probes(booked_df, _CASE_ID, "dt_marcacao", _HEARING_ID), [booking_history]
    ).selectExpr(
        *booked_df.columns,
        "coalesce(earlier, 0) + 1 AS ordem",
        "previous AS dt_marcacao_anterior",
    )


def openings_without_successor(sources: Sources, period: Period) -> DataFrame:
    """Return initial hearings that started no earlier than the last booking in their case."""
    hearings_df = population.select_candidate_hearings(sources, period)
    last_bookings_df = aggregate(
        hearings_df, ["id_processo_trf AS id_processo"], last_booking="max(dt_marcacao)"
    )
    initial_hearings_df = due_hearings(hearings_df, period).filter(
        has_type(*codes.INITIAL_HEARING_TYPES)
    )
    no_successor_df = skew_join(
        initial_hearings_df, last_bookings_df, ["id_processo"]
    ).filter("last_booking IS NULL OR last_booking <= dt_audiencia")
    return population.with_context(no_successor_df, sources)


def rebooking_chains(hearings_df: DataFrame) -> DataFrame:
    """Resolve each held hearing's chain of same-category rebookings to its final hearing.

    An edge requires a strictly later start, so the graph is acyclic.
    """
    booking_with_start = (
        "struct(dt_marcacao, id_processo_audiencia, id_tipo_audiencia, dt_inicio)"
    )
    booking_history = _build_booking_history(
        hearings_df, successor=Measure("min", booking_with_start)
    )
    held_df = population.filter_by_status(hearings_df, codes.HELD).filter(IS_EVALUATED)
    edges_df = (
        look_ahead(population.to_start_time_probes(held_df), [booking_history])
        .filter(f"{CATEGORY} = {category_of('successor.id_tipo_audiencia')}")
        .filter("successor.dt_inicio > dt_audiencia")
        .selectExpr(
            "id_processo_audiencia",
            "id_processo AS id_processo_trf",
            "dt_audiencia",
            "successor.id_processo_audiencia AS id_audiencia_final",
            "successor.dt_inicio AS final_start",
        )
    )
    chains_df = resolve_chains(
        edges_df, "id_processo_audiencia", "id_audiencia_final", ["final_start"]
    )
    return chains_df.selectExpr(
        "id_processo_audiencia",
        "id_processo_trf",
        "id_audiencia_final",
        "int(hops) AS qtd_redesignacoes",
        f"{days_between('dt_audiencia', 'final_start')} AS dias_atraso",
    )


def _build_booking_history(hearings_df: DataFrame, **measures: Measure) -> History:
    return History(hearings_df, _CASE_ID, "dt_marcacao", measures, row_id=_HEARING_ID)
