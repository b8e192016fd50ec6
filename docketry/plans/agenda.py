"""Hearings that are booked but not yet held, with the columns of the published report."""

from datetime import date

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.expressions import literal
from docketry.operators.combine import aggregate, skew_join, prefilter
from docketry.plans import population
from docketry.sources.schemas import HEARINGS, MOVEMENTS
from docketry.sources.tables import Sources


def scheduled_hearings(sources: Sources, as_of: date) -> DataFrame:
    """Return every booked hearing with the date of its case's latest movement.

    Missing context yields nulls instead of dropping the hearing: its judge, for example,
    is often not known yet.
    """
    booked_df = population.filter_by_status(sources[HEARINGS], codes.BOOKED)
    movements_df = sources[MOVEMENTS].filter("id_processo IS NOT NULL")
    last_movements_df = aggregate(
        prefilter(movements_df, booked_df.select("id_processo"), booked_df.count()),
        ["id_processo"],
        dt_ult_mov="date(max(dt_atualizacao))",
    )
    joined_df = skew_join(booked_df, last_movements_df, ["id_processo"], "left")
    return population.with_optional_context(joined_df, sources).selectExpr(
        "*",
        f"{literal(codes.SCHEDULED)} AS status",
        f"{literal(as_of.isoformat())} AS dta_ref",
    )
