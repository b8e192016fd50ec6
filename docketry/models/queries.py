"""Named queries that train a model on data before a cutoff and score later data."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from docketry.models import duration, postponement, volume
from docketry.period import FULL_HISTORY, Period
from docketry.plans.classification import classify
from docketry.sources.schemas import RUN_LOG
from docketry.sources.tables import open_sources


def postponement_risk_model(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    cutoff: date = date(2024, 10, 1),
    output: str | None = None,
) -> DataFrame:
    """Return the postponement probability and true label of each hearing from ``cutoff`` on.

    The model is saved to the new directory ``output``, which defaults to a scratch path.
    """
    return postponement.predict_postponements(
        classify(open_sources(spark, location), period), cutoff, output
    )


def hearing_volume_forecast(
    spark: SparkSession, location: str, cutoff: date = date(2025, 2, 14), days: int = 28
) -> DataFrame:
    """Forecast hearings held per court and day from ``cutoff`` on, as the expected load volume."""
    return volume.forecast(open_sources(spark, location), cutoff, days)


def run_duration_model(
    spark: SparkSession,
    location: str,
    cutoff: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict each run's duration from ``cutoff`` on, as a baseline for detecting slowdowns."""
    return duration.predict_durations(open_sources(spark, location)[RUN_LOG], cutoff)
