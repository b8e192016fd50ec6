"""Named queries that run a stream over all available data and return its target table.

A later call with the same ``output`` store resumes the stream and processes only new rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs.run_log import Run
from docketry.jobs.state import FACT
from docketry.period import DEFAULT_AS_OF, FULL_HISTORY, Period
from docketry.sources.schemas import DISPATCHES, HEARINGS, MOVEMENTS, RUN_LOG
from docketry.sources.store import Store
from docketry.sources.tables import open_sources
from docketry.streaming import diligences, docket, labels, regressions
from docketry.streaming.runner import read_table_stream


def stream_fact_load(
    spark: SparkSession,
    location: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Update the fact table from a hearing stream, including rows a date watermark would skip."""
    sources = open_sources(spark, location)
    store = Store(spark, output)
    hearings_df = read_table_stream(location, HEARINGS, store)
    labels.start_fact_load(hearings_df, sources, store, Run(as_of)).awaitTermination()
    return store.read(FACT).selectExpr(
        *FACT.key,
        "classificacao",
        "regra_aplicada",
        "hash_condicoes_sinal",
        "nro_reprocessamento"
    )


def stream_legacy_labels(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    output: str | None = None,
) -> DataFrame:
    """Mark legacy labels as effective when their outcomes arrive in the docket, however late."""
    sources = open_sources(spark, location)
    store = Store(spark, output)
    movements_df = read_table_stream(location, MOVEMENTS, store)
    labels.start_legacy_labels(movements_df, sources, store, period).awaitTermination()
    return store.read(labels.LEGACY_LABELS).drop("id_processo", "dt_audiencia")


def stream_case_signal_state(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Track each case's latest movement, ruling and incompetence decision from the docket stream."""
    store = Store(spark, output)
    docket.start_case_state(
        read_table_stream(location, MOVEMENTS, store), store
    ).awaitTermination()
    return store.read(docket.CASE_STATE)


def stream_daily_court_activity(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts of docket entries per court, deduplicating redelivered rows."""
    sources = open_sources(spark, location)
    store = Store(spark, output)
    movements_df = read_table_stream(location, MOVEMENTS, store)
    docket.start_court_activity(movements_df, sources, store).awaitTermination()
    return store.read(docket.COURT_ACTIVITY)


def stream_hearing_diligence_join(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    output: str | None = None,
) -> DataFrame:
    """Join the hearing and dispatch streams to find the first diligence in each window."""
    sources = open_sources(spark, location)
    store = Store(spark, output)
    streams = [
        read_table_stream(location, table, store) for table in (HEARINGS, DISPATCHES)
    ]
    diligences.start_diligence_join(*streams, sources, store, period).awaitTermination()
    return store.read(diligences.FIRST_DILIGENCES)


def stream_run_regressions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Update the regression alert for each installation and rule version as runs are logged."""
    store = Store(spark, output)
    run_log_df = read_table_stream(location, RUN_LOG, store)
    regressions.start_regression_monitor(run_log_df, store).awaitTermination()
    return store.read(regressions.CURRENT_ALERTS).drop("ultimas")
