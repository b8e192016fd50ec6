"""Named queries on the run log.

Queries read the consolidated logs at ``location``, or a store's own log if given a ``store`` path.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs import run_log
from docketry.jobs.state import INTEGRITY_METRICS, RUN_LOG, RUN_METRICS
from docketry.monitoring import alerts, run_audit, run_history
from docketry.period import DEFAULT_NOW
from docketry.sources.store import Store
from docketry.sources.tables import open_sources


def latest_runs(
    spark: SparkSession,
    location: str,
    limit: int = run_history.DEFAULT_RUN_LIMIT,
    store: str | None = None,
) -> DataFrame:
    """Return each installation's latest runs, with effective rate and stored row count delta."""
    return run_history.get_latest_runs(_read_run_log(spark, location, store), limit)


def latest_run_by_status(
    spark: SparkSession, location: str, store: str | None = None
) -> DataFrame:
    """Return each installation's latest successful run per rule version and its latest failure."""
    return run_history.get_latest_runs_by_status(_read_run_log(spark, location, store))


def watermark_history(
    spark: SparkSession, location: str, limit: int = 20, store: str | None = None
) -> DataFrame:
    """Return watermark changes for the latest runs, flagging jumps that suggest data loss."""
    return run_history.compute_watermark_changes(
        _read_run_log(spark, location, store), limit
    )


def daily_effective_rate(
    spark: SparkSession, location: str, days: int = 90, store: str | None = None
) -> DataFrame:
    """Return successful runs' daily mean effective rate for each installation's latest dates."""
    return run_history.compute_daily_rates(_read_run_log(spark, location, store), days)


def volume_deviation(
    spark: SparkSession, location: str, runs: int = 7, store: str | None = None
) -> DataFrame:
    """Compare each successful run's volume with the trailing average of previous ones."""
    return run_history.compute_volume_changes(
        _read_run_log(spark, location, store), runs
    )


def run_regression(
    spark: SparkSession, location: str, store: str | None = None
) -> DataFrame:
    """Alert if the effective rate fell between an installation's two latest successful runs."""
    return alerts.detect_latest_regressions(_read_run_log(spark, location, store))


def active_alerts(
    spark: SparkSession,
    location: str,
    now: datetime = DEFAULT_NOW,
    store: str | None = None,
) -> DataFrame:
    """Return the active alerts for each installation.

    Covers an inactive scheduler, consecutive failures, a slow latest run and suspected data loss.
    """
    return alerts.current_alerts(_read_run_log(spark, location, store), now)


def alert_timeline(
    spark: SparkSession,
    location: str,
    now: datetime = DEFAULT_NOW,
    store: str | None = None,
) -> DataFrame:
    """Return the full alert history.

    Covers failed or slow runs, rate drops, suspected data loss and days without runs.
    """
    return alerts.raised_alerts(_read_run_log(spark, location, store), now)


def kpi_status(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Grade every run on rate, rate drop and duration, and save the results to the store."""
    store = Store(spark, output)
    run_log.refresh_run_metrics(store, _read_run_log(spark, location))
    return store.read(RUN_METRICS).select(
        *RUN_METRICS.key, "valor_numerico", "nivel", "alerta"
    )


def update_integrity_metrics(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored integrity metrics: rate, rate change and alert per successful run."""
    store = Store(spark, output)
    run_log.refresh_integrity_metrics(store, _read_run_log(spark, location))
    return store.read(INTEGRITY_METRICS)


def run_log_violations(
    spark: SparkSession, location: str, store: str | None = None
) -> DataFrame:
    """Return runs with an unknown status or origin, or with inconsistent counts.

    Raises ``ConstraintError`` if run IDs are duplicated or a required column contains nulls.
    """
    log_df = _read_run_log(spark, location, store)
    run_audit.validate_run_log(log_df)
    return run_audit.find_check_violations(log_df)


def audit_hash_chain(
    spark: SparkSession, location: str, store: str | None = None
) -> DataFrame:
    """Return runs that were modified after hashing or whose predecessor was deleted."""
    return run_audit.find_hash_chain_breaks(_read_run_log(spark, location, store))


def recovery_time(
    spark: SparkSession, location: str, store: str | None = None
) -> DataFrame:
    """Summarize the time from a failed run to its successful retry for each installation."""
    return run_audit.summarize_recoveries(_read_run_log(spark, location, store))


def rerun_lineage(
    spark: SparkSession, location: str, store: str | None = None
) -> DataFrame:
    """Trace each retry back through earlier retries to the original run."""
    return run_audit.find_retry_origins(_read_run_log(spark, location, store))


def _read_run_log(
    spark: SparkSession, location: str, store_path: str | None = None
) -> DataFrame:
    if store_path:
        return Store.existing(spark, store_path).read(RUN_LOG)
    return open_sources(spark, location)[RUN_LOG.name]
