"""Run logging. A run's data changes, log row and metrics are committed atomically."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from docketry import codes
from docketry.functions.expressions import literal
from docketry.jobs.state import (
    CHECKED_RUN_LOG,
    CURRENT_VERSION,
    INTEGRITY_METRICS,
    RUN_LOG,
    RUN_METRICS,
    TABLES,
    filter_by_version,
)
from docketry.monitoring import alerts, indicators
from docketry.monitoring.run_terms import (
    OLDEST_FIRST,
    PREVIOUS_COUNTS,
    RUN_HASH,
    SUCCEEDED,
)
from docketry.operators.combine import aggregate, union_all
from docketry.operators.constraints import find_orphans, require_no_violations
from docketry.period import DEFAULT_AS_OF, utc_midnight
from docketry.session import run_concurrently
from docketry.sources.store import StreamProgress, Store, Transaction


def _new_id() -> str:
    return str(uuid.uuid4())


@dataclass(frozen=True)
class Run:
    """Parameters and audit metadata for a run. ``user`` defaults to the Spark session's user.

    The run warns if more than ``default_rule_percent`` of its labels come from the default rule.
    """

    as_of: date = DEFAULT_AS_OF
    version: str = CURRENT_VERSION
    origin: str = codes.REGULAR_ORIGIN
    user: str | None = None
    installation: str = "local"
    default_rule_percent: float = 25

    def __post_init__(self) -> None:
        if self.origin not in codes.RUN_ORIGINS:
            raise ValueError(
                f"unknown origin {self.origin!r}; choose from {codes.RUN_ORIGINS}"
            )


@dataclass
class RunAttempt:
    """An active run with its transaction (``tables``) and metrics to log and grade (``figures``)."""

    run: Run
    tables: Transaction
    id: str = field(default_factory=_new_id)
    figures: dict[str, Any] = field(default_factory=dict)


@contextmanager
def logged(
    store: Store, run: Run, progress: StreamProgress | None = None
) -> Iterator[RunAttempt]:
    """Run the block in a single transaction and record it in the run log.

    On failure, roll back its changes and any stream ``progress``, log only the failure and
    re-raise the error. The next run of the same version is logged as its retry.
    """
    start_time = time.monotonic()
    try:
        with store.transaction(progress) as txn:
            for table in TABLES:
                txn.create(table)
            attempt = RunAttempt(run, txn)
            yield attempt
            outcome = {
                "id_execucao": attempt.id,
                "status": codes.SUCCESS,
                **attempt.figures,
            }
            _record_success(
                txn, run, _build_log_entry(store.spark, run, start_time) | outcome
            )
    except Exception as error:
        outcome = {
            "status": codes.FAILURE,
            "mensagem_erro": f"{type(error).__name__}: {error}",
        }
        with store.transaction() as txn:
            entry = _build_log_entry(store.spark, run, start_time) | outcome
            txn.append(CHECKED_RUN_LOG, _build_log_row(entry, txn.read(RUN_LOG)))
        raise


def refresh_integrity_metrics(store: Store, log: DataFrame) -> None:
    """Idempotently upsert the integrity metrics of every successful run in ``log``."""
    with store.transaction() as txn:
        txn.upsert(INTEGRITY_METRICS, alerts.integrity_metrics(log))


def refresh_run_metrics(store: Store, log: DataFrame) -> None:
    """Upsert the KPI grades of every run in ``log``, aborting if any metric row is orphaned."""
    with store.transaction() as txn:
        txn.upsert(RUN_METRICS, alerts.kpi_grades(log))
        orphans = find_orphans(txn.read(RUN_METRICS), log, "id_execucao")
        require_no_violations(orphans, f"{RUN_METRICS.name}: rows without a logged run")


def _build_log_entry(
    spark: SparkSession, run: Run, start_time: float
) -> dict[str, Any]:
    """Build the log fields common to all runs, using the current time as the end time."""
    return {
        "id_execucao": _new_id(),
        "fonte": run.installation,
        "versao_regra": run.version,
        "origem_execucao": run.origin,
        "usuario": run.user or spark.sparkContext.sparkUser(),
        "sessao_id": spark.sparkContext.applicationId,
        "dt_execucao": datetime.now(UTC),
        "duracao_ms": round((time.monotonic() - start_time) * 1000),
    }


def _record_success(txn: Transaction, run: Run, entry: dict[str, Any]) -> None:
    log = txn.read(RUN_LOG)
    prior_runs = filter_by_version(
        log.filter(log["fonte"] == entry["fonte"]), entry["versao_regra"]
    )
    run_history = union_all(
        [prior_runs, _with_literals(txn.spark.range(0, 1, numPartitions=1), entry)]
    )
    run_concurrently(
        txn.spark,
        lambda: txn.append(CHECKED_RUN_LOG, _build_log_row(entry, log)),
        lambda: txn.upsert(
            INTEGRITY_METRICS, alerts.latest_integrity_metrics(run_history)
        ),
        lambda: txn.append(RUN_METRICS, _grade_run_metrics(entry, log, run.as_of)),
    )


def _grade_run_metrics(entry: dict[str, Any], log: DataFrame, as_of: date) -> DataFrame:
    """Grade a run's indicators, including any measured on the stored tables."""
    successful_runs = log.filter(log["fonte"] == entry["fonte"]).filter(SUCCEEDED)
    latest_counts = {
        name: f"max_by({c}, struct({OLDEST_FIRST}))"
        for name, c in PREVIOUS_COUNTS.items()
    }
    current_run = _with_literals(aggregate(successful_runs, [], **latest_counts), entry)
    measured = [
        indicator for indicator in indicators.MEASURED if indicator.name in entry
    ]
    return indicators.grade(
        current_run, [*indicators.LOGGED, *measured], literal(utc_midnight(as_of))
    )


def _build_log_row(entry: dict[str, Any], log: DataFrame) -> DataFrame:
    """Build a log row with a sequence number and chained hash, using only the stored log as state.

    If the previous run failed and has the same rule version, link this run to it as a retry.
    """
    run_struct = (
        "struct(nro_execucao, dt_execucao, id_execucao, versao_regra, status, hash_log)"
    )
    last_run = log.filter(log["fonte"] == entry["fonte"]).selectExpr(
        f"max({run_struct}) AS last"
    )
    is_retry = f"last.status = '{codes.FAILURE}' AND last.versao_regra = versao_regra"
    log_row = _with_literals(last_run, entry).selectExpr(
        "*",
        "coalesce(last.nro_execucao, 0) + 1 AS nro_execucao",
        "last.hash_log AS hash_anterior",
        f"if({is_retry}, last.id_execucao, NULL) AS id_execucao_reprocessada",
    )
    return RUN_LOG.conform(log_row).withColumn("hash_log", expr(RUN_HASH))


def _with_literals(df: DataFrame, values: dict[str, Any]) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in values.items()})
