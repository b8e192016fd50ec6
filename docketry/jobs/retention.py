"""Retention jobs for the fact table and the run log. Each job is atomic and idempotent."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from docketry.functions.expressions import holds, literal
from docketry.jobs.state import (
    CURRENT_VERSION,
    FACT,
    INTEGRITY_METRICS,
    RUN_ARCHIVE,
    RUN_LOG,
    RUN_METRICS,
)
from docketry.monitoring.run_terms import SUCCEEDED
from docketry.operators.combine import aggregate
from docketry.period import months_before
from docketry.session import run_concurrently
from docketry.sources.store import Store

FACT_RETENTION_DAYS = 90
LOG_RETENTION_MONTHS = 6


def prune_facts(
    store: Store,
    now: datetime,
    version: str = CURRENT_VERSION,
    days: int = FACT_RETENTION_DAYS,
) -> DataFrame:
    """Delete facts calculated over ``days`` ago and never-reprocessed facts of other versions.

    Return row counts per version and calculation time: before, deleted for each reason, and after.
    """
    is_expired = f"data_calculo < {literal(now - timedelta(days=days))}"
    is_superseded = holds(
        f"versao_regra != {literal(version)} AND nro_reprocessamento = 1"
    )
    with store.transaction() as txn:
        facts_before = txn.read(FACT)
        txn.delete(FACT, f"{is_expired} OR {is_superseded}")

    group_keys = ["versao_regra", "data_calculo"]
    counts_before = aggregate(
        facts_before,
        group_keys,
        qtd_antes="count(*)",
        qtd_expiradas=f"count_if({is_expired})",
        qtd_substituidas=f"count_if({is_superseded} AND NOT {is_expired})",
    )
    counts_after = aggregate(store.read(FACT), group_keys, remaining="count(*)")
    return counts_before.join(counts_after, group_keys, "left").selectExpr(
        "* EXCEPT (remaining)", "coalesce(remaining, 0) AS qtd_depois"
    )


def expire_runs(
    store: Store, now: datetime, months: int = LOG_RETENTION_MONTHS
) -> None:
    """Move successful runs older than ``months`` to the archive and delete their metrics.

    Runs with any other status are retained indefinitely for incident investigation.
    """
    cutoff = literal(months_before(now, months))
    is_expired = f"{SUCCEEDED} AND dt_execucao < {cutoff}"
    with store.transaction() as txn:
        expired_runs = txn.read(RUN_LOG).filter(is_expired)
        run_concurrently(
            store.spark,
            lambda: txn.append(RUN_ARCHIVE, expired_runs),
            lambda: txn.delete(RUN_LOG, is_expired),
            lambda: txn.delete_matching(
                RUN_METRICS, expired_runs.select("id_execucao")
            ),
            lambda: txn.delete(INTEGRITY_METRICS, f"data_metrica < {cutoff}"),
        )
