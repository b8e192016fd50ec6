"""Load hearing labels into the fact table and the published table.

The incremental load selects hearings dated after the latest published hearing. A hearing whose
window closes later than that of a newer hearing is therefore skipped permanently. This is an
accepted risk: ``repair`` and ``rebuild`` recover such hearings, and ``replay`` counts them.
"""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from docketry import codes
from docketry.functions.expressions import literal
from docketry.jobs import integrity, replay, state
from docketry.jobs.backlog import Backlog
from docketry.jobs.labelling import LEGACY_VERSION, label
from docketry.jobs.run_log import RunAttempt, Run, logged
from docketry.jobs.state import (
    CURRENT_VERSION,
    FACT,
    IS_EFFECTIVE,
    IS_LABELLED,
    PUBLISHED,
)
from docketry.monitoring.indicators import LOST_HEARINGS, VOLUME_GAP
from docketry.monitoring.run_terms import REPAIR_DAYS
from docketry.period import INITIAL_WATERMARK, Period
from docketry.plans.agenda import scheduled_hearings
from docketry.plans.classification import NO_DEADLINE, WINDOW_OPEN
from docketry.plans.rules import DECIDED_BY_DEFAULT
from docketry.session import run_concurrently
from docketry.sources.store import Snapshot, Store, Transaction
from docketry.sources.tables import Sources, open_sources

IS_READY = "retencao IS NULL"

# Per-run count expressions, keyed by run log column name.
LABEL_COUNTS = {
    "qtd_audiencias_processadas": f"count_if({IS_READY})",
    "qtd_classificadas_efetiva": f"count_if({IS_READY} AND {IS_EFFECTIVE})",
    "qtd_classificadas_adiada": f"count_if({IS_READY} AND NOT {IS_EFFECTIVE})",
}
_WARNING_COUNTS = {
    "linhas_lidas": "count(*)",
    "linhas_retidas_janela_aberta": f"count_if(retencao = {literal(WINDOW_OPEN)})",
    "qtd_sem_limite": f"count_if(retencao = {literal(NO_DEADLINE)})",
    "qtd_regra_omissao": f"count_if({IS_READY} AND {DECIDED_BY_DEFAULT})",
    "qtd_orgaos_retidos": (
        "size(collect_set(id_orgao_julgador)) "
        f"- size(collect_set(if({IS_READY}, id_orgao_julgador, NULL)))"
    ),
}

# Extra column updates applied when an upsert matches an existing fact row.
RECALCULATION_UPDATES = {
    "nro_reprocessamento": "old.nro_reprocessamento + 1",
    "data_ult_reprocessamento": "new.data_calculo",
}


def get_published_watermark(snapshot: Snapshot) -> date | None:
    """Return the date of the latest labelled hearing in the published table, or None."""
    if snapshot.is_empty(PUBLISHED):
        return None
    latest_partition = sorted(snapshot.partitions(PUBLISHED))[-1:]
    labelled = snapshot.read(PUBLISHED, latest_partition).filter(IS_LABELLED)
    return labelled.selectExpr("date(max(dt_audiencia))").first()[0]


def load(
    sources: Sources,
    store: Store,
    config: Run,
    legacy_store: Store | None = None,
    backlog: Backlog | None = None,
) -> Row | None:
    """Run the nightly load: label and store hearings after the watermark, log and grade the run.

    If ``legacy_store`` is given for a parallel run, also grade the volume gap between the stores
    and the number of hearings missed so far, which requires a full scan of the hearings. In that
    case, return the ``compare_stores`` row for the committed tables. Loads that share a
    ``backlog`` share a single read of the sources.
    """
    comparison_row = None
    with logged(store, config) as attempt:
        txn = attempt.tables
        _load_incremental(
            get_published_watermark(txn) or INITIAL_WATERMARK,
            sources,
            attempt,
            backlog=backlog,
        )
        if legacy_store:
            comparison = integrity.compare_stores(
                legacy_store.snapshot(), txn, config.version
            )
            if backlog:
                ready = backlog.ready_hearings(config.as_of)
            else:
                ready = replay.ready_hearings(sources, Period(config.as_of))
            facts = state.filter_by_version(txn.read(FACT), config.version)
            missed = ready.join(facts, FACT.key[0], "left_anti")
            comparison_row, missed_count = run_concurrently(
                store.spark, comparison.first, missed.count
            )
            attempt.figures[VOLUME_GAP.name] = comparison_row.delta_qtd
            attempt.figures[LOST_HEARINGS.name] = missed_count
    return comparison_row


def backfill(
    sources: Sources,
    store: Store,
    load_dates: Iterable[date],
    backlog: Backlog | None = None,
) -> Store:
    """Run the nightly load for each as-of date in sequence and return the store."""
    for as_of in load_dates:
        load(sources, store, Run(as_of), backlog=backlog)
    return store


def get_or_load_snapshot(
    spark: SparkSession,
    location: str,
    store_path: str | None,
    load_dates: Iterable[date],
) -> Snapshot:
    """Return a snapshot of the store at ``store_path``, or backfill a scratch store if unset."""
    if store_path:
        return Store.existing(spark, store_path).snapshot()
    return backfill(open_sources(spark, location), Store(spark), load_dates).snapshot()


def upsert_facts(
    sources: Sources, store: Store, period: Period, version: str = CURRENT_VERSION
) -> None:
    """Upsert a period's facts without publishing, advancing the watermark or logging a run."""
    with store.transaction() as txn:
        txn.upsert(FACT, label(sources, period, version), RECALCULATION_UPDATES)


def repair(
    sources: Sources, store: Store, config: Run, days: int = REPAIR_DAYS
) -> None:
    """Load from ``days`` before the watermark to fill gaps and recompute labels."""
    with logged(store, replace(config, origin=codes.REPAIR_ORIGIN)) as attempt:
        current_watermark = get_published_watermark(attempt.tables)
        watermark = (
            current_watermark - timedelta(days=days)
            if current_watermark
            else INITIAL_WATERMARK
        )
        attempt.figures["reprocessa_apos_dias"] = days
        _load_incremental(watermark, sources, attempt)


def backfill_version(sources: Sources, store: Store, config: Run) -> None:
    """Backfill the full fact history for ``config.version``, as a fallback or a trial.

    Other versions, the published table and therefore the watermark are unchanged.
    """
    with logged(store, config) as attempt:
        _load_incremental(INITIAL_WATERMARK, sources, attempt, publish=False)


def rebuild(
    sources: Sources, store: Store, config: Run, backlog: Backlog | None = None
) -> DataFrame:
    """Clear the tables, reload the full history in one commit and return the validation result."""
    with logged(store, replace(config, origin=codes.REBUILD_ORIGIN)) as attempt:
        for table in (FACT, state.RUN_LOG, state.INTEGRITY_METRICS, state.RUN_METRICS):
            attempt.tables.clear(table)
        attempt.tables.delete(PUBLISHED, IS_LABELLED)
        _load_incremental(INITIAL_WATERMARK, sources, attempt, backlog=backlog)
    snapshot = store.snapshot()
    return integrity.validate(snapshot, snapshot, config.version)


def publish_legacy(
    sources: Sources,
    store: Store,
    as_of: date,
    agenda: bool = False,
    backlog: Backlog | None = None,
) -> None:
    """Publish legacy labels after the watermark without writing to the fact table or run log.

    Existing labels are preserved. If ``agenda`` is set, also replace the scheduled hearings in
    the same commit (see ``publish_agenda``).
    """
    with store.transaction() as txn:
        period = Period(as_of, get_published_watermark(txn) or INITIAL_WATERMARK)
        _publish_unlabelled(
            txn, label(sources, period, LEGACY_VERSION, backlog=backlog)
        )
        if agenda:
            _replace_agenda(txn, sources, as_of)


def publish_agenda(sources: Sources, store: Store, as_of: date) -> None:
    """Replace the published agenda with the currently scheduled, unlabelled hearings."""
    with store.transaction() as txn:
        _replace_agenda(txn, sources, as_of)


def upsert_labels(
    labelled: DataFrame,
    attempt: RunAttempt,
    publish: bool,
    on_match: Mapping[str, str] = RECALCULATION_UPDATES,
) -> DataFrame:
    """Upsert and return the ready rows from ``label``, recording run metrics on ``attempt``."""
    txn = attempt.tables
    with_run_id = labelled.withColumn("id_execucao", lit(attempt.id))
    (staged, counts), fact_count_before = run_concurrently(
        txn.spark,
        lambda: txn.stage(with_run_id, **LABEL_COUNTS, **_WARNING_COUNTS),
        lambda: txn.count(FACT),
    )
    batch = staged.filter(IS_READY)
    batch_size = counts["qtd_audiencias_processadas"]
    default_rate_exceeded = (
        100 * counts["qtd_regra_omissao"]
        > attempt.run.default_rule_percent * batch_size
    )

    def update_fact() -> int:
        if batch_size:
            txn.upsert(FACT, batch, on_match, staged=True)
        return txn.count(FACT)

    def update_published() -> date | None:
        if batch_size and publish:
            txn.upsert(PUBLISHED, batch, staged=True)
        return get_published_watermark(txn)

    fact_count_after, watermark = run_concurrently(
        txn.spark, update_fact, update_published
    )
    attempt.figures.update(
        counts,
        fl_alerta=counts["qtd_sem_limite"] > 0 or default_rate_exceeded,
        qtd_audiencias_antes=fact_count_before,
        qtd_audiencias_depois=fact_count_after,
        watermark_saida_dt_audiencia=watermark,
    )
    return batch


def _load_incremental(
    watermark: date,
    sources: Sources,
    attempt: RunAttempt,
    publish: bool = True,
    backlog: Backlog | None = None,
) -> None:
    attempt.figures["watermark_entrada_dt_audiencia"] = watermark
    period = Period(attempt.run.as_of, watermark)
    labelled = label(
        sources, period, attempt.run.version, held_back=True, backlog=backlog
    )
    upsert_labels(labelled, attempt, publish)


def _replace_agenda(txn: Transaction, sources: Sources, as_of: date) -> None:
    txn.delete(PUBLISHED, f"NOT {IS_LABELLED}")
    _publish_unlabelled(txn, scheduled_hearings(sources, as_of))


def _publish_unlabelled(txn: Transaction, df: DataFrame) -> None:
    update_exprs = {
        name: f"if(old.{IS_LABELLED}, old.{name}, new.{name})"
        for name in PUBLISHED.columns
    }
    txn.upsert(PUBLISHED, df, on_match=update_exprs)
