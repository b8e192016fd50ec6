"""Named queries that run the load jobs end to end and return the resulting state.

Each query starts from the source tables and an empty store (in scratch space by default) and
first replays earlier loads if its job requires them. Use these to backfill a new installation or
to test a procedure. To run a single job on an existing store, use ``docketry.jobs.loads``.

Audit queries also accept an existing ``store``, in which case they run no loads and are read-only.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry import codes
from docketry.functions.expressions import literal
from docketry.jobs import integrity, loads, replay, retention, source_changes
from docketry.jobs.backlog import Backlog
from docketry.jobs.labelling import LEGACY_VERSION, ROLLBACK_VERSION, label
from docketry.jobs.parallel_run import ParallelRun
from docketry.jobs.run_log import Run
from docketry.jobs.state import (
    CURRENT_VERSION,
    FACT,
    PUBLISHED,
    RUN_LOG,
    RUN_METRICS,
    STORE_AUDITS,
)
from docketry.monitoring.indicators import DURATION
from docketry.monitoring.run_terms import REPAIR_DAYS
from docketry.operators.constraints import Table
from docketry.period import (
    DEFAULT_AS_OF,
    DEFAULT_LOAD_DATES,
    LATER_AS_OF,
    FULL_HISTORY,
    Period,
    utc_midnight,
)
from docketry.plans.rules import AUDIT_FLAGS
from docketry.session import run_concurrently
from docketry.sources.store import Snapshot, Store
from docketry.sources.tables import open_sources

_logger = logging.getLogger(__name__)

_LOAD_DATES_WITH_RERUN = (*DEFAULT_LOAD_DATES, DEFAULT_AS_OF)


def classification_fact(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    output: str | None = None,
) -> DataFrame:
    """Load the fact table with each hearing's label, applied rule, audit flags and their hash."""
    store = Store(spark, output)
    loads.upsert_facts(open_sources(spark, location), store, period)
    return store.read(FACT).drop(
        "data_ult_reprocessamento", "id_orgao_julgador", "dt_audiencia", "id_execucao"
    )


def monitored_load(
    spark: SparkSession,
    location: str,
    load_dates: Sequence[date] = _LOAD_DATES_WITH_RERUN,
    output: str | None = None,
) -> DataFrame:
    """Run the nightly load for each date in sequence and return the run log.

    By default the last date is repeated to show that a rerun processes no rows.
    """
    store = loads.backfill(
        open_sources(spark, location), Store(spark, output), load_dates
    )
    return store.read(RUN_LOG).selectExpr(
        "nro_execucao",
        "id_execucao",
        "status",
        *loads.LABEL_COUNTS,
        "date(watermark_entrada_dt_audiencia) AS watermark_entrada",
        "date(watermark_saida_dt_audiencia) AS watermark_saida",
        "qtd_audiencias_antes",
        "qtd_audiencias_depois",
    )


def load_warnings(
    spark: SparkSession,
    location: str,
    load_dates: Sequence[date] = _LOAD_DATES_WITH_RERUN,
    default_rule_percent: float = Run.default_rule_percent,
    output: str | None = None,
) -> DataFrame:
    """Run the loads and return each run's held-back counts, default-rule count and warning flag."""
    sources = open_sources(spark, location)
    store = Store.new(spark, output)
    for as_of in load_dates:
        loads.load(
            sources, store, Run(as_of, default_rule_percent=default_rule_percent)
        )
    return store.read(RUN_LOG).selectExpr(
        "nro_execucao",
        "linhas_lidas",
        "qtd_audiencias_processadas AS linhas_gravadas",
        "linhas_retidas_janela_aberta",
        "qtd_sem_limite",
        "qtd_regra_omissao",
        "qtd_orgaos_retidos",
        "fl_alerta",
    )


def parallel_run_audit(
    spark: SparkSession,
    location: str,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES,
    output: str | None = None,
) -> DataFrame:
    """Run the legacy and new loads side by side and audit the two stores after each date."""
    audit_store = _backfill_parallel_run(spark, location, load_dates, output).audits
    return audit_store.read(STORE_AUDITS).drop("versao_regra")


def load_metrics(
    spark: SparkSession,
    location: str,
    load_dates: Sequence[date] = _LOAD_DATES_WITH_RERUN,
    output: str | None = None,
) -> DataFrame:
    """Return the graded metrics of a parallel run: rate, drop, volume gap and missed hearings."""
    snapshot = _backfill_parallel_run(
        spark, location, load_dates, output
    ).current.snapshot()
    metrics = snapshot.read(RUN_METRICS).filter(
        f"tipo_metrica != {literal(DURATION.name)}"
    )
    runs = snapshot.read(RUN_LOG).select("id_execucao", "nro_execucao")
    return runs.join(metrics, "id_execucao").drop("id_execucao")


def reprocess_recent(
    spark: SparkSession,
    location: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = REPAIR_DAYS,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES[:1],
    output: str | None = None,
) -> DataFrame:
    """Backfill, reclassify starting ``days`` before the watermark and return the fact table."""
    sources = open_sources(spark, location)
    store = loads.backfill(sources, Store.new(spark, output), load_dates)
    loads.repair(sources, store, Run(as_of), days)
    return store.read(FACT).selectExpr(
        *FACT.key,
        "classificacao",
        "regra_aplicada",
        "hash_condicoes_sinal",
        "data_calculo",
        "nro_reprocessamento",
        "data_ult_reprocessamento",
    )


def apply_source_changes(
    spark: SparkSession,
    location: str,
    as_of: date = LATER_AS_OF,
    first_as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Load the first extract, synchronise with the later one and return the action per hearing."""
    sources = open_sources(spark, location)
    store = loads.backfill(sources, Store.new(spark, output), [first_as_of])
    actions = source_changes.synchronise(sources.later_extract(), store, Run(as_of))
    return actions.join(store.read(FACT), list(FACT.key), "left").select(
        "id_processo_audiencia",
        "acao",
        "classificacao_antes",
        "id_tipo_audiencia",
        "classificacao",
        "regra_aplicada",
        "hash_condicoes_sinal",
        "data_calculo",
        "nro_reprocessamento",
    )


def publish_agenda(
    spark: SparkSession,
    location: str,
    as_of: date = LATER_AS_OF,
    first_as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish labels and the agenda from both extracts in order and return the published table."""
    sources = open_sources(spark, location)
    store = Store.new(spark, output)
    loads.publish_legacy(sources, store, first_as_of, agenda=True)
    loads.publish_legacy(sources.later_extract(), store, as_of, agenda=True)
    return store.read(PUBLISHED).drop("id_tipo_audiencia")


def rollback_rule_version(
    spark: SparkSession,
    location: str,
    as_of: date = DEFAULT_AS_OF,
    version: str = ROLLBACK_VERSION,
    output: str | None = None,
) -> DataFrame:
    """Load a fallback rule version alongside the current one and return the facts for both."""
    sources = open_sources(spark, location)
    store = Store.new(spark, output)
    loads.upsert_facts(sources, store, Period(as_of))
    loads.backfill_version(sources, store, Run(as_of, version, codes.ROLLBACK_ORIGIN))
    return store.read(FACT).selectExpr(
        *FACT.key,
        "id_tipo_audiencia",
        "classificacao",
        f"{' + '.join(f'int({flag})' for flag in AUDIT_FLAGS)} AS qtd_flags",
        "hash_condicoes_sinal",
        "nro_reprocessamento",
    )


def full_rebuild(
    spark: SparkSession,
    location: str,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES,
    output: str | None = None,
) -> DataFrame:
    """Backfill, reload the full history and summarise recovered or changed hearings by month."""
    sources = open_sources(spark, location)
    backlog = Backlog(sources, load_dates)
    store = loads.backfill(sources, Store.new(spark, output), load_dates, backlog)
    facts_before = store.read(FACT)
    for result in loads.rebuild(sources, store, Run(load_dates[-1]), backlog).collect():
        _logger.info(
            "After the rebuild, scope %s: %s", result.escopo, result.status_alerta
        )
    return integrity.summarize_rebuild_changes(facts_before, store.read(FACT))


def validate_integrity(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    version: str = CURRENT_VERSION,
    store: str | None = None,
    legacy_store: str | None = None,
) -> DataFrame:
    """Validate a version's facts in ``store`` against the published table in ``legacy_store``.

    If either store is omitted, its table is computed for the period and written to scratch space.
    """

    def get_or_build_snapshot(
        path: str | None, table: Table, rule_version: str
    ) -> Snapshot:
        if path:
            return Store.existing(spark, path).snapshot()
        scratch_store = Store(spark)
        with scratch_store.transaction() as txn:
            txn.upsert(
                table, label(open_sources(spark, location), period, rule_version)
            )
        return scratch_store.snapshot()

    legacy, current = run_concurrently(
        spark,
        lambda: get_or_build_snapshot(legacy_store, PUBLISHED, LEGACY_VERSION),
        lambda: get_or_build_snapshot(store, FACT, version),
    )
    return integrity.validate(legacy, current, version)


def prune_fact(
    spark: SparkSession,
    location: str,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES,
    output: str | None = None,
) -> DataFrame:
    """Backfill, load the rollback version, apply fact retention and return the deletion counts."""
    sources = open_sources(spark, location)
    as_of = load_dates[-1]
    store = loads.backfill(sources, Store.new(spark, output), load_dates)
    loads.backfill_version(
        sources, store, Run(as_of, ROLLBACK_VERSION, codes.ROLLBACK_ORIGIN)
    )
    return retention.prune_facts(store, utc_midnight(as_of))


def run_counts(
    spark: SparkSession,
    location: str,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES,
    store: str | None = None,
) -> DataFrame:
    """Reconcile each load's logged row count with the stored facts that have its run ID."""
    return integrity.reconcile_run_counts(
        loads.get_or_load_snapshot(spark, location, store, load_dates)
    )


def constraint_audit(
    spark: SparkSession,
    location: str,
    load_dates: Sequence[date] = (DEFAULT_AS_OF,),
    store: str | None = None,
) -> DataFrame:
    """Count a store's missing files and its primary key, check and foreign key violations."""
    snapshot = loads.get_or_load_snapshot(spark, location, store, load_dates)
    return integrity.count_constraint_violations(snapshot)


def missed_hearings(
    spark: SparkSession, location: str, load_dates: Sequence[date] = DEFAULT_LOAD_DATES
) -> DataFrame:
    """Return the hearings that incremental loads on these dates would skip permanently."""
    ready = replay.ready_hearings(
        open_sources(spark, location), Period(max(load_dates))
    )
    missed = replay.with_load_outcome(ready, load_dates).filter("NOT loaded")
    return missed.selectExpr(
        "id_processo_audiencia",
        "id_orgao_julgador",
        "dt_audiencia",
        "dt_limite_janela",
        "reached AS dt_perda",
    )


def nightly_watermark_loss(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Count, per date, the hearings that a nightly job would load and would skip permanently."""
    ready = replay.ready_hearings(open_sources(spark, location), period)
    return replay.simulate_nightly_losses(ready, period.watermark)


def _backfill_parallel_run(
    spark: SparkSession, location: str, load_dates: Sequence[date], output: str | None
) -> ParallelRun:
    base_path = Store.new(spark, output).path
    stores = (
        Store(spark, f"{base_path}/{name}") for name in ("legacy", "current", "audits")
    )
    return ParallelRun(*stores).backfill(open_sources(spark, location), load_dates)
