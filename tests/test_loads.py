"""Tests for the load jobs across multiple runs.

Two hearings are held on Monday 4 March 2024. A municipal holiday at the second court extends its
window by a day, so a load on the 8th picks up only the first hearing and advances the watermark,
causing later incremental loads to skip the second. A third hearing is held a week later.
"""

import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from docketry.dashboards import queries as dashboards
from docketry.dashboards.views import register_views
from docketry.jobs import (
    integrity,
    loads,
    queries,
    replay,
    retention,
    run_log,
    state,
    type_mapping,
)
from docketry.jobs.run_log import Run
from docketry.jobs.source_changes import synchronise
from docketry.jobs.state import FACT, INTEGRITY_METRICS, PUBLISHED, RUN_LOG, RUN_METRICS
from docketry.monitoring import run_audit
from docketry.operators.constraints import ConstraintError
from docketry.period import Period
from docketry.sources import schemas
from docketry.sources.store import Store, Transaction
from docketry.sources.tables import open_sources
from tests.court import Court
from tests.support import collect_sorted_rows

FRIDAY, LATER = date(2024, 3, 8), date(2024, 4, 1)
ON_TIME = 101
PASSED_OVER = 102
NEXT_WEEK = 103
STILL_BOOKED = 104


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    court = Court()
    court.closure((5, 3, None), id_municipio=20)
    case_with_exam = court.case()
    court.held(case_with_exam, 6, "2024-03-04 10:00", id_processo_audiencia=ON_TIME)
    court.held(
        court.case(), 8, "2024-03-04 10:00", room=2, id_processo_audiencia=PASSED_OVER
    )
    court.held(court.case(), 3, "2024-03-11 10:00", id_processo_audiencia=NEXT_WEEK)
    court.exam(case_with_exam, "2024-03-05 09:00", due="2024-03-20")
    court.booked(case_with_exam, 10, "2024-03-05 09:00")
    court.rows[schemas.HEARINGS][-1]["id_processo_audiencia"] = STILL_BOOKED
    return court.write(tmp_path_factory.mktemp("loads"))


@pytest.fixture(scope="module")
def sources(spark, location):
    return open_sources(spark, location)


@pytest.fixture(scope="module")
def after_two_loads(spark, sources, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("loaded")))
    loads.publish_agenda(sources, store, FRIDAY)
    loads.load(sources, store, Run(FRIDAY, origin="CRON", user="o'brien ${env:HOME}"))
    loads.load(sources, store, Run(LATER))
    return store


@pytest.fixture(scope="module")
def legacy(spark, sources, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("legacy")))
    for as_of in (FRIDAY, LATER):
        loads.publish_legacy(sources, store, as_of)
    return store


@pytest.fixture
def loaded(after_two_loads, store):
    """Return a copy of the loaded store that a test can safely modify."""
    shutil.copytree(after_two_loads.path, store.path)
    return store


def test_loads_respect_watermark_and_ignore_scheduled_hearings(after_two_loads):
    published_df = after_two_loads.read(PUBLISHED)
    assert collect_sorted_rows(
        published_df, "id_processo_audiencia", "status", "dta_ref"
    ) == [
        (ON_TIME, "Efetiva", "2024-03-08"),
        (NEXT_WEEK, "Adiada", "2024-04-01"),
        (STILL_BOOKED, "Programada", "2024-03-08"),
    ]


def test_each_load_writes_hash_chained_log_entry_and_integrity_metrics(after_two_loads):
    log_df = after_two_loads.read(RUN_LOG)
    first_run = log_df.filter("nro_execucao = 1").first()
    assert (first_run.usuario, first_run.origem_execucao) == (
        "o'brien ${env:HOME}",
        "CRON",
    )
    assert first_run.duracao_ms > 0
    assert log_df.count() == 2
    assert run_audit.find_hash_chain_breaks(log_df).count() == 0
    metrics_df = after_two_loads.read(INTEGRITY_METRICS)
    metric_cols = (
        "pct_classificadas_efetiva",
        "pct_regressao_vs_anterior",
        "status_alerta",
    )
    assert collect_sorted_rows(metrics_df, *metric_cols) == [
        (0.0, -100.0, "ALERTA: Regressão > 5%"),
        (100.0, None, "OK"),
    ]


def test_each_load_records_warnings_and_run_metrics(after_two_loads):
    log_df = after_two_loads.read(RUN_LOG)
    assert collect_sorted_rows(log_df, "nro_execucao", *state.RUN_WARNINGS) == [
        (1, 2, 1, 0, 0, 1, False),
        (2, 1, 0, 0, 1, 0, True),
    ]
    metrics_df = after_two_loads.read(RUN_METRICS).join(
        log_df.filter("nro_execucao = 2"), "id_execucao"
    )
    assert collect_sorted_rows(
        metrics_df, "tipo_metrica", "nivel", "limiar_alerta", "recomendacao != ''"
    ) == [
        ("duracao_min", "VERDE", None, None),
        ("pct_efetiva", "VERMELHO", 80, True),
        ("queda_pct", "VERMELHO", 5, True),
    ]


def test_loaded_tables_have_no_constraint_violations(after_two_loads):
    counts = collect_sorted_rows(
        integrity.count_constraint_violations(after_two_loads.snapshot()), "qtd"
    )
    assert set(counts) == {(0,)}


def test_detects_hearing_skipped_by_watermark(after_two_loads, sources):
    snapshot = after_two_loads.snapshot()
    ready_df = replay.ready_hearings(sources, Period(LATER))
    skipped_df = integrity.find_skipped_hearings(
        ready_df, snapshot, loads.get_published_watermark(snapshot)
    )
    assert collect_sorted_rows(skipped_df, "id_processo_audiencia") == [(PASSED_OVER,)]


def test_dashboards_and_views_read_from_store(spark, location, after_two_loads):
    path = after_two_loads.path
    noon = datetime(2024, 4, 1, 12, tzinfo=UTC)
    shares_df = dashboards.status_share(spark, location, store=path)
    recent_rates_df = dashboards.recent_category_rate(spark, location, noon, store=path)
    drift_df = dashboards.signal_drift(spark, location, Period(LATER), store=path)
    register_views(after_two_loads.snapshot())

    assert collect_sorted_rows(shares_df) == [("Adiada", 1, 50.0), ("Efetiva", 1, 50.0)]
    assert collect_sorted_rows(recent_rates_df) == [("Inicial", 1, 0, 0.0)]
    assert collect_sorted_rows(
        drift_df, "id_processo_audiencia", "classificacao_depois"
    ) == [(ON_TIME, "Adiada")]
    assert spark.sql("SELECT delta_pct FROM v_regressoes_potenciais").first()[0] == -100
    assert collect_sorted_rows(
        spark.table("v_ultimas_execucoes"), "qtd_classificadas_adiada"
    ) == [(0,), (1,)]


def test_repair_backfills_skipped_hearing_and_refreshes_stale_labels(loaded, sources):
    loads.repair(sources, loaded, Run(LATER), days=8)

    fact_df = loaded.read(FACT)
    assert collect_sorted_rows(
        fact_df, "id_processo_audiencia", "classificacao", "nro_reprocessamento"
    ) == [
        (ON_TIME, "Adiada", 2),
        (PASSED_OVER, "Efetiva", 1),
        (NEXT_WEEK, "Adiada", 2),
    ]
    assert collect_sorted_rows(loaded.read(PUBLISHED), "status") == [
        ("Adiada",),
        ("Adiada",),
        ("Efetiva",),
        ("Programada",),
    ]
    repair_run_df = loaded.read(RUN_LOG).filter("nro_execucao = 3")
    assert collect_sorted_rows(
        repair_run_df, "origem_execucao", "reprocessa_apos_dias"
    ) == [("REPROCESSAMENTO", 8)]


def test_failed_load_rolls_back_and_retry_references_failed_run(
    loaded, sources, monkeypatch
):
    unchanged_tables = (FACT, PUBLISHED, INTEGRITY_METRICS)
    rows_before = [
        collect_sorted_rows(loaded.read(table)) for table in unchanged_tables
    ]
    original_upsert = Transaction.upsert

    def fail_on_publish(txn, table, *args, **kwargs):
        original_upsert(txn, table, *args, **kwargs)
        if table is PUBLISHED:
            raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "upsert", fail_on_publish)
        loads.repair(sources, loaded, Run(LATER))
    assert [
        collect_sorted_rows(loaded.read(table)) for table in unchanged_tables
    ] == rows_before

    loads.repair(sources, Store(loaded.spark, loaded.path), Run(LATER))
    log_df = loaded.read(RUN_LOG)
    *_, failure, retry = log_df.orderBy("nro_execucao").collect()
    assert (failure.status, failure.mensagem_erro) == ("FALHA", "OSError: disk full")
    assert (retry.status, retry.id_execucao_reprocessada) == (
        "SUCESSO",
        failure.id_execucao,
    )
    assert loaded.read(FACT).selectExpr("max(nro_reprocessamento)").first()[0] == 2
    assert run_audit.find_hash_chain_breaks(log_df).count() == 0


def test_rebuild_resets_run_log_and_preserves_agenda(loaded, sources):
    validation_df = loads.rebuild(sources, loaded, Run(LATER))

    assert (
        collect_sorted_rows(validation_df, "qtd_v2", "status_alerta")
        == [(3, "OK: Validação passou")] * 2
    )
    log_rows = collect_sorted_rows(
        loaded.read(RUN_LOG), "nro_execucao", "origem_execucao", "qtd_audiencias_antes"
    )
    assert log_rows == [(1, "REPROCESSAMENTO_COMPLETO", 0)]
    assert loaded.read(INTEGRITY_METRICS).count() == 1
    assert loaded.read(PUBLISHED).count() == 4


def test_rollback_version_is_backfilled_alongside_current_then_pruned(loaded, sources):
    current_facts = collect_sorted_rows(loaded.read(FACT))
    published_rows = collect_sorted_rows(loaded.read(PUBLISHED))
    loads.backfill_version(sources, loaded, Run(LATER, "2.0-rollback", "REVERT"))
    assert (
        collect_sorted_rows(state.filter_by_version(loaded.read(FACT), "2.0"))
        == current_facts
    )
    assert collect_sorted_rows(loaded.read(PUBLISHED)) == published_rows

    ninety_days_later = datetime(2024, 4, 1, tzinfo=UTC) + timedelta(days=90)
    deleted_count_exprs = "sum(qtd_expiradas)", "sum(qtd_substituidas)"
    assert collect_sorted_rows(
        retention.prune_facts(loaded, ninety_days_later), *deleted_count_exprs
    ) == [(1, 3)]
    assert collect_sorted_rows(
        retention.prune_facts(loaded, ninety_days_later), *deleted_count_exprs
    ) == [(0, 0)]
    assert collect_sorted_rows(loaded.read(FACT)) == current_facts[1:]


def test_source_corrections_sync_to_fact_and_published_idempotently(
    spark, loaded, sources, tmp_path
):
    loads.upsert_facts(sources, loaded, Period(LATER), "1.0")
    v1_facts = collect_sorted_rows(state.filter_by_version(loaded.read(FACT), "1.0"))
    court = Court()
    court.held(court.case(), 8, "2024-03-04 10:00", id_processo_audiencia=PASSED_OVER)
    court.held(court.case(), 3, "2024-02-11 10:00", id_processo_audiencia=NEXT_WEEK)
    corrected_sources = open_sources(spark, court.write(tmp_path))

    actions = collect_sorted_rows(
        synchronise(corrected_sources, loaded, Run(LATER)),
        "id_processo_audiencia",
        "acao",
    )
    assert actions == [
        (ON_TIME, "removida"),
        (PASSED_OVER, "inserida"),
        (NEXT_WEEK, "mantida"),
    ]
    published_rows = collect_sorted_rows(
        loaded.read(PUBLISHED), "id_processo_audiencia", "month(dt_audiencia)"
    )
    assert published_rows == [(PASSED_OVER, 3), (NEXT_WEEK, 2), (STILL_BOOKED, 4)]
    assert (
        collect_sorted_rows(state.filter_by_version(loaded.read(FACT), "1.0"))
        == v1_facts
    )

    files_before = [set(loaded.read(table).inputFiles()) for table in (FACT, PUBLISHED)]
    synchronise(corrected_sources, loaded, Run(LATER + timedelta(days=1)))
    assert [
        set(loaded.read(table).inputFiles()) for table in (FACT, PUBLISHED)
    ] == files_before
    log_df = loaded.read(RUN_LOG).filter("origem_execucao = 'REPROCESSAMENTO'")
    assert collect_sorted_rows(
        log_df, "nro_execucao", "qtd_audiencias_processadas"
    ) == [(3, 1), (4, 0)]


def test_legacy_load_is_idempotent(store, sources):
    for _ in range(2):
        loads.publish_legacy(sources, store, LATER)
        assert store.read(PUBLISHED).count() == 3


def get_file_mtimes(*stores):
    return {
        file: file.stat().st_mtime_ns
        for s in stores
        for file in Path(s.path).rglob("*")
    }


def test_reconciliation_and_integrity_checks_detect_missing_facts(
    spark, location, loaded, legacy
):
    with loaded.transaction() as txn:
        txn.delete(FACT, f"id_processo_audiencia = {NEXT_WEEK}")
    store_paths = {"store": loaded.path, "legacy_store": legacy.path}
    mtimes_before = get_file_mtimes(loaded, legacy)

    volumes_df = dashboards.volume_reconciliation(spark, "unused", **store_paths)
    validation_df = queries.validate_integrity(spark, "unused", **store_paths)

    march = date(2024, 3, 1)
    assert collect_sorted_rows(volumes_df) == [
        (1, march, 2, 1, 50.0, "VERMELHO"),
        (2, march, 1, 0, 100.0, "VERMELHO"),
    ]
    assert (
        collect_sorted_rows(validation_df, "status_alerta")
        == [("CRÍTICO: Perda de dados v1->v2 (66.67%)",)] * 2
    )
    assert get_file_mtimes(loaded, legacy) == mtimes_before


def test_intact_stores_differ_only_by_skipped_hearing(spark, after_two_loads, legacy):
    volumes_df = dashboards.volume_reconciliation(
        spark, "unused", after_two_loads.path, legacy.path
    )
    march = date(2024, 3, 1)
    assert collect_sorted_rows(volumes_df) == [
        (1, march, 2, 2, 0.0, "VERDE"),
        (2, march, 1, 0, 100.0, "VERMELHO"),
    ]


def test_audits_report_corruption_without_modifying_store(spark, loaded):
    fact_df = loaded.read(FACT)
    first_load_files_df = fact_df.filter(f"id_processo_audiencia = {ON_TIME}").select(
        "_metadata.file_path"
    )
    with loaded.transaction() as txn:
        txn.append(FACT, fact_df.filter(f"id_processo_audiencia = {NEXT_WEEK}"))
        txn.append(
            RUN_METRICS,
            spark.sql("SELECT 'no run' AS id_execucao, 'x' AS tipo_metrica"),
        )
    Path(urlparse(first_load_files_df.first()[0]).path).unlink()
    mtimes_before = get_file_mtimes(loaded)

    counts_df = queries.run_counts(spark, "unused", store=loaded.path)
    violations_df = queries.constraint_audit(spark, "unused", store=loaded.path)

    assert collect_sorted_rows(counts_df, "nro_execucao", "qtd_faltante") == [
        (1, 1),
        (2, -1),
    ]
    assert collect_sorted_rows(violations_df.filter("qtd > 0")) == [
        (FACT.name, "arquivo_perdido", 1),
        (FACT.name, "chave_repetida", 1),
        (RUN_METRICS.name, "id_execucao_orfao", 1),
    ]
    assert get_file_mtimes(loaded) == mtimes_before


def test_full_rebuild_query_rejects_existing_store(spark, location, after_two_loads):
    with pytest.raises(FileExistsError, match="needs a new store"):
        queries.full_rebuild(spark, location, output=after_two_loads.path)


def test_scheduled_hearings_are_removed_from_agenda_when_held_or_cancelled(
    spark, store, tmp_path
):
    court = Court()
    held_id, cancelled_id = (
        court.booked(court.case(), 8, "2024-02-01") for _ in range(2)
    )
    loads.publish_agenda(
        open_sources(spark, court.write(tmp_path / "before")), store, FRIDAY
    )
    for hearing, status in zip(court.rows[schemas.HEARINGS], "FC", strict=True):
        hearing["cd_status_audiencia"] = status
    updated_sources = open_sources(spark, court.write(tmp_path / "after"))

    def get_published_statuses():
        return collect_sorted_rows(
            store.read(PUBLISHED), "id_processo_audiencia", "status"
        )

    loads.load(updated_sources, store, Run(LATER))
    assert get_published_statuses() == [
        (held_id, "Efetiva"),
        (cancelled_id, "Programada"),
    ]
    loads.publish_agenda(updated_sources, store, LATER)
    assert get_published_statuses() == [(held_id, "Efetiva")]


def test_rejects_unknown_versions_and_origins(store, sources):
    with pytest.raises(ValueError, match="unknown origin"):
        Run(origin="cron")
    with pytest.raises(ValueError, match="unknown rule version"):
        loads.load(sources, store, Run(version="9"))


def test_expire_runs_archives_old_successful_runs_and_deletes_their_metrics(
    spark, store, tmp_path
):
    court = Court()
    court.run("expired", "2024-09-13 23:59:59")
    court.run("just kept", "2024-09-14 00:00")
    court.run("old failure", "2020-01-01", status="FALHA", duracao_ms=5)
    court.run("old unknown", "2020-01-01", status=None)
    log_df = open_sources(spark, court.write(tmp_path))[schemas.RUN_LOG]
    with store.transaction() as txn:
        txn.append(RUN_LOG, log_df)
    for _ in range(2):
        run_log.refresh_run_metrics(store, log_df)
        run_log.refresh_integrity_metrics(store, log_df)
    assert store.read(INTEGRITY_METRICS).count() == 2

    for _ in range(2):
        retention.expire_runs(store, datetime(2025, 3, 14, tzinfo=UTC))
        assert collect_sorted_rows(store.read(state.RUN_ARCHIVE), "id_execucao") == [
            ("expired",)
        ]
        assert store.read(RUN_LOG).count() == 3
        runs_with_metrics = collect_sorted_rows(store.read(RUN_METRICS), "id_execucao")
        assert set(runs_with_metrics) == {("just kept",), ("old failure",)}
        assert store.read(INTEGRITY_METRICS).count() == 1

    with pytest.raises(ConstraintError, match="without a logged run"):
        run_log.refresh_run_metrics(store, log_df.filter("id_execucao = 'expired'"))


def test_type_mapping_upsert_preserves_descriptions_and_rejects_unknown_categories(
    spark, store
):
    def build_mapping_update(category):
        return spark.sql(
            "SELECT 5 AS id_tipo_audiencia, :category AS categoria_regra, "
            "'Definido' AS status_no_documento, 'a rever' AS notas",
            args={"category": category},
        )

    type_mapping.upsert_mapping(store, build_mapping_update("Não Mapeado"))
    type_mapping.upsert_mapping(
        store, type_mapping.build_known_type_mapping(spark, LATER)
    )
    with pytest.raises(ConstraintError, match="categoria"):
        type_mapping.upsert_mapping(store, build_mapping_update("Outra"))

    assert collect_sorted_rows(
        store.read(state.TYPE_MAPPING).filter("id_tipo_audiencia IN (5, 6)")
    ) == [
        (5, "UNA", None, "presencial", "Definido", LATER, None),
        (6, "Instrução", "Instrução", "presencial", None, LATER, None),
    ]
