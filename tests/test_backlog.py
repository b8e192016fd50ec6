"""Tests for loads that share a single scan of the source tables."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from docketry.jobs import backlog as backlogs
from docketry.jobs import integrity, queries, replay
from docketry.jobs.backlog import Backlog
from docketry.jobs.labelling import LEGACY_VERSION, label
from docketry.jobs.parallel_run import ParallelRun
from docketry.jobs.state import CURRENT_VERSION
from docketry.period import DEFAULT_LOAD_DATES, Period
from docketry.sources import schemas
from docketry.sources.store import Store
from docketry.sources.tables import open_sources
from tests.court import Court
from tests.support import assert_same_rows, collect_sorted_rows

FRIDAY, LATER = date(2024, 3, 8), date(2024, 4, 1)


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    """Write a hearing whose exam expires between loads, one the loads miss, and a later one."""
    court = Court()
    court.closure((5, 3, None), id_municipio=20)
    case_with_exam = court.case()
    court.held(case_with_exam, 6, "2024-03-04 10:00")
    court.exam(case_with_exam, "2024-03-05 09:00", due="2024-03-20")
    court.booked(case_with_exam, 10, "2024-03-05 09:00")
    court.held(court.case(), 8, "2024-03-04 10:00", room=2)
    court.held(court.case(), 3, "2024-03-11 10:00")
    return court.write(tmp_path_factory.mktemp("backlog"))


@pytest.fixture
def readings(monkeypatch) -> Counter:
    """Count the Parquet writes that scan each source table."""
    counts = Counter()
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        files = " ".join(writer._df.inputFiles())
        counts.update(
            table
            for table in schemas.COURT_TABLE_SCHEMAS
            if f"/{table}.parquet" in files
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


@pytest.mark.parametrize("version", [CURRENT_VERSION, LEGACY_VERSION])
def test_backlog_matches_direct_labelling_on_nulls_duplicates_and_boundaries(
    spark, awkward, version
):
    sources = open_sources(spark, awkward)
    backlog = Backlog(sources, DEFAULT_LOAD_DATES)
    first, second, third = DEFAULT_LOAD_DATES
    for period in (Period(first), Period(second, date(2024, 9, 24)), Period(third)):
        backlog_df = label(sources, period, version, held_back=True, backlog=backlog)
        direct_df = label(sources, period, version, held_back=True)
        assert not any(awkward in file for file in backlog_df.inputFiles())
        assert backlog_df.dtypes == direct_df.dtypes
        assert_same_rows(backlog_df.toArrow(), direct_df.toArrow())


def test_backlog_returns_ready_hearings_as_of_earlier_date(spark, awkward):
    sources = open_sources(spark, awkward)
    as_of = date(2025, 2, 14)
    backlog_df = Backlog(sources, DEFAULT_LOAD_DATES).ready_hearings(as_of)
    direct_df = replay.ready_hearings(sources, Period(as_of))
    assert collect_sorted_rows(
        backlog_df, "id_processo_audiencia"
    ) == collect_sorted_rows(direct_df, "id_processo_audiencia")


def test_backlog_rescans_sources_on_cache_miss(spark, location, readings, monkeypatch):
    monkeypatch.setattr(backlogs, "DATES_PER_PASS", 2)
    backlog = Backlog(open_sources(spark, location), [FRIDAY, date(2024, 3, 10), LATER])

    def count_hearings_and_scans(*dates):
        return (
            backlog.classify_legacy(Period(*dates)).count(),
            readings[schemas.MOVEMENTS],
        )

    assert count_hearings_and_scans(FRIDAY) == (0, 1)
    assert count_hearings_and_scans(date(2024, 3, 10)) == (2, 1)
    assert count_hearings_and_scans(LATER, date(2024, 3, 4)) == (1, 2)
    assert count_hearings_and_scans(LATER) == (3, 3)


def test_load_metrics_scans_movements_once_per_rule_version(spark, location, readings):
    metrics_df = queries.load_metrics(spark, location, [FRIDAY, LATER])

    filtered_df = metrics_df.filter(
        "tipo_metrica IN ('audiencias_perdidas', 'delta_volume')"
    )
    assert collect_sorted_rows(
        filtered_df, "nro_execucao", "tipo_metrica", "valor_numerico"
    ) == [
        (1, "audiencias_perdidas", 0),
        (2, "audiencias_perdidas", 1),
        (2, "delta_volume", 33.33),
    ]
    assert (readings[schemas.MOVEMENTS], readings[schemas.EXAMS]) == (2, 1)


def test_full_rebuild_reuses_source_scans_from_loads(spark, location, readings):
    impact_df = queries.full_rebuild(spark, location, [FRIDAY, LATER])

    assert collect_sorted_rows(impact_df) == [(date(2024, 3, 1), 2, 3, 1, 1)]
    assert (readings[schemas.MOVEMENTS], readings[schemas.EXAMS]) == (1, 1)


def test_load_and_audit_share_one_store_comparison(
    spark, location, tmp_path, monkeypatch
):
    original_compare = integrity.compare_stores
    calls = []
    monkeypatch.setattr(
        integrity,
        "compare_stores",
        lambda *args: calls.append(1) or original_compare(*args),
    )
    audits = collect_sorted_rows(
        queries.parallel_run_audit(spark, location, [FRIDAY, LATER], str(tmp_path))
    )

    assert len(calls) == 2
    assert audits[0] == (
        FRIDAY,
        0,
        1,
        0,
        1,
        0,
        None,
        100.0,
        None,
        None,
        "OK: Validação passou",
    )
    assert audits[1][:5] == (LATER, 3, 2, 1, 0)

    stores = (
        Store(spark, str(tmp_path / name)) for name in ("legacy", "current", "afresh")
    )
    assert (
        collect_sorted_rows(ParallelRun(*stores).audit(LATER).drop("versao_regra"))
        == audits[1:]
    )
