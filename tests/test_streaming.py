"""Test each stream with out-of-order rows, a restart midway and a replay of its last batch."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docketry.jobs.run_log import Run
from docketry.jobs.state import FACT, RUN_LOG
from docketry.period import FULL_HISTORY
from docketry.sources import schemas
from docketry.sources.store import Snapshot
from docketry.sources.tables import SourceError, open_sources, table_path
from docketry.sql_specs import load_spec
from docketry.streaming import diligences, docket, labels, queries, runner
from docketry.streaming.runner import read_stream
from tests.court import Court
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


class Feed:
    """Test helper that writes source tables to landing directories, half of the rows at a time."""

    def __init__(self, spark, location, landing_dir):
        self.spark = spark
        self.location = location
        self.folder = landing_dir
        self.sources = open_sources(spark, location)

    def stream(self, table):
        (self.folder / table).mkdir(exist_ok=True)
        return read_stream(self.spark, table, str(self.folder / table))

    def deliver(self, table, split_index):
        source_table = pq.read_table(table_path(self.location, table))
        (self.folder / table).mkdir(exist_ok=True)
        file_name = f"{len(list((self.folder / table).iterdir()))}.parquet"
        pq.write_table(source_table[split_index::2], self.folder / table / file_name)

    def assert_leaves(self, df, spec_name):
        assert_same_rows(df.toArrow(), run_sql(load_spec(spec_name), self.location))


@pytest.fixture
def feed(spark, awkward, tmp_path):
    return Feed(spark, awkward, tmp_path)


def run_with_crash_recovery(start_query, store, feed, first_delivery, second_delivery):
    """Run the query after each of two deliveries of (table, split_index) pairs.

    The checkpoint's commit files are deleted between runs, so Spark replays the last batch.
    """
    for table, split_index in first_delivery:
        feed.deliver(table, split_index)
    start_query().awaitTermination()
    commit_files = list(Path(store.path).glob("streams/*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    for table, split_index in second_delivery:
        feed.deliver(table, split_index)
    start_query().awaitTermination()


def split_into_deliveries(table):
    return [(table, 0)], [(table, 1)]


def test_fact_load_deduplicates_redelivered_hearings(feed, store):
    def start_query():
        return labels.start_fact_load(
            feed.stream(schemas.HEARINGS), feed.sources, store, Run()
        )

    first, second = split_into_deliveries(schemas.HEARINGS)
    run_with_crash_recovery(start_query, store, feed, first, first + second + second)

    feed.assert_leaves(store.read(FACT), "stream_fact_load")
    assert collect_sorted_rows(store.read(RUN_LOG), "status") == [
        ("SUCESSO",),
        ("SUCESSO",),
    ]


def test_fact_load_keeps_latest_hearing_version_in_batch(spark, store, tmp_path):
    builder = Court()
    case_id = builder.case()
    hearing_id = builder.held(case_id, 6, "2024-03-04 10:00")
    builder.held(case_id, 8, "2024-03-04 11:00", id_processo_audiencia=hearing_id)
    feed = Feed(spark, builder.write(tmp_path / "source"), tmp_path)
    for split_index in (0, 1):
        feed.deliver(schemas.HEARINGS, split_index)

    hearings_df = feed.stream(schemas.HEARINGS)
    labels.start_fact_load(hearings_df, feed.sources, store, Run()).awaitTermination()

    assert collect_sorted_rows(store.read(FACT), "regra_aplicada") == [("R1.5",)]


def test_failed_batch_is_logged_and_retried(feed, store, monkeypatch):
    def start_query():
        return labels.start_fact_load(
            feed.stream(schemas.HEARINGS), feed.sources, store, Run()
        )

    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    for split_index in (0, 1):
        feed.deliver(schemas.HEARINGS, split_index)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(labels, "label", raise_disk_full)
        start_query().awaitTermination()
    start_query().awaitTermination()

    feed.assert_leaves(store.read(FACT), "stream_fact_load")
    assert collect_sorted_rows(store.read(RUN_LOG), "nro_execucao", "status") == [
        (1, "FALHA"),
        (2, "SUCESSO"),
    ]


def test_legacy_labels(feed, store):
    def start_query():
        movements_df = feed.stream(schemas.MOVEMENTS)
        return labels.start_legacy_labels(
            movements_df, feed.sources, store, FULL_HISTORY
        )

    run_with_crash_recovery(
        start_query, store, feed, *split_into_deliveries(schemas.MOVEMENTS)
    )
    feed.assert_leaves(store.read(labels.LEGACY_LABELS), "stream_legacy_labels")


def test_case_state(feed, store):
    def start_query():
        return docket.start_case_state(feed.stream(schemas.MOVEMENTS), store)

    run_with_crash_recovery(
        start_query, store, feed, *split_into_deliveries(schemas.MOVEMENTS)
    )
    feed.assert_leaves(store.read(docket.CASE_STATE), "stream_case_signal_state")


def test_court_activity_deduplicates_redelivered_movements(feed, store):
    def start_query():
        return docket.start_court_activity(
            feed.stream(schemas.MOVEMENTS), feed.sources, store
        )

    first, second = split_into_deliveries(schemas.MOVEMENTS)
    run_with_crash_recovery(start_query, store, feed, first, first + second)
    feed.assert_leaves(store.read(docket.COURT_ACTIVITY), "stream_daily_court_activity")


def test_diligence_join_is_independent_of_arrival_order(feed, store):
    tables = schemas.HEARINGS, schemas.DISPATCHES

    def start_query():
        streams = map(feed.stream, tables)
        return diligences.start_diligence_join(
            *streams, feed.sources, store, FULL_HISTORY
        )

    run_with_crash_recovery(
        start_query,
        store,
        feed,
        *([(table, split_index) for table in tables] for split_index in (0, 1)),
    )
    feed.assert_leaves(
        store.read(diligences.FIRST_DILIGENCES), "stream_hearing_diligence_join"
    )


def test_directory_source_is_streamed_in_place_and_resumed(spark, feed, store):
    (feed.folder / f"{schemas.MOVEMENTS}.parquet").symlink_to(
        feed.folder / schemas.MOVEMENTS
    )
    for split_index in (0, 1):
        feed.deliver(schemas.MOVEMENTS, split_index)
        state_df = queries.stream_case_signal_state(spark, str(feed.folder), store.path)

    feed.assert_leaves(state_df, "stream_case_signal_state")
    assert not Path(store.path, "extracts").exists()


EARLIER_AS_OF = date(2025, 2, 9)


def test_early_arriving_hearing_is_labelled_on_later_as_of_date(spark, store, tmp_path):
    builder = Court()
    hearing_id = builder.held(builder.case(), 8, "2024-03-04 10:00")
    location = builder.write(tmp_path / "source")
    results = [
        collect_sorted_rows(
            queries.stream_fact_load(spark, location, date(2024, 3, day), store.path)
        )
        for day in (5, 20, 21)
    ]
    assert results[0] == [] and results[1] == results[2]
    assert [(row[0], row[2], row[-1]) for row in results[1]] == [
        (hearing_id, "Efetiva", 1)
    ]


def test_single_file_source_must_be_append_only(spark, store, tmp_path):
    builder = Court()
    builder.movement(builder.case(), 219, "2024-03-05 10:00")
    for _ in range(2):
        state_df = queries.stream_case_signal_state(
            spark, builder.write(tmp_path), store.path
        )
    assert collect_sorted_rows(state_df, "qtd_movimentos") == [(1,)]

    builder.rows[schemas.MOVEMENTS][0]["id_evento"] = 60
    with pytest.raises(SourceError, match="changed or removed"):
        queries.stream_case_signal_state(spark, builder.write(tmp_path), store.path)


@pytest.mark.parametrize(
    ("query", "most_read"),
    [
        (queries.stream_case_signal_state, 1),
        (queries.stream_daily_court_activity, 2),
        (queries.stream_hearing_diligence_join, 4),
        (queries.stream_legacy_labels, 1),
    ],
)
def test_single_day_batch_scans_few_files_and_rewrites_one(
    spark, store, tmp_path, monkeypatch, query, most_read
):
    monkeypatch.setattr(runner, "_BACKLOG_BATCHES", 1)
    builder = Court()

    def add_case_activity(month, hour):
        builder.movement(month << 24, 219, f"2024-{month:02}-15 {hour}:00")
        builder.dispatch(month << 24, "Ofício", f"2024-{month:02}-15 {hour}:00")

    for month in range(1, 13):
        builder.case(id_processo=month << 24)
        builder.held(
            month << 24,
            6,
            f"2024-{month:02}-15 10:00",
            id_processo_audiencia=month << 24,
        )
        add_case_activity(month, 12)
    query(spark, builder.write(tmp_path), output=store.path)

    def get_live_files():
        return {file for files in store.snapshot()._files.values() for file in files}

    files_before = get_live_files()
    scanned_files = set()
    original_scan = Snapshot._scan
    original_start = runner.start

    def record_scan(snapshot, table, files):
        scanned_files.update(files)
        return original_scan(snapshot, table, files)

    def start_and_record_scans(*args):
        monkeypatch.setattr(Snapshot, "_scan", record_scan)
        streaming_query = original_start(*args)
        streaming_query.awaitTermination()
        monkeypatch.setattr(Snapshot, "_scan", original_scan)
        return streaming_query

    add_case_activity(6, 11)
    monkeypatch.setattr(runner, "start", start_and_record_scans)
    query(spark, builder.write(tmp_path), output=store.path)
    assert len(files_before) >= 12
    assert (
        len(files_before & scanned_files) <= most_read
        and len(files_before - get_live_files()) == 1
    )
