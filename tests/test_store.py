from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from docketry.operators.constraints import ConstraintError, Table, count_violations
from docketry.sources.store import Store, Transaction
from tests.support import collect_sorted_rows

STOCK = Table(
    name="stock",
    columns={"item": "bigint", "colour": "string", "amount": "int", "doubled": "int"},
    key=("item",),
    checks={"positive": "amount > 0"},
    defaults={"amount": "1"},
    generated={"doubled": "amount * 2"},
)


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "item long, colour string, amount int"
    )


def put(store, df, **options):
    with store.transaction() as txn:
        txn.upsert(STOCK, df, **options)


def list_data_files(store) -> set[Path]:
    return set(Path(store.path).rglob("*.parquet"))


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(STOCK).dtypes == list(STOCK.columns.items())
    assert store.read(STOCK).count() == 0


def test_defaults_apply_only_to_missing_columns(spark, store, items):
    put(store, spark.range(1).selectExpr("id AS item"))
    put(store, items((5, None, None)))
    assert collect_sorted_rows(store.read(STOCK)) == [
        (0, None, 1, 2),
        (5, None, None, None),
    ]


def test_upsert_inserts_new_updates_matched_and_preserves_other_rows(store, items):
    put(store, items((1, "red", 1), (2, "red", 2)).coalesce(1))
    put(
        store,
        items((2, None, 5), (3, "blue", 3)),
        on_match={"amount": "old.amount + new.amount"},
    )
    assert collect_sorted_rows(store.read(STOCK)) == [
        (1, "red", 1, 2),
        (2, None, 7, 14),
        (3, "blue", 3, 6),
    ]


def test_upserts_and_deletes_rewrite_only_affected_files(store, items):
    put(store, items((1, "red", 1)))
    unaffected_files = set(store.read(STOCK).inputFiles())
    put(store, items((2, "red", 1), (3, "red", 1), (4, None, 1)))
    put(store, items((2, "blue", 1)))
    with store.transaction() as txn:
        txn.delete(STOCK, "colour = 'blue'")
        txn.delete_matching(STOCK, items((3, None, None)).select("item"))

    assert collect_sorted_rows(store.read(STOCK), "item") == [(1,), (4,)]
    assert unaffected_files <= set(store.read(STOCK).inputFiles())


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(None, "red", 1)], "item_nulo"),
        ([(2, "red", 0)], "positive"),
        ([(2, "red", 1), (2, "blue", 1)], "repeated keys"),
    ],
)
def test_constraint_violation_rolls_back_write(store, items, rows, message):
    put(store, items((1, "red", 1)))
    files_before = list_data_files(store)
    with pytest.raises(ConstraintError, match=message):
        put(store, items(*rows))
    assert collect_sorted_rows(store.read(STOCK), "item") == [(1,)]
    assert list_data_files(store) == files_before


def test_readers_have_snapshot_isolation(store, items):
    put(store, items((1, "red", 1)))
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.upsert(STOCK, items((1, "blue", 1)))
        assert collect_sorted_rows(txn.read(STOCK), "colour") == [("blue",)]
        assert collect_sorted_rows(store.read(STOCK), "colour") == [("red",)]
    assert collect_sorted_rows(old_snapshot.read(STOCK), "colour") == [("red",)]
    assert collect_sorted_rows(store.read(STOCK), "colour") == [("blue",)]


def test_second_concurrent_commit_fails(store, items):
    with pytest.raises(FileExistsError), store.transaction() as slower_txn:
        slower_txn.upsert(STOCK, items((1, "slower", 1)))
        put(store, items((1, "faster", 1)))
    assert collect_sorted_rows(store.read(STOCK), "colour") == [("faster",)]


def test_snapshot_resolves_latest_commit(store):
    for batch_id in range(20):
        with store.transaction({"stream": batch_id}):
            pass
        assert store.snapshot().progress == {"stream": batch_id}


def test_compaction_preserves_rows_and_expires_small_files(store, items):
    for item in range(3):
        put(store, items((item, "red", 1)))
    small_files = list_data_files(store)
    with store.transaction() as txn:
        txn.compact(STOCK)

    assert len(store.read(STOCK).inputFiles()) == 1
    assert store.snapshot().count(STOCK) == 3
    assert (
        set(map(Path, store.snapshot().expired_files(datetime.now(UTC)))) == small_files
    )


def test_files_with_deleted_rows_expire_after_retention_period(spark, store, items):
    put(store, items((1, "red", 1), (2, "blue", 1)).coalesce(1))
    with store.transaction() as txn:
        txn.delete(STOCK, "colour = 'blue'")
    assert store.snapshot().expired_files(datetime.now(UTC) - timedelta(hours=1)) == []

    for file in store.snapshot().expired_files(datetime.now(UTC)):
        Path(file).unlink()
    on_disk_df = spark.read.parquet(*map(str, list_data_files(store)))
    assert (
        collect_sorted_rows(on_disk_df)
        == collect_sorted_rows(store.read(STOCK))
        == [(1, "red", 1, 2)]
    )


def test_staged_upsert_writes_once(store, items, monkeypatch):
    put(store, items((1, "red", 1)))
    original_write = Transaction._write
    write_calls = []
    monkeypatch.setattr(
        Transaction,
        "_write",
        lambda *args: write_calls.append(1) or original_write(*args),
    )
    put(store, items((1, "blue", 1), (2, "red", 1)), staged=True)
    assert len(write_calls) == 1
    assert collect_sorted_rows(store.read(STOCK), "item", "colour") == [
        (1, "blue"),
        (2, "red"),
    ]


def test_upsert_can_move_row_to_another_partition(spark, tmp_path, items):
    store = Store(spark, str(tmp_path / "100% awkward"))
    partitioned_table = replace(
        STOCK, cluster_by="amount", partitioned=True, rows_move=True
    )
    for df in (
        items((1, "red", 1), (2, "red", None), (3, "red", 3)),
        items((1, "blue", 2)),
    ):
        with store.transaction() as txn:
            txn.upsert(partitioned_table, df)
    assert store.snapshot().partitions(partitioned_table) == {"2", "3"}
    assert collect_sorted_rows(
        store.snapshot().read(partitioned_table, ["2"]), "item"
    ) == [(1,), (2,)]


def test_violations_are_counted_per_constraint(spark, items):
    df = items((1, "red", 0), (1, "pink", None), (None, None, -1))
    colours_df = spark.createDataFrame([("red",)], "colour string")
    violations = collect_sorted_rows(
        count_violations(STOCK, df, {"colour": colours_df}), "regra", "qtd"
    )
    assert dict(violations) == {
        "item_nulo": 1,
        "positive": 2,
        "chave_repetida": 1,
        "colour_orfao": 1,
    }
