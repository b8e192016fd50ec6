import shutil

import pytest

from docketry.cli import main
from docketry.sources import schemas
from docketry.sources.csv_export import read_export
from docketry.sources.tables import table_path
from docketry.streaming.docket import CASE_STATE
from tests.court import Court
from tests.support import collect_sorted_rows


@pytest.fixture
def source(spark, tmp_path):
    court = Court()
    case = court.case()
    court.held(case, 6, "2024-03-04 10:00")
    court.movement(case, 219, "2024-03-05 10:00")
    court.held(court.case(), 6, "2024-06-03 10:00")
    return court.write(tmp_path / "source")


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "open_exam_panel: Exams whose report is pending" in capsys.readouterr().out


def test_query_accepts_date_options_and_exports_csv(spark, source, tmp_path):
    output_dir = str(tmp_path / "csv")
    date_args = ["--as-of", "2024-07-01", "--watermark", "2024-03-04"]
    assert (
        main(
            [
                "query",
                "status_share",
                "--source",
                source,
                *date_args,
                "--csv",
                output_dir,
            ]
        )
        == 0
    )
    columns = {"classificacao": "string", "qtd": "bigint", "pct": "double"}
    assert collect_sorted_rows(read_export(spark, output_dir, columns)) == [
        ("Adiada", 1, 100.0)
    ]


def test_query_rejects_unsupported_options(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "next_hearing",
                "--source",
                "a",
                "--store",
                "b",
                "--as-of",
                "2024-07-01",
            ]
        )
    assert "does not take --as-of, --store" in capsys.readouterr().err


def test_check_fails_on_nonexistent_store(spark, tmp_path, capsys):
    assert main(["check", "--store", str(tmp_path / "mistyped")]) == 1
    assert "no store" in capsys.readouterr().err


def test_loads_maintains_and_queries_store(source, store, capsys):
    store_args = ["--store", store.path, "--as-of", "2024-04-01"]
    assert (
        main(
            [
                "load",
                "--source",
                source,
                *store_args,
                "--origin",
                "CRON",
                "--user",
                "night",
            ]
        )
        == 0
    )
    assert main(["map-types", "--source", source, *store_args]) == 0
    for command in ("grade", "expire", "compact", "prune", "expired-files"):
        assert main([command, *store_args]) == 0
    assert main(["validate", *store_args, "--legacy-store", store.path]) == 0
    capsys.readouterr()

    statement = "SELECT usuario, origem_execucao, pct_efetiva FROM v_ultimas_execucoes"
    assert main(["sql", statement, *store_args]) == 0
    assert "|night|CRON|100.0|" in capsys.readouterr().out.replace(" ", "")


def test_stream_processes_available_files_and_stops(source, store, tmp_path):
    landing_dir = tmp_path / "landing" / f"{schemas.MOVEMENTS}.parquet"
    landing_dir.mkdir(parents=True)
    shutil.copy(table_path(source, schemas.MOVEMENTS), landing_dir)
    path_args = [
        "--source",
        source,
        "--landing",
        str(landing_dir.parent),
        "--store",
        store.path,
    ]
    assert main(["stream", "case-state", *path_args]) == 0
    assert collect_sorted_rows(store.read(CASE_STATE), "qtd_movimentos") == [(1,)]


def test_load_from_invalid_sources_is_logged_as_failed(store, tmp_path, capsys):
    assert main(["load", "--source", str(tmp_path), "--store", store.path]) == 1
    assert "is missing" in capsys.readouterr().err

    assert (
        main(
            ["query", "active_alerts", "--source", str(tmp_path), "--store", store.path]
        )
        == 0
    )
    assert "|false|false|1|0|VERDE|" in capsys.readouterr().out.replace(" ", "")
