import csv
import random
import re
import tempfile
from datetime import date, datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry.audits.queries import ingest_sources
from docketry.comparison.queries import (
    business_days_to_ruling,
    default_rule_movements,
    municipal_calendar_impact,
)
from docketry.jobs.queries import nightly_watermark_loss
from docketry.period import Period
from docketry.plans.queries import (
    classify_hearings_v1,
    classify_hearings_v2,
    diligences_in_window,
    hearing_deadlines,
    hearing_signals,
    open_exam_panel,
)
from docketry.sources import schemas, scratch
from docketry.sources.csv_export import export_csv, read_export
from docketry.sources.normalized import LOOKUP_NAME_COLUMNS
from docketry.sources.tables import SourceError, open_sources, table_path
from docketry.sql_specs import load_spec
from docketry.streaming.queries import (
    stream_case_signal_state,
    stream_daily_court_activity,
)
from docketry.streaming.runner import read_stream
from tests.court import Court
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

RECENT_PERIOD = Period(watermark=date(2025, 2, 3))


def expected(spec_name: str, location: str) -> pa.Table:
    return run_sql(load_spec(spec_name), location)


def replace_column(
    location: str, table: str, column: str, values: pa.Array | None
) -> None:
    base_table = pq.read_table(table_path(location, table)).drop_columns(column)
    updated_table = (
        base_table if values is None else base_table.append_column(column, values)
    )
    pq.write_table(updated_table, table_path(location, table))


@pytest.fixture
def one_hearing(tmp_path):
    builder = Court()
    builder.held(builder.case(), 6, "2024-03-04 10:00")
    builder.closure((5, 3, 2024), in_suspende_prazo="N")
    builder.closure((6, 3, 2024), in_suspende_prazo="N")
    return builder.write(tmp_path)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="tb_processo is missing"):
        ingest_sources(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("values", "message"),
    [(None, "lacks the column dt_fim"), (pa.array(["2024"]), "dt_fim is string")],
)
def test_schema_mismatch_error_includes_column_name(
    spark, one_hearing, values, message
):
    replace_column(one_hearing, schemas.HEARINGS, "dt_fim", values)
    with pytest.raises(SourceError, match=message):
        ingest_sources(spark, one_hearing)


@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        (classify_hearings_v2, schemas.MOVEMENTS, "id_evento"),
        (classify_hearings_v1, schemas.MOVEMENTS, "id_evento"),
        (open_exam_panel, schemas.EXAMS, "cd_status_pericia"),
        (stream_case_signal_state, schemas.MOVEMENTS, "id_evento"),
    ],
)
def test_query_fails_when_source_column_is_dropped(
    spark, one_hearing, query, table, column
):
    assert column in open_sources(spark, one_hearing)[table].columns
    replace_column(one_hearing, table, column, None)
    with pytest.raises(SourceError, match=f"lacks the column {column}"):
        query(spark, one_hearing)


def test_landing_directory_schema_is_validated_before_streaming(spark, tmp_path):
    pq.write_table(pa.table({"id_processo": [1]}), tmp_path / "first.parquet")
    with pytest.raises(SourceError, match="lacks the column id_evento"):
        read_stream(spark, schemas.MOVEMENTS, str(tmp_path))


def test_narrower_integers_are_widened(spark, one_hearing):
    replace_column(one_hearing, schemas.CASES, "id_processo", pa.array([1], pa.int16()))
    cases_df = open_sources(spark, one_hearing)[schemas.CASES]
    assert cases_df.dtypes == list(schemas.TABLE_SCHEMAS[schemas.CASES].items())


def test_calendar_flags_accept_booleans(spark, one_hearing):
    replace_column(one_hearing, schemas.CALENDAR, "in_ativo", pa.array([True, True]))
    replace_column(
        one_hearing, schemas.CALENDAR, "in_suspende_audiencia", pa.array([True, False])
    )
    assert hearing_deadlines(spark, one_hearing).first().dt_limite_janela == date(
        2024, 3, 8
    )


def test_normalized_catalog_tables_produce_same_reports(spark, awkward):
    flat_sources = open_sources(spark, awkward)
    cases_df = flat_sources[schemas.CASES]
    courts_df = flat_sources[schemas.COURTS]
    people_df = flat_sources[schemas.PEOPLE]
    tables = {
        name: flat_sources[name]
        for name in schemas.COURT_TABLE_SCHEMAS
        if name != schemas.CATALOGUE
    } | {
        "tb_processo": cases_df.select(
            "id_processo", "nr_processo", "id_agrupamento_fase"
        ),
        "tb_processo_trf": cases_df.withColumnRenamed("id_processo", "id_processo_trf"),
        "tb_orgao_julgador": courts_df.selectExpr(
            "* EXCEPT (id_municipio)", "id_orgao_julgador AS id_localizacao"
        ),
        "tb_localizacao": spark.range(1, 4).selectExpr(
            "id id_localizacao", "id + 10 id_endereco"
        ),
        "tb_endereco": spark.range(1, 3).selectExpr(
            "id + 10 id_endereco", "id + 20 id_cep"
        ),
        "tb_cep": courts_df.selectExpr("id_orgao_julgador + 20 id_cep", "id_municipio"),
        "tb_usuario_login": people_df.drop("documentos"),
        "tb_pess_doc_identificacao": people_df.selectExpr(
            "id_usuario AS id_pessoa", "inline(documentos)"
        ),
    }
    for name, description_col in LOOKUP_NAME_COLUMNS.items():
        column_mapping = {"codigo": f"id_{name}", "descricao": description_col}
        lookup_df = flat_sources.code_list(name).withColumnsRenamed(column_mapping)
        tables[f"tb_{name}"] = (
            lookup_df.drop("in_ativo") if name == "evento" else lookup_df
        )
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)

    for query in (classify_hearings_v1, hearing_deadlines, open_exam_panel):
        actual = query(spark, "normalized:catalog:global_temp").toArrow()
        assert_same_rows(actual, expected(query.__name__, awkward))


@pytest.fixture(scope="module")
def by_month(spark, awkward, tmp_path_factory):
    partitioned_dir = str(tmp_path_factory.mktemp("by_month"))
    counts = ingest_sources(spark, awkward, partitioned_dir).toArrow()
    assert_same_rows(counts, expected("ingest_sources", awkward))
    return partitioned_dir


@pytest.mark.parametrize(
    "query",
    [
        classify_hearings_v1,
        classify_hearings_v2,
        diligences_in_window,
        business_days_to_ruling,
        default_rule_movements,
    ],
)
def test_month_partitioned_copy_produces_same_results(spark, awkward, by_month, query):
    expected_rows = collect_sorted_rows(query(spark, awkward, RECENT_PERIOD))
    assert (
        expected_rows
        and collect_sorted_rows(query(spark, by_month, RECENT_PERIOD)) == expected_rows
    )


def test_month_partitioned_copy_can_be_streamed(spark, awkward, by_month):
    activity = stream_daily_court_activity(spark, by_month).toArrow()
    assert_same_rows(activity, expected("stream_daily_court_activity", awkward))


@pytest.mark.parametrize(
    "query",
    [
        hearing_signals,
        hearing_deadlines,
        diligences_in_window,
        business_days_to_ruling,
        municipal_calendar_impact,
        default_rule_movements,
        nightly_watermark_loss,
    ],
)
def test_history_table_scans_use_partition_pruning(spark, by_month, query):
    leaves = (
        query(spark, by_month, RECENT_PERIOD)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
    )
    scans = [leaves.apply(i) for i in range(leaves.size())]
    filters = [
        scan.metadata().apply("PartitionFilters")
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and scan.relation().partitionSchema().size()
    ]
    pruning_pattern = rf">= 2025-0[23]-01|{schemas.EXPERT_SUMMONS_PARTITION}#\d+ = 1"
    assert filters and all(
        re.search(pruning_pattern, predicate) for predicate in filters
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
    rng = random.Random(1)
    fragments = [
        *",\"'\\\n\r\t #é;",
        "\r\n",
        "\\N",
        "null",
        "\ufeff",
        "\x00",
        "\u2028",
        "😀",
        '""',
    ]
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=4)) for _ in range(2000)),
    ]
    columns = {
        "id": "bigint",
        "a": "string",
        "at": "timestamp_ntz",
        "day": "date",
        "z": "string",
    }
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [(i, text, timestamp, None, text) for i, text in enumerate(texts)]

    export_csv(spark.createDataFrame(rows, schemas.to_ddl(columns)), str(tmp_path))

    assert collect_sorted_rows(read_export(spark, str(tmp_path), columns)) == rows
    stdlib_rows = []
    for file in tmp_path.glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            stdlib_rows += [
                (int(row["id"]), row["z"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(stdlib_rows) == [(i, text or "") for i, text in enumerate(texts)]


def test_only_successful_export_overwrites_previous_export(spark, tmp_path):
    output_dir = str(tmp_path)
    columns = {"id": "bigint"}
    export_csv(spark.range(0, 5, numPartitions=3), output_dir)
    (tmp_path / "notes.txt").write_text("someone else's file")
    export_csv(spark.range(0, 2, numPartitions=1), output_dir)
    with pytest.raises(Exception, match="broken"):
        export_csv(
            spark.range(3).selectExpr("bigint(raise_error('broken')) AS id"), output_dir
        )

    assert collect_sorted_rows(read_export(spark, output_dir, columns)) == [(0,), (1,)]
    file_contents = [file.read_text().splitlines() for file in tmp_path.rglob("*.csv")]
    assert [row["id"] for lines in file_contents for row in csv.DictReader(lines)] == [
        "0",
        "1",
    ]
    assert (tmp_path / "notes.txt").exists()


def test_export_rejects_directory_of_unrelated_files(spark, tmp_path):
    (tmp_path / "rows-00000.csv").write_text("someone else's file")
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export_csv(spark.range(5), str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["someone else's file"]


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        scratch.write_table(spark.range(1), str(tmp_path))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY, tempfile.gettempdir())
    paths = {scratch.new_scratch_path(spark, "table") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(checkpoint_dir.rstrip("/") + "/") for path in paths)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(mock_spark, "table")
