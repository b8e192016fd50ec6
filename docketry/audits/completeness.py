"""Checks for missing values, missing rows and unknown codes in the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.expressions import first_match, holds, literal, is_in
from docketry.functions.hearing_types import IS_EVALUATED
from docketry.operators.combine import (
    aggregate,
    skew_join,
    union_all,
    union_tagged,
    aggregate_to_rows,
)
from docketry.period import Period
from docketry.plans import population
from docketry.sources import schemas
from docketry.sources.schemas import (
    CASES,
    DISPATCHES,
    EXAMS,
    HEARINGS,
    MOVEMENTS,
    RECIPIENTS,
)
from docketry.sources.tables import Sources

# Maps each large parent table to the child tables and foreign keys that reference its first column.
_FOREIGN_KEYS = {
    CASES: schemas.CASE_ID_COLUMNS,
    DISPATCHES: {RECIPIENTS: "id_processo_expediente"},
    RECIPIENTS: {EXAMS: "id_proc_parte_exp_ultimo"},
}

# Maps each code list to the table and column that use it.
_CODE_COLUMNS = {
    "tipo_audiencia": (HEARINGS, "id_tipo_audiencia"),
    "tipo_processo_documento": (DISPATCHES, "id_tipo_processo_documento"),
    "evento_processual": (MOVEMENTS, "id_evento"),
}

_CRITICAL_COLUMNS = {
    "nulos_inicio": "dt_audiencia",
    "nulos_fim": "dt_fim",
    "nulos_marcacao": "dt_marcacao",
    "nulos_sala": "id_sala_fisica",
    "nulos_magistrado": "id_pessoa_realizador",
}


def count_nulls(sources: Sources) -> DataFrame:
    """Count rows and nulls for every column of every court table."""

    def count_table_nulls(table: str) -> DataFrame:
        metrics_by_column = {
            column: {
                "qtd_linhas": "count(*)",
                "qtd_nulos": f"count(*) - count({column})",
            }
            for column in schemas.TABLE_SCHEMAS[table]
        }
        return aggregate_to_rows(sources[table], "coluna", metrics_by_column)

    return union_tagged(
        "tabela",
        {table: count_table_nulls(table) for table in schemas.COURT_TABLE_SCHEMAS},
    )


def check_referential_integrity(sources: Sources) -> DataFrame:
    """Count null and orphaned values for each foreign key between the large tables."""
    return union_all(
        _check_foreign_keys(parent, foreign_keys, sources)
        for parent, foreign_keys in _FOREIGN_KEYS.items()
    )


def find_excluded_hearings(sources: Sources, period: Period) -> DataFrame:
    """Return held hearings that no rule version can label, each with its first exclusion reason."""
    exclusion_reason = first_match(
        {
            "inicio": f"NOT {holds(population.in_period(period))}",
            "fim": "dt_fim IS NULL",
            "tipo": "has_type IS NULL",
            "processo": "has_case IS NULL",
            "status_processo": f"NOT {holds(population.IS_ASSIGNED)}",
            "sala": "has_room IS NULL",
            "orgao": "has_court IS NULL",
            "magistrado": "has_judge IS NULL",
            "classe": "has_class IS NULL",
            "fase": "has_phase IS NULL",
        }
    )
    held_hearings = population.filter_by_status(sources[HEARINGS], codes.HELD)
    return (
        population.with_optional_context(held_hearings, sources)
        .selectExpr("id_processo_audiencia", f"{exclusion_reason} AS motivo")
        .filter("motivo IS NOT NULL")
    )


def summarize_population(sources: Sources) -> DataFrame:
    """Return a one-row summary of held hearings of evaluated types in assigned cases."""
    held_hearings = population.filter_by_status(sources[HEARINGS], codes.HELD).filter(
        IS_EVALUATED
    )
    assigned_cases = sources[CASES].filter(population.IS_ASSIGNED)
    return skew_join(
        held_hearings, assigned_cases, ["id_processo"], "left_semi"
    ).selectExpr(
        "count(*) AS qtd_audiencias",
        "count(DISTINCT id_processo) AS qtd_processos",
        "array_join(sort_array(collect_set(id_tipo_audiencia)), ',') AS tipos",
        "min(dt_audiencia) AS dt_primeira",
        "max(dt_audiencia) AS dt_ultima",
        *(
            f"count_if({column} IS NULL) AS {name}"
            for name, column in _CRITICAL_COLUMNS.items()
        ),
    )


def count_code_usage(sources: Sources) -> DataFrame:
    """Count occurrences and distinct cases for every code in the catalogue or the data."""

    def count_usage(table: str, code_column: str) -> DataFrame:
        return aggregate(
            sources[table].filter(f"{code_column} IS NOT NULL"),
            [f"{code_column} AS codigo"],
            uses="count(*)",
            cases=f"count(DISTINCT {schemas.CASE_ID_COLUMNS[table]})",
        )

    usage = union_tagged(
        "catalogo",
        {name: count_usage(*column_ref) for name, column_ref in _CODE_COLUMNS.items()},
    )
    catalogue = sources[schemas.CATALOGUE].filter(is_in("catalogo", _CODE_COLUMNS))
    return (
        catalogue.selectExpr("*", "true AS listed")
        .join(usage, ["catalogo", "codigo"], "full")
        .selectExpr(
            "catalogo",
            "codigo",
            "listed IS NOT NULL AS fl_catalogado",
            "descricao",
            "coalesce(uses, 0) AS qtd_usos",
            "coalesce(cases, 0) AS qtd_processos",
        )
    )


def _check_foreign_keys(
    parent: str, foreign_keys: Mapping[str, str], sources: Sources
) -> DataFrame:
    """Count null and orphaned keys in one shuffle with no join; partial aggregation limits skew."""
    key_columns = {parent: next(iter(schemas.TABLE_SCHEMAS[parent])), **foreign_keys}
    keys = union_all(
        sources[table].selectExpr(f"{column} AS key", f"true AS {table}")
        for table, column in key_columns.items()
    )
    key_counts = aggregate(
        keys, ["key"], **{table: f"count({table})" for table in key_columns}
    )
    is_orphan = f"key IS NOT NULL AND {parent} = 0"
    metrics_by_table = {
        table: {
            "coluna": literal(column),
            "qtd_linhas": f"coalesce(sum({table}), 0)",
            "qtd_nulos": f"coalesce(sum({table}) FILTER (WHERE key IS NULL), 0)",
            "qtd_orfas": f"coalesce(sum({table}) FILTER (WHERE {is_orphan}), 0)",
            "qtd_chaves_ausentes": f"count_if({is_orphan} AND {table} > 0)",
        }
        for table, column in foreign_keys.items()
    }
    return aggregate_to_rows(key_counts, "tabela", metrics_by_table)
