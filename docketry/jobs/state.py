"""Definitions of the tables that the jobs maintain in a store."""

from dataclasses import replace

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import month_start
from docketry.functions.expressions import literal, is_in
from docketry.monitoring.run_terms import RUN_CHECKS
from docketry.operators.constraints import Table
from docketry.plans.classification import REPORT_COLUMNS
from docketry.plans.rules import AUDIT_FLAGS
from docketry.sources import schemas

CURRENT_VERSION = "2.0"

# Row predicates for the published table and the fact table, respectively.
IS_LABELLED = f"status != {literal(codes.SCHEDULED)}"
IS_EFFECTIVE = f"classificacao = {literal(codes.EFFECTIVE)}"

# Repairs only affect recent hearings, so clustering by month avoids rewriting older files.
_MONTH_PARTITION = month_start("dt_audiencia")

FACT = Table(
    name="fato_audiencia_classificada",
    columns={
        "id_processo_audiencia": "bigint",
        "versao_regra": "string",
        "id_tipo_audiencia": "int",
        "classificacao": "string",
        "regra_aplicada": "string",
        "motivo_classificacao": "string",
        **dict.fromkeys(AUDIT_FLAGS, "boolean"),
        "hash_condicoes_sinal": "string",
        "data_calculo": "timestamp",
        "nro_reprocessamento": "int",
        "data_ult_reprocessamento": "timestamp",
        "id_orgao_julgador": "bigint",
        "dt_audiencia": "timestamp_ntz",
        "id_execucao": "string",
    },
    key=("id_processo_audiencia", "versao_regra"),
    required=("classificacao", "data_calculo"),
    checks={
        "classificacao": is_in("classificacao", (codes.EFFECTIVE, codes.POSTPONED))
    },
    defaults={
        "versao_regra": literal(CURRENT_VERSION),
        **dict.fromkeys(AUDIT_FLAGS, "false"),
        "data_calculo": "current_timestamp()",
        "nro_reprocessamento": "1",
    },
    cluster_by=_MONTH_PARTITION,
)

PUBLISHED = Table(
    name="audiencias",
    columns={**REPORT_COLUMNS, "id_tipo_audiencia": "int"},
    key=("id_processo_audiencia",),
    required=("status",),
    checks={
        "status": is_in("status", (codes.EFFECTIVE, codes.POSTPONED, codes.SCHEDULED))
    },
    # Scheduled hearings go in the NULL partition, so the latest partition contains the watermark.
    cluster_by=f"if({IS_LABELLED}, {_MONTH_PARTITION}, NULL)",
    partitioned=True,
    rows_move=True,
)

# Run log columns for a load's diagnostic counts and warning flag.
RUN_WARNINGS = {
    "linhas_lidas": "bigint",
    "linhas_retidas_janela_aberta": "bigint",
    "qtd_sem_limite": "bigint",
    "qtd_regra_omissao": "bigint",
    "qtd_orgaos_retidos": "bigint",
    "fl_alerta": "boolean",
}

# External runs are ingested as is, so the log's check constraints are reported, not enforced.
RUN_LOG = Table(
    name=schemas.RUN_LOG,
    columns={**schemas.RUN_LOG_SCHEMA, "nro_execucao": "int", **RUN_WARNINGS},
    key=("id_execucao",),
    required=schemas.RUN_LOG_REQUIRED_COLUMNS,
)
CHECKED_RUN_LOG = replace(RUN_LOG, checks=RUN_CHECKS)
RUN_ARCHIVE = replace(RUN_LOG, name=f"{schemas.RUN_LOG}_arquivo")

INTEGRITY_METRICS = Table(
    name="metrica_integridade",
    columns={
        "fonte": "string",
        "versao_regra": "string",
        "data_metrica": "timestamp",
        "pct_classificadas_efetiva": "double",
        "pct_regressao_vs_anterior": "double",
        "status_alerta": "string",
        "qtd_registros_monitorados": "bigint",
        "observacoes": "string",
    },
    key=("fonte", "versao_regra", "data_metrica"),
)

RUN_METRICS = Table(
    name="metrica_execucao",
    columns={
        "id_execucao": "string",
        "tipo_metrica": "string",
        "valor_numerico": "double",
        "nivel": "string",
        "alerta": "boolean",
        "limiar_alerta": "double",
        "recomendacao": "string",
        "dt_calculo": "timestamp",
    },
    key=("id_execucao", "tipo_metrica"),
    defaults={"alerta": "false"},
)

# Written to a separate store so that an audit modifies neither of the stores it compares.
STORE_AUDITS = Table(
    name="auditoria_paralela",
    columns={
        "dt_auditoria": "date",
        "versao_regra": "string",
        **dict.fromkeys(("qtd_v1", "qtd_v2", "qtd_so_v1", "qtd_so_v2"), "bigint"),
        "qtd_divergentes": "bigint",
        **dict.fromkeys(("pct_v1", "pct_v2", "delta_qtd", "delta_pct"), "double"),
        "status_alerta": "string",
    },
    key=("dt_auditoria", "versao_regra"),
)

TYPE_MAPPING = Table(
    name="mapeamento_tipos_audiencia",
    columns={
        "id_tipo_audiencia": "int",
        "categoria_regra": "string",
        "descricao": "string",
        "variante": "string",
        "status_no_documento": "string",
        "data_confirmacao": "date",
        "notas": "string",
    },
    key=("id_tipo_audiencia",),
    required=("categoria_regra",),
    checks={"categoria": is_in("categoria_regra", codes.CATEGORIES)},
)

TABLES = (
    FACT,
    PUBLISHED,
    CHECKED_RUN_LOG,
    RUN_ARCHIVE,
    INTEGRITY_METRICS,
    RUN_METRICS,
    TYPE_MAPPING,
)


def filter_by_version(df: DataFrame, version: str) -> DataFrame:
    """Filter facts, runs or metrics to a single rule version."""
    return df.filter(df["versao_regra"] == version)
