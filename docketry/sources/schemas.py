"""Names and declared schemas of the source tables."""

from collections.abc import Mapping

CASES = "tb_processo"
HEARINGS = "tb_processo_audiencia"
MOVEMENTS = "tb_processo_evento"
DISPATCHES = "tb_processo_expediente"
RECIPIENTS = "tb_proc_parte_expediente"
EXAMS = "tb_processo_pericia"
ROOMS = "tb_sala_fisica"
COURTS = "tb_orgao_julgador"
PEOPLE = "tb_usuario_login"
CALENDAR = "tb_calendario_eventos"
CATALOGUE = "tb_catalogo"
RUN_LOG = "trilha_execucao"

COURT_TABLE_SCHEMAS = {
    CASES: {
        "id_processo": "bigint",
        "nr_processo": "string",
        "id_agrupamento_fase": "int",
        "id_classe_judicial": "int",
        "id_orgao_julgador": "bigint",
        "cd_processo_status": "string",
    },
    HEARINGS: {
        "id_processo_audiencia": "bigint",
        "id_processo_trf": "bigint",
        "id_tipo_audiencia": "int",
        "id_sala_fisica": "bigint",
        "id_pessoa_realizador": "bigint",
        "cd_status_audiencia": "string",
        "dt_inicio": "timestamp_ntz",
        "dt_fim": "timestamp_ntz",
        "dt_marcacao": "timestamp_ntz",
    },
    MOVEMENTS: {
        "id_processo": "bigint",
        "id_evento": "int",
        "dt_atualizacao": "timestamp_ntz",
        "ds_texto_final_externo": "string",
    },
    DISPATCHES: {
        "id_processo_expediente": "bigint",
        "id_processo_trf": "bigint",
        "id_tipo_processo_documento": "int",
        "dt_criacao_expediente": "timestamp_ntz",
        "ds_origem_expediente": "string",
    },
    RECIPIENTS: {
        "id_processo_parte_expediente": "bigint",
        "id_processo_expediente": "bigint",
        "dt_prazo_legal_parte": "timestamp_ntz",
    },
    EXAMS: {
        "id_processo_trf": "bigint",
        "id_proc_parte_exp_ultimo": "bigint",
        "id_pessoa_perito": "bigint",
        "id_especialidade": "int",
        "cd_status_pericia": "string",
        "dt_marcacao": "timestamp_ntz",
    },
    ROOMS: {"id_sala_fisica": "bigint", "id_orgao_julgador": "bigint"},
    COURTS: {
        "id_orgao_julgador": "bigint",
        "ds_orgao_julgador": "string",
        "id_municipio": "bigint",
    },
    PEOPLE: {
        "id_usuario": "bigint",
        "ds_nome": "string",
        "ds_login": "string",
        "documentos": "array<struct<ds_nome_pessoa:string,in_principal:string>>",
    },
    CALENDAR: {
        "id_calendario_eventos": "bigint",
        "dt_dia": "int",
        "dt_mes": "int",
        "dt_ano": "int",
        "dt_dia_final": "int",
        "dt_mes_final": "int",
        "dt_ano_final": "int",
        "in_ativo": "string",
        "in_suspende_prazo": "string",
        "in_suspende_audiencia": "string",
        "id_orgao_julgador": "bigint",
        "id_estado": "int",
        "id_municipio": "bigint",
    },
    CATALOGUE: {
        "catalogo": "string",
        "codigo": "int",
        "descricao": "string",
        "in_ativo": "string",
    },
}

RUN_LOG_SCHEMA = {
    "id_execucao": "string",
    "fonte": "string",
    "versao_regra": "string",
    "dt_execucao": "timestamp",
    "usuario": "string",
    "sessao_id": "string",
    "origem_execucao": "string",
    "qtd_audiencias_processadas": "bigint",
    "qtd_classificadas_efetiva": "bigint",
    "qtd_classificadas_adiada": "bigint",
    "watermark_entrada_dt_audiencia": "timestamp_ntz",
    "watermark_saida_dt_audiencia": "timestamp_ntz",
    "qtd_audiencias_antes": "bigint",
    "qtd_audiencias_depois": "bigint",
    "duracao_ms": "bigint",
    "status": "string",
    "mensagem_erro": "string",
    "reprocessa_apos_dias": "int",
    "id_execucao_reprocessada": "string",
    "hash_anterior": "string",
    "hash_log": "string",
}
RUN_LOG_REQUIRED_COLUMNS = ("id_execucao", "fonte", "versao_regra", "dt_execucao")

# A later extract stored with the first: a full snapshot of hearings and a delta of new movements.
LATER_HEARINGS = "tb_processo_audiencia_posterior"
NEW_MOVEMENTS = "tb_processo_evento_novos"

TABLE_SCHEMAS = {
    **COURT_TABLE_SCHEMAS,
    RUN_LOG: RUN_LOG_SCHEMA,
    LATER_HEARINGS: COURT_TABLE_SCHEMAS[HEARINGS],
    NEW_MOVEMENTS: COURT_TABLE_SCHEMAS[MOVEMENTS],
}

# The foreign key from each history table to the case table.
CASE_ID_COLUMNS = {
    MOVEMENTS: "id_processo",
    HEARINGS: "id_processo_trf",
    DISPATCHES: "id_processo_trf",
    EXAMS: "id_processo_trf",
}

# Optional date partition column for history tables: the row's timestamp truncated to the month.
MONTH_PARTITION = "mes_particao"
PARTITION_TIME_EXPRS = {
    MOVEMENTS: "dt_atualizacao",
    HEARINGS: "greatest(dt_inicio, dt_marcacao)",
    DISPATCHES: "dt_criacao_expediente",
    RECIPIENTS: "dt_prazo_legal_parte",
    EXAMS: "dt_marcacao",
}

# Dispatches may also be partitioned by this column: 1 for an expert summons, 0 otherwise.
EXPERT_SUMMONS_PARTITION = "pericia_particao"
PARTITION_COLUMNS = (EXPERT_SUMMONS_PARTITION, MONTH_PARTITION)

# Some installations store these calendar columns as booleans, others as strings.
CALENDAR_FLAGS = ("in_ativo", "in_suspende_prazo", "in_suspende_audiencia")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
