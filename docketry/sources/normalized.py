"""Build the source tables from the court system's normalized tables.

The jobs read eleven flat tables. The operational database stores the same data in twenty-two:
two tables for cases, four joined to link a court to its municipality, one per code list, and one
for identity documents. This module denormalizes them into the flat tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.expressions import literal
from docketry.operators.combine import aggregate, union_tagged
from docketry.sources import schemas

TableReader = Callable[[str], DataFrame]

# The name column of each lookup. Its table is "tb_<key>" and its code column is "id_<key>".
LOOKUP_NAME_COLUMNS = {
    "tipo_audiencia": "ds_tipo_audiencia",
    "classe_judicial": "ds_classe_judicial",
    "agrupamento_fase": "nm_agrupamento_fase",
    "tipo_processo_documento": "ds_tipo_processo_documento",
    "especialidade": "ds_especialidade",
    "evento": "ds_caminho_completo",
    "evento_processual": "ds_movimento",
}


def denormalize_table(read: TableReader, table: str) -> DataFrame:
    """Build one flat source table, using ``read`` to load normalized tables by name."""
    builder = _BUILDERS.get(table)
    return builder(read) if builder else read(table)


def _build_cases(read: TableReader) -> DataFrame:
    cases = read("tb_processo").select(
        "id_processo", "nr_processo", "id_agrupamento_fase"
    )
    filings = read("tb_processo_trf").selectExpr(
        "id_processo_trf AS id_processo",
        "id_classe_judicial",
        "id_orgao_julgador",
        "cd_processo_status",
    )
    return cases.join(filings, "id_processo")


def _build_courts(read: TableReader) -> DataFrame:
    """Left join each court to its municipality, which is null if the address is incomplete."""
    locations = read("tb_localizacao").select("id_localizacao", "id_endereco")
    addresses = read("tb_endereco").select("id_endereco", "id_cep")
    postcodes = read("tb_cep").select("id_cep", "id_municipio")
    return (
        read("tb_orgao_julgador")
        .select("id_orgao_julgador", "ds_orgao_julgador", "id_localizacao")
        .join(locations, "id_localizacao", "left")
        .join(addresses, "id_endereco", "left")
        .join(postcodes, "id_cep", "left")
    )


def _build_people(read: TableReader) -> DataFrame:
    documents = aggregate(
        read("tb_pess_doc_identificacao").filter("id_pessoa IS NOT NULL"),
        ["id_pessoa AS id_usuario"],
        documentos="collect_set(struct(ds_nome_pessoa, in_principal))",
    )
    people = read("tb_usuario_login").select("id_usuario", "ds_nome", "ds_login")
    return people.join(documents, "id_usuario", "left")


def _build_catalogue(read: TableReader) -> DataFrame:
    def read_lookup(name: str, description_col: str) -> DataFrame:
        lookup = read(f"tb_{name}")
        active_expr = "in_ativo" if "in_ativo" in lookup.columns else literal(codes.YES)
        return lookup.selectExpr(
            f"id_{name} AS codigo",
            f"{description_col} AS descricao",
            f"{active_expr} AS in_ativo",
        )

    lookups = {
        name: read_lookup(name, description_col)
        for name, description_col in LOOKUP_NAME_COLUMNS.items()
    }
    return union_tagged("catalogo", lookups)


_BUILDERS = {
    schemas.CASES: _build_cases,
    schemas.COURTS: _build_courts,
    schemas.PEOPLE: _build_people,
    schemas.CATALOGUE: _build_catalogue,
}
