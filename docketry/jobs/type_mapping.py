"""Build and maintain the table that maps hearing types to rule categories and variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry import codes
from docketry.functions.expressions import listed, literal, is_in
from docketry.functions.hearing_types import CATEGORY, VARIANT
from docketry.jobs.state import TYPE_MAPPING
from docketry.operators.combine import union_all
from docketry.sources.store import Store
from docketry.sources.tables import Sources


def build_known_type_mapping(spark: SparkSession, confirmed_on: date) -> DataFrame:
    """Build the mapping defined by the rules, using each type's category as its description."""
    category = f"coalesce({CATEGORY}, {literal(codes.OUT_OF_SCOPE)})"
    known_types = spark.sql(
        f"SELECT explode(array({listed(codes.KNOWN_TYPES)})) AS id_tipo_audiencia"
    )
    return known_types.selectExpr(
        "id_tipo_audiencia",
        f"{category} AS categoria_regra",
        f"{category} AS descricao",
        f"{VARIANT} AS variante",
        f"{literal(confirmed_on)} AS data_confirmacao",
    )


def build_full_type_mapping(sources: Sources, confirmed_on: date) -> DataFrame:
    """Extend the known mapping with other active catalogue types, as unmapped and unconfirmed."""
    unknown_types = sources.code_list("tipo_audiencia").filter(
        f"in_ativo = {literal(codes.YES)} AND NOT {is_in('codigo', codes.KNOWN_TYPES)}"
    )
    unmapped = unknown_types.selectExpr(
        "codigo AS id_tipo_audiencia",
        f"{literal(codes.UNMAPPED)} AS categoria_regra",
        "descricao",
    )
    return union_all([build_known_type_mapping(sources.spark, confirmed_on), unmapped])


def upsert_mapping(store: Store, mapping: DataFrame) -> None:
    """Upsert hearing types into the mapping table, preserving manually maintained columns."""
    preserved_columns = {
        name: f"old.{name}" for name in ("descricao", "status_no_documento")
    }
    with store.transaction() as txn:
        txn.upsert(TYPE_MAPPING, mapping, on_match=preserved_columns)
