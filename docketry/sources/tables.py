"""Read source tables and enforce their declared schemas.

A *location* specifies where the tables are stored:

* ``<folder>`` contains one ``<table>.parquet`` file or folder per table;
* ``catalog:<namespace>`` refers to tables in the session's catalog, such as a JDBC catalog;
* ``normalized:<location>`` is either of the above, in the operational database's layout.
"""

from collections.abc import Callable
from datetime import date
from functools import cache, lru_cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketry import codes
from docketry.functions.expressions import first_match, literal
from docketry.operators.combine import prefilter
from docketry.session import run_concurrently
from docketry.sources import schemas
from docketry.sources.folder import Folder
from docketry.sources.normalized import denormalize_table

CATALOG_PREFIX = "catalog:"
NORMALIZED_PREFIX = "normalized:"

IS_EXPERT_SUMMONS = f"ds_origem_expediente = {literal(codes.EXAM_ORIGIN)}"

# Stored types that can be widened losslessly to each declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
}


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema."""


class Sources:
    """The source tables of one installation, each opened lazily by ``read_table(name)``."""

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = read_table
        self._read = cache(read_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self.since(table, None)

    def since(self, table: str, start_date: date | None) -> DataFrame:
        """Read a history table, pruning months before ``start_date`` if partitioned by month.

        Earlier rows may remain, so callers must still filter on the timestamp.
        """
        df = self._read(table)
        month_column = schemas.MONTH_PARTITION
        if table not in schemas.PARTITION_TIME_EXPRS or month_column not in df.columns:
            return df
        if start_date:
            df = df.filter(f"{month_column} >= {literal(start_date.replace(day=1))}")
        return df.drop(*schemas.PARTITION_COLUMNS)

    def expert_calls(self) -> DataFrame:
        """Return expert summons dispatches of any date, as an old one may apply to a new exam."""
        df = self._read(schemas.DISPATCHES)
        if schemas.EXPERT_SUMMONS_PARTITION in df.columns:
            df = df.filter(f"{schemas.EXPERT_SUMMONS_PARTITION} = 1")
        return df.filter(IS_EXPERT_SUMMONS).drop(*schemas.PARTITION_COLUMNS)

    def code_list(self, name: str) -> DataFrame:
        """Return one code list, such as ``tipo_audiencia``, from the combined catalogue table."""
        return self[schemas.CATALOGUE].filter(f"catalogo = {literal(name)}")

    def open_all(self) -> "Sources":
        """Eagerly open all court tables in parallel and return ``self``."""
        run_concurrently(
            self.spark,
            *(partial(self._read, table) for table in schemas.COURT_TABLE_SCHEMAS),
        )
        return self

    def reopened(self) -> "Sources":
        """Return refreshed sources, since an open table does not pick up newly added files."""
        return Sources(self.spark, self._open)

    def later_extract(self) -> "Sources":
        """Return the sources as of the second extract."""

        def read_table(table: str) -> DataFrame:
            if table == schemas.MOVEMENTS:
                return self[table].unionByName(self[schemas.NEW_MOVEMENTS])
            return self._read(
                schemas.LATER_HEARINGS if table == schemas.HEARINGS else table
            )

        return Sources(self.spark, read_table)

    def narrowed_to(self, hearings_df: DataFrame, hearing_count: int) -> "Sources":
        """Return sources prefiltered to the given hearings' cases; other cases may remain."""

        def read_table(table: str) -> DataFrame:
            case_id_column = schemas.CASE_ID_COLUMNS.get(table)
            # Do not filter dispatches: an exam may reference one filed under another case.
            if case_id_column is None or table == schemas.DISPATCHES:
                return self._read(table)
            case_ids_df = hearings_df.selectExpr(f"id_processo_trf AS {case_id_column}")
            return prefilter(self._read(table), case_ids_df, hearing_count)

        return Sources(self.spark, read_table)


def open_sources(spark: SparkSession, location: str) -> Sources:
    """Return the sources at a location. Opening a missing or invalid table raises ``SourceError``."""
    return Sources(
        spark,
        lambda table: enforce_schema(table, _read_raw_table(spark, location, table)),
    )


def enforce_schema(table: str, raw_df: DataFrame) -> DataFrame:
    """Select the declared columns, cast to their declared types, plus any partition columns.

    Missing columns are rejected because they would read as null and silently change labels.
    """
    declared_schema = schemas.TABLE_SCHEMAS[table]
    if raw_df.dtypes == list(declared_schema.items()):
        return raw_df
    stored_types = dict(raw_df.dtypes)
    return raw_df.selectExpr(
        *(
            f"{_cast_to_declared_type(table, name, stored_types.get(name))} AS {name}"
            for name in declared_schema
        ),
        *(name for name in schemas.PARTITION_COLUMNS if name in stored_types),
    )


def table_path(folder: str, table: str) -> str:
    """Return the path of a table within a source folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def table_folder(spark: SparkSession, location: str, table: str) -> str | None:
    """Return the table's Parquet folder, or ``None`` if it is not stored as a folder."""
    path = table_path(location, table)
    return (
        path if _is_plain_path(location) and Folder(spark, path).is_folder() else None
    )


def _is_plain_path(location: str) -> bool:
    return not location.startswith((CATALOG_PREFIX, NORMALIZED_PREFIX))


def _read_raw_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    if location.startswith(NORMALIZED_PREFIX):
        base_location = location.removeprefix(NORMALIZED_PREFIX)
        return denormalize_table(partial(_read_raw_table, spark, base_location), table)
    try:
        if location.startswith(CATALOG_PREFIX):
            return spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{table}")
        path = Folder(spark, table_path(location, table))
        stamp = path.stamp() if path.exists(".") else None
        return spark.read.schema(_read_cached_schema(spark, path.path, stamp)).parquet(
            path.path
        )
    except AnalysisException as error:
        raise SourceError(f"table {table} is missing from {location}") from error


@lru_cache(maxsize=256)
def _read_cached_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int] | None
) -> StructType:
    """Infer the schema and cache it until the path is modified, as inference runs a Spark job."""
    return spark.read.parquet(path).schema


def _cast_to_declared_type(table: str, column: str, stored_type: str | None) -> str:
    declared_type = schemas.TABLE_SCHEMAS[table][column]
    if stored_type is None:
        raise SourceError(f"table {table} lacks the column {column}")
    if (
        stored_type == "boolean"
        and table == schemas.CALENDAR
        and column in schemas.CALENDAR_FLAGS
    ):
        return first_match({codes.YES: column, codes.NO: f"NOT {column}"})
    if stored_type != declared_type and stored_type not in _NARROWER_TYPES.get(
        declared_type, ()
    ):
        raise SourceError(
            f"column {table}.{column} is {stored_type}, but must be {declared_type}"
        )
    return f"CAST({column} AS {declared_type})"
