"""Staging tables for the corpus operators, stored in the session's shared checkpoint directory.

A step's shuffle files are deleted as soon as its table is written. Peak disk usage is therefore
set by the largest step rather than by all steps combined, and losing an executor requires
recomputing at most one step.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, octet_length

from docketry.llm.columns import fingerprint
from docketry.sources.folder import Folder
from docketry.sources.scratch import new_scratch_path, write_with_metrics

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace:
    """Manages staging tables that last until the application ends or the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, new_scratch_path(spark, "corpus"))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove_new_subfolders()

    def new_path(self) -> str:
        """Return an unused path accessible to all executors."""
        return self._folder.qualified(self._folder.new_subfolder())

    def measured(
        self, rows: DataFrame, /, **agg_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the rows, and return them with their ``count`` and the named aggregates."""
        with _temporary_conf(self._spark, _WRITE_CONF):
            return write_with_metrics(
                rows, {"count": "count(*)", **agg_exprs}, self.new_path()
            )

    def table(self, rows: DataFrame) -> DataFrame:
        """Write the rows and read them back."""
        return self.measured(rows)[0]


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows for the application's lifetime, so returned DataFrames can still read them."""
    return Workspace(rows.sparkSession).table(rows)


def deduplicate_with_ids(
    rows: DataFrame, column: str, /, **agg_exprs: str
) -> DataFrame:
    """Deduplicate by ``column``, adding a ``copies`` count, fingerprint ``key`` and short ``node`` ID.

    Strings with adjacent IDs have similar lengths. IDs are stable only after the rows are written.
    """
    aggregates = (F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    return (
        rows.groupBy(column)
        .agg(count("*").alias("copies"), *aggregates)
        .sortWithinPartitions(octet_length(column))
        .withColumns(
            {"key": fingerprint(column), "node": monotonically_increasing_id()}
        )
    )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
