"""Test helpers for comparing Spark results with DuckDB and overriding session config."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docketry.sources import schemas
from docketry.sources.tables import table_path


def run_sql(sql: str, location: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in schemas.TABLE_SCHEMAS:
            conn.read_parquet(table_path(location, table)).create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert multiset equality on the expected columns, rounding floats to 11 significant digits."""

    def normalize(value: Any) -> Any:
        return float(f"{value:.11g}") if isinstance(value, float) else value

    actual_counts, expected_counts = (
        Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())
        for table in (actual.select(expected.column_names), expected)
    )
    assert (
        not actual_counts - expected_counts
    ), f"unexpected rows of {expected.column_names}"
    assert (
        not expected_counts - actual_counts
    ), f"missing rows of {expected.column_names}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
