"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "data",
    "size",
    "copy",
    "place",
    "range",
    "bucket",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text unique to ``seed``, with a few sentences per line."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [". "] * 2 + [".\n"]
    words = (
        "".join(rng.choices(string.ascii_lowercase + "éß", k=6))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = generate_text(-seed * 100_003 - index - 10**9, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Sequence[tuple | str | None]) -> DataFrame:
    """Build a (doc_id, text, source) DataFrame; a bare text gets its index and source "web"."""
    records = [
        row if isinstance(row, tuple) else (index, row, "web")
        for index, row in enumerate(rows)
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.table(list(zip(*records)) or [[], [], []], schema=schema)
    return spark.createDataFrame(table).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, and duplicate IDs, texts and rows."""
    return [
        (9001, None, "web"),
        (9002, "", None),
        (9003, " \n\t ", "web"),
        (None, generate_text(9004, 80), "web"),
        (None, None, None),
        (9005, generate_text(9005, 30_000), "books"),
        (9006, generate_text(9006, 70), "web"),
        (9006, generate_text(9006, 70), "web"),
        (9007, generate_text(9007, 60), None),
        (9007, generate_text(9008, 60), "web"),
        (9009, "🙂 ünï\u00a0cödé\u2003 \x00 漢字\r\n", "web"),
    ]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def load_sample_texts(sample_dir: Path) -> dict[int, str]:
    table = pq.read_table(sample_dir / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
