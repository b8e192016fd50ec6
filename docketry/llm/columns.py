"""Column expressions that the corpus operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null reads as the empty text."""
    return coalesce(col(name), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """``text_or_empty`` with U+FFFD for bytes that are not UTF-8, which Python would refuse."""
    return make_valid_utf8(text_or_empty(name))


def fingerprint(*values: Column | str) -> Column:
    """128 bits that identify the values, nulls included. Never null itself."""
    parts = [*values, *map(isnull, values)]
    return struct(
        *(xxhash64(lit(half), *parts).alias(half) for half in ("high", "low"))
    )


def row_fingerprint(rows: DataFrame) -> Column:
    """The fingerprint of all columns. Maps cannot be hashed, so they count by their JSON."""
    columns = (
        (col(f"`{name.replace('`', '``')}`"), kind) for name, kind in rows.dtypes
    )
    return fingerprint(
        *(to_json(value) if "map<" in kind else value for value, kind in columns)
    )


def uniform(seed: int, *values: Column | str) -> Column:
    """A draw strictly between 0 and 1 that the seed and the values decide, so retries agree."""
    return (shiftrightunsigned(xxhash64(lit(seed), *values), 12) + 0.5) / float(1 << 52)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` reads it per element."""
    return transform(array(value), use)[0]


def wrap_columns(rows: DataFrame, /, **derived: Column) -> DataFrame:
    """Put the caller's columns out of the way in a struct ``row``, beside derived ones."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in derived.items())
    )


def unwrap_columns(rows: DataFrame, /, **results: Column) -> DataFrame:
    """The wrapped columns and the results; a result takes the place of a column of its name."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): col("row").getField(name).alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in results.items()}
    return rows.select(*columns.values())
