"""Union, aggregation, filter and join helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from docketry.functions.expressions import literal, alias_expressions
from docketry.functions.ratios import percent

MAX_BROADCAST_KEYS = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(tag_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_all``, but prepend ``tag_col`` with the name of each row's source DataFrame."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {tag_col}", "*")
        for name, df in dfs_by_name.items()
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by the key expressions and compute the named aggregate expressions."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, alias_expressions(agg_exprs)))


def aggregate_to_rows(
    rows: DataFrame, tag_col: str, aggs_by_tag: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row of global aggregates per entry in ``aggs_by_tag``, labeled in ``tag_col``.

    Runs in a single pass and, unlike ``groupBy``, emits a row for every tag even on empty input.
    """
    structs = (
        f"struct({', '.join(alias_expressions({tag_col: literal(tag), **agg_exprs}))})"
        for tag, agg_exprs in aggs_by_tag.items()
    )
    return rows.selectExpr(f"inline(array({', '.join(structs)}))")


def with_percent_of_total(
    counts: DataFrame, output_col: str = "pct", within: str | None = None
) -> DataFrame:
    """Add each ``qtd`` as a percentage of its total. Use only on small, pre-aggregated input."""
    total = f"sum(qtd) OVER ({f'PARTITION BY {within}' if within else ''})"
    return counts.selectExpr("*", f"{percent('qtd', total).rounded} AS {output_col}")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "posicao",
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked from 1. ``order_by`` should be a total order.

    The limit is applied per input partition before each key's rows are shuffled together. Spark
    does this automatically only for small limits. With no keys, returns the global top rows.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
        )
        rank_expr = (
            f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS {rank_col}"
        )
        return candidates.selectExpr("*", rank_expr).filter(f"{rank_col} <= {limit:d}")

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.selectExpr("*", "spark_partition_id() AS _task")
        rows = rank_and_limit(with_partition_id, [*keys, "_task"]).drop(
            "_task", rank_col
        )
    return rank_and_limit(rows, keys)


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter like ``where``, but prevent predicate pushdown.

    Spark pushes a filter below a projection by inlining each column's definition at every
    reference. For a column derived in several steps, the generated code becomes too large to
    JIT-compile. A generator that emits zero or one row is never pushed down.
    """
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(1), NULL)) AS _kept"
    ).drop("_kept")


def prefilter(rows: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Apply a best-effort semi-join on all columns of ``keys_df``, which has ``key_count`` rows.

    A small key set is broadcast and applied at the scan. A large one would require shuffling
    ``rows``, which costs more than the filter saves, so the input is returned unfiltered.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(broadcast(keys_df), keys_df.columns, "left_semi").selectExpr(
        *rows.columns
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that adaptive query execution (AQE) can always split for skew.

    Spark skips skew optimization when a join shares its partitioning with an adjacent
    aggregation. Packing the join keys into a struct gives the join its own shuffles, so a hot
    key in ``rows`` is spread over many tasks.
    """
    key_struct = f"struct({', '.join(keys)}) AS _keys"
    return (
        rows.selectExpr("*", key_struct)
        .join(lookup.selectExpr("*", key_struct).drop(*keys), "_keys", how)
        .drop("_keys")
    )
