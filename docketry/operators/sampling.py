"""Deterministic sampling based on a hash of the row ID, independent of input partitioning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from docketry.functions.expressions import literal
from docketry.operators.combine import top_per_key

_HASH_RANGE = 1 << 63


def stratified_sample_exact(
    df: DataFrame, stratum_col: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, or all rows of a smaller stratum."""
    order_by = f"{_sampling_hash(id_col, seed)}, {id_col}"
    return top_per_key(df, [stratum_col], order_by, size, "_drawn").drop("_drawn")


def stratified_sample_approx(
    df: DataFrame,
    stratum_col: str,
    id_col: str,
    stratum_counts: Mapping[str, int],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample about ``size`` rows per stratum without a shuffle, given each stratum's row count."""
    if not stratum_counts:
        return df.limit(0)
    cutoffs = " ".join(
        f"WHEN {literal(name)} THEN {_HASH_RANGE * min(size, total) // total - 1}"
        for name, total in stratum_counts.items()
    )
    return df.filter(
        f"{_sampling_hash(id_col, seed)} <= CASE {stratum_col} {cutoffs} END"
    )


def _sampling_hash(id_col: str, seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({seed:d}, {id_col}), 1)"
