"""Distributed global ordering using deterministic key ranges and two-level prefix sums."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    get,
    lit,
    log2,
    lpad,
    sequence,
    size,
    when,
)

from docketry.llm.columns import uniform

MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of a string key; each value in ``bounds`` starts a new range."""

    bounds: Sequence[str]

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def index(self, key_col: str) -> Column:
        """Return the index of the range containing the value of ``key_col``."""
        return search_sorted(lit(list(self.bounds)).cast("array<string>"), col(key_col))


def search_sorted(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_index - 1) <= value, next_index).otherwise(
            index
        )

    exponents = sequence(log2(size(sorted_array) + 1).cast("int"), lit(0))
    return aggregate(exponents, lit(0), advance)


def compute_balanced_ranges(
    df: DataFrame, key_col: str, weight: Column, range_weight: int, at_least: int = 1
) -> KeyRanges:
    """Split a short string key into ranges with a total weight of about ``range_weight`` each.

    Unlike those of ``repartitionByRange``, the ranges are balanced by row weight, are
    deterministic, and support key lookups. Only a fixed-size sample per range is collected.
    """
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    num_ranges = min(max(math.ceil(total_weight / range_weight), at_least), MAX_RANGES)
    if num_ranges == 1 or not total_weight:
        return KeyRanges([])
    sampled = df.filter(
        uniform(0, key_col) < weight * (num_ranges * _SAMPLES_PER_RANGE / total_weight)
    )
    sample_keys = sorted(
        value for (value,) in sampled.select(key_col).distinct().collect()
    )
    bound_indices = {len(sample_keys) * i // num_ranges for i in range(num_ranges)} - {
        0
    }
    return KeyRanges([sample_keys[i] for i in sorted(bound_indices)])


def to_sortable_hex(number: Column) -> Column:
    """Encode a long as a 16-character hex string that preserves numeric sort order."""
    return lpad(F.hex(number.cast("long").bitwiseXOR(lit(-(1 << 63)))), 16, "0")


def with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    block: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows in the group.

    ``block`` must be non-decreasing in ``order_cols`` order, and neither it nor the group columns
    may be null. A task then processes one block's rows or one total per block, never a whole group.
    """
    keys = [*group_cols, "_block"]
    with_blocks = df.withColumns({"_block": block, "_value": value})
    block_window = Window.partitionBy(*group_cols).orderBy("_block")
    block_offsets = (
        with_blocks.groupBy(*keys)
        .agg(F.sum("_value").alias("_total"))
        .select(
            *keys, (F.sum("_total").over(block_window) - col("_total")).alias("_base")
        )
    )
    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_base") + F.sum("_value").over(row_window) - col("_value")
    return with_blocks.join(block_offsets, keys).select(
        *df.columns, prefix_sum.alias("before")
    )
