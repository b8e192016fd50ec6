"""Range bucketing of skewed groups for window functions, analogous to AQE skew join handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from docketry.operators.combine import aggregate, top_per_key
from docketry.sources.scratch import write_table

_SKEW_THRESHOLD_CONF = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"

# Sampling fraction, and the minimum number of sampled rows for a group to count as skewed.
_SAMPLE_SHARE = 0.01
_CROWDED = 16

# Cap the broadcast at this many groups, each with up to 2 ** 7 - 1 range bounds. A skewed group
# left unsplit contains at most about 0.1% of all rows.
_MAX_GROUPS = 1_000
_SEARCH_STEPS = 7


def with_range_buckets(
    rows: DataFrame, group_keys: Sequence[str], sort_expr: str
) -> DataFrame:
    """Add ``_piece``, a bucket index that is non-decreasing in ``sort_expr`` within each group.

    Skewed groups are split at sampled values, giving similarly sized buckets regardless of the
    distribution; other groups get a single bucket. The input is materialized before sampling
    to avoid rescanning its sources. All of this is skipped if the whole input is smaller than
    the skew threshold.
    """
    if _is_small(rows):
        return rows.selectExpr("*", "0 AS _piece")
    materialized = write_table(rows).selectExpr("*", "0 AS _piece")
    with_sort_key = materialized.selectExpr("*", f"{sort_expr} AS _position")
    bucketed = with_sort_key.join(
        broadcast(_sample_range_bounds(with_sort_key, group_keys)),
        list(group_keys),
        "left",
    )
    # Binary search for the number of bounds below the row's sort key, unrolled to stay in codegen.
    for step in (1 << power for power in reversed(range(_SEARCH_STEPS))):
        exceeds_bound = f"get(_cuts, _piece + {step - 1}) < _position"
        bucketed = bucketed.withColumn(
            "_piece", expr(f"_piece + if({exceeds_bound}, {step}, 0)")
        )
    return bucketed.selectExpr(*materialized.columns)


def _sample_range_bounds(rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sample sorted range bounds for the largest skewed groups.

    Group size is estimated from the lowest random draws, which are smaller for larger groups.
    """
    with_random = rows.selectExpr(*group_keys, "_position", "rand(0) AS draw")
    sample = with_random.filter(f"draw < {_SAMPLE_SHARE}")
    group_bounds = aggregate(
        top_per_key(sample, group_keys, "draw", (1 << _SEARCH_STEPS) - 1),
        group_keys,
        _cuts="sort_array(collect_list(_position))",
        estimated_rows="try_divide(count(*), max(draw))",
    )
    skewed_groups = group_bounds.filter(f"size(_cuts) >= {_CROWDED}")
    return (
        skewed_groups.orderBy(desc("estimated_rows"))
        .limit(_MAX_GROUPS)
        .drop("estimated_rows")
    )


def _is_small(rows: DataFrame) -> bool:
    spark = rows.sparkSession
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    threshold_bytes = java_utils.byteStringAsBytes(spark.conf.get(_SKEW_THRESHOLD_CONF))
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < threshold_bytes
    )
