"""Trailing window aggregates that avoid shuffling all of a key's rows to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docketry.operators.pieces import with_range_buckets


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    day: str,
    order_by: str,
    n: int,
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Add aggregates over the ``n`` preceding rows with the same key.

    ``order_by`` lists the sort columns, and ``day`` must be non-decreasing in that order. The first
    window is partitioned by key and day, with skewed days split into range buckets, and gives
    final results for all but the first ``n`` rows of each partition. Those rows' predecessors are
    among the first and last ``n`` rows of the current and earlier partitions, so the second window
    only needs to bring each key's boundary rows together.
    """
    key_list = ", ".join(keys)
    frame = f"ORDER BY {order_by} ROWS BETWEEN {n:d} PRECEDING AND 1 PRECEDING"
    local_partition = f"PARTITION BY {key_list}, _day, _piece"
    boundary_partition = (
        f"PARTITION BY {key_list}, if(_opens OR _closes, NULL, struct(_day, _piece))"
    )

    bucketed = with_range_buckets(
        rows.selectExpr("*", f"{day} AS _day"), [*keys, "_day"], f"struct({order_by})"
    )
    with_local_aggs = bucketed.selectExpr(
        "*",
        f"row_number() OVER ({local_partition} ORDER BY {order_by}) <= {n:d} AS _opens",
        f"lead(_day, {n:d}) OVER ({local_partition} ORDER BY {order_by}) IS NULL AS _closes",
        *(
            f"{agg_expr} OVER ({local_partition} {frame}) AS _local_{name}"
            for name, agg_expr in agg_exprs.items()
        ),
    )
    return with_local_aggs.selectExpr(
        *rows.columns,
        *(
            f"if(_opens, {agg_expr} OVER ({boundary_partition} {frame}), _local_{name}) AS {name}"
            for name, agg_expr in agg_exprs.items()
        ),
    )
