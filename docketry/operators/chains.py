"""Resolve chains of any depth to their terminal nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docketry.functions.expressions import alias_expressions
from docketry.operators.combine import union_all
from docketry.sources.scratch import write_with_metrics, write_table


def resolve_chains(
    edges: DataFrame,
    node_col: str,
    target_col: str,
    target_attributes: Sequence[str] = (),
) -> DataFrame:
    """Resolve each edge's ``target_col`` to its chain's terminal node and count the ``hops``.

    ``edges`` has one row per node with an outgoing edge; a target with no row is terminal.
    The ``target_attributes`` columns describe the target and are updated with it. If a chain
    leads into a cycle, these columns, the target and ``hops`` are null.

    Uses pointer jumping, so a chain of length n takes about log2(n) iterations.
    Each iteration is materialized and processes only the unresolved edges.
    """
    propagated_cols = [target_col, *target_attributes]
    fixed_cols = [name for name in edges.columns if name not in propagated_cols]
    pending = write_table(edges.selectExpr("*", "1L AS hops", "false AS _ended"))
    resolved_dfs: list[DataFrame] = []
    while True:
        next_edges = union_all([pending, *resolved_dfs]).selectExpr(
            *(
                f"{name} AS _next_{name}"
                for name in [node_col, *propagated_cols, "hops", "_ended"]
            )
        )
        is_terminal = f"_next_{node_col} IS NULL"
        updated_edges = pending.join(
            next_edges, expr(f"{target_col} = _next_{node_col}"), "left"
        ).selectExpr(
            *fixed_cols,
            *alias_expressions(
                {
                    name: f"if({is_terminal}, {name}, _next_{name})"
                    for name in propagated_cols
                }
            ),
            "hops + coalesce(_next_hops, 0) AS hops",
            f"{is_terminal} OR _next__ended AS _ended",
        )
        materialized, counts = write_with_metrics(
            updated_edges,
            {"ended": "count_if(_ended)", "pending": "count_if(NOT _ended)"},
        )
        resolved_dfs.append(materialized.filter("_ended"))
        pending = materialized.filter("NOT _ended")
        # Each iteration resolves the shortest pending chain, so no progress means only cycles remain.
        if not counts["pending"] or not counts["ended"]:
            return union_all([*resolved_dfs, pending.selectExpr(*fixed_cols)]).drop(
                "_ended"
            )
