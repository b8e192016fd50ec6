"""Table definitions and checks for constraints that plain file storage does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from docketry.functions.expressions import literal
from docketry.operators.combine import aggregate, union_all, aggregate_to_rows


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of their target table."""


@dataclass(frozen=True)
class Table:
    """A stored table's definition. Expressions are SQL; a check that evaluates to null passes.

    ``defaults`` fill columns missing from the input, ``generated`` columns are always computed
    from the others, and rows with equal ``cluster_by`` are written to the same files. A table
    without a ``key`` supports appends but not upserts.

    If ``partitioned``, each file contains a single ``cluster_by`` value (a date or a number),
    which enables partition pruning. A key can change partitions only if ``rows_move`` is set.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    generated: Mapping[str, str] = field(default_factory=dict)
    cluster_by: str | None = None
    partitioned: bool = False
    rows_move: bool = False

    @property
    def partitions(self) -> str:
        """Aggregate expression for the distinct partition values of rows in this table's schema."""
        return f"collect_set(string({self.cluster_by}))"

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this table's schema, applying defaults and generated columns."""
        column_exprs = {
            **self.defaults,
            **{name: name for name in df.columns},
            **self.generated,
        }
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(c, 'NULL')} AS {dtype}) AS {c}"
                for c, dtype in self.columns.items()
            )
        )

    @property
    def breaches(self) -> dict[str, str]:
        """SQL predicates that match violating rows, keyed by row-level constraint name."""
        null_conditions = {
            f"{name}_nulo": f"{name} IS NULL" for name in (*self.key, *self.required)
        }
        return null_conditions | {
            name: f"({check}) IS FALSE" for name, check in self.checks.items()
        }

    @property
    def breach_counts(self) -> dict[str, str]:
        """Aggregate expressions that count violations of each constraint in ``breaches``."""
        return {
            name: f"count_if({condition})" for name, condition in self.breaches.items()
        }


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once."""
    return aggregate(df, key, copies="count(*)").filter("copies > 1")


def find_orphans(df: DataFrame, parent_df: DataFrame, foreign_key: str) -> DataFrame:
    """Return rows whose non-null ``foreign_key`` has no match in ``parent_df``."""
    return df.filter(f"{foreign_key} IS NOT NULL").join(
        parent_df, foreign_key, "left_anti"
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with an example row if ``violations`` is not empty."""
    # Use one parallel scan; with no violations, ``take`` would scan partitions in successive jobs.
    (example_row,) = violations.selectExpr("first(struct(*))").first()
    if example_row is not None:
        raise ConstraintError(f"{message}, such as {example_row.asDict()}")


def count_violations(
    table: Table, df: DataFrame, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count violations per constraint. ``parents`` maps foreign keys to their parent tables."""
    aggs_by_constraint = {
        name: {"qtd": count_expr} for name, count_expr in table.breach_counts.items()
    }
    key_violations = {"chave_repetida": find_duplicate_keys(df, table.key)} | {
        f"{key}_orfao": find_orphans(df, parent_df, key)
        for key, parent_df in (parents or {}).items()
    }
    counts = [aggregate_to_rows(df, "regra", aggs_by_constraint)] + [
        violations.selectExpr(f"{literal(name)} AS regra", "count(*) AS qtd")
        for name, violations in key_violations.items()
    ]
    return union_all(counts).selectExpr(f"{literal(table.name)} AS tabela", "*")
