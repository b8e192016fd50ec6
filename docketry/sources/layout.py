"""Copy the source tables into a partitioned layout for incremental loads.

Spark cannot use Parquet statistics for data skipping on TIMESTAMP_NTZ columns, so even a nightly
load fully scans unpartitioned history tables. Partitioning by month enables partition pruning. The
few expert summonses, which every load reads in full, are partitioned apart from other dispatches.
"""

from functools import partial

from docketry.functions.dates import month_start
from docketry.functions.expressions import holds, alias_expressions
from docketry.session import run_concurrently
from docketry.sources import schemas
from docketry.sources.schemas import COURT_TABLE_SCHEMAS, PARTITION_TIME_EXPRS
from docketry.sources.tables import IS_EXPERT_SUMMONS, Sources, table_path


def write_partitioned_by_month(sources: Sources, folder: str) -> None:
    """Write all court tables to a new source directory, partitioning history tables by month."""
    run_concurrently(
        sources.spark,
        *(partial(_write, sources, t, folder) for t in COURT_TABLE_SCHEMAS),
    )


def _write(sources: Sources, table: str, folder: str) -> None:
    writer = sources[table].write
    # A partitioned write of an empty table produces no data files, so the schema would be lost.
    if table in PARTITION_TIME_EXPRS and not sources[table].isEmpty():
        partition_exprs = {
            schemas.MONTH_PARTITION: month_start(PARTITION_TIME_EXPRS[table])
        }
        if table == schemas.DISPATCHES:
            partition_exprs = {
                schemas.EXPERT_SUMMONS_PARTITION: f"int({holds(IS_EXPERT_SUMMONS)})",
                **partition_exprs,
            }
        rebalanced = (
            sources[table]
            .selectExpr("*", *alias_expressions(partition_exprs))
            .hint("rebalance", *partition_exprs)
        )
        writer = rebalanced.write.partitionBy(*partition_exprs)
    writer.parquet(table_path(folder, table))
