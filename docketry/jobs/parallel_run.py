"""Run the legacy and new loads side by side before cutover."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from docketry.functions.expressions import literal
from docketry.jobs import integrity, loads
from docketry.jobs.backlog import Backlog
from docketry.jobs.run_log import Run
from docketry.jobs.state import CURRENT_VERSION, STORE_AUDITS
from docketry.sources.store import Store
from docketry.sources.tables import Sources


@dataclass(frozen=True)
class ParallelRun:
    """Legacy and current stores with independent watermarks, plus a store for audit results."""

    legacy: Store
    current: Store
    audits: Store

    def audit(
        self,
        audit_date: date,
        version: str = CURRENT_VERSION,
        compared: Row | None = None,
    ) -> DataFrame:
        """Compare the two stores, upsert the result and return the full audit history.

        Immediately after a load with a legacy store, pass its result as ``compared``. The stored
        rows have not changed, so the join does not need to be repeated.
        """
        if compared is None:
            snapshots = self.legacy.snapshot(), self.current.snapshot()
            comparison = integrity.compare_stores(*snapshots, version)
        else:
            metric_columns = {
                name: lit(value) for name, value in compared.asDict().items()
            }
            comparison = self.audits.spark.range(1, numPartitions=1).withColumns(
                metric_columns
            )
        audit_result = comparison.selectExpr(
            "*",
            f"{literal(audit_date)} AS dt_auditoria",
            f"{literal(version)} AS versao_regra",
        )
        with self.audits.transaction() as txn:
            txn.upsert(STORE_AUDITS, audit_result)
        return self.audits.read(STORE_AUDITS)

    def backfill(self, sources: Sources, load_dates: Iterable[date]) -> "ParallelRun":
        """Run both loads and then the audit for each as-of date in sequence."""
        dates = list(load_dates)
        backlog = Backlog(sources, dates)
        for as_of in dates:
            loads.publish_legacy(sources, self.legacy, as_of, backlog=backlog)
            comparison_row = loads.load(
                sources, self.current, Run(as_of), self.legacy, backlog
            )
            self.audit(as_of, compared=comparison_row)
        return self
