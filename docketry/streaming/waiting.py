"""Buffer streamed hearings whose evaluation window has not closed yet.

A stream delivers each hearing only once. If its window is still open on the as-of date, the
hearing is buffered and reprocessed when the stream is started with a later as-of date.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from docketry.functions.dates import start_of_day
from docketry.operators.business_days import HORIZON_DAYS
from docketry.operators.constraints import Table
from docketry.sources.schemas import TABLE_SCHEMAS, HEARINGS
from docketry.sources.store import StreamProgress, Store, Transaction

_HEARING_ID = "id_processo_audiencia"


@dataclass(frozen=True)
class PendingHearingBuffer:
    """Buffer of pending hearings for the named stream, running as of the date ``as_of``."""

    stream: str
    as_of: date

    @property
    def table(self) -> Table:
        """The buffer's state table, which has the same schema as the hearings table."""
        return Table(f"{self.stream}_em_espera", TABLE_SCHEMAS[HEARINGS])

    def update(
        self, transaction: Transaction, incoming_df: DataFrame, resolved_df: DataFrame
    ) -> None:
        """Upsert incoming held hearings still unresolved within the horizon; evict the others."""
        cutoff = start_of_day(self.as_of - timedelta(days=HORIZON_DAYS))
        recent_df = incoming_df.filter(f"greatest(dt_inicio, dt_fim) >= {cutoff}")
        transaction.delete_matching(self.table, incoming_df.select(_HEARING_ID))
        transaction.append(
            self.table, recent_df.join(resolved_df, _HEARING_ID, "left_anti")
        )

    def take_up(
        self, store: Store, process_batch: Callable[[DataFrame, StreamProgress], None]
    ) -> None:
        """Reprocess the pending hearings as one batch, once each time the as-of date advances."""
        snapshot = store.snapshot()
        as_of_ordinal = self.as_of.toordinal()
        if as_of_ordinal > snapshot.progress.get(
            self.table.name, as_of_ordinal
        ) and not snapshot.is_empty(self.table):
            process_batch(snapshot.read(self.table), self.progress)

    @property
    def progress(self) -> StreamProgress:
        """Progress to commit with every batch, so the next run knows this run's as-of date."""
        return {self.table.name: self.as_of.toordinal()}
