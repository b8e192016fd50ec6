"""Stream-stream join of hearings and dispatches, independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.dates import month_start
from docketry.operators.business_days import HORIZON_DAYS
from docketry.operators.combine import aggregate, union_all
from docketry.operators.constraints import Table
from docketry.operators.intervals import aggregate_daily_events
from docketry.period import Period
from docketry.plans import population
from docketry.plans.calendar import as_windows, closed_windows, due_hearings
from docketry.plans.histories import diligence_dispatches
from docketry.session import run_concurrently
from docketry.sources.schemas import TABLE_SCHEMAS, DISPATCHES, to_ddl
from docketry.sources.store import StreamProgress, Store
from docketry.sources.tables import Sources
from docketry.streaming import runner
from docketry.streaming.months import get_month_partitions
from docketry.streaming.waiting import PendingHearingBuffer

_CREATED_AT = "dt_criacao_expediente"
_DISPATCH_ID = "id_processo_expediente"

# Pick the earliest dispatch by creation time, then ID, both within a batch and on upsert.
_FIRST_DISPATCH_AGGS = {
    name: f"min(struct({_CREATED_AT}, {_DISPATCH_ID})).{name}"
    for name in (_CREATED_AT, _DISPATCH_ID)
}
_FIRST_DISPATCH_UPDATES = {
    name: f"least(struct(old.{_CREATED_AT}, old.{_DISPATCH_ID}), struct(new.{_CREATED_AT}, new.{_DISPATCH_ID})).{name}"
    for name in (_CREATED_AT, _DISPATCH_ID)
}

# Join state for matching rows that arrive later on the other side. Each batch stores only the
# earliest dispatch per case and day, since no other can be the first in a window.
SEEN_WINDOWS = Table(
    name="janela_recebida",
    columns={
        "id_processo_audiencia": "bigint",
        "id_processo": "bigint",
        "dt_audiencia": "timestamp_ntz",
        "dt_fim_janela": "timestamp_ntz",
    },
    cluster_by=month_start("dt_audiencia"),
    partitioned=True,
)
SEEN_DISPATCHES = Table(
    name="diligencia_recebida",
    columns={
        "id_processo": "bigint",
        _DISPATCH_ID: "bigint",
        _CREATED_AT: "timestamp_ntz",
    },
    cluster_by=month_start(_CREATED_AT),
    partitioned=True,
)

FIRST_DILIGENCES = Table(
    name="primeira_diligencia",
    columns={
        "id_processo_audiencia": "bigint",
        _DISPATCH_ID: "bigint",
        _CREATED_AT: "timestamp_ntz",
    },
    key=("id_processo_audiencia",),
    cluster_by="shiftright(id_processo_audiencia, 22)",
    partitioned=True,
)


def start_diligence_join(
    hearings_df: DataFrame,
    dispatches_df: DataFrame,
    sources: Sources,
    store: Store,
    period: Period,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the earliest diligence document per closed window in ``FIRST_DILIGENCES``.

    Each side of a batch joins only the other side's month partitions that a window can span.
    """
    pending = PendingHearingBuffer(FIRST_DILIGENCES.name, period.as_of)

    def join_and_upsert(
        held_df: DataFrame, dispatch_batch_df: DataFrame, progress: StreamProgress
    ) -> None:
        static_sources = sources.reopened()
        windows_df = closed_windows(
            due_hearings(held_df, period), static_sources, period
        )
        daily_dispatches_df = _get_first_daily_dispatches(
            diligence_dispatches(dispatch_batch_df, static_sources)
        )
        with store.transaction({**progress, **pending.progress}) as txn:
            previous_snapshot = store.snapshot()
            new_windows_df, new_dispatches_df = run_concurrently(
                store.spark,
                lambda: txn.append(SEEN_WINDOWS, windows_df),
                lambda: txn.append(SEEN_DISPATCHES, daily_dispatches_df),
            )
            dispatch_months, window_months, _ = run_concurrently(
                store.spark,
                lambda: get_month_partitions(
                    new_windows_df, "dt_audiencia", days_after=HORIZON_DAYS
                ),
                lambda: get_month_partitions(
                    new_dispatches_df, _CREATED_AT, days_before=HORIZON_DAYS
                ),
                lambda: pending.update(txn, held_df, new_windows_df),
            )
            match_dfs = [
                as_windows(new_windows_df).join(
                    txn.read(SEEN_DISPATCHES, dispatch_months), _CREATED_AT
                ),
                as_windows(previous_snapshot.read(SEEN_WINDOWS, window_months)).join(
                    new_dispatches_df, _CREATED_AT
                ),
            ]
            first_diligences_df = aggregate(
                union_all(match_dfs), FIRST_DILIGENCES.key, **_FIRST_DISPATCH_AGGS
            )
            txn.upsert(FIRST_DILIGENCES, first_diligences_df, _FIRST_DISPATCH_UPDATES)

    def process_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        join_and_upsert(
            _select_join_side(batch_df, "hearing"),
            _select_join_side(batch_df, "dispatch"),
            progress,
        )

    empty_dispatches_df = store.spark.createDataFrame(
        [], to_ddl(TABLE_SCHEMAS[DISPATCHES])
    ).limit(0)
    pending.take_up(
        store,
        lambda held_df, progress: join_and_upsert(
            held_df, empty_dispatches_df, progress
        ),
    )
    held_df = population.held(hearings_df, period).selectExpr(
        *population.AS_HEARING_ROW
    )
    join_sides = {"hearing": held_df, "dispatch": dispatches_df}
    combined_df = union_all(
        df.selectExpr(f"struct(*) AS {side}") for side, df in join_sides.items()
    )
    return runner.start(combined_df, store, FIRST_DILIGENCES.name, process_batch, every)


def _select_join_side(batch_df: DataFrame, side: str) -> DataFrame:
    return batch_df.filter(f"{side} IS NOT NULL").selectExpr(f"{side}.*")


def _get_first_daily_dispatches(dispatches_df: DataFrame) -> DataFrame:
    renamed_df = dispatches_df.withColumnRenamed("id_processo_trf", "id_processo")
    return aggregate_daily_events(
        renamed_df,
        "id_processo",
        _CREATED_AT,
        **{_DISPATCH_ID: _FIRST_DISPATCH_AGGS[_DISPATCH_ID]},
    )
