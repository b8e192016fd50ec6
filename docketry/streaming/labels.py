"""Streaming label updates, so that no hearing is skipped by a date watermark."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry import codes
from docketry.functions.dates import month_start
from docketry.functions.expressions import literal
from docketry.jobs.labelling import label
from docketry.jobs.loads import RECALCULATION_UPDATES, upsert_labels
from docketry.jobs.run_log import Run, logged
from docketry.operators.combine import aggregate, top_per_key
from docketry.operators.constraints import Table
from docketry.operators.intervals import Windows, aggregate_daily_events
from docketry.period import Period
from docketry.plans import milestones, population
from docketry.plans.classification import (
    LEGACY_WINDOW_DAYS,
    LEGACY_WINDOW_END,
    classify_legacy,
)
from docketry.plans.histories import IS_LEGACY_OUTCOME, with_code_paths
from docketry.sources.store import StreamProgress, Store, Transaction
from docketry.sources.tables import Sources
from docketry.streaming import runner
from docketry.streaming.months import get_month_partitions
from docketry.streaming.waiting import PendingHearingBuffer

LEGACY_LABELS = Table(
    name="rotulo_legado",
    columns={
        "id_processo_audiencia": "bigint",
        "id_processo": "bigint",
        "dt_audiencia": "timestamp_ntz",
        "status": "string",
        "dt_primeiro_desfecho": "timestamp_ntz",
    },
    key=("id_processo_audiencia",),
    cluster_by=month_start("dt_audiencia"),
    partitioned=True,
)

# Each batch's earliest outcome per case and day, retained for hearings that become due later.
SEEN_OUTCOMES = Table(
    name="desfecho_recebido",
    columns={"id_processo": "bigint", "dt_atualizacao": "timestamp_ntz"},
    cluster_by=month_start("dt_atualizacao"),
    partitioned=True,
)

_EFFECTIVE_STATUS_EXPR = f"{literal(codes.EFFECTIVE)} AS status"
_FIRST_OUTCOME_UPDATES = {
    "dt_primeiro_desfecho": "least(old.dt_primeiro_desfecho, new.dt_primeiro_desfecho)"
}

# Deduplicate hearings within a batch, keeping the version with the latest end time.
_DEDUP_ORDER = "dt_fim DESC, dt_inicio DESC, id_tipo_audiencia, id_sala_fisica"

# A redelivered hearing with an unchanged result does not count as reprocessed.
_RESULT_COLUMNS = ("data_calculo", "classificacao", "hash_condicoes_sinal")
_IS_SAME_RESULT = " AND ".join(f"old.{name} <=> new.{name}" for name in _RESULT_COLUMNS)
_IDEMPOTENT_UPDATES = {
    name: f"if({_IS_SAME_RESULT}, old.{name}, {expr})"
    for name, expr in RECALCULATION_UPDATES.items()
}


def start_fact_load(
    hearings: DataFrame,
    sources: Sources,
    store: Store,
    run: Run,
    every: str | None = None,
) -> StreamingQuery:
    """Label each hearing batch against the full sources, upsert the fact table and log the run.

    Hearings that cannot be labelled yet are buffered until a restart with a later as-of date.
    """
    pending = PendingHearingBuffer(f"fact-{run.version}", run.as_of)

    def process_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        with logged(store, run, {**progress, **pending.progress}) as attempt:
            latest_df = top_per_key(
                batch_df, ["id_processo_audiencia"], _DEDUP_ORDER, 1
            )
            staged_df, metrics = attempt.tables.stage(
                latest_df, count="count(*)", eve="date_sub(date(min(dt_inicio)), 1)"
            )
            # Other cases and history before the batch's earliest hearing cannot affect the labels.
            batch_sources = sources.reopened().narrowed_to(staged_df, metrics["count"])
            period = Period(run.as_of, metrics["eve"] or run.as_of)
            labelled = label(
                batch_sources, period, run.version, staged_df, held_back=True
            )
            upserted_df = upsert_labels(
                labelled, attempt, publish=False, on_match=_IDEMPOTENT_UPDATES
            )
            pending.update(attempt.tables, staged_df, upserted_df)

    pending.take_up(store, process_batch)
    held_df = population.held(hearings, Period(run.as_of)).selectExpr(
        *population.AS_HEARING_ROW
    )
    return runner.start(held_df, store, pending.stream, process_batch, every)


def start_legacy_labels(
    movements_df: DataFrame,
    sources: Sources,
    store: Store,
    period: Period,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``LEGACY_LABELS`` as movements arrive; an effective label never reverts.

    On startup, backfill the period's missing hearings, labelling them from the judgment
    bookings and the outcomes received so far.
    """
    with store.transaction() as txn:
        _add_due_hearings(
            txn, classify_legacy(sources, period, [milestones.LEGACY_BOOKING])
        )

    def process_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        with store.transaction(progress) as txn:
            daily_outcomes_df = aggregate_daily_events(
                batch_df, "id_processo", "dt_atualizacao"
            )
            new_outcomes_df = txn.append(SEEN_OUTCOMES, daily_outcomes_df)
            months = get_month_partitions(
                new_outcomes_df, "dt_atualizacao", days_before=LEGACY_WINDOW_DAYS
            )
            _mark_effective(txn, txn.read(LEGACY_LABELS, months), new_outcomes_df)

    outcomes_df = with_code_paths(movements_df, sources).filter(IS_LEGACY_OUTCOME)
    projected_df = outcomes_df.select("id_processo", "dt_atualizacao")
    return runner.start(projected_df, store, LEGACY_LABELS.name, process_batch, every)


def _add_due_hearings(txn: Transaction, booking_labels_df: DataFrame) -> None:
    if txn.is_empty(LEGACY_LABELS):
        inserted_df = txn.append(LEGACY_LABELS, booking_labels_df)
    else:
        existing_df = txn.read(LEGACY_LABELS)
        join_keys = list(LEGACY_LABELS.key)
        due_df, _ = txn.stage(
            LEGACY_LABELS.conform(booking_labels_df), count="count(*)"
        )
        is_effective = f"status = {literal(codes.EFFECTIVE)}"
        newly_effective_df = existing_df.filter(f"NOT {is_effective}").join(
            due_df.filter(is_effective), join_keys, "left_semi"
        )
        txn.upsert(
            LEGACY_LABELS,
            newly_effective_df.selectExpr("* EXCEPT (status)", _EFFECTIVE_STATUS_EXPR),
        )
        inserted_df = txn.append(
            LEGACY_LABELS, due_df.join(existing_df, join_keys, "left_anti")
        )
    if not txn.is_empty(SEEN_OUTCOMES):
        months = get_month_partitions(
            inserted_df, "dt_audiencia", days_after=LEGACY_WINDOW_DAYS
        )
        _mark_effective(txn, inserted_df, txn.read(SEEN_OUTCOMES, months))


def _mark_effective(
    txn: Transaction, hearings: DataFrame, outcomes_df: DataFrame
) -> None:
    windows = Windows(hearings, "id_processo", "dt_audiencia", LEGACY_WINDOW_END)
    effective_df = aggregate(
        windows.join(outcomes_df, "dt_atualizacao"),
        ["id_processo_audiencia", "id_processo", "dt_audiencia"],
        dt_primeiro_desfecho="min(dt_atualizacao)",
    )
    txn.upsert(
        LEGACY_LABELS,
        effective_df.selectExpr("*", _EFFECTIVE_STATUS_EXPR),
        _FIRST_OUTCOME_UPDATES,
    )
