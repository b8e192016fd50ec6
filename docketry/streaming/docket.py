"""Streaming aggregations of docket movements, per case and per court."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry.functions import movements
from docketry.functions.dates import month_start
from docketry.operators.combine import aggregate, prefilter, union_all
from docketry.operators.constraints import Table
from docketry.plans.population import case_courts
from docketry.sources.store import StreamProgress, Snapshot, Store
from docketry.sources.tables import Sources
from docketry.streaming import runner

_LATEST_TIME_CONDITIONS = {
    "dt_ult_mov": "true",
    "dt_ult_sentenca": movements.IS_RULING,
    "dt_ult_incompetencia": movements.IS_INCOMPETENCE,
}
_DAILY_COUNT_CONDITIONS = {
    "qtd_movimentos": "true",
    "qtd_decisoes": movements.IS_DECISION,
    "qtd_acordos": movements.IS_SETTLEMENT,
    "qtd_incompetencias": movements.IS_INCOMPETENCE,
}

CASE_STATE = Table(
    name="estado_processo",
    columns={
        "id_processo": "bigint",
        "qtd_movimentos": "bigint",
        **dict.fromkeys(_LATEST_TIME_CONDITIONS, "timestamp_ntz"),
    },
    key=("id_processo",),
    # IDs increase over time and old cases are mostly inactive, so a batch touches few ID ranges.
    cluster_by="shiftright(id_processo, 20)",
    partitioned=True,
)

COURT_ACTIVITY = Table(
    name="atividade_diaria",
    columns={
        "id_orgao_julgador": "bigint",
        "dia": "date",
        **dict.fromkeys(_DAILY_COUNT_CONDITIONS, "bigint"),
    },
    key=("id_orgao_julgador", "dia"),
    cluster_by=month_start("dia"),
    partitioned=True,
)

# Deduplication state for counted movements. The text hash need only be unique per case and time.
_MOVEMENT_SCHEMA = {
    "id_processo": "bigint",
    "id_evento": "int",
    "dt_atualizacao": "timestamp_ntz",
    "hash_texto": "bigint",
}
SEEN_MOVEMENTS = Table(
    name="movimento_contado",
    columns={**_MOVEMENT_SCHEMA, "dia": "date"},
    generated={"dia": "date(dt_atualizacao)"},
    cluster_by=month_start("dt_atualizacao"),
    partitioned=True,
)


def start_case_state(
    movements_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each case's movement count and latest timestamp per type in ``CASE_STATE``."""
    update_exprs = {
        "qtd_movimentos": "old.qtd_movimentos + new.qtd_movimentos",
        **{
            name: f"greatest(old.{name}, new.{name})"
            for name in _LATEST_TIME_CONDITIONS
        },
    }

    def process_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        latest_time_aggs = {name: f"max({name})" for name in _LATEST_TIME_CONDITIONS}
        cases_df = aggregate(
            batch_df, ["id_processo"], qtd_movimentos="count(*)", **latest_time_aggs
        )
        with store.transaction(progress) as txn:
            txn.upsert(CASE_STATE, cases_df, update_exprs)

    time_exprs = (
        f"if({condition}, dt_atualizacao, NULL) AS {name}"
        for name, condition in _LATEST_TIME_CONDITIONS.items()
    )
    projected_df = _drop_null_keys(movements_df).selectExpr("id_processo", *time_exprs)
    return runner.start(projected_df, store, CASE_STATE.name, process_batch, every)


def start_court_activity(
    movements_df: DataFrame, sources: Sources, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of deduplicated movements per court in ``COURT_ACTIVITY``."""
    update_exprs = {
        name: f"old.{name} + new.{name}" for name in _DAILY_COUNT_CONDITIONS
    }

    def process_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        with store.transaction(progress) as txn:
            new_df = txn.append(SEEN_MOVEMENTS, _deduplicate_batch(batch_df, txn))
            txn.upsert(
                COURT_ACTIVITY,
                _aggregate_daily_counts(new_df, sources.reopened()),
                update_exprs,
            )

    hash_expr = (
        "xxhash64(ds_texto_final_externo, ds_texto_final_externo IS NULL) AS hash_texto"
    )
    projected_df = (
        _drop_null_keys(movements_df)
        .selectExpr("*", hash_expr)
        .select(*_MOVEMENT_SCHEMA)
    )
    return runner.start(projected_df, store, COURT_ACTIVITY.name, process_batch, every)


def _deduplicate_batch(batch_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the batch's distinct, unseen rows, reading state only for the batch's dates."""
    row_count, months, days = batch_df.selectExpr(
        "count(*)",
        SEEN_MOVEMENTS.partitions,
        "collect_set(string(date(dt_atualizacao)))",
    ).first()
    date_literals = ", ".join(["NULL", *(f"DATE'{day}'" for day in days)])
    seen_df = snapshot.read(SEEN_MOVEMENTS, months).filter(f"dia IN ({date_literals})")
    candidates_df = prefilter(
        seen_df, batch_df.selectExpr("id_processo", "dt_atualizacao"), row_count
    )
    counts_df = aggregate(
        union_all([batch_df, candidates_df]), batch_df.columns, stored="count(dia)"
    )
    return counts_df.filter("stored = 0")


def _drop_null_keys(movements_df: DataFrame) -> DataFrame:
    return movements_df.filter("id_processo IS NOT NULL AND dt_atualizacao IS NOT NULL")


def _aggregate_daily_counts(movements_df: DataFrame, sources: Sources) -> DataFrame:
    """Count per court and day, pre-aggregating by case to reduce join skew from collective cases."""
    count_aggs = {
        name: f"count_if({condition})"
        for name, condition in _DAILY_COUNT_CONDITIONS.items()
    }
    case_counts_df = aggregate(movements_df, ["id_processo", "dia"], **count_aggs)
    sum_aggs = {name: f"sum({name})" for name in _DAILY_COUNT_CONDITIONS}
    with_courts_df = case_counts_df.join(case_courts(sources), "id_processo")
    return aggregate(with_courts_df, COURT_ACTIVITY.key, **sum_aggs)
