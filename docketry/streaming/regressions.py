"""Maintain the current regression alert per installation and rule version from streamed runs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.ratios import percent
from docketry.monitoring.run_terms import NEWEST_FIRST, SUCCEEDED, regression_alert
from docketry.operators.combine import aggregate, top_per_key
from docketry.operators.constraints import Table
from docketry.sources.schemas import RUN_LOG_SCHEMA, to_ddl
from docketry.sources.store import StreamProgress, Store
from docketry.streaming import runner

# Fields stored per run. The sort keys come first because structs compare in field order.
_RUN_SCHEMA = {
    name: RUN_LOG_SCHEMA[name]
    for name in (
        "dt_execucao",
        "id_execucao",
        "qtd_classificadas_efetiva",
        "qtd_audiencias_processadas",
    )
}
_LATEST_RATE, _PREVIOUS_RATE = (
    percent(f"{run}.qtd_classificadas_efetiva", f"{run}.qtd_audiencias_processadas")
    for run in ("get(ultimas, 0)", "get(ultimas, 1)")
)
_RATE_CHANGE = (_LATEST_RATE - _PREVIOUS_RATE).rounded

# The alert is derived from ``ultimas``: the two latest runs by event time, not arrival order.
CURRENT_ALERTS = Table(
    name="alerta_corrente",
    columns={
        "fonte": "string",
        "versao_regra": "string",
        "qtd_execucoes": "bigint",
        "id_execucao": "string",
        "pct_classificadas_efetiva": "double",
        "pct_regressao_vs_anterior": "double",
        "status_alerta": "string",
        "ultimas": f"array<struct<{to_ddl(_RUN_SCHEMA)}>>",
    },
    key=("fonte", "versao_regra"),
    generated={
        "id_execucao": "get(ultimas, 0).id_execucao",
        "pct_classificadas_efetiva": _LATEST_RATE.rounded,
        "pct_regressao_vs_anterior": _RATE_CHANGE,
        "status_alerta": regression_alert(_RATE_CHANGE),
    },
)

_ALERT_UPDATES = {
    "qtd_execucoes": "old.qtd_execucoes + new.qtd_execucoes",
    "ultimas": "slice(sort_array(array_union(old.ultimas, new.ultimas), false), 1, 2)",
}


def start_regression_monitor(
    run_log_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep ``CURRENT_ALERTS`` up to date as runs are logged."""
    key_columns = list(CURRENT_ALERTS.key)

    def process_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        latest_runs_df = aggregate(
            top_per_key(batch_df, key_columns, NEWEST_FIRST, 2),
            key_columns,
            ultimas=f"sort_array(collect_list(struct({', '.join(_RUN_SCHEMA)})), false)",
        )
        counts_df = aggregate(batch_df, key_columns, qtd_execucoes="count(*)")
        with store.transaction(progress) as txn:
            txn.upsert(
                CURRENT_ALERTS,
                latest_runs_df.join(counts_df, key_columns),
                _ALERT_UPDATES,
            )

    successful_runs_df = run_log_df.filter(SUCCEEDED).select(*key_columns, *_RUN_SCHEMA)
    return runner.start(
        successful_runs_df, store, CURRENT_ALERTS.name, process_batch, every
    )
