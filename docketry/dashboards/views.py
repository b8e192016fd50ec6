"""Expose a store's tables and standard reports as SQL views."""

from docketry.dashboards.facts import count_labels_per_type
from docketry.jobs.state import FACT, RUN_LOG, TABLES, TYPE_MAPPING
from docketry.monitoring.alerts import detect_latest_regressions
from docketry.monitoring.run_history import get_latest_runs
from docketry.sources.store import Snapshot

_RUN_DETAILS = (
    "qtd_classificadas_efetiva",
    "qtd_classificadas_adiada",
    "watermark_entrada_dt_audiencia",
    "watermark_saida_dt_audiencia",
)


def register_views(tables: Snapshot) -> list[str]:
    """Register the snapshot's tables and reports as temporary views and return their names."""
    table_dfs = {table.name: tables.read(table) for table in TABLES}
    views = {
        **table_dfs,
        "v_ultimas_execucoes": get_latest_runs(
            table_dfs[RUN_LOG.name], also=_RUN_DETAILS
        ),
        "v_regressoes_potenciais": detect_latest_regressions(table_dfs[RUN_LOG.name]),
        "v_distribuicao_tipos_audiencia": count_labels_per_type(
            table_dfs[FACT.name], table_dfs[TYPE_MAPPING.name]
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
