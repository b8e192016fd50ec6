"""Dashboard views of the run log. A log may cover many installations, identified by ``fonte``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docketry.functions.dates import utc_date
from docketry.functions.ratios import mean_percent, percent, ratio
from docketry.monitoring.run_terms import (
    FAILED,
    NEWEST_FIRST,
    OLDEST_FIRST,
    PREVIOUS_COUNTS,
    RATE,
    SUCCEEDED,
    WATERMARK_DAYS,
    WATERMARK_JUMPED,
)
from docketry.operators.combine import aggregate, top_per_key
from docketry.operators.sequences import with_trailing_aggregates

DEFAULT_RUN_LIMIT = 50

_RUN_DAY = utc_date("dt_execucao")


def get_latest_runs(
    log_df: DataFrame, limit: int = DEFAULT_RUN_LIMIT, also: Sequence[str] = ()
) -> DataFrame:
    """Return each installation's latest runs, with effective rate and stored row count delta.

    ``also`` lists extra columns to select.
    """
    return top_per_key(log_df, ["fonte"], NEWEST_FIRST, limit).selectExpr(
        "id_execucao",
        "fonte",
        "posicao",
        "versao_regra",
        "dt_execucao",
        "usuario",
        "origem_execucao",
        "qtd_audiencias_processadas",
        f"{RATE.rounded} AS pct_efetiva",
        "duracao_ms",
        "status",
        "qtd_audiencias_depois - qtd_audiencias_antes AS delta_registros",
        *also,
    )


def get_latest_runs_by_status(log_df: DataFrame) -> DataFrame:
    """Return each installation's latest success per rule version and its latest failure overall."""
    runs = log_df.filter(f"{SUCCEEDED} OR {FAILED}").selectExpr(
        "id_execucao",
        f"if({SUCCEEDED}, 'sucesso', 'falha') AS tipo",
        "fonte",
        "versao_regra",
        "dt_execucao",
        "status",
        "mensagem_erro",
    )
    group_keys = ["fonte", f"if({SUCCEEDED}, versao_regra, NULL)"]
    return top_per_key(runs, group_keys, NEWEST_FIRST, 1).drop("posicao")


def compute_watermark_changes(log_df: DataFrame, limit: int) -> DataFrame:
    """Compute how far the watermark advanced in each installation's latest runs."""
    return top_per_key(log_df, ["fonte"], NEWEST_FIRST, limit).selectExpr(
        "id_execucao",
        "fonte",
        "dt_execucao",
        "watermark_entrada_dt_audiencia",
        "watermark_saida_dt_audiencia",
        "qtd_audiencias_processadas",
        f"{WATERMARK_DAYS} AS dias_processados",
        f"{WATERMARK_JUMPED} AS fl_possivel_perda",
    )


def compute_daily_rates(log_df: DataFrame, days: int) -> DataFrame:
    """Compute the daily mean effective rate of successful runs for each installation.

    Only the latest ``days`` dates with a successful run are returned.
    """
    daily_rates = aggregate(
        log_df.filter(SUCCEEDED),
        ["fonte", f"{_RUN_DAY} AS dia"],
        qtd_execucoes="count(*)",
        pct_efetiva_media=mean_percent(
            "qtd_classificadas_efetiva", "qtd_audiencias_processadas"
        ),
    )
    return top_per_key(daily_rates, ["fonte"], "dia DESC", days).drop("posicao")


def compute_volume_changes(log_df: DataFrame, window_size: int) -> DataFrame:
    """Compare each successful run's volume with the mean of up to ``window_size`` previous ones."""
    volume_col = "qtd_audiencias_processadas"
    runs_with_volume = log_df.filter(f"{SUCCEEDED} AND {volume_col} IS NOT NULL")
    runs_with_totals = with_trailing_aggregates(
        runs_with_volume,
        ["fonte"],
        _RUN_DAY,
        OLDEST_FIRST,
        window_size,
        total=f"sum({volume_col})",
        runs="count(*)",
    )
    return runs_with_totals.selectExpr(
        "id_execucao",
        "fonte",
        volume_col,
        f"{ratio('total', 'runs').unrounded} AS media_anterior",
        f"{percent(f'{volume_col} * runs - total', 'total').rounded} AS pct_desvio_volume",
    )


def get_successes_with_previous(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return successful runs with ``PREVIOUS_COUNTS`` from the same key's previous success."""
    previous_exprs = {
        name: f"last({column})" for name, column in PREVIOUS_COUNTS.items()
    }
    return with_trailing_aggregates(
        log_df.filter(SUCCEEDED), keys, _RUN_DAY, OLDEST_FIRST, 1, **previous_exprs
    )


def get_latest_success_with_previous(
    log_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest ``get_successes_with_previous`` row per key, plus ``previous_time``."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {NEWEST_FIRST}"
    previous_cols = {**PREVIOUS_COUNTS, "previous_time": "dt_execucao"}
    return (
        top_per_key(log_df.filter(SUCCEEDED), keys, NEWEST_FIRST, 2)
        .selectExpr(
            "*",
            *(
                f"lead({c}) OVER ({window}) AS {name}"
                for name, c in previous_cols.items()
            ),
        )
        .filter("posicao = 1")
    )


def count_metrics_per_run(log_df: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count the stored metric rows for each run."""
    counts = aggregate(metrics, ["id_execucao"], stored="count(*)")
    return log_df.join(counts, "id_execucao", "left").selectExpr(
        "id_execucao",
        "fonte",
        "dt_execucao",
        "status",
        "coalesce(stored, 0) AS qtd_metricas",
    )
