"""KPI grades and run alerts: rate regressions, slow loads, inactivity and suspected data loss."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from docketry.functions.dates import utc_date
from docketry.functions.expressions import first_match, holds, literal, map_value
from docketry.monitoring import run_terms as terms
from docketry.monitoring.indicators import (
    DURATION,
    EFFECTIVE_RATE,
    DURATION_MINUTES,
    RATE_DROP,
    grade,
)
from docketry.monitoring.run_history import (
    get_latest_success_with_previous,
    get_successes_with_previous,
)
from docketry.monitoring.run_terms import PREVIOUS_RATE, RATE, severity_color
from docketry.operators.combine import aggregate, skew_join, union_all, top_per_key
from docketry.operators.sequences import with_trailing_aggregates

_VERSION_KEYS = ["fonte", "versao_regra"]
_RATE_CHANGE = RATE - PREVIOUS_RATE

# Time without a run before an installation is inactive, and recent runs to check for data loss.
_INACTIVITY_THRESHOLD = timedelta(hours=24)
_DATA_LOSS_LOOKBACK_RUNS = 20


def detect_latest_regressions(run_log: DataFrame) -> DataFrame:
    """Compare each installation's two latest successful runs, across rule versions.

    Unlike the integrity metrics, this applies the alert thresholds to the unrounded change.
    """
    alert_status = first_match(
        {
            terms.ALERT: _RATE_CHANGE.below(-terms.ALERT_DROP_THRESHOLD),
            terms.WARNING: _RATE_CHANGE.below(-terms.WARNING_DROP_THRESHOLD),
        },
        default=terms.STABLE,
    )
    run_pairs = get_latest_success_with_previous(run_log, ["fonte"]).filter(
        "previous_time IS NOT NULL"
    )
    return run_pairs.selectExpr(
        "fonte",
        "dt_execucao AS dt_execucao_atual",
        f"{RATE.unrounded} AS pct_efetiva_atual",
        "previous_time AS dt_execucao_anterior",
        f"{PREVIOUS_RATE.unrounded} AS pct_efetiva_anterior",
        f"{_RATE_CHANGE.rounded} AS delta_pct",
        f"{alert_status} AS status_alerta",
    )


def integrity_metrics(run_log: DataFrame) -> DataFrame:
    """Return one metric row per successful run, keeping the highest run id on timestamp ties."""
    runs = get_successes_with_previous(run_log, _VERSION_KEYS)
    return _to_metric_rows(
        top_per_key(runs, [*_VERSION_KEYS, "dt_execucao"], "id_execucao DESC", 1)
    )


def latest_integrity_metrics(run_log: DataFrame) -> DataFrame:
    """Return the latest ``integrity_metrics`` row per installation and rule version."""
    return _to_metric_rows(get_latest_success_with_previous(run_log, _VERSION_KEYS))


def kpi_grades(run_log: DataFrame) -> DataFrame:
    """Return one row per run and non-null indicator, graded on the unrounded value."""
    successful_runs = get_successes_with_previous(run_log, ["fonte"])
    return union_all(
        [
            grade(run_log, [DURATION]),
            grade(successful_runs, [EFFECTIVE_RATE, RATE_DROP]),
        ]
    )


def raised_alerts(run_log: DataFrame, now: datetime) -> DataFrame:
    """Return every alert raised by runs up to ``now``, with the value that triggered it."""
    runs = run_log.filter(f"dt_execucao <= {literal(now)}")
    per_run_rules = {
        "falha": (terms.FAILED, "NULL"),
        "duracao": (DURATION.is_red, DURATION_MINUTES.unrounded),
        "perda": (terms.WATERMARK_JUMPED, terms.WATERMARK_DAYS),
    }
    regression_rules = {"regressao": (RATE_DROP.is_red, RATE_DROP.value)}
    gap_micros = "(unix_micros(next_time) - unix_micros(dt_execucao))"
    threshold_micros, micros_per_hour = (
        span // timedelta(microseconds=1)
        for span in (_INACTIVITY_THRESHOLD, timedelta(hours=1))
    )
    inactivity_rules = {
        "sem_execucao": (
            f"{gap_micros} > {threshold_micros}",
            f"{gap_micros} / {micros_per_hour}",
        )
    }
    inactivity_alert_time = (
        f"timestamp_micros(unix_micros(dt_execucao) + {threshold_micros})"
    )
    return union_all(
        [
            _evaluate_alerts(runs, per_run_rules),
            _evaluate_alerts(
                get_successes_with_previous(runs, ["fonte"]), regression_rules
            ),
            _evaluate_alerts(
                _with_next_run_time(runs, now), inactivity_rules, inactivity_alert_time
            ),
        ]
    )


def current_alerts(run_log: DataFrame, now: datetime) -> DataFrame:
    """Return each installation's alert state as of ``now``, ignoring later runs."""
    runs = run_log.filter(f"dt_execucao <= {literal(now)}")
    recent_stats = aggregate(
        top_per_key(runs, ["fonte"], terms.NEWEST_FIRST, _DATA_LOSS_LOOKBACK_RUNS),
        ["fonte"],
        dt_ultima_execucao="max(dt_execucao)",
        fl_lenta=f"bool_or(posicao = 1 AND {holds(DURATION.is_red)})",
        qtd_eventos_perda=f"count_if({terms.WATERMARK_JUMPED})",
    )
    return recent_stats.join(
        _count_consecutive_failures(runs), "fonte", "left"
    ).selectExpr(
        "fonte",
        "dt_ultima_execucao",
        f"dt_ultima_execucao < {literal(now - _INACTIVITY_THRESHOLD)} AS fl_sem_execucao",
        "fl_lenta",
        "coalesce(streak, 0) AS qtd_falhas_seguidas",
        "qtd_eventos_perda",
        f"{severity_color('qtd_eventos_perda > 1', 'qtd_eventos_perda = 1')} AS nivel_perda",
    )


def _count_consecutive_failures(runs: DataFrame) -> DataFrame:
    """Count failures since each installation's last non-failed run, with no lookback limit."""
    sort_key = f"struct({terms.OLDEST_FIRST})"
    last_non_failures = aggregate(
        runs.filter(f"NOT {terms.FAILED}"), ["fonte"], last_break=f"max({sort_key})"
    )
    trailing_failures = skew_join(
        runs.filter(terms.FAILED), last_non_failures, ["fonte"], "left"
    ).filter(f"last_break IS NULL OR {sort_key} > last_break")
    return aggregate(trailing_failures, ["fonte"], streak="count(*)")


def _to_metric_rows(runs: DataFrame) -> DataFrame:
    runs_with_status = runs.selectExpr(
        "*", f"{_RATE_CHANGE.rounded} AS change"
    ).selectExpr("*", f"{terms.regression_alert('change')} AS status_alerta")
    return runs_with_status.selectExpr(
        *_VERSION_KEYS,
        "dt_execucao AS data_metrica",
        f"{RATE.rounded} AS pct_classificadas_efetiva",
        "change AS pct_regressao_vs_anterior",
        "status_alerta",
        "qtd_audiencias_processadas AS qtd_registros_monitorados",
        f"{map_value('status_alerta', terms.ALERT_NOTES)} AS observacoes",
    )


def _evaluate_alerts(
    runs: DataFrame,
    rules: Mapping[str, tuple[str, str]],
    alert_time: str = "dt_execucao",
) -> DataFrame:
    """Return one row per run and triggered alert. ``rules`` maps type to (condition, value)."""
    alert_structs = ", ".join(
        f"struct({literal(alert_type)} AS tipo_alerta, {condition} AS raised, double({value}) AS valor)"
        for alert_type, (condition, value) in rules.items()
    )
    alerts = runs.selectExpr("*", f"inline(array({alert_structs}))").filter("raised")
    return alerts.selectExpr(
        "id_execucao", "tipo_alerta", "fonte", f"{alert_time} AS dt_alerta", "valor"
    )


def _with_next_run_time(runs: DataFrame, now: datetime) -> DataFrame:
    """Return each run with its installation's next run time, or ``now`` for the latest run."""
    run_key = f"struct({terms.OLDEST_FIRST})"
    run_date = utc_date("dt_execucao")
    run_times = runs.select("fonte", "dt_execucao", "id_execucao")
    run_pairs = with_trailing_aggregates(
        run_times, ["fonte"], run_date, terms.OLDEST_FIRST, 1, run=f"last({run_key})"
    )
    runs_with_next = run_pairs.filter("run IS NOT NULL").withColumnRenamed(
        "dt_execucao", "next_time"
    )
    latest_runs = aggregate(
        runs, ["fonte"], run=f"max({run_key})", next_time=literal(now)
    )
    return union_all([runs_with_next, latest_runs]).select(
        "fonte", "run.*", "next_time"
    )
