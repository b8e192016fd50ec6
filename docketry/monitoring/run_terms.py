"""Row-level SQL expressions on the run log, shared by reports, loads and streaming jobs."""

from docketry import codes
from docketry.functions.dates import days_between
from docketry.functions.expressions import first_match, holds, is_in
from docketry.functions.ratios import percent

SUCCEEDED = f"status = '{codes.SUCCESS}'"

# Match by prefix because older loads appended the error message to the status.
FAILED = holds(f"startswith(status, '{codes.FAILURE}')")

OLDEST_FIRST = "dt_execucao, id_execucao"
NEWEST_FIRST = "dt_execucao DESC, id_execucao DESC"

RATE = percent("qtd_classificadas_efetiva", "qtd_audiencias_processadas")

# Maps each previous-run count column to its source column.
PREVIOUS_COUNTS = {
    "previous_effective": "qtd_classificadas_efetiva",
    "previous_processed": "qtd_audiencias_processadas",
}
PREVIOUS_RATE = percent(*PREVIOUS_COUNTS)

# A watermark jump larger than the repair lookback window suggests missed hearings.
REPAIR_DAYS = 45
WATERMARK_DAYS = days_between(
    "watermark_entrada_dt_audiencia", "watermark_saida_dt_audiencia"
)
WATERMARK_JUMPED = holds(f"{WATERMARK_DAYS} > {REPAIR_DAYS}")

# Thresholds for a drop in the effective rate, in percentage points, and their messages.
WARNING_DROP_THRESHOLD = 2
ALERT_DROP_THRESHOLD = 5
ALERT = "ALERTA: Regressão > 5%"
WARNING = "AVISO: Regressão > 2%"
STABLE = "OK"
ALERT_NOTES = {
    ALERT: "Investigar possível regressão",
    WARNING: "Monitor próxima execução",
    STABLE: "Métrica estável",
}

# Run duration thresholds for yellow and red severity.
WARNING_DURATION_MINUTES = 50
CRITICAL_DURATION_MINUTES = 60

# Yellow and red thresholds for the percent volume difference between facts and the legacy result.
WARNING_VOLUME_GAP = 0.5
CRITICAL_VOLUME_GAP = 1

# Columns covered by a run's hash. Including the previous run's hash forms a hash chain.
_HASHED_COLUMNS = (
    "hash_anterior",
    "id_execucao",
    "versao_regra",
    "status",
    "qtd_audiencias_processadas",
    "qtd_classificadas_efetiva",
    "qtd_classificadas_adiada",
)
_HASH_INPUT = ", ".join(f"coalesce(string({name}), '')" for name in _HASHED_COLUMNS)
RUN_HASH = f"sha2(concat_ws('|', {_HASH_INPUT}), 256)"

RUN_CHECKS = {
    "status": is_in("status", codes.RUN_STATUSES),
    "origem": is_in("origem_execucao", codes.RUN_ORIGINS),
    "volume": "qtd_classificadas_efetiva + qtd_classificadas_adiada = qtd_audiencias_processadas",
}


def severity_color(red_condition: str, yellow_condition: str) -> str:
    """Build an expression for the most severe color whose condition is true, or green if none."""
    return first_match(
        {"VERMELHO": red_condition, "AMARELO": yellow_condition}, default="VERDE"
    )


def regression_alert(rate_change: str) -> str:
    """Build the alert expression for an effective rate change, in percentage points.

    A null change evaluates to ``STABLE``.
    """
    conditions = {
        ALERT: f"{rate_change} < -{ALERT_DROP_THRESHOLD}",
        WARNING: f"{rate_change} < -{WARNING_DROP_THRESHOLD}",
    }
    return first_match(conditions, default=STABLE)
