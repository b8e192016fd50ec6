"""Run health indicators, with their alert thresholds and recommended actions."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from docketry.functions.expressions import any_true, literal
from docketry.functions.ratios import ratio
from docketry.monitoring import run_terms as terms
from docketry.monitoring.run_terms import PREVIOUS_RATE, RATE

DURATION_MINUTES = ratio("duracao_ms", "60000")
_DROP = PREVIOUS_RATE - RATE


@dataclass(frozen=True)
class Indicator:
    """A run metric. ``red`` and ``yellow`` map each threshold to its SQL breach condition."""

    name: str
    value: str
    red: Mapping[float, str]
    yellow: Mapping[float, str]
    advice: str

    @property
    def is_red(self) -> str:
        """SQL predicate that is true if the run breaches any red threshold."""
        return any_true(self.red.values())

    @property
    def graded(self) -> str:
        """SQL struct of the metric name, value, severity, breached threshold and recommendation."""
        severity = terms.severity_color(self.is_red, any_true(self.yellow.values()))
        thresholds = {**self.red, **self.yellow}
        when_clauses = " ".join(
            f"WHEN {condition} THEN {threshold}D"
            for threshold, condition in thresholds.items()
        )
        return (
            f"struct({literal(self.name)} AS tipo_metrica, double({self.value}) AS valor_numerico, "
            f"{severity} AS nivel, CASE {when_clauses} END AS limiar_alerta, "
            f"{literal(self.advice)} AS advice)"
        )


DURATION = Indicator(
    "duracao_min",
    DURATION_MINUTES.rounded,
    red={
        terms.CRITICAL_DURATION_MINUTES: DURATION_MINUTES.above(
            terms.CRITICAL_DURATION_MINUTES
        )
    },
    yellow={
        terms.WARNING_DURATION_MINUTES: DURATION_MINUTES.above(
            terms.WARNING_DURATION_MINUTES
        )
    },
    advice="Conferir os recursos do cluster e a partição das fontes por mês",
)
EFFECTIVE_RATE = Indicator(
    "pct_efetiva",
    RATE.rounded,
    red={80: RATE.below(80), 98: RATE.above(98)},
    yellow={83: RATE.below(83), 97: RATE.above(97)},
    advice="Comparar a taxa por categoria e a cobertura das regras",
)
RATE_DROP = Indicator(
    "queda_pct",
    _DROP.rounded,
    red={terms.ALERT_DROP_THRESHOLD: _DROP.above(terms.ALERT_DROP_THRESHOLD)},
    yellow={terms.WARNING_DROP_THRESHOLD: _DROP.above(terms.WARNING_DROP_THRESHOLD)},
    advice="Procurar sinais que deixaram de chegar desde a execução anterior",
)
VOLUME_GAP = Indicator(
    "delta_volume",
    "delta_volume",
    red={terms.CRITICAL_VOLUME_GAP: f"delta_volume > {terms.CRITICAL_VOLUME_GAP}"},
    yellow={terms.WARNING_VOLUME_GAP: f"delta_volume > {terms.WARNING_VOLUME_GAP}"},
    advice="Reconciliar os volumes por órgão e mês",
)
LOST_HEARINGS = Indicator(
    "audiencias_perdidas",
    "audiencias_perdidas",
    red={1: "audiencias_perdidas > 1"},
    yellow={0: "audiencias_perdidas > 0"},
    advice="Reprocessar o período anterior à marca d'água",
)

# LOGGED indicators need only the run log; a run computes MEASURED ones from the stored tables.
LOGGED = (DURATION, EFFECTIVE_RATE, RATE_DROP)
MEASURED = (VOLUME_GAP, LOST_HEARINGS)


def grade(
    runs: DataFrame,
    indicators: Iterable[Indicator],
    timestamp_expr: str = "dt_execucao",
) -> DataFrame:
    """Return one graded row per run and non-null indicator, timestamped with ``timestamp_expr``."""
    indicator_structs = ", ".join(indicator.graded for indicator in indicators)
    return (
        runs.selectExpr(
            "id_execucao",
            f"{timestamp_expr} AS dt_calculo",
            f"inline(array({indicator_structs}))",
        )
        .filter("valor_numerico IS NOT NULL")
        .selectExpr(
            "* EXCEPT (advice)",
            "limiar_alerta IS NOT NULL AS alerta",
            "nvl2(limiar_alerta, advice, NULL) AS recomendacao",
        )
    )
