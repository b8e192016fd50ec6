"""Predict load duration as a fixed overhead plus each installation's cost per hearing.

Both terms are medians, so the slow runs this is meant to detect do not inflate the baseline.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from docketry.functions.expressions import literal
from docketry.monitoring.run_terms import SUCCEEDED
from docketry.operators.combine import aggregate, skew_join

_VOLUME_COLUMN = "qtd_audiencias_processadas"


def predict_durations(run_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the successful runs before ``cutoff`` and predict the duration of later ones.

    An installation without earlier runs is assumed to be provisioned like the others, processing
    its median volume in the median duration across installations.
    """
    runs = run_log.filter(
        f"{SUCCEEDED} AND duracao_ms > 0 AND {_VOLUME_COLUMN} IS NOT NULL"
    ).selectExpr(
        "*", f"if(dt_execucao < {literal(cutoff)}, duracao_ms, NULL) AS known_ms"
    )
    overhead_ms, median_ms = _compute_baseline_durations(runs)
    observed_cost = _median(
        f"if({_VOLUME_COLUMN} > 0, (known_ms - {overhead_ms}) / {_VOLUME_COLUMN}, NULL)"
    )
    fallback_cost = f"try_divide({median_ms - overhead_ms}, {_median(_VOLUME_COLUMN)})"
    costs = aggregate(
        runs, ["fonte"], cost=f"coalesce({observed_cost}, {fallback_cost}, 0)"
    )
    return skew_join(runs.filter("known_ms IS NULL"), costs, ["fonte"]).selectExpr(
        "id_execucao",
        "fonte",
        "duracao_ms",
        f"greatest({overhead_ms} + cost * {_VOLUME_COLUMN}, 1) AS duracao_prevista_ms",
    )


def _compute_baseline_durations(runs: DataFrame) -> tuple[int, int]:
    """Return the fixed overhead and typical run duration, as medians across installations."""
    installation_stats = aggregate(
        runs.filter("known_ms IS NOT NULL"),
        ["fonte"],
        intercept=f"regr_intercept(known_ms, {_VOLUME_COLUMN})",
        typical=_median("known_ms"),
    )
    intercept, median_ms = installation_stats.selectExpr(
        _median("intercept"), _median("typical")
    ).first()
    median_ms = median_ms or 0
    return round(min(max(intercept or 0, 0), median_ms)), median_ms


def _median(expr: str) -> str:
    return f"approx_percentile({expr}, 0.5)"
