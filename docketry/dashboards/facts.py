"""Metrics computed from fact rows and labelled hearings."""

from datetime import datetime

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import month_start
from docketry.functions.expressions import literal
from docketry.functions.hearing_types import CATEGORY, IS_EVALUATED
from docketry.functions.ratios import percent
from docketry.jobs.integrity import VOLUME_GAP
from docketry.jobs.state import FACT, IS_EFFECTIVE
from docketry.monitoring.run_terms import (
    CRITICAL_VOLUME_GAP,
    WARNING_VOLUME_GAP,
    severity_color,
)
from docketry.operators.combine import aggregate, union_tagged, with_percent_of_total
from docketry.plans.rules import DECIDED_BY_DEFAULT

_PRIORITY_FLAGS = (
    "flg_incompetencia",
    "flg_inicial_com_subsequente",
    "flg_mesma_categoria_redesignada",
)
_MONTH = f"{month_start('dt_audiencia')} AS mes"


def filter_calculated_since(fact_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows calculated at or after ``cutoff``."""
    return fact_df.filter(f"data_calculo >= {literal(cutoff)}")


def compute_label_distribution(fact_df: DataFrame) -> DataFrame:
    """Return the count and percentage of each label."""
    return with_percent_of_total(aggregate(fact_df, ["classificacao"], qtd="count(*)"))


def count_labels_per_type(fact_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Count distinct hearings and their labels (one per rule version) by category and variant."""
    counts_df = aggregate(
        fact_df.join(mapping_df, "id_tipo_audiencia", "left"),
        ["categoria_regra", "variante"],
        qtd_audiencias="count(DISTINCT id_processo_audiencia)",
        qtd_efetiva=f"count_if({IS_EFFECTIVE})",
        qtd_adiada=f"count_if(NOT {IS_EFFECTIVE})",
    )
    rate = percent("qtd_efetiva", "qtd_efetiva + qtd_adiada")
    return counts_df.selectExpr("*", f"{rate.rounded} AS pct_efetiva")


def compute_category_rates(fact_df: DataFrame) -> DataFrame:
    """Compute the effective rate of each category."""
    category = f"{CATEGORY} AS categoria_regra"
    counts_df = aggregate(
        fact_df, [category], qtd="count(*)", efetiva=f"count_if({IS_EFFECTIVE})"
    )
    return counts_df.selectExpr("*", f"{percent('efetiva', 'qtd').rounded} AS pct")


def count_flag_combinations(fact_df: DataFrame) -> DataFrame:
    """Count rows per combination of the flags used by the highest-priority rules."""
    return aggregate(fact_df, _PRIORITY_FLAGS, qtd="count(*)")


def detect_signal_drift(stored_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Find hearings whose signals differ between two calculations under the same rule version."""
    return (
        stored_df.alias("old")
        .join(recomputed_df.alias("new"), list(FACT.key))
        .filter("old.hash_condicoes_sinal IS DISTINCT FROM new.hash_condicoes_sinal")
        .selectExpr(
            "id_processo_audiencia",
            "old.hash_condicoes_sinal AS hash_antes",
            "new.hash_condicoes_sinal AS hash_depois",
            "old.classificacao AS classificacao_antes",
            "new.classificacao AS classificacao_depois",
        )
    )


def reconcile_volumes(published_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Compare legacy row counts (evaluated types only) with fact counts per court and month."""
    inputs = {"v1": published_df.filter(IS_EVALUATED), "v2": fact_df}
    key_dfs = {
        name: df.selectExpr("id_orgao_julgador", _MONTH) for name, df in inputs.items()
    }
    gaps_df = aggregate(
        union_tagged("side", key_dfs),
        ["id_orgao_julgador", "mes"],
        qtd_v1="count_if(side = 'v1')",
        qtd_v2="count_if(side = 'v2')",
    ).selectExpr("*", f"{VOLUME_GAP} AS pct_delta")
    severity = severity_color(
        f"pct_delta > {CRITICAL_VOLUME_GAP}", f"pct_delta > {WARNING_VOLUME_GAP}"
    )
    return gaps_df.selectExpr("*", f"if(pct_delta IS NULL, NULL, {severity}) AS nivel")


def build_monthly_scorecard(labelled_df: DataFrame) -> DataFrame:
    """Compute each court's monthly effective rate and its change from the prior calendar month."""
    counts_df = aggregate(
        labelled_df,
        ["id_orgao_julgador", _MONTH],
        qtd="count(*)",
        qtd_efetiva=f"count_if(status = {literal(codes.EFFECTIVE)})",
        qtd_omissao=f"count_if({DECIDED_BY_DEFAULT})",
        qtd_video=f"count_if(modalidade = {literal(codes.REMOTE)})",
    )
    window_spec = "PARTITION BY id_orgao_julgador ORDER BY mes"
    previous_row = f"lag(struct(mes, qtd, qtd_efetiva)) OVER ({window_spec})"
    rate = percent("qtd_efetiva", "qtd")
    rate_change = rate - percent("earlier.qtd_efetiva", "earlier.qtd")
    return counts_df.selectExpr("*", f"{previous_row} AS earlier").selectExpr(
        "* EXCEPT (earlier)",
        f"{rate.rounded} AS pct_efetiva",
        f"if(earlier.mes = add_months(mes, -1), {rate_change.rounded}, NULL) AS delta_pct",
    )
