"""Read-only reconciliation and constraint checks for the stored tables."""

from datetime import date

from pyspark.sql import DataFrame

from docketry.comparison.versions import count_per_scope
from docketry.functions.dates import month_start
from docketry.functions.expressions import literal
from docketry.functions.hearing_types import IS_EVALUATED
from docketry.functions.ratios import percent
from docketry.jobs import state
from docketry.jobs.state import FACT, IS_EFFECTIVE, IS_LABELLED
from docketry.monitoring.run_terms import WARNING_VOLUME_GAP
from docketry.operators.combine import aggregate, union_all, union_tagged
from docketry.operators.constraints import count_violations
from docketry.sources.store import Snapshot

# Maximum gap, in percentage points, between the fact and published tables' effective rates.
RATE_GAP_THRESHOLD = 2

VOLUME_GAP = percent("abs(qtd_v1 - qtd_v2)", "qtd_v1").rounded

_ALERT_STATUS = f"""
    CASE WHEN delta_qtd > {WARNING_VOLUME_GAP}
         THEN format_string('CRÍTICO: Perda de dados v1->v2 (%.2f%%)', delta_qtd)
         WHEN delta_pct > {RATE_GAP_THRESHOLD}
         THEN format_string('ALERTA: Regressão de %% Efetiva (%.2f%%)', delta_pct)
         ELSE 'OK: Validação passou' END
"""


def validate(legacy: Snapshot, tables: Snapshot, version: str) -> DataFrame:
    """Check a version's first-pass volume and rate against the published table, per scope."""
    inputs = {
        "v1": _read_published_labels(legacy),
        "v2": _read_first_pass_facts(tables, version),
    }
    conditions = {
        "qtd_v1": "side = 'v1'",
        "qtd_v2": "side = 'v2'",
        "effective_v1": f"side = 'v1' AND {IS_EFFECTIVE}",
        "effective_v2": f"side = 'v2' AND {IS_EFFECTIVE}",
    }
    return _with_alert_status(count_per_scope(union_tagged("side", inputs), conditions))


def compare_stores(legacy: Snapshot, tables: Snapshot, version: str) -> DataFrame:
    """Return one row of ``validate`` metrics for evaluated types, plus hearing mismatch counts."""
    published_df = _read_published_labels(legacy).filter(IS_EVALUATED)
    old_df, new_df = (
        df.selectExpr("id_processo_audiencia", f"{IS_EFFECTIVE} AS {side}")
        for side, df in (
            ("v1", published_df),
            ("v2", _read_first_pass_facts(tables, version)),
        )
    )
    counts = old_df.join(new_df, "id_processo_audiencia", "full").selectExpr(
        "count(v1) AS qtd_v1",
        "count(v2) AS qtd_v2",
        "count_if(v2 IS NULL) AS qtd_so_v1",
        "count_if(v1 IS NULL) AS qtd_so_v2",
        "count_if(v1 != v2) AS qtd_divergentes",
        "count_if(v1) AS effective_v1",
        "count_if(v2) AS effective_v2",
    )
    return _with_alert_status(counts)


def summarize_rebuild_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the fact rows recovered or reclassified by a rebuild, per hearing month."""
    return aggregate(
        before_df.alias("old").join(after_df.alias("new"), list(FACT.key), "full"),
        [f"{month_start('coalesce(new.dt_audiencia, old.dt_audiencia)')} AS mes"],
        qtd_antes="count(old.classificacao)",
        qtd_depois="count(new.classificacao)",
        qtd_recuperadas="count_if(old.classificacao IS NULL)",
        qtd_reclassificadas="count_if(old.classificacao != new.classificacao)",
    )


def reconcile_run_counts(tables: Snapshot) -> DataFrame:
    """Compare each run's logged row count with the fact rows that still reference that run.

    Rows go missing when a later run recalculates them, retention removes them or a file is lost.
    """
    tables.skip_lost_files(FACT)
    fact_counts_df = aggregate(
        tables.read(FACT),
        ["id_execucao"],
        facts="count(*)",
        effective=f"count_if({IS_EFFECTIVE})",
    )
    runs_df = tables.read(state.RUN_LOG).join(fact_counts_df, "id_execucao", "left")
    return runs_df.selectExpr(
        "nro_execucao",
        "versao_regra",
        "qtd_audiencias_processadas AS qtd_registrada",
        "coalesce(facts, 0) AS qtd_no_fato",
        "coalesce(effective, 0) AS qtd_efetiva",
        "coalesce(facts - effective, 0) AS qtd_adiada",
        "qtd_audiencias_processadas - coalesce(facts, 0) AS qtd_faltante",
    )


def find_skipped_hearings(
    ready_df: DataFrame, tables: Snapshot, watermark: date
) -> DataFrame:
    """Find ``ready_hearings`` at or before the watermark that are not in the published table."""
    published_df = tables.read(state.PUBLISHED).filter(IS_LABELLED)
    expected_df = ready_df.filter(f"date(dt_audiencia) <= {literal(watermark)}").drop(
        "ready"
    )
    return expected_df.join(published_df, "id_processo_audiencia", "left_anti")


def count_constraint_violations(tables: Snapshot) -> DataFrame:
    """Count missing files and violations of each constraint for every stored table."""
    rows = (
        f"({literal(table.name)}, {tables.skip_lost_files(table)}L)"
        for table in state.TABLES
    )
    counts = tables.spark.sql(f"VALUES {', '.join(rows)} AS lost(tabela, qtd)")
    missing_files_df = counts.selectExpr("tabela", "'arquivo_perdido' AS regra", "qtd")
    parents = {state.RUN_METRICS.name: {"id_execucao": tables.read(state.RUN_LOG)}}
    violation_dfs = (
        count_violations(t, tables.read(t), parents.get(t.name)) for t in state.TABLES
    )
    return union_all([missing_files_df, *violation_dfs])


def _read_published_labels(tables: Snapshot) -> DataFrame:
    labelled_df = tables.read(state.PUBLISHED).filter(IS_LABELLED)
    return labelled_df.withColumnRenamed("status", "classificacao")


def _read_first_pass_facts(tables: Snapshot, version: str) -> DataFrame:
    return state.filter_by_version(tables.read(FACT), version).filter(
        "nro_reprocessamento = 1"
    )


def _with_alert_status(counts: DataFrame) -> DataFrame:
    rate_v1 = percent("effective_v1", "qtd_v1")
    rate_v2 = percent("effective_v2", "qtd_v2")
    metrics_df = counts.selectExpr(
        "* EXCEPT (effective_v1, effective_v2)",
        f"{rate_v1.rounded} AS pct_v1",
        f"{rate_v2.rounded} AS pct_v2",
        f"{VOLUME_GAP} AS delta_qtd",
        f"abs({(rate_v1 - rate_v2).rounded}) AS delta_pct",
    )
    return metrics_df.selectExpr("*", f"{_ALERT_STATUS} AS status_alerta")
