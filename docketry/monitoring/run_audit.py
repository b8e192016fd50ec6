"""Run log integrity checks and failure recovery analysis."""

from pyspark.sql import DataFrame

from docketry.functions.dates import seconds_between
from docketry.functions.expressions import holds, literal
from docketry.monitoring.run_terms import FAILED, RUN_CHECKS, RUN_HASH, SUCCEEDED
from docketry.operators.chains import resolve_chains
from docketry.operators.combine import aggregate, skew_join
from docketry.operators.constraints import find_duplicate_keys, require_no_violations
from docketry.session import run_concurrently
from docketry.sources.schemas import RUN_LOG, RUN_LOG_REQUIRED_COLUMNS


def validate_run_log(log_df: DataFrame) -> None:
    """Raise ``ConstraintError`` on duplicate run IDs or nulls in required columns."""
    null_violations = log_df.filter(
        " OR ".join(f"{name} IS NULL" for name in RUN_LOG_REQUIRED_COLUMNS)
    )
    run_concurrently(
        log_df.sparkSession,
        lambda: require_no_violations(
            null_violations.select(*RUN_LOG_REQUIRED_COLUMNS),
            f"{RUN_LOG}: unfilled columns",
        ),
        lambda: require_no_violations(
            find_duplicate_keys(log_df, ["id_execucao"]), f"{RUN_LOG}: repeated run ids"
        ),
    )


def find_check_violations(log_df: DataFrame) -> DataFrame:
    """Return one row per run and failed check. A check that evaluates to null passes."""
    violation_exprs = ", ".join(
        f"if(({check}) IS FALSE, {literal(name)}, NULL)"
        for name, check in RUN_CHECKS.items()
    )
    check_results = log_df.selectExpr(
        "id_execucao", f"explode(array({violation_exprs})) AS regra", "fonte"
    )
    return check_results.filter("regra IS NOT NULL")


def find_hash_chain_breaks(log_df: DataFrame) -> DataFrame:
    """Return runs that were modified after hashing or whose predecessor is missing.

    A run's previous hash must match the hash of a *different* run with the same or an earlier
    timestamp. A run with no previous hash must have no earlier run; to check this, every run is
    also indexed under a null hash. Only the earliest runs for each hash matter, and two of their
    IDs (the lowest and highest) are enough to rule out a self-match.
    """
    runs_by_hash = log_df.selectExpr(
        "fonte",
        "explode(if(hash_log IS NULL, array(NULL), array(NULL, hash_log))) AS hash_anterior",
        "dt_execucao",
        "id_execucao",
    )
    earliest_per_hash = aggregate(
        runs_by_hash,
        ["fonte", "hash_anterior"],
        since="min(dt_execucao)",
        lowest_id="min(struct(dt_execucao, id_execucao)).id_execucao",
        highest_id="max(struct(-unix_micros(dt_execucao), id_execucao)).id_execucao",
    )
    has_predecessor = "since <= dt_execucao AND (lowest_id != id_execucao OR highest_id != id_execucao)"
    is_link_broken = (
        f"if(hash_anterior IS NULL, since < dt_execucao, NOT {holds(has_predecessor)})"
    )
    return (
        skew_join(log_df, earliest_per_hash, ["fonte", "hash_anterior"], "left")
        .selectExpr(
            "id_execucao",
            "fonte",
            f"hash_log IS DISTINCT FROM {RUN_HASH} AS fl_conteudo_alterado",
            f"{is_link_broken} AS fl_elo_rompido",
        )
        .filter("fl_conteudo_alterado OR fl_elo_rompido")
    )


def summarize_recoveries(log_df: DataFrame) -> DataFrame:
    """Summarize failures, recoveries by direct retry, and recovery times per installation."""
    join_keys = ["fonte", "id_execucao"]
    retries = log_df.filter(
        f"{SUCCEEDED} AND id_execucao_reprocessada IS NOT NULL"
    ).selectExpr(
        "fonte", "id_execucao_reprocessada AS id_execucao", "dt_execucao AS retried"
    )
    failures = log_df.filter(FAILED)
    valid_retries = skew_join(retries, failures, join_keys).filter(
        "retried >= dt_execucao"
    )
    recoveries = aggregate(
        valid_retries,
        join_keys,
        wait=f"min({seconds_between('dt_execucao', 'retried')})",
    )
    return aggregate(
        failures.selectExpr("fonte", "NULL AS wait").union(
            recoveries.selectExpr("fonte", "wait")
        ),
        ["fonte"],
        qtd_falhas="count_if(wait IS NULL)",
        qtd_recuperadas="count(wait)",
        media_segundos="avg(wait)",
        maximo_segundos="max(wait)",
    )


def find_retry_origins(log_df: DataFrame) -> DataFrame:
    """Resolve each retry to its original run, or to null if its chain contains a cycle."""
    retries = log_df.filter("id_execucao_reprocessada IS NOT NULL").selectExpr(
        "id_execucao",
        "fonte",
        "dt_execucao",
        "id_execucao_reprocessada AS id_execucao_origem",
    )
    parent_runs = log_df.selectExpr(
        "id_execucao AS id_execucao_origem", "fonte", "dt_execucao AS began"
    )
    edges = retries.join(parent_runs, ["fonte", "id_execucao_origem"])
    return resolve_chains(
        edges, "id_execucao", "id_execucao_origem", ["began"]
    ).selectExpr(
        "id_execucao",
        "fonte",
        "id_execucao_origem",
        "int(hops) AS nro_tentativa",
        f"{seconds_between('began', 'dt_execucao')} AS segundos_desde_origem",
    )
