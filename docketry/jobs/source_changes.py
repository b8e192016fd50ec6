"""Synchronise the stored tables with corrected or late-arriving source data.

The sources have no change tracking, and one change can affect the label of a hearing of any age.
The full history is therefore relabelled and compared, and only the differences are written.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docketry import codes
from docketry.functions.expressions import first_match, literal, is_in
from docketry.jobs.labelling import label
from docketry.jobs.loads import IS_READY, upsert_labels
from docketry.jobs.run_log import Run, logged
from docketry.jobs.state import FACT, IS_LABELLED, PUBLISHED, filter_by_version
from docketry.operators.combine import union_all
from docketry.period import INITIAL_WATERMARK, Period
from docketry.sources.scratch import write_table
from docketry.sources.store import Store, Transaction
from docketry.sources.tables import Sources

INSERTED = "inserida"
REMOVED = "removida"
UPDATED = "atualizada"
KEPT = "mantida"

_ID_COLUMN = "id_processo_audiencia"

# A fact row is updated only if one of these columns differs.
_RESULT_COLUMNS = (
    "id_tipo_audiencia",
    "classificacao",
    "regra_aplicada",
    "hash_condicoes_sinal",
)
_ACTION = first_match(
    {
        INSERTED: "old.classificacao IS NULL",
        REMOVED: "new.classificacao IS NULL",
        KEPT: " AND ".join(f"old.{name} <=> new.{name}" for name in _RESULT_COLUMNS),
    },
    default=UPDATED,
)


def synchronise(sources: Sources, store: Store, config: Run) -> DataFrame:
    """Insert, update and delete hearings for ``config.version`` in one logged commit.

    Return every hearing stored before or after the run, with ``acao`` and ``classificacao_antes``.
    The logged counts cover only the rows written. Rerunning leaves the hearings unchanged.
    """
    with logged(store, replace(config, origin=codes.REPAIR_ORIGIN)) as attempt:
        txn = attempt.tables
        fact_count_before = txn.count(FACT)
        due = write_table(
            label(sources, Period(config.as_of), config.version, held_back=True)
        )
        recomputed = due.filter(IS_READY)
        stored = filter_by_version(txn.read(FACT), config.version)
        actions = write_table(
            stored.alias("old")
            .join(recomputed.alias("new"), list(FACT.key), "full")
            .selectExpr(
                *FACT.key,
                f"{_ACTION} AS acao",
                "old.classificacao AS classificacao_antes",
            )
        )
        removed_keys = actions.filter(f"acao = {literal(REMOVED)}").select(*FACT.key)
        changed = recomputed.join(
            actions.filter(is_in("acao", (INSERTED, UPDATED))), _ID_COLUMN, "left_semi"
        )

        txn.delete_matching(FACT, removed_keys)
        _republish(txn, recomputed, removed_keys)
        upsert_labels(
            union_all([changed, due.filter(f"NOT {IS_READY}")]), attempt, publish=False
        )
        attempt.figures.update(
            qtd_audiencias_antes=fact_count_before,
            watermark_entrada_dt_audiencia=INITIAL_WATERMARK,
        )
    return actions


def _republish(
    txn: Transaction, recomputed: DataFrame, removed_keys: DataFrame
) -> None:
    """Sync the published table, including rows where only the date, court or a name changed."""
    published = txn.read(PUBLISHED)
    compare_columns = (name for name in PUBLISHED.columns if name != "dta_ref")
    is_unchanged = expr(
        " AND ".join(f"old.{name} <=> new.{name}" for name in compare_columns)
    )
    changed = recomputed.alias("new").join(
        published.alias("old"), is_unchanged, "left_anti"
    )
    labelled_ids = published.filter(IS_LABELLED).select(_ID_COLUMN)
    txn.delete_matching(
        PUBLISHED, labelled_ids.join(removed_keys, _ID_COLUMN, "left_semi")
    )
    txn.upsert(PUBLISHED, changed)
