"""Movements and dispatches, filtered and enriched for the classification rules."""

from datetime import date

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.expressions import first_match, map_to_group, holds
from docketry.functions.movements import (
    IS_INCOMPETENCE,
    IS_RULING,
    MAY_BE_RULING,
    MATCHES_REFERRAL_TEXT,
)
from docketry.functions.text import starts_with
from docketry.operators.timeline import History, Measure, look_ahead
from docketry.plans.population import to_start_time_probes
from docketry.sources.schemas import MOVEMENTS
from docketry.sources.tables import Sources

# Whether a movement makes a hearing effective under the legacy rule. Requires ``with_code_paths``.
IS_LEGACY_OUTCOME = (
    "(on_judgment_path IS NOT NULL "
    f"AND (on_judgment_path OR {IS_INCOMPETENCE} OR {MATCHES_REFERRAL_TEXT}))"
)

# Movement codes per ruling kind; the first match takes precedence.
_RULING_KINDS = {
    "conclusao": (codes.SENT_TO_JUDGE,),
    "acordo": (codes.SETTLEMENT,),
    "merito": codes.MERITS_CODES,
    "terminativa": codes.NO_MERITS_CODES,
}


def diligence_dispatches(dispatches_df: DataFrame, sources: Sources) -> DataFrame:
    """Filter dispatches to diligence documents and add their kind as ``documento``."""
    kind_expr = first_match(
        {name: starts_with("descricao", name) for name in codes.DILIGENCE_DOCUMENTS}
    )
    document_types_df = (
        sources.code_list("tipo_processo_documento")
        .selectExpr("codigo AS id_tipo_processo_documento", f"{kind_expr} AS documento")
        .filter("documento IS NOT NULL")
    )
    return dispatches_df.join(document_types_df, "id_tipo_processo_documento")


def with_code_paths(movements_df: DataFrame, sources: Sources) -> DataFrame:
    """Add ``on_judgment_path`` to movements; null exactly when the code is not in the lookup."""
    is_on_path = holds(starts_with("descricao", codes.JUDGMENT_PATH))
    event_codes_df = sources.code_list("evento").selectExpr(
        "codigo AS id_evento", f"{is_on_path} AS on_judgment_path"
    )
    return movements_df.join(event_codes_df, "id_evento", "left")


def with_first_ruling(
    hearings_df: DataFrame, sources: Sources, since: date | None = None
) -> DataFrame:
    """Add time, code and kind of the first ruling after each hearing's start, with no cutoff.

    Rulings are deduplicated first so that heavily duplicated rows cannot skew a single task.
    If no hearing precedes ``since``, pass it to prune the older months of movements.
    """
    rulings_df = (
        sources.since(MOVEMENTS, since)
        .filter(f"{MAY_BE_RULING} AND {IS_RULING}")
        .selectExpr("id_processo", "dt_atualizacao", "id_evento")
        .distinct()
    )
    measures = {"ruling": Measure("min", "struct(dt_atualizacao, id_evento)")}
    history = History(rulings_df, "id_processo", "dt_atualizacao", measures)
    return look_ahead(to_start_time_probes(hearings_df), [history]).selectExpr(
        "* EXCEPT (ruling)",
        "ruling.dt_atualizacao AS dt_desfecho",
        "ruling.id_evento",
        f"{map_to_group('ruling.id_evento', _RULING_KINDS)} AS tp_desfecho",
    )
