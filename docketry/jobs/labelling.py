"""Apply named rule versions and project their results to the stored tables' schemas."""

from pyspark.sql import DataFrame

from docketry.functions.expressions import literal, alias_expressions
from docketry.jobs.backlog import Backlog
from docketry.jobs.state import CURRENT_VERSION
from docketry.period import Period, utc_midnight
from docketry.plans.classification import (
    classify,
    classify_due,
    classify_legacy,
    report_select_exprs,
)
from docketry.plans.rules import AUDIT_FLAGS, CURRENT_RULES, SIGNAL_HASH
from docketry.plans.variants import VARIANTS
from docketry.sources.tables import Sources

LEGACY_VERSION = "1.0"
ROLLBACK_VERSION = "2.0-rollback"

_LEGACY_VERSIONS = (LEGACY_VERSION, ROLLBACK_VERSION)
_RULES_BY_VERSION = {
    CURRENT_VERSION: CURRENT_RULES,
    **{f"{CURRENT_VERSION}-{name}": rule_set for name, rule_set in VARIANTS.items()},
}
VERSIONS = (*_LEGACY_VERSIONS, *_RULES_BY_VERSION)


def label(
    sources: Sources,
    period: Period,
    version: str,
    hearings: DataFrame | None = None,
    *,
    held_back: bool = False,
    backlog: Backlog | None = None,
) -> DataFrame:
    """Label hearings using a rule version, returning columns for the fact and published tables.

    The legacy rule has no flags or hash, so its rows get the fact table's defaults. With
    ``held_back``, due hearings that cannot be labelled yet are included, as in ``classify_due``.
    A ``backlog`` built from the same sources is read instead of them when it covers the request.
    """
    use_backlog = backlog is not None and hearings is None
    common_exprs = [
        *report_select_exprs(period.as_of),
        "id_tipo_audiencia",
        "status AS classificacao",
        f"{literal(version)} AS versao_regra",
        f"{literal(utc_midnight(period.as_of))} AS data_calculo",
    ]
    if version in _LEGACY_VERSIONS:
        if use_backlog:
            classified_df = backlog.classify_legacy(period)
        else:
            classified_df = classify_legacy(sources, period, hearings=hearings)
        return classified_df.selectExpr(
            *common_exprs, "string(NULL) AS regra_aplicada", "string(NULL) AS retencao"
        )
    if version not in _RULES_BY_VERSION:
        raise ValueError(
            f"unknown rule version {version!r}; choose from {', '.join(VERSIONS)}"
        )
    rule_set = _RULES_BY_VERSION[version]
    if use_backlog and held_back and version == CURRENT_VERSION:
        classified_df = backlog.classify_due(period)
    else:
        classifier = classify_due if held_back else classify
        classified_df = classifier(sources, period, rule_set, hearings=hearings)
    return classified_df.selectExpr(
        *common_exprs,
        *(["retencao"] if held_back else []),
        "regra_aplicada",
        f"{rule_set.reason} AS motivo_classificacao",
        *alias_expressions(AUDIT_FLAGS),
        f"{SIGNAL_HASH} AS hash_condicoes_sinal",
    )
