"""Share a single source scan across loads for multiple dates.

A hearing's context, window and milestones are independent of the as-of date and the watermark. The
one exception, whether an exam is still active, is computed for each date in the same pass. The
first load materializes the result in scratch space, and each load filters it to its own hearings.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from docketry.functions.expressions import literal
from docketry.jobs import replay
from docketry.period import Period
from docketry.plans import classification, population
from docketry.plans.milestones import ACTIVE_EXAM, build_active_exam_milestones
from docketry.plans.rules import CURRENT_RULES
from docketry.sources.scratch import write_table
from docketry.sources.tables import Sources

# Each date adds a column, so a long series of loads is batched into multiple passes.
DATES_PER_PASS = 8

# Columns that every load needs to filter and publish hearings.
_BASE_COLUMNS = (*classification.REPORT_COLUMNS, "id_tipo_audiencia", "dt_fim")

_FetchFn = Callable[[Period, Sequence[date]], DataFrame]


class Backlog:
    """Cached hearings for the loads on ``load_dates``, valid while the sources are unchanged."""

    def __init__(self, sources: Sources, load_dates: Iterable[date]):
        self._sources = sources
        dates = sorted(set(load_dates))
        self._legacy = _PrefetchCache(self._gather_legacy, dates)
        self._due = _PrefetchCache(self._gather_due, dates)
        self._ready = _PrefetchCache(self._gather_ready, dates)

    def classify_legacy(self, period: Period) -> DataFrame:
        """Return the report rows of ``classification.classify_legacy`` from the cache."""
        is_due = population.due_for_legacy_rule(period.as_of)
        return self._legacy.covering(period).filter(
            f"{population.in_period(period)} AND {is_due}"
        )

    def classify_due(self, period: Period) -> DataFrame:
        """Run ``classification.classify_due`` on the cached hearings with the current rules."""
        is_due = population.due_for_current_rule(period.as_of)
        due_df = self._due.covering(period).filter(
            f"{population.in_period(period)} AND {is_due}"
        )
        (exam,) = build_active_exam_milestones([period.as_of])
        rule_set = replace(CURRENT_RULES, exam=exam)
        return classification.classify_due(
            self._sources, period, rule_set, gathered=due_df
        )

    def ready_hearings(self, as_of: date) -> DataFrame:
        """Return the hearing ids from ``replay.ready_hearings`` over the full history."""
        return self._ready.covering(Period(as_of)).filter(f"ready <= {literal(as_of)}")

    def _gather_legacy(self, period: Period, _: Sequence[date]) -> DataFrame:
        return _prune_columns(classification.classify_legacy(self._sources, period))

    def _gather_due(self, period: Period, dates: Sequence[date]) -> DataFrame:
        date_independent = [
            milestone for milestone in CURRENT_RULES.needs if milestone != ACTIVE_EXAM
        ]
        required_milestones = [*date_independent, *build_active_exam_milestones(dates)]
        due_df = classification.due_with_milestones(
            self._sources, period, required_milestones
        )
        milestone_columns = (milestone.name for milestone in required_milestones)
        return _prune_columns(
            due_df, "dt_limite_janela", "dt_fim_janela", *milestone_columns
        )

    def _gather_ready(self, period: Period, _: Sequence[date]) -> DataFrame:
        return replay.ready_hearings(self._sources, period).select(
            "id_processo_audiencia", "ready"
        )


class _PrefetchCache:
    """Rows prefetched for a batch of load dates, refreshed when a period is not covered."""

    def __init__(self, fetch_fn: _FetchFn, load_dates: Sequence[date]):
        self._gather = fetch_fn
        self._load_dates = load_dates
        self._dates: list[date] = []
        self._watermark = date.max
        self._rows: DataFrame | None = None

    def covering(self, period: Period) -> DataFrame:
        if period.as_of not in self._dates or period.watermark < self._watermark:
            upcoming_dates = (day for day in self._load_dates if day > period.as_of)
            dates = [period.as_of, *upcoming_dates][:DATES_PER_PASS]
            self._rows = write_table(
                self._gather(Period(dates[-1], period.watermark), dates)
            )
            self._dates, self._watermark = dates, period.watermark
        return self._rows


def _prune_columns(hearings: DataFrame, *also: str) -> DataFrame:
    return hearings.select(
        *(name for name in hearings.columns if name in (*_BASE_COLUMNS, *also))
    )
