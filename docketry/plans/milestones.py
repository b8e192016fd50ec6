"""Case events after each hearing, aggregated from all event sources in one pass.

A *milestone* is usually a timestamp: the first or last occurrence of an event. Whether it falls in
a window is evaluated later, so the same milestones serve every rule version and every calendar.
Movements, dispatches and exams count from midnight of the hearing's day; successors count
strictly after its start.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions import movements
from docketry.functions.dates import start_of_day
from docketry.functions.expressions import any_true, holds, literal
from docketry.functions.hearing_types import has_type
from docketry.operators.timeline import History, Aggregation, Measure, look_ahead
from docketry.period import Period
from docketry.plans import histories
from docketry.plans.bookings import BOOKING
from docketry.plans.exams import DUE_DATE_COLUMN, report_date, unexpired_exams
from docketry.plans.population import to_start_time_probes
from docketry.sources.schemas import DISPATCHES, EXAMS, HEARINGS, MOVEMENTS
from docketry.sources.tables import Sources


@dataclass(frozen=True)
class EventSource:
    """A source of case events: its reader for a period, timestamp column and time granularity."""

    rows: Callable[[Sources, Period], DataFrame]
    time: str
    case: str = "id_processo_trf"
    by_day: bool = True
    row_id: str = "NULL"


@dataclass(frozen=True)
class Milestone:
    """An output column ``name`` that aggregates ``value`` over the rows matching ``test``.

    ``keep`` is the aggregate function, and ``value`` defaults to the event timestamp. Where
    ``test`` cannot be pushed down to a data source, ``rough_test`` is a weaker predicate that can.
    """

    name: str
    record: EventSource
    test: str = "true"
    keep: Aggregation = "min"
    value: str | None = None
    rough_test: str | None = None

    def narrowed(self, suffix: str, predicate: str) -> "Milestone":
        """Return a copy with a suffixed name, restricted to rows that also match ``predicate``."""
        return replace(
            self, name=f"{self.name}_{suffix}", test=f"({self.test}) AND ({predicate})"
        )

    @property
    def in_window(self) -> str:
        """A predicate for whether the first occurrence is in the hearing's window; never null."""
        return holds(f"{self.name} <= dt_fim_janela")

    @property
    def booked_in_time(self) -> str:
        """Like ``in_window``, but bookings count only until the start of the deadline day."""
        return holds(f"{self.name} <= {start_of_day('dt_limite_janela')}")


def _read_recent_rows(table: str, sources: Sources, period: Period) -> DataFrame:
    return sources.since(table, period.first_day)


def _read_diligence_dispatches(sources: Sources, period: Period) -> DataFrame:
    return histories.diligence_dispatches(
        _read_recent_rows(DISPATCHES, sources, period), sources
    )


def _read_active_exams(sources: Sources, period: Period) -> DataFrame:
    return unexpired_exams(sources, period.as_of, period.first_day)


def _is_document_kind(kind: str) -> str:
    return f"documento = {literal(kind)}"


_DOCKET = EventSource(
    partial(_read_recent_rows, MOVEMENTS), "dt_atualizacao", case="id_processo"
)
_DISPATCHES = EventSource(_read_diligence_dispatches, "dt_criacao_expediente")
_ACTIVE_EXAMS = EventSource(_read_active_exams, "dt_marcacao")
_ALL_EXAMS = EventSource(partial(_read_recent_rows, EXAMS), "dt_marcacao")
_BOOKINGS = EventSource(partial(_read_recent_rows, HEARINGS), "dt_marcacao")
_SUCCESSORS = replace(_BOOKINGS, by_day=False, row_id="id_processo_audiencia")

INCOMPETENCE = Milestone("incompetence", _DOCKET, movements.IS_INCOMPETENCE)
RULING = Milestone(
    "ruling", _DOCKET, movements.IS_RULING, rough_test=movements.MAY_BE_RULING
)
LAST_RULING = replace(RULING, name="last_ruling", keep="max")
REFERRAL = replace(RULING, name="referral", test=movements.IS_REFERRAL)
SETTLEMENT = Milestone("settlement", _DOCKET, movements.IS_SETTLEMENT)
SENTENCE = Milestone(
    "sentence", _DOCKET, f"{movements.IS_DECISION} AND NOT {movements.IS_SETTLEMENT}"
)
DISMISSAL = Milestone("dismissal", _DOCKET, movements.IS_DISMISSAL)
ABSENCE = Milestone("absence", _DOCKET, movements.has_code(codes.CLAIMANT_ABSENT))
LEGACY_OUTCOME = Milestone(
    "legacy_outcome", _DOCKET, histories.IS_LEGACY_OUTCOME, rough_test="true"
)

DISPATCH = Milestone("dispatch", _DISPATCHES)
OFFICIAL_LETTER = Milestone(
    "official_letter", _DISPATCHES, _is_document_kind(codes.OFFICIAL_LETTER)
)
LETTER_TO_COURT = Milestone(
    "letter_to_court", _DISPATCHES, _is_document_kind(codes.LETTER_TO_COURT)
)
WARRANT = Milestone("warrant", _DISPATCHES, _is_document_kind(codes.WARRANT))

ACTIVE_EXAM = Milestone("active_exam", _ACTIVE_EXAMS)
ANY_EXAM = Milestone("any_exam", _ALL_EXAMS)

NEXT_HEARING = Milestone("successor", _SUCCESSORS, value=BOOKING)
SUCCESSOR_COUNT = Milestone("successors", _SUCCESSORS, keep="sum", value="1")
CLOSING_BOOKED = Milestone(
    "closing_booked", _SUCCESSORS, has_type(*codes.CLOSING_TYPES)
)
JUDGMENT_BOOKED = Milestone(
    "judgment_booked",
    _SUCCESSORS,
    has_type(*codes.JUDGMENT_TYPES, *codes.CONCILIATION_TYPES),
)
LEGACY_BOOKING = Milestone("legacy_booking", _BOOKINGS, has_type(*codes.JUDGMENT_TYPES))


def build_active_exam_milestones(as_of_dates: Sequence[date]) -> list[Milestone]:
    """Build an ``ACTIVE_EXAM`` milestone per as-of date, all sharing one scan of the exams."""

    def read_exams(sources: Sources, period: Period) -> DataFrame:
        return _read_active_exams(sources, replace(period, as_of=min(as_of_dates)))

    base_milestone = replace(
        ACTIVE_EXAM, record=replace(_ACTIVE_EXAMS, rows=read_exams)
    )
    return [
        base_milestone.narrowed(
            f"{as_of:%Y%m%d}",
            f"{DUE_DATE_COLUMN} >= {start_of_day(report_date(as_of))}",
        )
        for as_of in as_of_dates
    ]


def with_milestones(
    held_df: DataFrame,
    sources: Sources,
    period: Period,
    milestones: Iterable[Milestone],
) -> DataFrame:
    """Add the given milestones to held hearings, reading only the event sources they need."""
    milestones_by_source = defaultdict(list)
    for milestone in dict.fromkeys(milestones):
        milestones_by_source[milestone.record].append(milestone)
    event_histories = [
        _build_history(event_source, group, sources, period)
        for event_source, group in milestones_by_source.items()
    ]
    return look_ahead(to_start_time_probes(held_df), event_histories)


def _build_history(
    event_source: EventSource,
    milestones: Sequence[Milestone],
    sources: Sources,
    period: Period,
) -> History:
    """Build the ``History`` of an event source, with one measure per milestone.

    Rows that match no predicate, or precede the period, are filtered out at the scan.
    """
    events_df = event_source.rows(sources, period)
    if LEGACY_OUTCOME in milestones:
        events_df = histories.with_code_paths(events_df, sources)
    predicates = [milestone.test for milestone in milestones]
    pushdown_predicate = any_true(
        milestone.rough_test or milestone.test for milestone in milestones
    )
    in_period = f"{event_source.time} >= {start_of_day(period.first_day)}"
    filtered_df = events_df.filter(
        f"{in_period} AND {pushdown_predicate} AND {any_true(predicates)}"
    )

    def build_measure(milestone: Milestone) -> Measure:
        value_expr = milestone.value or event_source.time
        if len(set(predicates)) > 1:
            value_expr = f"if({milestone.test}, {value_expr}, NULL)"
        return Measure(milestone.keep, value_expr)

    measures = {milestone.name: build_measure(milestone) for milestone in milestones}
    return History(
        filtered_df,
        event_source.case,
        event_source.time,
        measures,
        event_source.by_day,
        event_source.row_id,
    )
