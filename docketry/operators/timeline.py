"""As-of aggregation: aggregate the events of a key after, or before, each probe's timestamp.

Joining probes to events would pair every hearing of a collective case with its whole docket, and
one window per key would put that case into a single task. Rows are bucketed by hour instead:

1. A window per key and *hour* computes each probe's running aggregates within its own hour. The
   last row in that window holds the hour's totals and becomes its summary row (``_delegate``).
2. A window per key runs over the summary rows only, and aggregates the later (or earlier) hours
   for each. Its size depends on the time span, not on the number of events.
3. A second window per key and hour propagates that result from the summary row to the probes.

Histories that are compared by day skip the first step: they are aggregated per key and day,
partly before the shuffle, and unioned with the summary rows. A skewed hour, as from a mass session
or a bulk booking, is split into range buckets that each have a summary row. The cost is linear in
probes plus events, and any number of histories share the same windows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from docketry.functions.expressions import alias_expressions
from docketry.operators.combine import aggregate, union_all
from docketry.operators.pieces import with_range_buckets

Aggregation = Literal["min", "max", "sum"]

# SQL templates that merge two partial aggregates; either may be null.
_MERGE_TEMPLATES = {
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}
_HOUR_PARTITION = "PARTITION BY _key, _hour, _piece"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Measure:
    """The min, max or sum of ``value`` over events; null if no event has a value."""

    keep: Aggregation
    value: str


@dataclass(frozen=True)
class Probes:
    """The left side of an as-of aggregation: rows with a join key and a wall-clock timestamp."""

    rows: DataFrame
    key: str
    time: str
    row_id: str


@dataclass(frozen=True)
class History:
    """Events with a join key and a wall-clock timestamp, and the measures to compute over them.

    With ``by_day`` only dates are compared, and all events on the probe's date count as later.
    Otherwise timestamps are compared strictly, and ``row_id`` is the tiebreaker that lets many
    equal timestamps be split across buckets.
    """

    rows: DataFrame
    key: str
    time: str
    measures: Mapping[str, Measure]
    by_day: bool = False
    row_id: str = "NULL"


def look_ahead(probes: Probes, histories: Sequence[History]) -> DataFrame:
    """Add to each probe the measures aggregated over later events with the same key.

    Every probe is kept. Null keys and timestamps, on either side, match nothing.
    """
    return _aggregate_timeline(probes, histories, far_to_near="DESC")


def look_back(probes: Probes, histories: Sequence[History]) -> DataFrame:
    """Like ``look_ahead``, but aggregate over earlier events."""
    return _aggregate_timeline(probes, histories, far_to_near="ASC")


def _aggregate_timeline(
    probes: Probes, histories: Sequence[History], far_to_near: str
) -> DataFrame:
    timestamp_histories = [history for history in histories if not history.by_day]
    daily_histories = [history for history in histories if history.by_day]
    # On equal timestamps a probe sorts before an event, so its window frame excludes that event.
    tiebreaker = "_probe IS NOT NULL" if far_to_near == "DESC" else "_probe IS NULL"

    df = union_all(
        [_prepare_probes(probes), *map(_prepare_events, timestamp_histories)]
    )
    df = with_range_buckets(df, ["_key", "_hour"], f"struct(_time, {tiebreaker}, _tie)")
    df = _aggregate_within_hours(
        df, timestamp_histories, f"_time {far_to_near}, {tiebreaker} {far_to_near}"
    )
    if daily_histories:
        daily_df = aggregate(
            union_all(map(_prepare_events, daily_histories)),
            ["_key", "_hour"],
            **_aggregate_exprs(daily_histories),
        )
        df = union_all([df, daily_df.selectExpr("*", "true AS _delegate")])
    return _merge_partial_aggregates(
        _aggregate_across_hours(df, histories, far_to_near),
        histories,
        probes.rows.columns,
    )


def _aggregate_within_hours(
    df: DataFrame, histories: Sequence[History], order_by: str
) -> DataFrame:
    """Compute running aggregates within each hour, keeping only probes and summary rows."""
    hour_window = f"{_HOUR_PARTITION} ORDER BY {order_by}"
    agg_exprs = _aggregate_exprs(histories)
    return df.selectExpr(
        f"* EXCEPT ({', '.join(['_time', *agg_exprs])})",
        f"_key IS NOT NULL AND lead(_hour) OVER ({hour_window}) IS NULL AS _delegate",
        f"count(_probe) OVER ({hour_window} {_CUMULATIVE_FRAME}) > 0 AS _probed",
        *(
            f"{expr} OVER ({hour_window} {_CUMULATIVE_FRAME}) AS {name}"
            for name, expr in agg_exprs.items()
        ),
    ).filter("_probe OR _delegate")


def _aggregate_across_hours(
    df: DataFrame, histories: Sequence[History], far_to_near: str
) -> DataFrame:
    """Add cross-hour aggregates to the summary rows, and keep the hours that have a probe.

    Other rows go to a separate window partition per hour and do not affect the result. A daily
    aggregate, which has no ``_piece``, ranks as later than everything else in that day's last hour.
    """
    order_by = ", ".join(
        f"{sort_key} {far_to_near}"
        for sort_key in ("_hour", "_piece IS NULL", "_piece")
    )
    salt = "if(_delegate, NULL, xxhash64(_hour, _piece))"
    preceding_window = (
        f"PARTITION BY _key, {salt} ORDER BY {order_by} {_PRECEDING_FRAME}"
    )
    agg_exprs = _aggregate_exprs(histories)
    cross_hour_exprs = [
        f"{expr} OVER ({preceding_window}) AS _beyond_{name}"
        for name, expr in agg_exprs.items()
    ]
    return df.selectExpr("*", *cross_hour_exprs).filter("_probed")


def _merge_partial_aggregates(
    df: DataFrame, histories: Sequence[History], columns: Sequence[str]
) -> DataFrame:
    """Merge each probe's within-hour aggregates with its summary row's cross-hour aggregates."""
    summary_first_window = (
        f"{_HOUR_PARTITION} ORDER BY _delegate DESC {_CUMULATIVE_FRAME}"
    )
    result_exprs = {}
    for history in histories:
        for name, measure in history.measures.items():
            cross_hour_expr = f"first(_beyond_{name}) OVER ({summary_first_window})"
            merged_expr = _MERGE_TEMPLATES[measure.keep].format(name, cross_hour_expr)
            result_exprs[name] = cross_hour_expr if history.by_day else merged_expr
    return (
        df.selectExpr(*columns, "_probe", *alias_expressions(result_exprs))
        .filter("_probe")
        .drop("_probe")
    )


def _aggregate_exprs(histories: Sequence[History]) -> dict[str, str]:
    return {
        name: f"{measure.keep}({name})"
        for history in histories
        for name, measure in history.measures.items()
    }


def _hour(time_col: str, hour_of_day: str | None = None) -> str:
    return f"unix_date(date({time_col})) * 24L + {hour_of_day or f'hour({time_col})'}"


def _prepare_probes(probes: Probes) -> DataFrame:
    """Add the window columns. Probes that cannot match get a null key and a salt to avoid skew."""
    key_col = probes.key
    time_col = probes.time
    row_hash = f"xxhash64({probes.row_id})"
    is_matchable = f"{key_col} IS NOT NULL AND {time_col} IS NOT NULL"
    return probes.rows.selectExpr(
        "*",
        f"if({is_matchable}, {key_col}, NULL) AS _key",
        f"if({is_matchable}, {_hour(time_col)}, {row_hash}) AS _hour",
        f"{time_col} AS _time",
        f"{row_hash} AS _tie",
        "true AS _probe",
    )


def _prepare_events(history: History) -> DataFrame:
    key_col, time_col = history.key, history.time
    return history.rows.filter(
        f"{key_col} IS NOT NULL AND {time_col} IS NOT NULL"
    ).selectExpr(
        f"{key_col} AS _key",
        f"{_hour(time_col, '23' if history.by_day else None)} AS _hour",
        f"{time_col} AS _time",
        f"xxhash64({history.row_id}) AS _tie",
        *(f"{measure.value} AS {name}" for name, measure in history.measures.items()),
    )
