"""Range joins between events and short time windows.

Events are pre-aggregated to one row per key and day, then joined on key and week. The number of
rows joined to a window therefore depends on its length in days, not on its key's event volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docketry.operators.combine import aggregate


@dataclass(frozen=True)
class Windows:
    """Time windows by ``key``, each from midnight on the ``start`` date to ``end``, inclusive."""

    rows: DataFrame
    key: str
    start: str
    end: str

    def join(self, daily_events: DataFrame, time: str, how: str = "inner") -> DataFrame:
        """Join each window to the ``aggregate_daily_events`` rows whose ``time`` is within it."""
        bucketed_events = daily_events.selectExpr(
            f"* EXCEPT ({self.key})",
            f"{self.key} AS _event_key",
            f"{_week(time)} AS _event_week",
        )
        join_condition = (
            f"{self.key} = _event_key AND _week = _event_week "
            f"AND date({time}) >= date({self.start}) AND {time} <= {self.end}"
        )
        joined = self._by_week().join(bucketed_events, expr(join_condition), how)
        return joined.drop("_week", "_event_key", "_event_week")

    def _by_week(self) -> DataFrame:
        weeks = f"sequence({_week(self.start)}, {_week(self.end)})"
        return self.rows.selectExpr("*", f"explode_outer({weeks}) AS _week")


def aggregate_daily_events(
    events: DataFrame,
    key: str,
    time: str,
    extra_keys: Sequence[str] = (),
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Compute the earliest ``time`` and the given aggregates per key, day and ``extra_keys``.

    The earliest time is sufficient: a window that ends partway through a day contains an event
    from that day if and only if it contains the first one.
    """
    valid_events = events.filter(f"{key} IS NOT NULL AND {time} IS NOT NULL")
    group_keys = [key, f"date({time}) AS _day", *extra_keys]
    return aggregate(
        valid_events, group_keys, **{time: f"min({time})"}, **agg_exprs
    ).drop("_day")


def _week(time: str) -> str:
    return f"int(floor(unix_date(date({time})) / 7))"
