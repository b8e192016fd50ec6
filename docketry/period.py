"""The watermark and as-of date that determine which hearings a classification covers."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

# The watermark before anything has been loaded.
INITIAL_WATERMARK = date(2000, 1, 1)

# Named queries default to a fixed as-of date so that their results are reproducible.
DEFAULT_AS_OF = date(2025, 3, 14)
LATER_AS_OF = date(2025, 4, 14)

# The default as-of dates for replaying a load history.
DEFAULT_LOAD_DATES = (date(2024, 10, 4), date(2025, 2, 14), DEFAULT_AS_OF)


@dataclass(frozen=True)
class Period:
    """The scope of a run: hearings dated after ``watermark``, evaluated on the ``as_of`` date.

    ``as_of`` replaces the current date. It does not filter source rows, so reproducing a past
    result also requires a snapshot of the source tables from that time.
    """

    as_of: date = DEFAULT_AS_OF
    watermark: date = INITIAL_WATERMARK

    @property
    def first_day(self) -> date:
        """The earliest hearing date inside the period."""
        return self.watermark + timedelta(days=1)


FULL_HISTORY = Period()


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, UTC)


def months_before(timestamp: datetime, months: int) -> datetime:
    """Subtract calendar months from a timestamp, clamping the day to the end of the month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    day = min(timestamp.day, monthrange(year, month + 1)[1])
    return timestamp.replace(year=year, month=month + 1, day=day)


DEFAULT_NOW = utc_midnight(DEFAULT_AS_OF)
