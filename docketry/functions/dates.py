"""Date and time expressions that are independent of the session time zone.

Case histories store local timestamps (``timestamp_ntz``); run logs store UTC instants. Built-ins
such as ``date_trunc`` and ``timestampdiff`` are avoided because they implicitly convert local
timestamps using the session time zone.
"""

from datetime import date

from docketry.functions.expressions import literal

# Later years cause a timestamp overflow instead of returning null.
_MAX_YEAR = 290_000


def month_start(local_ts: str) -> str:
    """Truncate a local timestamp to the first day of its month."""
    return f"trunc(date({local_ts}), 'month')"


def start_of_day(day: str | date) -> str:
    """Return midnight at the start of ``day`` as a local timestamp."""
    return f"CAST({literal(day) if isinstance(day, date) else day} AS TIMESTAMP_NTZ)"


def last_second_of_day(day: str) -> str:
    """Return exactly 23:59:59 on ``day``; timestamps such as 23:59:59.5 fall after it."""
    return f"({start_of_day(day)} + INTERVAL '23:59:59' HOUR TO SECOND)"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the seconds from one local timestamp to a later one, rounded down."""
    return f"CAST({end} - {start} AS BIGINT)"


def days_between(start: str, end: str) -> str:
    """Return the calendar days between two local timestamps, ignoring the time of day."""
    return f"datediff(date({end}), date({start}))"


def try_make_date(year: str, month: str, day: str) -> str:
    """Build a date from its parts, returning null if any part is null or the date is invalid."""
    valid_year = f"if({year} BETWEEN 1 AND {_MAX_YEAR}, {year}, NULL)"
    return f"date(try_make_timestamp_ntz({valid_year}, {month}, {day}, 0, 0, 0))"


def format_day_month_year(local_ts: str) -> str:
    """Format a local timestamp as ``dd/MM/yyyy``, e.g. 31/12/2024."""
    return f"date_format(date({local_ts}), 'dd/MM/yyyy')"


def utc_date(instant: str) -> str:
    """Return the UTC date of an instant."""
    return f"date_from_unix_date(int(floor(unix_seconds({instant}) / 86400)))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds between two instants, including fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"
