"""Business-day arithmetic across multiple calendars.

Dates are grouped into blocks of ``HORIZON_DAYS``, and a calendar's closed dates in each block are
encoded as an integer bitmask. Input of any size then needs a single equi-join to a lookup table
whose size depends only on the calendars, and business days are found or counted with a few
bitwise operations.
"""

from pyspark.sql import DataFrame

from docketry.functions.expressions import listed
from docketry.operators.combine import aggregate

# Number of days to look ahead; at most 62, so that the bitmask fits in a bigint.
HORIZON_DAYS = 60

# Monday-to-Friday bitmasks over the horizon, indexed by starting weekday (Monday = 0).
_WEEKDAY_BITS = [
    sum(1 << offset for offset in range(HORIZON_DAYS) if (weekday + offset) % 7 < 5)
    for weekday in range(7)
]


def with_business_days(
    df: DataFrame, date_expr: str, closures: DataFrame, calendar_col: str
) -> DataFrame:
    """Add a ``business_days`` bitmask: bit ``i`` is set if ``date_expr + i + 1`` is a business day.

    A business day is a Monday to Friday outside every closure in the row's calendar.
    ``closures`` has ``calendar_col`` and the dates ``first_day`` and ``last_day``, in that order.
    """
    next_day = f"date_add({date_expr}, 1)"
    closed_mask = f"shiftright(_closed, _offset) | shiftleft(_closed_next, {HORIZON_DAYS} - _offset)"
    return (
        df.selectExpr(
            "*",
            f"{_block(next_day)} AS _block",
            f"pmod(unix_date({next_day}), {HORIZON_DAYS}) AS _offset",
            f"array({listed(_WEEKDAY_BITS)})[weekday({next_day})] AS _weekdays",
        )
        .join(
            _build_closure_bitmasks(closures, calendar_col),
            [calendar_col, "_block"],
            "left",
        )
        .selectExpr(
            "* EXCEPT (_block, _offset, _weekdays, _closed, _closed_next)",
            f"_weekdays & ~coalesce({closed_mask}, 0) AS business_days",
        )
    )


def nth_business_day(date_expr: str, n: int) -> str:
    """Build SQL for the ``n``-th business day after ``date_expr``; null beyond the horizon.

    Counts the binary digits below the ``n``-th set bit. Clearing bits one by one would reference
    ``business_days`` many times, and filter pushdown would inline each reference, making the
    generated code too large to JIT-compile.
    """
    bit_string = f"lpad(bin(business_days), {HORIZON_DAYS}, '0')"
    bit_index = f"length(substring_index({bit_string}, '1', {-n}))"
    return f"date_add({date_expr}, get(sequence(1, {HORIZON_DAYS}), {bit_index}))"


def business_days_within(days: str) -> str:
    """Build SQL to count business days in the next ``days`` days; null beyond the horizon."""
    return f"if({days} <= {HORIZON_DAYS}, bit_count(business_days & {_low_bits_mask(days)}), NULL)"


def _build_closure_bitmasks(closures: DataFrame, calendar_col: str) -> DataFrame:
    """Build closure bitmasks for each block and the next, since a horizon can span both."""

    def closure_mask_expr(block: str) -> str:
        block_start = f"{block} * {HORIZON_DAYS}"
        end_mask = _low_bits_mask(f"unix_date(last_day) - {block_start} + 1")
        start_mask = _low_bits_mask(f"unix_date(first_day) - {block_start}")
        return f"bit_or({end_mask} - {start_mask})"

    blocks = f"sequence({_block('first_day')} - 1, {_block('last_day')})"
    return aggregate(
        closures.selectExpr("*", f"explode({blocks}) AS _block"),
        [calendar_col, "_block"],
        _closed=closure_mask_expr("_block"),
        _closed_next=closure_mask_expr("(_block + 1)"),
    )


def _block(date_expr: str) -> str:
    return f"int(floor(unix_date({date_expr}) / {HORIZON_DAYS}))"


def _low_bits_mask(num_bits: str) -> str:
    return f"(shiftleft(1L, least(greatest({num_bits}, 0), {HORIZON_DAYS})) - 1)"
