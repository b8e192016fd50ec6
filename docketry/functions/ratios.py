"""Exact ratio arithmetic for alert thresholds: a rate of exactly 97 must never compare above 97."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Ratio:
    """A ratio of integer expressions, kept as a fraction until it is rounded or compared.

    Every result is null if the numerator is null or the denominator is null or zero.
    """

    numerator: str
    denominator: str

    def __sub__(self, other: "Ratio") -> "Ratio":
        return Ratio(
            f"({self.numerator} * {other.denominator} - {other.numerator} * {self.denominator})",
            f"({self.denominator} * {other.denominator})",
        )

    @property
    def unrounded(self) -> str:
        """The ratio as a double."""
        return f"(double({self.numerator}) / double({self._divisor}))"

    @property
    def rounded(self) -> str:
        """The ratio as a double, rounded half away from zero to two decimal places."""
        scaled = f"{self.numerator} * 1000"
        # Decimal division is slow, so fall back to it only when a value overflows a bigint.
        fast_path = (
            f"try_cast({scaled} AS BIGINT) DIV try_cast({self._divisor} AS BIGINT)"
        )
        return f"(round(coalesce({fast_path}, {scaled} DIV {self._divisor}), -1) / 1e3)"

    def above(self, threshold: int) -> str:
        """Build a predicate checking that the exact ratio is greater than ``threshold``."""
        return f"({self._side_of(threshold)} > 0)"

    def below(self, threshold: int) -> str:
        """Build a predicate checking that the exact ratio is less than ``threshold``."""
        return f"({self._side_of(threshold)} < 0)"

    @property
    def _divisor(self) -> str:
        return f"nullif({self.denominator}, 0)"

    def _side_of(self, threshold: int) -> str:
        difference = f"({self.numerator} - {self._divisor} * {threshold:d})"
        return f"{difference} * if({self.denominator} < 0, -1, 1)"


def ratio(numerator: str, denominator: str) -> Ratio:
    """Return ``numerator / denominator`` as an exact ratio."""
    return Ratio(_cast_to_decimal(numerator), _cast_to_decimal(denominator))


def percent(part: str, total: str) -> Ratio:
    """Return ``100 * part / total`` as an exact ratio."""
    return Ratio(f"({_cast_to_decimal(part)} * 100)", _cast_to_decimal(total))


def mean_percent(part: str, total: str) -> str:
    """Build an aggregate for the unweighted mean of per-row percentages, to two decimal places.

    Fractions are computed to 19 decimal places. Their mean is first rounded to 16 places to restore
    exact rounding ties that sums of repeating decimals would narrowly miss.
    """
    fraction = (
        f"try_divide({_cast_to_decimal(part, 19)}, {_cast_to_decimal(total, 19)})"
    )
    return f"double(round(round(try_divide(sum({fraction}), count({fraction})), 16), 4) * 100)"


def _cast_to_decimal(expr: str, precision: int = 38) -> str:
    return f"CAST({expr} AS DECIMAL({precision}, 0))"
