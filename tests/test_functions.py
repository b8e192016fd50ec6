import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest

from docketry.functions import dates, text
from docketry.functions.expressions import literal
from docketry.functions.ratios import mean_percent, percent
from docketry.period import months_before
from tests.support import settings


def round_to_two_places(value: Fraction) -> float:
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return (hundredths if value >= 0 else -hundredths) / 100


def test_percent_differences_match_exact_arithmetic(spark):
    rng = random.Random(1)
    sizes = [3, 7, 8, -8, 800, 20_000, 10**12]
    counts = [tuple(rng.choice([*sizes, 1, 201]) for _ in range(4)) for _ in range(500)]
    counts = [
        (a, b, c, d) for a, b, c, d in counts if abs(a) <= abs(b) and abs(c) <= abs(d)
    ]
    rate_diff = percent("a", "b") - percent("c", "d")

    result_df = spark.createDataFrame(
        counts, "a long, b long, c long, d long"
    ).selectExpr(
        "*",
        rate_diff.rounded,
        rate_diff.above(0),
        rate_diff.below(-25),
        rate_diff.unrounded,
    )

    for a, b, c, d, rounded, above, below, unrounded in result_df.collect():
        exact = Fraction(100 * a, b) - Fraction(100 * c, d)
        assert (rounded, above, below) == (
            round_to_two_places(exact),
            exact > 0,
            exact < -25,
        )
        assert unrounded == pytest.approx(float(exact))


@pytest.mark.parametrize(("part", "whole"), [("1", "0"), ("NULL", "5"), ("5", "NULL")])
def test_percent_is_null_for_zero_denominator_or_null_input(spark, part, whole):
    rate = percent(part, whole)
    query = f"SELECT {rate.rounded}, {rate.unrounded}, {rate.above(1)}"
    assert set(spark.sql(query).first()) == {None}


def test_mean_percent_rounds_half_up_with_repeating_decimals(spark):
    ratios_df = spark.createDataFrame(
        [(1, 3), (1, 3), (1, 3), (1, 5000), (1, 0)], "a long, b long"
    )
    assert ratios_df.selectExpr(mean_percent("a", "b")).first()[0] == 25.01


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("Conclusos para sentença", True),
        ("cONCLUSOS\r\npara SENTENÇA.", True),
        ("Conclusos" + " " * 100_000 + "sentença", True),
        ("Conclusos para sentenca", False),
        ("Conclusos para sentenc\u0327a", False),
        ("sentença\nConclusos sentença", False),
        ("", False),
        (None, None),
    ],
    ids=range(8),
)
def test_text_predicates_ignore_only_letter_case(spark, value, expected):
    predicate = text.starts_with_then_contains(":text", "Conclusos", "sentença")
    assert spark.sql(f"SELECT {predicate}", args={"text": value}).first()[0] is expected


def test_starts_with_treats_regex_metacharacters_literally(spark):
    predicates = [
        text.starts_with(literal(value), "a|b.")
        for value in ("A|B.", "a", "b.", "a|bc")
    ]
    assert list(spark.sql(f"SELECT {', '.join(predicates)}").first()) == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "a\nb", 7, 1e-9, date(2024, 2, 29)]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_date_functions_are_independent_of_session_time_zone(spark):
    before = "TIMESTAMP_NTZ'2018-11-03 23:00'"
    after = "TIMESTAMP_NTZ'2018-11-04 02:00:00.9'"
    exprs = [
        f"string({dates.start_of_day(date(2018, 11, 4))})",
        dates.whole_seconds_between(before, after),
        dates.format_day_month_year(after),
        dates.utc_date(literal(datetime(2018, 11, 4, 1, tzinfo=UTC))),
    ]
    # DST began in America/Sao_Paulo on 2018-11-04: clocks jumped from 00:00 to 01:00.
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        result = spark.sql(f"SELECT {', '.join(exprs)}").first()
    assert list(result) == [
        "2018-11-04 00:00:00",
        3 * 3600,
        "04/11/2018",
        date(2018, 11, 4),
    ]


def test_months_before_clamps_to_end_of_shorter_month():
    assert months_before(datetime(2024, 8, 31, 6), 6) == datetime(2024, 2, 29, 6)
    assert months_before(datetime(2025, 3, 14), 6) == datetime(2024, 9, 14)
