"""Tests against manually calculated deadlines. Each scenario uses its own court and municipality."""

from datetime import date

import pytest

from docketry.period import Period
from docketry.plans import queries
from docketry.plans.calendar import all_windows
from docketry.sources import schemas
from docketry.sources.tables import open_sources
from tests.court import Court
from tests.support import collect_sorted_rows

MONDAY = "2024-03-04"


def rule(start, end=(None, None, None), **columns):
    return start, end, columns


# Scenario name -> (hearing date, expected deadline, *court closure rules).
DEADLINE_CASES = {
    "an ordinary week": (MONDAY, "2024-03-07"),
    "over a weekend": ("2024-03-07", "2024-03-12"),
    "from a Saturday": ("2024-03-09", "2024-03-13"),
    "a holiday on the day itself": (MONDAY, "2024-03-07", rule((4, 3, 2024))),
    "a yearly holiday": (MONDAY, "2024-03-08", rule((5, 3, None))),
    "a holiday of another year": (MONDAY, "2024-03-07", rule((5, 3, 2023))),
    "a range with only an end day": (
        MONDAY,
        "2024-03-11",
        rule((5, 3, 2024), (6, None, None)),
    ),
    "a recess and New Year": (
        "2024-12-27",
        "2025-01-06",
        rule((20, 12, None), (31, 12, None)),
        rule((1, 1, None)),
    ),
    "dated, across years": (
        "2024-12-19",
        "2025-01-23",
        rule((20, 12, 2024), (20, 1, 2025)),
    ),
    "yearly, across years": (
        "2024-12-19",
        "2024-12-24",
        rule((20, 12, None), (20, 1, None)),
    ),
    "the leap day in a leap year": ("2024-02-27", "2024-03-04", rule((29, 2, None))),
    "up to a missing leap day": (
        "2023-02-24",
        "2023-03-01",
        rule((27, 2, None), (29, 2, None)),
    ),
    "an impossible start": (MONDAY, "2024-03-07", rule((30, 2, 2024), (9, 3, None))),
    "an absurd end year": (
        MONDAY,
        "2024-03-07",
        rule((5, 3, 2024), (5, 3, 2_000_000_000)),
    ),
    "another state": (MONDAY, "2024-03-07", rule((5, 3, 2024), id_estado=19)),
    "another town": (MONDAY, "2024-03-07", rule((5, 3, 2024), id_municipio=10)),
    "an inactive rule": (MONDAY, "2024-03-07", rule((5, 3, 2024), in_ativo="s")),
    "hearings stopped only": (
        MONDAY,
        "2024-03-08",
        rule((5, 3, 2024), in_suspende_prazo=None),
    ),
    "the sixtieth day": (MONDAY, "2024-05-03", rule((5, 3, 2024), (30, 4, None))),
    "beyond the sixtieth day": (MONDAY, None, rule((5, 3, 2024), (1, 5, None))),
    "closed for millennia": (MONDAY, None, rule((1, 1, 1900), (31, 12, 9999))),
}


@pytest.fixture(scope="module")
def deadlines(spark, tmp_path_factory):
    court = Court()
    for scenario_id, (name, (hearing_date, _, *rules)) in enumerate(
        DEADLINE_CASES.items(), start=100
    ):
        court.add(schemas.COURTS, scenario_id, name, scenario_id)
        court.add(schemas.ROOMS, scenario_id, scenario_id)
        court.held(
            court.case(nr_processo=name), 6, f"{hearing_date} 10:00", room=scenario_id
        )
        for start, end, columns in rules:
            court.closure(start, end, id_orgao_julgador=scenario_id, **columns)
    sources = open_sources(spark, court.write(tmp_path_factory.mktemp("calendar")))
    return dict(
        collect_sorted_rows(
            all_windows(sources, Period()), "nr_processo", "dt_limite_janela"
        )
    )


@pytest.mark.parametrize("name", DEADLINE_CASES)
def test_deadline(deadlines, name):
    expected = DEADLINE_CASES[name][1]
    assert deadlines[name] == (expected and date.fromisoformat(expected))


@pytest.mark.parametrize(
    ("period", "labelled"),
    [
        (Period(as_of=date(2024, 3, 12)), 0),
        (Period(as_of=date(2024, 3, 13), watermark=date(2024, 3, 6)), 1),
        (Period(as_of=date(2024, 3, 13), watermark=date(2024, 3, 7)), 0),
        (Period(as_of=date(2024, 3, 13), watermark=date(2034, 3, 7)), 0),
    ],
)
def test_classification_requires_closed_window_and_date_after_watermark(
    spark, tmp_path, period, labelled
):
    court = Court()
    court.held(court.case(), 6, "2024-03-07 10:00")
    assert (
        queries.classify_hearings_v2(spark, court.write(tmp_path), period).count()
        == labelled
    )
