"""Rule scenarios with hand-computed expected labels, all classified in one run.

Each hearing starts on Monday 4 March 2024 at 10:00, so its deadline is Thursday the 7th.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest

from docketry.period import Period
from docketry.plans.classification import classify, classify_legacy
from docketry.plans.rules import DECISION_LIST
from docketry.plans.variants import VARIANTS
from docketry.sources.tables import open_sources
from tests.court import EXPERT_WITH_TWO_DOCUMENTS, EXPERT_WITHOUT_DOCUMENT, Court
from tests.support import collect_sorted_rows

PERIOD = Period(as_of=date(2024, 4, 1))
HEARING_START = "2024-03-04 10:00"
WITHIN_WINDOW = "2024-03-05 12:00"
AFTER_WINDOW = "2024-03-12 12:00"

SetupStep = Callable[[Court, int], object]


def books(
    *hearing_types: int | None, on: str = WITHIN_WINDOW, status: str = "M"
) -> SetupStep:
    """Return a setup step that books the given hearing types in order, one minute apart."""
    timestamps = [
        datetime.fromisoformat(on) + timedelta(minutes=i)
        for i in range(len(hearing_types))
    ]
    return lambda builder, case_id: [
        builder.booked(case_id, hearing_type, ts, status)
        for hearing_type, ts in zip(hearing_types, timestamps, strict=True)
    ]


def add_movement(
    code: int, on: str = WITHIN_WINDOW, text: str | None = None
) -> SetupStep:
    return lambda builder, case_id: builder.movement(case_id, code, on, text)


def add_dispatch(name: str = "Ofício", on: str = WITHIN_WINDOW) -> SetupStep:
    return lambda builder, case_id: builder.dispatch(case_id, name, on)


def add_exam(
    on: str = WITHIN_WINDOW, due: str | None = "2024-06-01", **kwargs
) -> SetupStep:
    return lambda builder, case_id: builder.exam(case_id, on, due, **kwargs)


CURRENT_RULE_CASES = {
    "incompetence after an opening": (3, [add_movement(941)], "R0"),
    "incompetence after a single session": (5, [add_movement(941)], "R0"),
    "an accepted challenge after evidence": (6, [add_movement(371)], "R0"),
    "incompetence outranks a rebooking": (5, [books(5), add_movement(941)], "R0"),
    "incompetence outranks a next stage": (3, [books(5), add_movement(941)], "R0"),
    "incompetence after the window": (3, [add_movement(941, AFTER_WINDOW)], "R9"),
    "an opening rebooked": (3, [books(3)], "R1"),
    "an opening rebooked as another variant": (3, [books(16)], "R1"),
    "an opening rebooked late": (3, [books(16, on=AFTER_WINDOW)], "R1"),
    "an opening rebooked before moving on": (3, [books(16, 5)], "R1"),
    "a single session rebooked remotely": (5, [books(23)], "R1"),
    "a single session rebooked in summary form": (5, [books(7)], "R1"),
    "a rebooking outranks a later split": (5, [books(5, 6)], "R1"),
    "a rebooking outranks a diligence": (5, [books(19, 10), add_dispatch()], "R1"),
    "a cancelled rebooking": (5, [books(5, status="C")], "R1"),
    "evidence rebooked": (6, [books(24)], "R1"),
    "evidence and judgment rebooked": (8, [books(8)], "R1"),
    "evidence and judgment alone": (8, [], "R1.5"),
    "evidence and judgment, then judgment": (8, [books(4)], "R1.5"),
    "an opening, then a single session": (3, [books(5)], "R2"),
    "an opening, then evidence": (3, [books(6)], "R2"),
    "an opening, then a closing": (3, [books(10)], "R2"),
    "an opening, then judgment": (3, [books(4)], "R2"),
    "an opening, then mediation": (3, [books(13)], "R2"),
    "an opening moving on before a rebooking": (3, [books(5, 16)], "R2"),
    "an opening followed a year later": (3, [books(5, on="2025-03-05 12:00")], "R2"),
    "an opening settled": (3, [add_movement(466)], "R2"),
    "an opening ruled on long after": (3, [add_movement(473, "2024-12-01")], "R2"),
    "an opening ruled on before it began": (
        3,
        [add_movement(219, "2024-03-04 08:00")],
        "R9",
    ),
    "an opening ruled on as it began": (3, [add_movement(219, HEARING_START)], "R9"),
    "an opening whose next has no type": (3, [books(None, 5)], "R9"),
    "an opening with a booking as it began": (3, [books(5, on=HEARING_START)], "R9"),
    "an opening alone": (3, [], "R9"),
    "a split with a letter and a closing": (5, [books(6, 10), add_dispatch()], "R3a"),
    "a split with an exam and a closing": (5, [books(6, 10, 4), add_exam()], "R3a"),
    "a split, then judgment": (5, [books(6, 4)], "R3b"),
    "a split and a ruling": (5, [books(6), add_movement(220)], "R3b"),
    "a split and a settlement": (5, [books(6), add_movement(466)], "R3b"),
    "a bare split": (5, [books(6)], "R3c"),
    "a split straight to a closing": (5, [books(10)], "R3c"),
    "a late split": (5, [books(10, on=AFTER_WINDOW)], "R3c"),
    "a split with only a letter": (5, [books(6), add_dispatch()], "R3c"),
    "a split with a letter and judgment": (5, [books(6, 4), add_dispatch()], "R3c"),
    "a split with a late exam": (5, [books(6, 10), add_exam(AFTER_WINDOW)], "R3c"),
    "a split with late judgment": (5, [books(6), books(4, on=AFTER_WINDOW)], "R3c"),
    "a single session, then judgment": (5, [books(4)], "R3d"),
    "a single session, then conciliation": (5, [books(2)], "R3d"),
    "a single session, then evidence and judgment": (5, [books(8)], "R3d"),
    "a single session that ends the case": (5, [add_movement(219)], "R9"),
    "evidence with a letter and a closing": (6, [books(10), add_dispatch()], "R4"),
    "a letter in capitals": (6, [books(10), add_dispatch("OFÍCIO circular")], "R4"),
    "a warrant before the hearing began": (
        6,
        [books(25), add_dispatch("mandado de exemplo", "2024-03-04 00:00")],
        "R4",
    ),
    "evidence with an exam and a closing": (6, [books(10), add_exam()], "R4"),
    "an exam due the day before as-of": (
        6,
        [books(10), add_exam(due="2024-03-31")],
        "R4",
    ),
    "an expert with two documents": (
        6,
        [books(10), add_exam(expert=EXPERT_WITH_TWO_DOCUMENTS)],
        "R4",
    ),
    "evidence with a letter and judgment": (6, [books(4), add_dispatch()], "R4a"),
    "evidence, then judgment": (6, [books(4)], "R4b"),
    "evidence and a ruling": (6, [add_movement(219)], "R4b"),
    "a closing, then conciliation before ruling": (6, [books(10, 1)], "R4b"),
    "a ruling before the evidence began": (
        6,
        [add_movement(219, "2024-03-04 08:00")],
        "R4b",
    ),
    "a ruling on the last second": (
        6,
        [add_movement(219, "2024-03-07 23:59:59")],
        "R4b",
    ),
    "a referral in capitals": (6, [add_movement(51, text="PARA SENTENÇA")], "R4b"),
    "a bare closing": (6, [books(10)], "R4c"),
    "a closing, then conciliation on payment": (6, [books(10, 2)], "R4c"),
    "a closing booked as the deadline begins": (
        6,
        [books(10, on="2024-03-07 00:00")],
        "R4c",
    ),
    "a letter without its accent": (6, [books(10), add_dispatch("Oficio")], "R4c"),
    "a certificate about a warrant": (
        6,
        [books(10), add_dispatch("Certidão de Mandado")],
        "R4c",
    ),
    "a letter the day before": (
        6,
        [books(10), add_dispatch(on="2024-03-03 23:59:59")],
        "R4c",
    ),
    "an overdue exam": (6, [books(10), add_exam(due="2024-03-30 23:59:59")], "R4c"),
    "an exam without a due time": (6, [books(10), add_exam(due=None)], "R4c"),
    "a finished exam": (6, [books(10), add_exam(status="F")], "R4c"),
    "an expert called by other means": (
        6,
        [books(10), add_exam(origin="FLUXO")],
        "R4c",
    ),
    "an unidentified expert": (
        6,
        [books(10), add_exam(expert=EXPERT_WITHOUT_DOCUMENT)],
        "R4c",
    ),
    "a closing booked during the deadline": (
        6,
        [books(10, on="2024-03-07 09:00")],
        "R4d",
    ),
    "a late closing and letter": (
        6,
        [books(10, on=AFTER_WINDOW), add_dispatch(on=AFTER_WINDOW)],
        "R4d",
    ),
    "late judgment": (6, [books(4, on=AFTER_WINDOW)], "R4d"),
    "evidence, then evidence and judgment": (6, [books(8)], "R4d"),
    "evidence alone": (6, [], "R9"),
    "evidence with only a letter": (6, [add_dispatch()], "R9"),
    "evidence with only an exam": (6, [add_exam()], "R9"),
    "a code that is no ruling": (6, [add_movement(50126)], "R9"),
    "a ruling after the last second": (
        6,
        [add_movement(219, "2024-03-07 23:59:59.5")],
        "R9",
    ),
    "a referral for something else": (
        6,
        [add_movement(51, text="para despacho")],
        "R9",
    ),
    "a referral without text": (6, [add_movement(51)], "R9"),
}

LEGACY_RULE_CASES = {
    "nothing follows": (3, [], "Adiada"),
    "a code on the judgment path": (3, [add_movement(50126)], "Efetiva"),
    "a ruling whose code is unlisted": (3, [add_movement(220)], "Adiada"),
    "a referral under any listed code": (
        2,
        [add_movement(970, text="conclusos\np/ SENTENÇA")],
        "Efetiva",
    ),
    "a referral after a space": (
        3,
        [add_movement(51, text=" Conclusos para sentença")],
        "Adiada",
    ),
    "incompetence as the fifth day begins": (
        5,
        [add_movement(941, "2024-03-09 00:00")],
        "Efetiva",
    ),
    "incompetence a second later": (
        5,
        [add_movement(941, "2024-03-09 00:00:01")],
        "Adiada",
    ),
    "judgment booked before the start": (
        6,
        [books(4, on="2024-03-04 00:00")],
        "Efetiva",
    ),
    "only a closing booked": (6, [books(10)], "Adiada"),
}

VARIANT_CASES = {
    "una_direta": ("a single session that ends the case", "R3e"),
    "pericia_marcada": ("a finished exam", "R4"),
    "sem_canceladas": ("a cancelled rebooking", "R9"),
    "so_merito": ("an opening ruled on long after", "R9"),
    "inicial_restrita": ("an opening, then mediation", "R9"),
}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    builder = Court()
    for name, (hearing_type, setup_steps, _) in (
        CURRENT_RULE_CASES | LEGACY_RULE_CASES
    ).items():
        case_id = builder.case(nr_processo=name)
        builder.held(case_id, hearing_type, HEARING_START)
        for step in setup_steps:
            step(builder, case_id)
    return open_sources(spark, builder.write(tmp_path_factory.mktemp("rules")))


@pytest.fixture(scope="module")
def decided(sources):
    return {row.nr_processo: row for row in classify(sources, PERIOD).collect()}


@pytest.fixture(scope="module")
def legacy_labels(sources):
    return dict(
        collect_sorted_rows(classify_legacy(sources, PERIOD), "nr_processo", "status")
    )


@pytest.mark.parametrize("name", CURRENT_RULE_CASES)
def test_applied_rule_and_label(decided, name):
    expected_rule = CURRENT_RULE_CASES[name][2]
    assert decided[name].regra_aplicada == expected_rule
    assert decided[name].status == (
        "Adiada" if expected_rule in ("R1", "R3c", "R4c", "R9") else "Efetiva"
    )


def test_scenarios_cover_every_rule():
    assert {rule for _, _, rule in CURRENT_RULE_CASES.values()} == {
        rule.code for rule in DECISION_LIST
    }


@pytest.mark.parametrize("name", LEGACY_RULE_CASES)
def test_legacy_label(legacy_labels, name):
    assert legacy_labels[name] == LEGACY_RULE_CASES[name][2]


@pytest.mark.parametrize("variant", VARIANTS)
def test_variant_changes_applied_rule_for_target_scenario(sources, variant):
    name, expected_rule = VARIANT_CASES[variant]
    labelled_df = classify(sources, PERIOD, VARIANTS[variant])
    assert (
        dict(collect_sorted_rows(labelled_df, "nr_processo", "regra_aplicada"))[name]
        == expected_rule
    )


def test_consecutive_hearings_are_each_classified_by_their_next_booking(
    spark, tmp_path
):
    builder = Court()
    case_id = builder.case()
    backdated_case_id = builder.case()
    start_times = [datetime(2024, 1, 8, 10) + timedelta(weeks=i) for i in range(3)]
    lead_time = timedelta(days=6)
    hearing_ids = [
        builder.held(case_id, 5, start, dt_marcacao=start - lead_time)
        for start in start_times
    ]
    builder.booked(case_id, 6, start_times[-1] + timedelta(days=1))
    hearing_ids.append(
        builder.held(
            backdated_case_id,
            5,
            HEARING_START,
            dt_marcacao=datetime.fromisoformat(WITHIN_WINDOW),
        )
    )

    labelled_df = classify(open_sources(spark, builder.write(tmp_path)), PERIOD)

    expected = zip(hearing_ids, ["R1", "R1", "R3c", "R1"], strict=True)
    assert collect_sorted_rows(
        labelled_df, "id_processo_audiencia", "regra_aplicada"
    ) == list(expected)
