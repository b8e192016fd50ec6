"""Generate random synthetic source tables with a high proportion of edge cases."""

import hashlib
import random
from datetime import datetime, timedelta

from docketry.sources import schemas
from tests.court import DOCUMENT_TYPES, Court

# Dates near the default load dates, a year boundary, a leap day and a DST change in another zone.
_ANCHOR_DATES = [
    datetime(2024, 2, 24),
    datetime(2024, 3, 7),
    datetime(2024, 9, 22),
    datetime(2024, 12, 16),
    datetime(2025, 2, 2),
    datetime(2025, 3, 3),
]
_TIMES_OF_DAY = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=2, minutes=30),
    timedelta(hours=10),
    timedelta(hours=10, microseconds=1),
    timedelta(hours=23, minutes=59, seconds=59),
    timedelta(hours=23, minutes=59, seconds=59.5),
]
_HEARING_TYPES = [3, 22, 5, 5, 7, 31, 6, 6, 27, 8, 10, 10, 25, 4, 1, 2, 38, 39, 99]
_MOVEMENT_CODES = [51, 51, 60, 60, 219, 220, 466, 473, 458, 941, 50126, 970, 970, 7001]
_MOVEMENT_TEXTS = [
    "Conclusos para sentença",
    "CONCLUSOS\npara SENTENÇA",
    " Conclusos para sentença",
    "Conclusos para sentenca",
    "Conclusos para sentenc\u0327a",
    "conclusos " + "x" * 5000 + " sentença",
    "Expedido OFÍCIO",
    "Devolvido o mandado",
    "",
]
# Effectiveness rates in basis points, most of them at a grade boundary.
_RATES = [7900, 8000, 8300, 8500, 8713, 9200, 9700, 9800]
_DUE_TIMES = [
    "2024-10-03",
    "2025-02-13",
    "2025-03-12 23:59:59",
    "2025-03-13",
    "2025-06-01",
    None,
]


def build_edge_case_court(seed: int = 7) -> Court:
    rng = random.Random(seed)
    court = Court()
    court.code("tipo_audiencia", 38, None)
    court.code("tipo_audiencia", 39, "Tipo extinto", active="N")
    _add_calendar(court)
    for case_index in range(400):
        _add_case(court, rng, size=60 if case_index == 0 else 1)
    court.held(court.case(), 5, "2034-05-05 10:00", dt_fim=datetime(2025, 3, 5, 11))
    court.held(court.case(), 3, "2000-01-01 23:59", dt_fim=datetime(2024, 5, 5))
    court.held(court.case(), 3, "2000-01-02 00:00", dt_fim=datetime(2024, 5, 5))
    court.held(court.case(), 3, "1969-12-31 10:00")
    for installation in ("base", "outra", "só uma"):
        _add_runs(court, rng, installation, runs=1 if installation == "só uma" else 150)
    _inject_nulls_and_duplicates(court, rng)
    _add_later_extract(court, rng)
    return court


def _add_calendar(court: Court) -> None:
    court.closure((29, 2, None))
    court.closure((20, 12, None), (6, 1, None))
    court.closure((20, 12, 2024), (6, 1, 2025))
    court.closure((30, 2, 2024), (5, 3, None))
    court.closure((26, 9, None), (30, None, 1999), id_municipio=10)
    court.closure(
        (4, 3, 2025), (12, 3, None), id_orgao_julgador=2, in_suspende_audiencia="N"
    )
    court.closure((6, 2, 2025), (13, 2, None), id_orgao_julgador=1, id_municipio=10)
    court.closure((14, 2, 2025), in_ativo="true", in_suspende_prazo="true")
    court.closure((1, 3, 2024), (10, 5, None), id_orgao_julgador=3)
    court.closure((23, 9, 2024), id_estado=19)
    court.closure((24, 9, 2024), in_suspende_prazo="N", in_suspende_audiencia="true")
    court.closure((25, 9, 2024), id_orgao_julgador=2, id_municipio=10)
    court.closure((1, 1, 2035), (31, 12, 2400), id_orgao_julgador=3, id_estado=26)


def _add_case(court: Court, rng: random.Random, size: int) -> None:
    case_id = court.case(
        id_orgao_julgador=rng.choice([1, 2, 3, 9]),
        cd_processo_status=rng.choice("D" * 20 + "d"),
        id_agrupamento_fase=rng.choice([1] * 20 + [2]),
    )
    anchor_date = rng.choice(_ANCHOR_DATES)

    def random_timestamp(days: int = 10) -> datetime:
        return (
            anchor_date
            + timedelta(days=rng.randrange(days))
            + rng.choice(_TIMES_OF_DAY)
        )

    for _ in range(size * rng.randint(1, 2)):
        court.held(
            case_id,
            rng.choice(_HEARING_TYPES),
            random_timestamp(8),
            room=rng.choice([1, 1, 1, 2, 2, 3]),
        )
    for _ in range(size * rng.randint(size > 1, 2)):
        court.booked(
            case_id,
            rng.choice(_HEARING_TYPES),
            random_timestamp(),
            status=rng.choice("MMCFf"),
        )
    for _ in range(size * rng.randint(size > 1, 3)):
        court.movement(
            case_id,
            rng.choice(_MOVEMENT_CODES),
            random_timestamp(),
            rng.choice(_MOVEMENT_TEXTS),
        )
    for _ in range(size * rng.randint(size > 1, 2)):
        court.dispatch(case_id, rng.choice(DOCUMENT_TYPES), random_timestamp())
    for _ in range(size * rng.randint(size > 1, 1)):
        origin = rng.choice(["PERICIA"] * 5 + ["pericia"])
        status = rng.choice("LSAMlF")
        expert_id = rng.choice([2, 2, 3, 3, 4, 9])
        court.exam(
            case_id,
            random_timestamp(),
            rng.choice(_DUE_TIMES),
            status,
            expert_id,
            origin,
        )


def _add_runs(court: Court, rng: random.Random, installation: str, runs: int) -> None:
    ended_at, log_hash = datetime(2024, 6, 1), None
    for run_index in range(runs):
        ended_at += rng.choice(
            [timedelta(0), timedelta(0), timedelta(hours=6), timedelta(days=8)]
        )
        run_id = f"{installation}-{run_index}"
        version = rng.choice(["2.0", "2.0", "2.1"])
        status = rng.choice(
            ["SUCESSO"] * 7 + ["FALHA", "FALHA: disco", "PARCIAL", "sucesso"]
        )
        processed_count = rng.choice([0, 3, 100, 100, 800, 20_000])
        effective_count = processed_count * rng.choice(_RATES) // 10_000
        hash_fields = [
            log_hash or "",
            run_id,
            version,
            status,
            processed_count,
            effective_count,
            processed_count - effective_count,
        ]
        previous_hash = log_hash
        log_hash = hashlib.sha256("|".join(map(str, hash_fields)).encode()).hexdigest()
        watermark_delta_days = rng.choice([-1, 1, 45, 46])
        retried_run_id = rng.choice(
            [None, f"base-{rng.randrange(runs + 5)}"] * 3 + [run_id]
        )
        court.run(
            run_id,
            ended_at,
            effective_count,
            processed_count,
            status,
            fonte=installation,
            versao_regra=version,
            origem_execucao=rng.choice(["CRON", "CRON", "REVERT", "cron"]),
            qtd_classificadas_adiada=processed_count
            - effective_count
            + (rng.random() < 0.03),
            duracao_ms=rng.choice(
                [300, 900_000, 3_000_000, 3_000_001, 3_600_000, 3_600_001]
            ),
            watermark_entrada_dt_audiencia=datetime(2024, 1, 1, 23),
            watermark_saida_dt_audiencia=datetime(2024, 1, 1)
            + timedelta(days=watermark_delta_days),
            id_execucao_reprocessada=retried_run_id,
            hash_anterior=log_hash if rng.random() < 0.03 else previous_hash,
            hash_log=log_hash,
        )


def _inject_nulls_and_duplicates(court: Court, rng: random.Random) -> None:
    """Set random values to null, and duplicate rows in tables that have no primary key."""
    required_column_counts = {
        schemas.CASES: 1,
        schemas.HEARINGS: 1,
        schemas.DISPATCHES: 1,
        schemas.RECIPIENTS: 1,
        schemas.MOVEMENTS: 0,
        schemas.EXAMS: 0,
        schemas.RUN_LOG: len(schemas.RUN_LOG_REQUIRED_COLUMNS),
    }
    for table, required_count in required_column_counts.items():
        rows, nullable_columns = (
            court.rows[table],
            list(schemas.TABLE_SCHEMAS[table])[required_count:],
        )
        for row in rows:
            row.update({name: None for name in nullable_columns if rng.random() < 0.02})
        if not required_count:
            rows.extend(rng.choices(rows, k=len(rows) // 5))
        rng.shuffle(rows)


def _add_later_extract(court: Court, rng: random.Random) -> None:
    """Add a later hearings snapshot with updates and deletes, plus late-arriving movements."""
    for hearing in court.rows[schemas.HEARINGS]:
        start = datetime(2025, 3, 20) + timedelta(days=rng.randrange(30))
        changes = [
            {"cd_status_audiencia": rng.choice("FFMC")},
            {"id_tipo_audiencia": rng.choice(_HEARING_TYPES)},
            {
                "cd_status_audiencia": rng.choice("FM"),
                "dt_inicio": start,
                "dt_fim": start,
            },
        ]
        if rng.random() < 0.97:
            court.add(
                schemas.LATER_HEARINGS, **hearing | rng.choice(changes + [{}] * 12)
            )
    for movement in rng.sample(court.rows[schemas.MOVEMENTS], 100):
        court.add(
            schemas.NEW_MOVEMENTS,
            **movement | {"id_evento": rng.choice(_MOVEMENT_CODES)},
        )
