"""Test data builder for small source tables. All names, numbers and texts are synthetic."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from docketry import codes
from docketry.sources import schemas

_DOCUMENT_STRUCT = pa.struct(
    [("ds_nome_pessoa", pa.string()), ("in_principal", pa.string())]
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.TABLE_SCHEMAS[schemas.PEOPLE]["documentos"]: pa.list_(_DOCUMENT_STRUCT),
}

DOCUMENT_TYPES = (
    "Ofício",
    "OFÍCIO circular",
    "Carta Precatória de exemplo",
    "mandado de exemplo",
    "Oficio",
    "Certidão de Mandado",
    " Mandado",
    "Aviso",
)

JUDGE = 1
EXPERT = 2
EXPERT_WITH_TWO_DOCUMENTS = 3
EXPERT_WITHOUT_DOCUMENT = 4


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def write_rows(path: Path, table: str, rows: list[dict[str, Any]]) -> None:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in schemas.TABLE_SCHEMAS[table].items()
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


class Court:
    """Start with no cases and three one-room courts (IDs 1-3) in municipalities 10, 20 and null."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict[str, Any]]] = defaultdict(list)
        self._ids = count(1)
        for court_id, municipality_id in ((1, 10), (2, 20), (3, None)):
            self.add(schemas.COURTS, court_id, f" Vara {court_id}\t ", municipality_id)
            self.add(schemas.ROOMS, court_id, court_id)
        for person_id, primary_flags in enumerate(("", "NS", "SS", "N"), start=1):
            documents = [
                (f" Nome {index} ", flag) for index, flag in enumerate(primary_flags)
            ]
            self.add(
                schemas.PEOPLE,
                person_id,
                f"Pessoa {person_id}",
                f"login{person_id}",
                documents,
            )
        for hearing_type in codes.KNOWN_TYPES:
            self.code(
                "tipo_audiencia",
                hearing_type,
                f"Tipo{codes.REMOTE_MARKER * (hearing_type > 19)} {hearing_type}",
            )
        for index, name in enumerate(DOCUMENT_TYPES):
            self.code("tipo_processo_documento", index, name)
        for movement_code in (51, 60, 941, 371, 970):
            self.code("evento", movement_code, "Serventia|Outros")
        for movement_code in (219, 466, 473, 50126):
            self.code("evento", movement_code, "MAGISTRADO|Julgamento|Exemplo")
        self.code("classe_judicial", 1, "Classe")
        self.code("especialidade", 1, " Medicina ")
        self.code("agrupamento_fase", 1, "Fase")
        self.code("agrupamento_fase", 2, "Fase extinta", active="N")

    def add(self, table: str, *values: Any, **columns: Any) -> None:
        self.rows[table].append(
            dict(zip(schemas.TABLE_SCHEMAS[table], values, strict=False)) | columns
        )

    def code(
        self, catalogue: str, code: int, name: str | None, active: str = "S"
    ) -> None:
        self.add(schemas.CATALOGUE, catalogue, code, name, active)

    def case(self, **columns: Any) -> int:
        case_id = next(self._ids)
        self.add(schemas.CASES, case_id, f"caso-{case_id}", 1, 1, 1, "D", **columns)
        return case_id

    def held(
        self,
        case: int,
        hearing_type: int,
        start: str | datetime,
        room: int = 1,
        **columns: Any,
    ) -> int:
        hearing_id = next(self._ids)
        start_time = at(start)
        timestamps = (
            start_time,
            start_time + timedelta(minutes=30),
            start_time - timedelta(days=30),
        )
        self.add(
            schemas.HEARINGS,
            hearing_id,
            case,
            hearing_type,
            room,
            JUDGE,
            "F",
            *timestamps,
            **columns,
        )
        return hearing_id

    def booked(
        self, case: int, hearing_type: int | None, on: str | datetime, status: str = "M"
    ) -> int:
        start = at(on) + timedelta(days=30)
        return self.held(
            case, hearing_type, start, cd_status_audiencia=status, dt_marcacao=at(on)
        )

    def movement(
        self, case: int, code: int, on: str | datetime, text: str | None = None
    ) -> None:
        self.add(schemas.MOVEMENTS, case, code, at(on), text)

    def dispatch(
        self, case: int, name: str, on: str | datetime, origin: str = "FLUXO"
    ) -> int:
        dispatch_id = next(self._ids)
        self.add(
            schemas.DISPATCHES,
            dispatch_id,
            case,
            DOCUMENT_TYPES.index(name),
            at(on),
            origin,
        )
        return dispatch_id

    def exam(
        self,
        case: int,
        on: str | datetime,
        due: str | datetime | None,
        status: str = "L",
        expert: int = EXPERT,
        origin: str = "PERICIA",
    ) -> None:
        recipient_id = next(self._ids)
        self.add(
            schemas.RECIPIENTS,
            recipient_id,
            self.dispatch(case, "Aviso", on, origin),
            at(due),
        )
        self.add(schemas.EXAMS, case, recipient_id, expert, 1, status, at(on))

    def closure(
        self, start: tuple, end: tuple = (None, None, None), **columns: Any
    ) -> None:
        """Add a calendar rule for an inclusive (day, month, year) range; a year may be None."""
        self.add(
            schemas.CALENDAR, next(self._ids), *start, *end, "S", "S", "S", **columns
        )

    def run(
        self,
        name: str,
        on: str | datetime,
        effective: int | None = 90,
        processed: int | None = 100,
        status: str | None = "SUCESSO",
        **columns: Any,
    ) -> None:
        counts = {
            "qtd_classificadas_efetiva": effective,
            "qtd_audiencias_processadas": processed,
        }
        ended_at = at(on).replace(tzinfo=UTC)
        self.add(
            schemas.RUN_LOG,
            name,
            "base",
            "2.0",
            ended_at,
            status=status,
            **counts | columns,
        )

    def write(self, output_dir: Path) -> str:
        for table in schemas.TABLE_SCHEMAS:
            write_rows(output_dir / f"{table}.parquet", table, self.rows[table])
        return str(output_dir)
