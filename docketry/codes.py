"""Code lists and labels of the court system, shared by every rule version."""

# Hearing type codes, grouped by kind of hearing.
INITIAL_HEARING_TYPES = (3, 16, 22, 29)
SINGLE_SESSION_TYPES = (5, 19, 23, 31, 7, 9)
EVIDENCE_TYPES = (6, 12, 24, 27)
EVIDENCE_AND_JUDGMENT_TYPES = (8,)
CLOSING_TYPES = (10, 25)
JUDGMENT_TYPES = (4,)
CONCILIATION_TYPES = (1, 20, 32, 33)
EVALUATED_TYPES = (
    INITIAL_HEARING_TYPES
    + SINGLE_SESSION_TYPES
    + EVIDENCE_TYPES
    + EVIDENCE_AND_JUDGMENT_TYPES
)
KNOWN_TYPES = tuple(range(1, 38))

# Rule categories. Other known types are out of scope, and any other code is unmapped.
INITIAL_HEARING = "Inicial"
SINGLE_SESSION = "UNA"
EVIDENCE = "Instrução"
EVIDENCE_AND_JUDGMENT = "Instrução e Julgamento"
CLOSING = "Encerramento de Instrução"
JUDGMENT = "Julgamento"
OUT_OF_SCOPE = "Fora do Escopo"
UNMAPPED = "Não Mapeado"
EVALUATED_CATEGORIES = {
    INITIAL_HEARING: INITIAL_HEARING_TYPES,
    SINGLE_SESSION: SINGLE_SESSION_TYPES,
    EVIDENCE: EVIDENCE_TYPES,
    EVIDENCE_AND_JUDGMENT: EVIDENCE_AND_JUDGMENT_TYPES,
}
TYPES_BY_CATEGORY = {
    **EVALUATED_CATEGORIES,
    CLOSING: CLOSING_TYPES,
    JUDGMENT: JUDGMENT_TYPES,
}
CATEGORIES = (*TYPES_BY_CATEGORY, OUT_OF_SCOPE, UNMAPPED)

# Hearing types, grouped by how the hearing is conducted.
TYPES_BY_VARIANT = {
    "presencial": (3, 4, 5, 6, 8, 10),
    "sumaríssimo": (12, 16, 19),
    "videoconferência": (22, 23, 24, 25),
    "videoconf_sumaríssimo": (27, 29, 31),
    "RS": (7, 9),
}

# Hearing types for the two summary procedures; all others use the ordinary procedure.
TYPES_BY_PROCEDURE = {"Sumário": (7, 9), "Sumaríssimo": (12, 16, 19, 27, 29, 31)}
ORDINARY_PROCEDURE = "Ordinário"

# The substring of a type name that identifies a remote hearing, and the two modality labels.
REMOTE_MARKER = " por videoconferência"
REMOTE = "Videoconferência"
IN_PERSON = "Presencial"

# Hearing statuses, case status and flag values.
HELD = "F"
BOOKED = "M"
CANCELLED = "C"
ASSIGNED_CASE = "D"
YES = "S"
NO = "N"

# Labels used in the published report.
EFFECTIVE = "Efetiva"
POSTPONED = "Adiada"
SCHEDULED = "Programada"

# Movement codes.
MERITS_CODES = (
    385,
    219,
    220,
    221,
    442,
    444,
    446,
    448,
    450,
    452,
    455,
    466,
    471,
    11795,
    50103,
)
NO_MERITS_CODES = (218, 454, 457, 458, 459, 460, 461, 462, 463, 464, 465, 472, 473)
DECISION_CODES = MERITS_CODES + NO_MERITS_CODES
INCOMPETENCE_CODES = (941, 371)
SENT_TO_JUDGE = 51
DOCUMENT_SENT = 60
SETTLEMENT = 466
CLAIMANT_ABSENT = 473

# Patterns that identify an outcome, matched against a movement's text or its code's catalogue path.
REFERRAL_PREFIX = "Conclusos"
RULING_KEYWORD = "sentença"
JUDGMENT_PATH = "Magistrado|Julgamento"

# Type name prefixes that identify diligence documents.
OFFICIAL_LETTER = "Ofício"
LETTER_TO_COURT = "Carta Precatória"
WARRANT = "Mandado"
DILIGENCE_DOCUMENTS = (OFFICIAL_LETTER, LETTER_TO_COURT, WARRANT)

# Statuses of exams with a pending report, mapped to their display labels.
PENDING_EXAM_LABELS = {
    "L": "Aguardando Laudo",
    "S": "Aguardando Esclarecimentos",
    "A": "Aguardando Laudo (Ausência de partes) - LEGADO",
    "M": "Aguardando Laudo (Designada) - LEGADO",
}

# Origin of a dispatch addressed to an expert.
EXAM_ORIGIN = "PERICIA"

# ID of the state where all courts are located.
HOME_STATE = 26

# Run log statuses and origins.
SUCCESS = "SUCESSO"
FAILURE = "FALHA"
RUN_STATUSES = (SUCCESS, FAILURE, "PARCIAL")
REGULAR_ORIGIN = "INICIAL"
REPAIR_ORIGIN = "REPROCESSAMENTO"
ROLLBACK_ORIGIN = "REVERT"
REBUILD_ORIGIN = "REPROCESSAMENTO_COMPLETO"
RUN_ORIGINS = (
    "MANUAL",
    "CRON",
    REPAIR_ORIGIN,
    REGULAR_ORIGIN,
    "CORRECAO",
    "TESTE",
    ROLLBACK_ORIGIN,
    REBUILD_ORIGIN,
)
