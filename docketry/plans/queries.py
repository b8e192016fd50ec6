"""Named hearing queries: the two reports and their intermediate steps."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry import codes
from docketry.functions.dates import start_of_day
from docketry.functions.expressions import holds
from docketry.period import DEFAULT_AS_OF, FULL_HISTORY, Period
from docketry.plans import bookings, calendar, evidence, exams, histories, population
from docketry.plans.agenda import scheduled_hearings
from docketry.plans.classification import (
    REPORT_COLUMNS,
    classify,
    classify_legacy,
    report_select_exprs,
)
from docketry.plans.rules import CURRENT_RULES
from docketry.sources.csv_export import export_csv, read_export
from docketry.sources.schemas import HEARINGS
from docketry.sources.scratch import new_scratch_path, write_table
from docketry.sources.tables import open_sources


def classify_hearings_v2(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    output: str | None = None,
) -> DataFrame:
    """Classify held hearings with the decision list, using a window of three court business days.

    The report is written to ``output``, a new directory that defaults to scratch space.
    """
    labelled = classify(open_sources(spark, location), period)
    return write_table(labelled.selectExpr(*report_select_exprs(period.as_of)), output)


def classify_hearings_v1(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    output: str | None = None,
) -> DataFrame:
    """Classify held hearings with the legacy rule: an outcome within five calendar days.

    The report is written to ``output``, a new directory that defaults to scratch space.
    """
    labelled = classify_legacy(open_sources(spark, location), period)
    return write_table(labelled.selectExpr(*report_select_exprs(period.as_of)), output)


def classification_evidence(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Return the evidence for each label: rule, next hearing, diligences, outcomes and deadline.

    The table is written to the new directory ``output``, with the run ID on every row.
    """
    sources = open_sources(spark, location)
    run_id = run_id or str(uuid.uuid4())
    return write_table(evidence.label_evidence(sources, period, run_id), output)


def export_report_csv(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    output: str | None = None,
) -> DataFrame:
    """Export the current report as CSV for external analysis, and read the export back."""
    output_dir = output or new_scratch_path(spark, "csv")
    labelled = classify(open_sources(spark, location), period)
    export_csv(labelled.selectExpr(*report_select_exprs(period.as_of)), output_dir)
    return read_export(spark, output_dir, REPORT_COLUMNS)


def get_scheduled_agenda(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Return the full agenda: the legacy report plus scheduled hearings, labelled Programada."""
    sources = open_sources(spark, location)
    labelled = classify_legacy(sources, period).selectExpr(
        *report_select_exprs(period.as_of)
    )
    scheduled = scheduled_hearings(sources, period.as_of).selectExpr(*REPORT_COLUMNS)
    return labelled.unionByName(scheduled)


def get_held_hearings(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Return the base population: held hearings with their case, court, judge, class and phase."""
    sources = open_sources(spark, location)
    held_hearings = population.held(
        population.select_candidate_hearings(sources, period), period
    )
    return population.with_context(held_hearings, sources).selectExpr(
        "id_processo_audiencia",
        "id_processo",
        "nr_processo",
        "id_orgao_julgador",
        "id_municipio",
        "dt_audiencia",
        "dt_fim",
        "id_tipo_audiencia",
        "tipo_audiencia",
        "modalidade",
        "ds_classe_judicial",
        "magistrado",
        "fase",
    )


def court_blocked_days(spark: SparkSession, location: str) -> DataFrame:
    """Return suspended dates per court, from the first hearing year to the year after the last."""
    sources = open_sources(spark, location)
    years = calendar.years_of(sources[HEARINGS], "dt_inicio")
    return calendar.blocked_days(
        sources, range(years[0], years[-1] + 2) if years else ()
    )


def hearing_deadlines(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Return each evaluated hearing's deadline, window bounds and window-closed flag."""
    return calendar.all_windows(open_sources(spark, location), period).selectExpr(
        "id_processo_audiencia",
        "categoria",
        "dt_limite_janela",
        f"{holds(calendar.is_window_closed(period.as_of))} AS janela_fechada",
        f"{start_of_day('date(dt_audiencia)')} AS dt_inicio_janela",
        "dt_fim_janela",
    )


def next_hearing(spark: SparkSession, location: str) -> DataFrame:
    """Return each hearing's next booking in the same case and the count of later bookings."""
    return bookings.next_bookings(open_sources(spark, location)[HEARINGS])


def rank_hearings_by_booking(spark: SparkSession, location: str) -> DataFrame:
    """Rank the hearings within each case by booking order."""
    return bookings.booking_ranks(open_sources(spark, location)[HEARINGS])


def find_hearings_without_successor(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Return initial hearings with no subsequent booking in the same case."""
    return bookings.openings_without_successor(
        open_sources(spark, location), period
    ).selectExpr(
        "id_processo_audiencia",
        "nr_processo",
        "dt_audiencia",
        "'SEM subsequente' AS status_sequencia",
    )


def postponement_chains(spark: SparkSession, location: str) -> DataFrame:
    """Return the end of each same-category rebooking chain and the resulting delay."""
    return bookings.rebooking_chains(open_sources(spark, location)[HEARINGS])


def first_ruling_after_hearing(spark: SparkSession, location: str) -> DataFrame:
    """Return the first ruling, settlement or referral at any time after each held hearing."""
    sources = open_sources(spark, location)
    held_hearings = population.filter_by_status(sources[HEARINGS], codes.HELD)
    return histories.with_first_ruling(held_hearings, sources).selectExpr(
        "id_processo_audiencia", "dt_desfecho", "id_evento", "tp_desfecho"
    )


def diligences_in_window(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Count the letters, warrants and active exams within each hearing's window."""
    return evidence.diligence_counts(open_sources(spark, location), period)


def flag_outcomes_in_window(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Flag the ruling and follow-up booking types found within each hearing's window."""
    return evidence.outcome_flags(open_sources(spark, location), period)


def hearing_signals(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Return the decision list's input signals, one row per hearing."""
    return classify(open_sources(spark, location), period).selectExpr(
        "id_processo_audiencia", "categoria", *CURRENT_RULES.signals
    )


def get_active_exams(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the distinct exams that count as a diligence: report pending and not yet overdue."""
    return exams.unexpired_exams(open_sources(spark, location), as_of).distinct()


def open_exam_panel(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Exams whose report is pending, with case, court, expert and due date."""
    return exams.exam_panel(open_sources(spark, location), as_of)


def get_overdue_exam_aging(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the expert report backlog per court and specialty, bucketed by time overdue."""
    return exams.exam_backlog(open_sources(spark, location), as_of)
