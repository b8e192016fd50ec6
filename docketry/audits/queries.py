"""Named queries that audit the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.audits import calendars, completeness, docket
from docketry.period import DEFAULT_AS_OF, FULL_HISTORY, Period
from docketry.sources.layout import write_partitioned_by_month
from docketry.sources.schemas import CALENDAR
from docketry.sources.tables import open_sources


def ingest_sources(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Validate every source table against its declared schema and count its rows and nulls.

    Raises ``SourceError`` on a missing table, a missing column or an incompatible type. With
    ``output``, the tables are also copied to that new folder, partitioned for incremental loads.
    """
    sources = open_sources(spark, location).open_all()
    if output:
        write_partitioned_by_month(sources, output)
        sources = open_sources(spark, output)
    return completeness.count_nulls(sources)


def source_reference_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count null and orphaned foreign keys, which cause signals to be silently dropped."""
    return completeness.check_referential_integrity(open_sources(spark, location))


def excluded_hearings(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """List held hearings excluded from the reports and why, so their records can be corrected."""
    return completeness.find_excluded_hearings(open_sources(spark, location), period)


def population_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the evaluated hearings before a run: volume, types, date range and critical nulls."""
    return completeness.summarize_population(open_sources(spark, location))


def code_usage(spark: SparkSession, location: str) -> DataFrame:
    """Count occurrences of each type and movement code, including unused and uncatalogued ones."""
    return completeness.count_code_usage(open_sources(spark, location))


def suspensions_per_year(spark: SparkSession, location: str) -> DataFrame:
    """Count active suspension rules per year."""
    return calendars.count_rules_per_year(open_sources(spark, location)[CALENDAR])


def calendar_year_listing(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF, limit: int = 100
) -> DataFrame:
    """List the first active calendar rules of the as-of year."""
    return calendars.list_rules_for_year(
        open_sources(spark, location)[CALENDAR], as_of.year, limit
    )


def court_business_days(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Compare business days with actual hearing dates per court and month."""
    return calendars.compare_hearings_to_calendar(open_sources(spark, location), period)


def outcome_definition_gap(spark: SparkSession, location: str) -> DataFrame:
    """Compare outcomes from legacy text matching and the current code lists per movement code."""
    return docket.compare_outcome_definitions(open_sources(spark, location))


def dispatch_text_audit(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile diligences matched by docket text with those matched by dispatch type."""
    return docket.compare_diligence_sources(open_sources(spark, location))


def approx_active_cases(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct cases with docket activity per court and month, including totals."""
    return docket.count_active_cases(open_sources(spark, location))
