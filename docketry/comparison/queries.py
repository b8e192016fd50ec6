"""Named queries that compare rule versions and analyze the current rules."""

from pyspark.sql import DataFrame, SparkSession

from docketry.comparison import studies, timing, versions
from docketry.period import FULL_HISTORY, Period
from docketry.plans.classification import classify, classify_legacy, report_select_exprs
from docketry.plans.variants import VARIANTS
from docketry.session import run_concurrently
from docketry.sources.scratch import new_scratch_path, write_table
from docketry.sources.tables import open_sources


def version_diff(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    output: str | None = None,
) -> DataFrame:
    """Write each rule version's report under ``output`` and compare them per hearing."""
    sources = open_sources(spark, location)
    path = output or new_scratch_path(spark, "versions")
    columns = [*report_select_exprs(period.as_of), "id_tipo_audiencia"]
    legacy, current = run_concurrently(
        spark,
        lambda: write_table(
            classify_legacy(sources, period).selectExpr(*columns), f"{path}/v1"
        ),
        lambda: write_table(
            classify(sources, period).selectExpr(*columns), f"{path}/v2"
        ),
    )
    return versions.diff_results(legacy, current)


def release_gate(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Evaluate the current rules' release criteria: volume, unchanged share and effective rate."""
    return versions.evaluate_release_criteria(
        _load_version_diff(spark, location, period)
    )


def delta_share(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Compute the share of hearings unchanged, changed, added or removed between versions."""
    return versions.count_deltas(_load_version_diff(spark, location, period))


def transition_matrix(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Count label transitions and flag those frequent enough to need investigation."""
    return versions.count_label_transitions(_load_version_diff(spark, location, period))


def version_summary(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Return the total, label counts and effective rate for both versions."""
    return versions.summarize_versions(_load_version_diff(spark, location, period))


def recent_changes(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY, limit: int = 100
) -> DataFrame:
    """Return the most recent hearings whose label changed between versions."""
    return versions.get_latest_changes(
        _load_version_diff(spark, location, period), limit
    )


def change_drilldown(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Return evidence for newly postponed initial hearings and newly effective single sessions."""
    return versions.get_label_change_evidence(open_sources(spark, location), period)


def approx_change_rate(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    size: int = 40_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the share of labels the current rules change, using a sample stratified by category.

    At the default size the standard error is at most a quarter of a percentage point.
    """
    return versions.estimate_change_rate(
        open_sources(spark, location), period, size, seed
    )


def rule_coverage(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Count hearings classified by each rule or deferred by an open or missing deadline."""
    return studies.count_hearings_per_rule(open_sources(spark, location), period)


def critical_case_counts(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Count the hearings affected by each of four disputed business rules."""
    return studies.count_disputed_hearings(open_sources(spark, location), period)


def review_sample(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of hearings per applied rule for manual label review."""
    return studies.sample_per_rule(
        classify(open_sources(spark, location), period), size, seed
    )


def una_direct_resolution(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Count single sessions postponed by default, grouped by case resolution within the window."""
    return studies.count_direct_resolutions(open_sources(spark, location), period)


def rule_variant_impact(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Count the labels that each proposed rule variant would change."""
    return studies.count_label_changes_per_variant(
        open_sources(spark, location), period, VARIANTS
    )


def default_rule_movements(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """List the movement codes found in the windows of hearings postponed only by default."""
    return studies.count_overlooked_movements(open_sources(spark, location), period)


def business_days_to_ruling(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Compute business days from hearing to first ruling, to evaluate other window lengths."""
    return timing.compute_ruling_day_distribution(open_sources(spark, location), period)


def approx_ruling_delay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate median and tail quantiles of the time from hearing to first ruling, per type."""
    return timing.compute_ruling_delay_quantiles(open_sources(spark, location))


def municipal_calendar_impact(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Count deadlines shifted by municipal holidays and suspensions, per court."""
    return timing.compute_municipal_deadline_shifts(
        open_sources(spark, location), period
    )


def _load_version_diff(spark: SparkSession, location: str, period: Period) -> DataFrame:
    return versions.diff_from_sources(open_sources(spark, location), period)
