"""Named queries on the fact table.

Given a ``store`` path, queries read its existing tables. Otherwise, queries for load metrics first
run the loads in scratch space, and queries for label metrics compute the labels from the sources.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from docketry.comparison.versions import diff_from_sources
from docketry.dashboards import facts
from docketry.jobs import loads
from docketry.jobs.labelling import label
from docketry.jobs.state import (
    CURRENT_VERSION,
    FACT,
    IS_LABELLED,
    PUBLISHED,
    TYPE_MAPPING,
    filter_by_version,
)
from docketry.jobs.type_mapping import build_full_type_mapping
from docketry.period import DEFAULT_LOAD_DATES, DEFAULT_NOW, FULL_HISTORY, Period
from docketry.plans.classification import classify
from docketry.session import run_concurrently
from docketry.sources.store import Store
from docketry.sources.tables import open_sources

_NOON = DEFAULT_NOW + timedelta(hours=12)


def court_monthly_scorecard(
    spark: SparkSession, location: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Return the main KPI: effective rate per court and month, never per judge."""
    return facts.build_monthly_scorecard(
        classify(open_sources(spark, location), period)
    )


def status_share(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    version: str = CURRENT_VERSION,
    store: str | None = None,
) -> DataFrame:
    """Return the count and percentage of each label for a rule version."""
    return facts.compute_label_distribution(
        _get_facts(spark, location, period, version, store)
    )


def type_distribution(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    store: str | None = None,
) -> DataFrame:
    """Return label counts and effective rate per category and variant, across all rule versions.

    Without a store, this covers the current version and its rollback.
    """
    if store:
        tables = Store.existing(spark, store).snapshot()
        return facts.count_labels_per_type(tables.read(FACT), tables.read(TYPE_MAPPING))
    sources = open_sources(spark, location)
    diff_df = diff_from_sources(sources, period)
    labels_df = diff_df.selectExpr(
        "*", "explode(array(class_v1, class_v2)) AS classificacao"
    )
    fact_df = labels_df.filter("classificacao IS NOT NULL")
    return facts.count_labels_per_type(
        fact_df, build_full_type_mapping(sources, period.as_of)
    )


def signal_drift(
    spark: SparkSession,
    location: str,
    period: Period = FULL_HISTORY,
    version: str = CURRENT_VERSION,
    store: str | None = None,
    since: date = DEFAULT_LOAD_DATES[0],
) -> DataFrame:
    """Return hearings whose signals differ between the stored and recomputed facts.

    Without a store, facts computed as of ``since`` are used as the baseline.
    """
    stored_df = _get_facts(
        spark, location, Period(since, period.watermark), version, store
    )
    return facts.detect_signal_drift(
        stored_df, _get_facts(spark, location, period, version, store=None)
    )


def recent_category_rate(
    spark: SparkSession,
    location: str,
    now: datetime = _NOON,
    store: str | None = None,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES,
) -> DataFrame:
    """Return the effective rate per category in the last day's facts, to diagnose a rate drop."""
    return facts.compute_category_rates(
        _get_last_day_facts(spark, location, now, store, load_dates)
    )


def signal_combinations(
    spark: SparkSession,
    location: str,
    now: datetime = _NOON,
    store: str | None = None,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES,
) -> DataFrame:
    """Count priority flag combinations in the last day's facts, to diagnose a rate drop."""
    return facts.count_flag_combinations(
        _get_last_day_facts(spark, location, now, store, load_dates)
    )


def volume_reconciliation(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    legacy_store: str | None = None,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES,
) -> DataFrame:
    """Compare legacy published and fact row counts per court and month to locate data loss."""

    def load_published() -> DataFrame:
        if legacy_store:
            return (
                Store.existing(spark, legacy_store).read(PUBLISHED).filter(IS_LABELLED)
            )
        sources = open_sources(spark, location)
        scratch_store = Store(spark)
        for as_of in load_dates:
            loads.publish_legacy(sources, scratch_store, as_of)
        return scratch_store.read(PUBLISHED)

    def load_facts() -> DataFrame:
        tables = loads.get_or_load_snapshot(spark, location, store, load_dates)
        return filter_by_version(tables.read(FACT), CURRENT_VERSION)

    return facts.reconcile_volumes(*run_concurrently(spark, load_published, load_facts))


def _get_facts(
    spark: SparkSession, location: str, period: Period, version: str, store: str | None
) -> DataFrame:
    if store:
        return filter_by_version(Store.existing(spark, store).read(FACT), version)
    return label(open_sources(spark, location), period, version)


def _get_last_day_facts(
    spark: SparkSession,
    location: str,
    now: datetime,
    store: str | None,
    load_dates: Sequence[date],
) -> DataFrame:
    fact_df = loads.get_or_load_snapshot(spark, location, store, load_dates).read(FACT)
    return facts.filter_calculated_since(
        filter_by_version(fact_df, CURRENT_VERSION), now - timedelta(days=1)
    )
