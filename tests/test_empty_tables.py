"""Tests for a fresh installation, which has courts and lookup tables but no cases or runs."""

from concurrent.futures import ThreadPoolExecutor

from docketry.cli import discover_queries
from tests.court import Court

# Expected row counts for queries that always return rows or that read data while building the plan.
ROWS = {
    "release_gate": 2,
    "version_summary": 2,
    "validate_integrity": 2,
    "rule_variant_impact": 5,
    "critical_case_counts": 1,
    "population_profile": 1,
    "source_reference_audit": 6,
    "ingest_sources": 59,
    "hearing_volume_forecast": 3 * 28,
    "reprocess_recent": 0,
    "court_blocked_days": 0,
    "hearing_deadlines": 0,
    "export_report_csv": 0,
    "approx_change_rate": 0,
    "approx_active_cases": 0,
    "missed_hearings": 0,
    "recent_category_rate": 0,
    "postponement_chains": 0,
    "postponement_risk_model": 0,
    "run_duration_model": 0,
    "kpi_status": 0,
}


def test_queries_handle_empty_tables(spark, tmp_path):
    location = Court().write(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: discover_queries()[name](spark, location).collect(), ROWS
        )
        assert dict(zip(ROWS, map(len, results), strict=True)) == ROWS
