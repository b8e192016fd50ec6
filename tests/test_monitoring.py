"""Tests for alerts and audits, using run logs small enough to verify by hand."""

from datetime import UTC, datetime, timedelta

import pytest

from docketry.monitoring import queries
from docketry.operators.constraints import ConstraintError
from tests.court import Court
from tests.support import collect_sorted_rows

OK = "OK"
WARNING = "AVISO: Regressão > 2%"
ALERT = "ALERTA: Regressão > 5%"

# Rate drop in thousandths of a percentage point -> expected alert (before rounding, after rounding).
RATE_DROP_CASES = {
    2_000: (OK, OK),
    2_004: (WARNING, OK),
    2_005: (WARNING, WARNING),
    5_000: (WARNING, WARNING),
    5_004: (ALERT, WARNING),
    5_005: (ALERT, ALERT),
}


def test_live_alert_uses_exact_drop_and_stored_metric_uses_rounded_drop(
    spark, tmp_path
):
    court = Court()
    for drop in RATE_DROP_CASES:
        court.run(f"before {drop}", "2025-01-01", 90_000, 100_000, fonte=str(drop))
        court.run(
            f"after {drop}", "2025-01-02", 90_000 - drop, 100_000, fonte=str(drop)
        )
    location = court.write(tmp_path)

    live_alerts = dict(
        collect_sorted_rows(
            queries.run_regression(spark, location), "fonte", "status_alerta"
        )
    )
    latest_metrics_df = queries.update_integrity_metrics(spark, location).dropna()
    stored_alerts = dict(
        collect_sorted_rows(latest_metrics_df, "fonte", "status_alerta")
    )

    assert {
        drop: (live_alerts[str(drop)], stored_alerts[str(drop)])
        for drop in RATE_DROP_CASES
    } == RATE_DROP_CASES


def test_active_alerts_count_all_consecutive_failures(spark, tmp_path):
    court, start = Court(), datetime(2025, 1, 1)
    statuses = ["FALHA", None, *["FALHA: sem espaço"] * 30, "SUCESSO"]
    for hours, status in enumerate(statuses):
        court.run(f"run {hours}", start + timedelta(hours=hours), status=status)
    last_failure_time = (start + timedelta(hours=31)).replace(tzinfo=UTC)

    alerts_df = queries.active_alerts(spark, court.write(tmp_path), last_failure_time)

    assert collect_sorted_rows(alerts_df, "qtd_falhas_seguidas", "fl_sem_execucao") == [
        (30, False)
    ]


def test_alert_timeline_lists_alerts_only_when_thresholds_are_exceeded(spark, tmp_path):
    def make_watermarks(days):
        start = datetime(2024, 1, 1, 23)
        end = datetime(2024, 1, 1) + timedelta(days=days)
        return {
            "watermark_entrada_dt_audiencia": start,
            "watermark_saida_dt_audiencia": end,
        }

    court = Court()
    court.run(
        "calm", "2025-01-01 00:00", 95, duracao_ms=3_600_000, **make_watermarks(45)
    )
    court.run("on the edge", "2025-01-02 00:00", 90)
    court.run(
        "bad",
        "2025-01-03 06:00",
        status="FALHA: x",
        duracao_ms=3_630_000,
        **make_watermarks(46),
    )
    court.run("fallen", "2025-01-03 12:00", 84, versao_regra="2.1")
    court.run("too late", "2025-01-06", status="FALHA")

    now = datetime(2025, 1, 5, tzinfo=UTC)
    alerts_df = queries.alert_timeline(spark, court.write(tmp_path), now)

    assert collect_sorted_rows(
        alerts_df, "id_execucao", "tipo_alerta", "valor", "day(dt_alerta)"
    ) == [
        ("bad", "duracao", 60.5, 3),
        ("bad", "falha", None, 3),
        ("bad", "perda", 46, 3),
        ("fallen", "regressao", 6, 3),
        ("fallen", "sem_execucao", 36, 4),
        ("on the edge", "sem_execucao", 30, 3),
    ]


def test_recovery_time_counts_only_later_direct_retries(spark, tmp_path):
    court = Court()
    court.run("first", "2025-01-01 10:00", status="FALHA")
    court.run(
        "second", "2025-01-01 11:00", status="FALHA", id_execucao_reprocessada="first"
    )
    court.run("too early", "2025-01-01 09:00", id_execucao_reprocessada="first")
    court.run(
        "elsewhere", "2025-01-01 10:30", id_execucao_reprocessada="first", fonte="outra"
    )
    court.run("repair", "2025-01-01 11:00:01.5", id_execucao_reprocessada="second")
    court.run("again", "2025-01-02", id_execucao_reprocessada="second")

    recoveries_df = queries.recovery_time(spark, court.write(tmp_path))

    assert collect_sorted_rows(recoveries_df) == [("base", 2, 1, 1.5, 1.5)]


@pytest.mark.parametrize(
    ("second", "message"),
    [
        ({"id_execucao": "one"}, "repeated run ids"),
        ({"fonte": None}, "unfilled columns"),
    ],
)
def test_rejects_run_log_with_duplicate_or_null_keys(spark, tmp_path, second, message):
    court = Court()
    court.run("one", "2025-01-01")
    court.run("two", "2025-01-02", **second)
    with pytest.raises(ConstraintError, match=message):
        queries.run_log_violations(spark, court.write(tmp_path))
