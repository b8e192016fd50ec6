"""Accuracy tests for models, samples and sketches, checked against baselines and error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime

import pytest

from docketry.comparison import queries as comparison
from docketry.models import duration, postponement, volume
from docketry.models import queries as models
from docketry.period import FULL_HISTORY
from docketry.plans.classification import classify
from docketry.sources import schemas
from docketry.sources.scratch import write_table
from docketry.sources.tables import Sources, open_sources
from docketry.sql_specs import render_sql
from tests.court import Court
from tests.support import collect_sorted_rows, run_sql


def select(sql, location):
    return run_sql(render_sql(sql), str(location)).to_pandas()


def test_postponement_model_beats_base_rate_on_holdout(spark, data_dir):
    location = data_dir / "sf0.01"
    labels = select("SELECT dt_audiencia, status FROM {{current_labels}}", location)
    train_labels = labels[labels.dt_audiencia < "2024-10-01"]

    scored = models.postponement_risk_model(spark, str(location)).toPandas()

    is_postponed = scored.status == "Adiada"
    n_positive = is_postponed.sum()
    n_negative = (~is_postponed).sum()
    rank_sum = scored.prob_adiada.rank()[is_postponed].sum()
    area_under_roc = (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
    assert len(scored) == len(labels) - len(train_labels)
    assert area_under_roc >= 0.70
    baseline_brier_score = (
        (is_postponed - (train_labels.status == "Adiada").mean()) ** 2
    ).mean()
    assert ((is_postponed - scored.prob_adiada) ** 2).mean() < baseline_brier_score


def test_postponement_model_does_not_leak_holdout_labels(spark, awkward):
    labelled_df = write_table(classify(open_sources(spark, awkward), FULL_HISTORY))
    relabelled_df = labelled_df.selectExpr(
        "* EXCEPT (status)",
        "if(dt_audiencia >= '2024-10-01', 'Adiada', status) AS status",
    )
    original_probs, relabelled_probs = (
        dict(
            collect_sorted_rows(
                postponement.predict_postponements(df, date(2024, 10, 1)).drop("status")
            )
        )
        for df in (labelled_df, relabelled_df)
    )
    assert original_probs == pytest.approx(relabelled_probs)
    assert all(0 < prob < 1 for prob in original_probs.values())


def test_volume_forecast_beats_recent_mean_baseline(spark, data_dir):
    location = data_dir / "sf0.1"
    held_hearings = select(
        """SELECT id_orgao_julgador, dt_inicio FROM tb_processo_audiencia
           JOIN tb_sala_fisica USING (id_sala_fisica)
           JOIN tb_orgao_julgador USING (id_orgao_julgador)
           WHERE cd_status_audiencia = 'F'
             AND dt_inicio::DATE BETWEEN '2025-01-17' AND '2025-03-13'""",
        location,
    )
    before_cutoff = held_hearings[held_hearings.dt_inicio < "2025-02-14"]

    forecast = models.hearing_volume_forecast(spark, str(location)).toPandas()

    recent_mean = forecast.id_orgao_julgador.map(
        before_cutoff.id_orgao_julgador.value_counts() / 28
    ).fillna(0)
    assert len(forecast) == 180 * 28
    assert forecast.qtd_real.sum() == len(held_hearings) - len(before_cutoff)
    mse = ((forecast.qtd_real - forecast.qtd_prevista) ** 2).mean()
    assert mse < 0.5 * ((forecast.qtd_real - recent_mean) ** 2).mean()


def test_volume_forecast_does_not_leak_post_cutoff_data(spark, awkward):
    sources = open_sources(spark, awkward)
    cutoff = date(2025, 2, 14)
    as_of_df = (
        sources[schemas.HEARINGS]
        .where("dt_inicio < '2025-02-14' OR dt_marcacao < '2025-02-14'")
        .selectExpr(
            "* EXCEPT (cd_status_audiencia)",
            "if(dt_inicio < '2025-02-14', cd_status_audiencia, 'M') AS cd_status_audiencia",
        )
    )
    as_of_sources = Sources(
        spark, lambda name: as_of_df if name == schemas.HEARINGS else sources[name]
    )

    full_forecast = collect_sorted_rows(
        volume.forecast(sources, cutoff, 28).drop("qtd_real")
    )
    as_of_forecast = collect_sorted_rows(
        volume.forecast(as_of_sources, cutoff, 28).drop("qtd_real")
    )

    assert full_forecast == as_of_forecast
    assert min(predicted for *_, predicted in full_forecast) >= 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_model_beats_per_installation_median(spark, data_dir, scale):
    train_runs = select(
        """SELECT fonte, duracao_ms FROM trilha_execucao WHERE status = 'SUCESSO' AND duracao_ms > 0
           AND qtd_audiencias_processadas IS NOT NULL AND dt_execucao < '2025-01-01'""",
        data_dir / scale,
    )
    scored_runs = models.run_duration_model(spark, str(data_dir / scale)).toPandas()

    installation_medians = scored_runs.fonte.map(
        train_runs.groupby("fonte").duracao_ms.median()
    )
    baseline = installation_medians.fillna(train_runs.duracao_ms.median())
    mae = (scored_runs.duracao_ms - scored_runs.duracao_prevista_ms).abs().mean()
    assert mae < 0.6 * (scored_runs.duracao_ms - baseline).abs().mean()


def test_duration_model_trains_only_on_runs_before_cutoff(spark, tmp_path):
    court = Court()
    for day, processed in enumerate([0, 100, 200], start=1):
        court.run(
            f"past {day}",
            f"2024-01-0{day}",
            0,
            processed,
            duracao_ms=1000 + 10 * processed,
        )
    court.run("a slow run", "2025-02-01", 0, 500, duracao_ms=999_999)
    court.run("a new installation", "2025-02-01", 0, 7, duracao_ms=1, fonte="nova")
    log_df = open_sources(spark, court.write(tmp_path))[schemas.RUN_LOG]

    predictions_df = duration.predict_durations(log_df, datetime(2025, 1, 1))

    predictions = dict(
        collect_sorted_rows(predictions_df, "id_execucao", "duracao_prevista_ms")
    )
    assert predictions == pytest.approx(
        {"a slow run": 6000, "a new installation": 2000}
    )


def test_approx_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    location = data_dir / "sf0.01"
    query = render_sql("""SELECT id_tipo_audiencia,
                  list_sort(list((epoch_us(dt_desfecho) - epoch_us(dt_inicio)) // 1000000))
           FROM {{first_ruling_after_hearing}}
           JOIN tb_processo_audiencia USING (id_processo_audiencia)
           WHERE dt_desfecho IS NOT NULL GROUP BY 1""")
    delays = dict(row.values() for row in run_sql(query, str(location)).to_pylist())

    quantile_rows = comparison.approx_ruling_delay_quantiles(
        spark, str(location)
    ).collect()

    assert len(quantile_rows) == len(delays)
    for hearing_type, count, *estimates in quantile_rows:
        assert count == len(delays[hearing_type])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays[hearing_type]
            assert (
                bisect_right(delays[hearing_type], estimate)
                >= (quantile - 0.005) * count - 1
            )
            assert (
                bisect_left(delays[hearing_type], estimate)
                <= (quantile + 0.005) * count + 1
            )


@pytest.mark.parametrize(("size", "tolerance"), [(40_000, 0.005), (300, 9)])
def test_approx_change_rate_is_within_tolerance_of_exact_rate(
    spark, data_dir, size, tolerance
):
    location = data_dir / "sf0.01"
    exact_rates = select(
        """SELECT categoria, count(*) AS n, 100 * avg((tipo_delta = 'Mudou')::INT) AS changed,
                  100 * avg((class_v2 = 'Efetiva')::INT) AS effective
           FROM {{version_diff}} JOIN {{evaluated_types}} USING (id_tipo_audiencia)
           WHERE tipo_delta IN ('Igual', 'Mudou') GROUP BY 1""",
        location,
    ).set_index("categoria")

    estimates = comparison.approx_change_rate(spark, str(location), size=size).collect()

    assert len(estimates) == len(exact_rates)
    for estimate in estimates:
        expected = exact_rates.loc[estimate.categoria]
        assert estimate.qtd_populacao == expected.n
        assert estimate.qtd_amostra == pytest.approx(min(size, expected.n), rel=0.15)
        assert estimate.pct_mudou == pytest.approx(expected.changed, abs=tolerance)
        assert estimate.pct_efetiva_v2 == pytest.approx(
            expected.effective, abs=tolerance
        )


def test_review_sample_draws_up_to_twenty_hearings_per_rule(spark, awkward):
    query = render_sql(
        """SELECT id_processo_audiencia, regra_aplicada, nr_processo, status,
                  count(*) OVER (PARTITION BY regra_aplicada) FROM {{current_labels}}"""
    )
    hearings = {tuple(row.values()) for row in run_sql(query, awkward).to_pylist()}

    sample = collect_sorted_rows(comparison.review_sample(spark, awkward))

    assert len(set(sample) & hearings) == len(sample)
    assert Counter(row[1] for row in sample) == {
        row[1]: min(row[4], 20) for row in hearings
    }
