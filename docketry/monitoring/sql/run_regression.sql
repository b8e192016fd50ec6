SELECT fonte, dt_execucao AS dt_execucao_atual, 100 * e / p AS pct_efetiva_atual,
       previous_time AS dt_execucao_anterior, 100 * e0 / p0 AS pct_efetiva_anterior,
       change AS delta_pct,
       CASE WHEN 100 * gap < -5 * base THEN 'ALERTA: Regressão > 5%'
            WHEN 100 * gap < -2 * base THEN 'AVISO: Regressão > 2%' ELSE 'OK' END AS status_alerta
FROM {{successive_runs}} WHERE next_time IS NULL AND previous_time IS NOT NULL
