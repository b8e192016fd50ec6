-- The wording of the advice is left out.
WITH dates(nro_execucao, dt_auditoria, ready) AS (
    SELECT 1, DATE '2024-10-04', count(*) FROM {{hearing_windows 2024-10-04}} WHERE janela_fechada
    UNION ALL
    SELECT 2, DATE '2025-02-14', count(*) FROM {{hearing_windows 2025-02-14}} WHERE janela_fechada
    UNION ALL
    SELECT unnest([3, 4]), $as_of, count(*) FROM {{hearing_windows}} WHERE janela_fechada
), runs AS MATERIALIZED (
    SELECT *, lag(e) OVER earlier * p - e * lag(p) OVER earlier AS fall,
           p * lag(p) OVER earlier AS base, ready - qtd_audiencias_depois AS lost
    FROM (SELECT *, qtd_classificadas_efetiva AS e, nullif(qtd_audiencias_processadas, 0) AS p
          FROM {{monitored_load}})
    JOIN dates USING (nro_execucao) JOIN {{parallel_run_audit}} USING (dt_auditoria)
    WINDOW earlier AS (ORDER BY nro_execucao)
), metrics(nro_execucao, day, tipo_metrica, valor_numerico, red, yellow) AS (
    SELECT nro_execucao, dt_auditoria, 'pct_efetiva', (20000 * e + p) // (2 * p) / 100,
           CASE WHEN 100 * e < 80 * p THEN 80 WHEN 100 * e > 98 * p THEN 98 END,
           CASE WHEN 100 * e < 83 * p THEN 83 WHEN 100 * e > 97 * p THEN 97 END
    FROM runs
    UNION ALL
    SELECT nro_execucao, dt_auditoria, 'queda_pct',
           sign(fall) * ((20000 * abs(fall) + base) // (2 * base)) / 100,
           if(100 * fall > 5 * base, 5, NULL), if(100 * fall > 2 * base, 2, NULL)
    FROM runs
    UNION ALL
    SELECT nro_execucao, dt_auditoria, 'delta_volume', delta_qtd,
           if(delta_qtd > 1, 1, NULL), if(delta_qtd > 0.5, 0.5, NULL)
    FROM runs
    UNION ALL
    SELECT nro_execucao, dt_auditoria, 'audiencias_perdidas', lost,
           if(lost > 1, 1, NULL), if(lost > 0, 0, NULL)
    FROM runs
)
SELECT nro_execucao, tipo_metrica, valor_numerico,
       if(red IS NOT NULL, 'VERMELHO', if(yellow IS NOT NULL, 'AMARELO', 'VERDE')) AS nivel,
       yellow IS NOT NULL AS alerta, coalesce(red, yellow)::DOUBLE AS limiar_alerta,
       to_timestamp(epoch(day)) AS dt_calculo
FROM metrics WHERE valor_numerico IS NOT NULL
