WITH runs AS (
    SELECT *, epoch_us(dt_execucao) AS ended,
           watermark_saida_dt_audiencia::DATE - watermark_entrada_dt_audiencia::DATE AS days,
           lead(epoch_us(dt_execucao), 1, epoch_us($as_of))
               OVER (PARTITION BY fonte ORDER BY dt_execucao, id_execucao) - ended AS gap
    FROM trilha_execucao WHERE epoch_us(dt_execucao) <= epoch_us($as_of)
), alerts(id_execucao, tipo_alerta, fonte, raised, valor) AS (
    SELECT id_execucao, 'falha', fonte, ended, NULL::DOUBLE FROM runs WHERE status LIKE 'FALHA%'
    UNION ALL
    SELECT id_execucao, 'regressao', fonte, ended, valor_numerico
    FROM runs JOIN {{kpi_status}} USING (id_execucao)
    WHERE tipo_metrica = 'queda_pct' AND nivel = 'VERMELHO'
    UNION ALL
    SELECT id_execucao, 'duracao', fonte, ended, duracao_ms / 60000
    FROM runs WHERE duracao_ms > 3600000
    UNION ALL
    SELECT id_execucao, 'perda', fonte, ended, days FROM runs WHERE days > 45
    UNION ALL
    SELECT id_execucao, 'sem_execucao', fonte, ended + 86400000000, gap / 3600000000
    FROM runs WHERE gap > 86400000000
)
SELECT id_execucao, tipo_alerta, fonte, make_timestamptz(raised) AS dt_alerta, valor FROM alerts
