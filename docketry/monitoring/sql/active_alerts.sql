WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY fonte ORDER BY dt_execucao DESC, id_execucao DESC)
               AS age
    FROM trilha_execucao WHERE epoch_us(dt_execucao) <= epoch_us($as_of::TIMESTAMP)
)
SELECT fonte, max(dt_execucao) AS dt_ultima_execucao,
       epoch_us(max(dt_execucao)) < epoch_us(($as_of - 1)::TIMESTAMP) AS fl_sem_execucao,
       count(*) FILTER (age = 1 AND duracao_ms > 3600000) > 0 AS fl_lenta,
       coalesce(min(age) FILTER (coalesce(status, '') NOT LIKE 'FALHA%') - 1, count(*))
           AS qtd_falhas_seguidas,
       count(*) FILTER (age <= 20
           AND watermark_saida_dt_audiencia::DATE - watermark_entrada_dt_audiencia::DATE > 45)
           AS qtd_eventos_perda,
       ['VERDE', 'AMARELO', 'VERMELHO'][least(qtd_eventos_perda, 2) + 1] AS nivel_perda
FROM runs GROUP BY fonte
