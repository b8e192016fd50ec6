WITH runs AS (
    SELECT *, sum(qtd_audiencias_processadas) OVER earlier AS total, count(*) OVER earlier AS n,
           qtd_audiencias_processadas * n - total AS gap
    FROM trilha_execucao WHERE status = 'SUCESSO' AND qtd_audiencias_processadas IS NOT NULL
    WINDOW earlier AS (PARTITION BY fonte ORDER BY dt_execucao, id_execucao
                       ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT id_execucao, fonte, qtd_audiencias_processadas, total / n AS media_anterior,
       sign(gap) * ((20000 * abs(gap) + total) // nullif(2 * total, 0)) / 100 AS pct_desvio_volume
FROM runs
