-- Walks down from the runs without a link; retries that this never reaches lead into a cycle.
WITH RECURSIVE links AS (
    SELECT r.id_execucao, r.fonte, r.dt_execucao, t.id_execucao AS target
    FROM trilha_execucao r
    JOIN trilha_execucao t ON t.id_execucao = r.id_execucao_reprocessada AND t.fonte = r.fonte
), walk AS (
    SELECT id_execucao, id_execucao AS origin, dt_execucao AS began, 0 AS hops
    FROM trilha_execucao ANTI JOIN links USING (id_execucao)
    UNION ALL
    SELECT l.id_execucao, origin, began, hops + 1 FROM walk w JOIN links l
               ON l.target = w.id_execucao
)
SELECT id_execucao, fonte, origin AS id_execucao_origem, hops AS nro_tentativa,
       (epoch_us(dt_execucao) - epoch_us(began)) / 1e6 AS segundos_desde_origem
FROM links LEFT JOIN walk USING (id_execucao)
