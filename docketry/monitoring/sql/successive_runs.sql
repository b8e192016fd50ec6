-- Each successful run against its installation's previous one; the exact change is 100 gap / base.
SELECT *, qtd_classificadas_efetiva::HUGEINT AS e,
       nullif(qtd_audiencias_processadas, 0)::HUGEINT AS p,
       lag(e) OVER runs AS e0, lag(p) OVER runs AS p0, lag(dt_execucao) OVER runs AS previous_time,
       e * p0 - e0 * p AS gap, p * p0 AS base,
       (20000 * e + p) // nullif(2 * p, 0) / 100 AS rate,
       sign(gap) * ((20000 * abs(gap) + base) // nullif(2 * base, 0)) / 100 AS change,
       lead(dt_execucao) OVER runs AS next_time
FROM trilha_execucao
WHERE status = 'SUCESSO'
WINDOW runs AS (PARTITION BY fonte ORDER BY dt_execucao, id_execucao)
