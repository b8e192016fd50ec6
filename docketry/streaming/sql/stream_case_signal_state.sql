-- The state of each case once all movements have arrived.
SELECT id_processo, count(*) AS qtd_movimentos, max(dt_atualizacao) AS dt_ult_mov,
       max(dt_atualizacao) FILTER (tp_desfecho IS NOT NULL) AS dt_ult_sentenca,
       max(dt_atualizacao) FILTER (incompetence) AS dt_ult_incompetencia
FROM {{movement_kinds}}
WHERE id_processo IS NOT NULL AND dt_atualizacao IS NOT NULL
GROUP BY ALL
