-- The daily counts once all movements have arrived.
SELECT id_orgao_julgador, dt_atualizacao::DATE AS dia, count(*) AS qtd_movimentos,
       count(*) FILTER (tp_desfecho != 'conclusao') AS qtd_decisoes,
       count(*) FILTER (tp_desfecho = 'acordo') AS qtd_acordos,
       count(*) FILTER (incompetence) AS qtd_incompetencias
FROM (SELECT DISTINCT * FROM {{movement_kinds}}) JOIN tb_processo USING (id_processo)
WHERE id_orgao_julgador IS NOT NULL AND dt_atualizacao IS NOT NULL
GROUP BY ALL
