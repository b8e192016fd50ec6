SELECT nro_execucao, '2.0' AS versao_regra, qtd_audiencias_processadas AS qtd_registrada,
       count(classificacao) AS qtd_no_fato,
       count(*) FILTER (classificacao = 'Efetiva') AS qtd_efetiva,
       count(*) FILTER (classificacao = 'Adiada') AS qtd_adiada,
       qtd_audiencias_processadas - count(classificacao) AS qtd_faltante
FROM {{monitored_load}} LEFT JOIN {{loaded_facts}} USING (nro_execucao)
WHERE nro_execucao <= 3
GROUP BY nro_execucao, qtd_audiencias_processadas
