SELECT date_trunc('month', new.held_on)::DATE AS mes, count(old.held_on) AS qtd_antes,
       count(*) AS qtd_depois, count(*) - count(old.held_on) AS qtd_recuperadas,
       count(*) FILTER (old.classificacao != new.classificacao) AS qtd_reclassificadas
FROM {{fact_rows}} new LEFT JOIN {{loaded_facts}} old USING (id_processo_audiencia)
GROUP BY 1
