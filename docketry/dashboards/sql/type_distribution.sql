SELECT categoria_regra, variante, count(DISTINCT id_processo_audiencia) AS qtd_audiencias,
       count(*) FILTER (classificacao = 'Efetiva') AS qtd_efetiva,
       count(*) FILTER (classificacao = 'Adiada') AS qtd_adiada,
       (20000 * qtd_efetiva + count(*)) // nullif(2 * count(*), 0) / 100 AS pct_efetiva
FROM {{rollback_rule_version}} LEFT JOIN {{type_mapping}} USING (id_tipo_audiencia)
GROUP BY categoria_regra, variante
