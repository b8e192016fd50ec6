SELECT categoria AS categoria_regra, count(*) AS qtd,
       count(*) FILTER (classificacao = 'Efetiva') AS efetiva,
       (20000 * efetiva + qtd) // nullif(2 * qtd, 0) / 100 AS pct
FROM {{loaded_facts}} WHERE nro_execucao = 3 GROUP BY categoria
