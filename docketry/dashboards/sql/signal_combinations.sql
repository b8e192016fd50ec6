SELECT flg_incompetencia, flg_inicial_com_subsequente, flg_mesma_categoria_redesignada,
       count(*) AS qtd
FROM {{loaded_facts}} WHERE nro_execucao = 3 GROUP BY ALL
