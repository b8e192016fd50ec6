SELECT id_execucao, fonte,
       row_number() OVER (PARTITION BY fonte ORDER BY dt_execucao DESC, id_execucao DESC)::INT
           AS posicao,
       versao_regra, dt_execucao, usuario, origem_execucao, qtd_audiencias_processadas,
       (20000 * qtd_classificadas_efetiva + qtd_audiencias_processadas)
           // nullif(2 * qtd_audiencias_processadas, 0) / 100 AS pct_efetiva,
       duracao_ms, status, qtd_audiencias_depois - qtd_audiencias_antes AS delta_registros
FROM trilha_execucao QUALIFY posicao <= 50
