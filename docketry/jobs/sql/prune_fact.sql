WITH stored AS (
    SELECT versao_regra, data_calculo FROM {{loaded_facts}}
    UNION ALL SELECT '2.0-rollback', to_timestamp(epoch(as_of)) FROM {{legacy_labels}}
)
SELECT versao_regra, data_calculo, count(*) AS qtd_antes,
       if(epoch(data_calculo) < epoch($as_of - 90), qtd_antes, 0) AS qtd_expiradas,
       if(versao_regra = '2.0', 0, qtd_antes - qtd_expiradas) AS qtd_substituidas,
       qtd_antes - qtd_expiradas - qtd_substituidas AS qtd_depois
FROM stored GROUP BY versao_regra, data_calculo
