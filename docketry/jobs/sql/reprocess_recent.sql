WITH stored AS MATERIALIZED (
    FROM {{fact_rows 2024-10-04}}
), both_runs AS (
    FROM stored UNION ALL
    FROM {{fact_rows}}
    WHERE held_on > (SELECT coalesce(max(held_on) - 45, DATE '2000-01-01') FROM stored)
)
SELECT id_processo_audiencia, versao_regra, classificacao, regra_aplicada, hash_condicoes_sinal,
       data_calculo, (count(*) OVER hearing)::INT AS nro_reprocessamento,
       if(count(*) OVER hearing = 2, data_calculo, NULL) AS data_ult_reprocessamento
FROM both_runs
WINDOW hearing AS (PARTITION BY id_processo_audiencia)
QUALIFY data_calculo = max(data_calculo) OVER hearing
