-- The fact once all hearings have arrived.
SELECT id_processo_audiencia, versao_regra, classificacao, regra_aplicada, hash_condicoes_sinal,
       nro_reprocessamento
FROM {{fact_rows}}
