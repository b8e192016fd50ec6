SELECT id_processo_audiencia, versao_regra, id_tipo_audiencia, classificacao,
       len([flag FOR flag IN flags IF flag])::INT AS qtd_flags, hash_condicoes_sinal,
       nro_reprocessamento
FROM {{fact_rows}}
UNION ALL
SELECT id_processo_audiencia, '2.0-rollback', id_tipo_audiencia, status, 0, NULL, 1
FROM {{legacy_labels}}
