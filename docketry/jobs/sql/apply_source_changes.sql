WITH docket AS (
    FROM tb_processo_evento UNION ALL FROM tb_processo_evento_novos
), later AS (
    WITH tb_processo_audiencia AS (FROM tb_processo_audiencia_posterior),
         tb_processo_evento AS (FROM docket)
    FROM {{fact_rows 2025-04-14}}
), compared AS (
    SELECT id_processo_audiencia, stored.classificacao AS classificacao_antes,
           CASE WHEN stored.classificacao IS NULL THEN 'inserida'
                WHEN later.classificacao IS NULL THEN 'removida'
                WHEN stored.id_tipo_audiencia != later.id_tipo_audiencia
                  OR stored.regra_aplicada != later.regra_aplicada
                  OR stored.hash_condicoes_sinal != later.hash_condicoes_sinal THEN 'atualizada'
                ELSE 'mantida' END AS acao,
           later.id_tipo_audiencia, later.classificacao, later.regra_aplicada,
           later.hash_condicoes_sinal,
           if(acao = 'mantida', stored.data_calculo, later.data_calculo) AS data_calculo,
           if(acao = 'atualizada', 2, later.nro_reprocessamento) AS nro_reprocessamento
    FROM {{fact_rows}} stored FULL JOIN later USING (id_processo_audiencia)
)
SELECT id_processo_audiencia, acao, * EXCLUDE (id_processo_audiencia, acao) FROM compared
