-- The fact rows of a load of the whole history, with each hearing's court and date.
SELECT id_processo_audiencia, '2.0' AS versao_regra, id_tipo_audiencia, status AS classificacao,
       regra_aplicada,
       inc AS flg_incompetencia,
       categoria = 'Inicial' AND has_next AS flg_inicial_com_subsequente,
       rebooked AS flg_mesma_categoria_redesignada,
       split AS flg_una_bipartite,
       md AS flg_diligencia_na_janela,
       enc AS flg_encerramento_instrucao_na_janela,
       mj AS flg_julgamento_na_janela,
       id_tipo_audiencia = 8 AS flg_tipo8_instrucao_julgamento,
       pe AS flg_pericias_ativas_na_janela,
       [inc, flg_inicial_com_subsequente, rebooked, split, md, enc, mj, id_tipo_audiencia = 8, pe]
           AS flags,
       md5(array_to_string([if(flag, 't', 'f') FOR flag IN flags], '')) AS hash_condicoes_sinal,
       to_timestamp(epoch(as_of)) AS data_calculo, 1 AS nro_reprocessamento,
       categoria, id_orgao_julgador, dt_audiencia::DATE AS held_on
FROM {{current_labels}}
