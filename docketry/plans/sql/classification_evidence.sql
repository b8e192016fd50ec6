-- The run id is left out, as it is new each time.
SELECT id_processo_audiencia, id_processo, id_orgao_julgador, dt_audiencia, categoria,
       CASE WHEN id_tipo_audiencia IN (7, 9) THEN 'Sumário'
            WHEN id_tipo_audiencia IN (12, 16, 19, 27, 29, 31) THEN 'Sumaríssimo'
            ELSE 'Ordinário' END AS rito,
       status, regra_aplicada, id_tipo_audiencia_proxima, dt_marcacao_proxima,
       if(md, concat_ws('/', if(qtd_oficio > 0, 'Ofício', NULL), if(qtd_carta > 0, 'Carta', NULL),
                        if(qtd_mandado > 0, 'Mandado', NULL), if(pe, 'Perícia', NULL)), NULL)
           AS tp_diligencia,
       fl_encerramento_instrucao, fl_julgamento_designado, fl_conclusao_sentenca, fl_sentenca,
       fl_homologacao_acordo, fl_incompetencia, dt_limite_janela, as_of AS dt_referencia
FROM {{current_labels}}
