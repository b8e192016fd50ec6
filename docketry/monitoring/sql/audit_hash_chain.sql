FROM (
    SELECT id_execucao, fonte,
           hash_log IS DISTINCT FROM sha256(concat(
               hash_anterior, '|', id_execucao, '|', versao_regra, '|', status, '|',
               qtd_audiencias_processadas, '|', qtd_classificadas_efetiva, '|',
               qtd_classificadas_adiada
           )) AS fl_conteudo_alterado,
           if(hash_anterior IS NULL,
              dt_execucao > min(dt_execucao) OVER (PARTITION BY fonte),
              NOT EXISTS (FROM trilha_execucao o
                          WHERE o.fonte = r.fonte AND o.hash_log = r.hash_anterior
                            AND o.id_execucao != r.id_execucao AND o.dt_execucao <= r.dt_execucao)
           ) AS fl_elo_rompido
    FROM trilha_execucao r
) WHERE fl_conteudo_alterado OR fl_elo_rompido
