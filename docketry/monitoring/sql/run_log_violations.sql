SELECT id_execucao, 'status' AS regra, fonte FROM trilha_execucao
WHERE status NOT IN ('SUCESSO', 'FALHA', 'PARCIAL')
UNION ALL
SELECT id_execucao, 'origem', fonte FROM trilha_execucao
WHERE origem_execucao NOT IN ('MANUAL', 'CRON', 'REPROCESSAMENTO', 'INICIAL', 'CORRECAO', 'TESTE',
                              'REVERT', 'REPROCESSAMENTO_COMPLETO')
UNION ALL
SELECT id_execucao, 'volume', fonte FROM trilha_execucao
WHERE qtd_audiencias_processadas - qtd_classificadas_efetiva != qtd_classificadas_adiada
