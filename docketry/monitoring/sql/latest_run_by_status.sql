SELECT id_execucao, if(status = 'SUCESSO', 'sucesso', 'falha') AS tipo, fonte, versao_regra,
       dt_execucao, status, mensagem_erro
FROM trilha_execucao r
WHERE (status = 'SUCESSO' OR status LIKE 'FALHA%') AND NOT EXISTS (
    FROM trilha_execucao n
    WHERE n.fonte = r.fonte AND (n.dt_execucao, n.id_execucao) > (r.dt_execucao, r.id_execucao)
      AND if(r.status = 'SUCESSO', n.status = 'SUCESSO' AND n.versao_regra = r.versao_regra,
             n.status LIKE 'FALHA%'))
