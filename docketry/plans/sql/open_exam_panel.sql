SELECT DISTINCT c.nr_processo, trim(court.ds_orgao_julgador, ' ') AS orgao_julgador,
       trim(s.descricao, ' ') AS especialidade, trim(n.ds_nome_pessoa, ' ') AS perito,
       n.ds_login AS login_perito, strftime(e.dt_marcacao, '%d/%m/%Y') AS data_marcacao,
       status_pericia, strftime(e.dt_prazo_legal_parte, '%d/%m/%Y') AS prazo_entrega,
       strftime($as_of - 1, '%d/%m/%Y') AS data_referencia
FROM {{open_exams}} e
JOIN (VALUES ('L', 'Aguardando Laudo'),
             ('S', 'Aguardando Esclarecimentos'),
             ('A', 'Aguardando Laudo (Ausência de partes) - LEGADO'),
             ('M', 'Aguardando Laudo (Designada) - LEGADO')
     ) AS labels(cd_status_pericia, status_pericia) USING (cd_status_pericia)
JOIN tb_processo c ON c.id_processo = e.id_processo_trf
JOIN tb_orgao_julgador court USING (id_orgao_julgador)
JOIN tb_catalogo s ON s.catalogo = 'especialidade' AND s.codigo = e.id_especialidade
JOIN {{expert_names}} n ON n.id_usuario = e.id_pessoa_perito
