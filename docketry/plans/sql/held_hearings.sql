-- Held hearings in assigned cases whose type, room, court, judge, class and active phase exist.
SELECT h.id_processo_audiencia, c.id_processo, c.nr_processo, court.id_orgao_julgador,
       court.id_municipio, h.dt_inicio AS dt_audiencia, h.dt_fim, h.id_tipo_audiencia,
       replace(kind.descricao, ' por videoconferência', '') AS tipo_audiencia,
       if(contains(kind.descricao, ' por videoconferência'), 'Videoconferência', 'Presencial')
           AS modalidade,
       class.descricao AS ds_classe_judicial, judge.ds_nome AS magistrado, phase.descricao AS fase
FROM tb_processo_audiencia h
JOIN tb_processo c ON c.id_processo = h.id_processo_trf
JOIN tb_sala_fisica room USING (id_sala_fisica)
JOIN tb_orgao_julgador court ON court.id_orgao_julgador = room.id_orgao_julgador
JOIN tb_usuario_login judge ON judge.id_usuario = h.id_pessoa_realizador
JOIN tb_catalogo kind ON kind.catalogo = 'tipo_audiencia' AND kind.codigo = h.id_tipo_audiencia
JOIN tb_catalogo class ON class.catalogo = 'classe_judicial' AND class.codigo = c.id_classe_judicial
JOIN tb_catalogo phase ON phase.catalogo = 'agrupamento_fase'
  AND phase.codigo = c.id_agrupamento_fase
WHERE h.cd_status_audiencia = 'F' AND c.cd_processo_status = 'D' AND phase.in_ativo = 'S'
  AND h.dt_inicio::DATE > DATE '2000-01-01'
