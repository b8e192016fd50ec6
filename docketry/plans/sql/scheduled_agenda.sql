FROM {{classify_hearings_v1}}
UNION ALL
SELECT h.id_processo_audiencia, c.nr_processo, h.id_processo_trf, room.id_orgao_julgador,
       h.dt_inicio,
       replace(kind.descricao, ' por videoconferência', ''),
       CASE WHEN contains(kind.descricao, ' por videoconferência') THEN 'Videoconferência'
            WHEN kind.codigo IS NOT NULL THEN 'Presencial' END,
       class.descricao, judge.ds_nome, 'Programada', phase.descricao,
       (SELECT max(dt_atualizacao)::DATE FROM tb_processo_evento m
           WHERE m.id_processo = h.id_processo_trf),
       $as_of::VARCHAR
FROM tb_processo_audiencia h
LEFT JOIN tb_processo c ON c.id_processo = h.id_processo_trf
LEFT JOIN tb_sala_fisica room USING (id_sala_fisica)
LEFT JOIN tb_usuario_login judge ON judge.id_usuario = h.id_pessoa_realizador
LEFT JOIN tb_catalogo kind ON kind.catalogo = 'tipo_audiencia' AND kind.codigo = h.id_tipo_audiencia
LEFT JOIN tb_catalogo class
  ON class.catalogo = 'classe_judicial' AND class.codigo = c.id_classe_judicial
LEFT JOIN tb_catalogo phase
  ON phase.catalogo = 'agrupamento_fase' AND phase.codigo = c.id_agrupamento_fase
      AND phase.in_ativo = 'S'
WHERE h.cd_status_audiencia = 'M'
