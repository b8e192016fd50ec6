SELECT h.id_processo_audiencia, m.dt_atualizacao AS dt_desfecho, m.id_evento, m.tp_desfecho
FROM tb_processo_audiencia h
LEFT JOIN (FROM {{movement_kinds}} WHERE tp_desfecho IS NOT NULL) m
  ON m.id_processo = h.id_processo_trf AND m.dt_atualizacao > h.dt_inicio
WHERE h.cd_status_audiencia = 'F'
QUALIFY 1 = row_number() OVER (
    PARTITION BY h.id_processo_audiencia ORDER BY m.dt_atualizacao, m.id_evento)
