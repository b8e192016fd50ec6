SELECT h.id_processo_audiencia,
       count(s.id_processo_audiencia) OVER (PARTITION BY h.id_processo_audiencia)
           AS qtd_subsequentes,
       s.id_processo_audiencia AS id_audiencia_proxima,
       s.id_tipo_audiencia AS id_tipo_audiencia_proxima,
       s.dt_marcacao AS dt_marcacao_proxima
FROM tb_processo_audiencia h
LEFT JOIN tb_processo_audiencia s
  ON s.id_processo_trf = h.id_processo_trf AND s.dt_marcacao > h.dt_inicio
QUALIFY 1 = row_number() OVER (
    PARTITION BY h.id_processo_audiencia ORDER BY s.dt_marcacao, s.id_processo_audiencia)
