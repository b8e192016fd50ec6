SELECT h.id_processo_audiencia, h.id_processo_trf, h.dt_marcacao,
       count(e.id_processo_audiencia) + 1 AS ordem, max(e.dt_marcacao) AS dt_marcacao_anterior
FROM tb_processo_audiencia h
LEFT JOIN tb_processo_audiencia e
  ON e.id_processo_trf = h.id_processo_trf AND e.dt_marcacao < h.dt_marcacao
WHERE h.id_processo_trf IS NOT NULL AND h.dt_marcacao IS NOT NULL
GROUP BY ALL
