SELECT id_evento, count(*) FILTER (v1 AND v2) AS qtd_ambos, count(*) FILTER (v1 > v2) AS qtd_so_v1,
       count(*) FILTER (v1 < v2) AS qtd_so_v2, count(*) FILTER (NOT v1 AND NOT v2) AS qtd_nenhum
FROM (SELECT id_evento, legacy_outcome AS v1, incompetence OR tp_desfecho IS NOT NULL AS v2
      FROM {{movement_kinds}})
GROUP BY id_evento HAVING bool_or(v1 OR v2)
