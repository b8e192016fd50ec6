SELECT class_v1, class_v2, count(*) AS qtd,
       bool_and(tipo_delta = 'Mudou') AND qtd > 100 AS fl_significativa
FROM {{version_diff}} WHERE tipo_delta != 'Igual' GROUP BY class_v1, class_v2
