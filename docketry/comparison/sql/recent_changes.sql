SELECT id_processo_audiencia,
       row_number() OVER (ORDER BY dt_audiencia DESC, id_processo_audiencia)::INT AS rn,
       id_tipo_audiencia, dt_audiencia, class_v1, class_v2, regra_aplicada
FROM {{changed_labels}} QUALIFY rn <= 100
