SELECT id_processo_audiencia, grupo, nr_processo, dt_audiencia, qtd_subsequentes,
       id_tipo_audiencia_proxima, dt_marcacao_proxima, md::BIGINT AS qtd_diligencias, regra_aplicada
FROM {{changed_labels}}
JOIN (VALUES ('regressao', 'Inicial', 'Adiada'), ('melhoria', 'UNA', 'Efetiva'))
    AS groups(grupo, categoria, class_v2) USING (categoria, class_v2)
