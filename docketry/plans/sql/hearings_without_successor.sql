SELECT id_processo_audiencia, nr_processo, dt_audiencia, 'SEM subsequente' AS status_sequencia
FROM {{held_hearings}} JOIN {{next_hearing}} USING (id_processo_audiencia)
WHERE id_tipo_audiencia IN (3, 16, 22, 29) AND dt_fim::DATE <= $as_of - 4 AND qtd_subsequentes = 0
