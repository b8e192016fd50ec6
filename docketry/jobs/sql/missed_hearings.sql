WITH loaded AS MATERIALIZED (
    FROM {{loaded_facts}}
)
SELECT id_processo_audiencia, id_orgao_julgador, dt_audiencia, dt_limite_janela,
       (SELECT make_timestamp(min(epoch_us(data_calculo)))::DATE FROM loaded
        WHERE held_on >= w.dt_audiencia::DATE) AS dt_perda
FROM {{hearing_windows}} w ANTI JOIN loaded USING (id_processo_audiencia)
WHERE janela_fechada
