-- The matches once all hearings and dispatches have arrived.
SELECT id_processo_audiencia, id_processo_expediente, dt_criacao_expediente
FROM {{hearing_windows}} JOIN {{diligence_documents}} ON id_processo_trf = id_processo
WHERE janela_fechada AND dt_criacao_expediente BETWEEN dt_inicio_janela AND dt_fim_janela
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_processo_audiencia ORDER BY dt_criacao_expediente, id_processo_expediente)
