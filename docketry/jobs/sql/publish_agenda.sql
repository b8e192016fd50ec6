WITH docket AS (
    FROM tb_processo_evento UNION ALL FROM tb_processo_evento_novos
), later AS (
    WITH tb_processo_audiencia AS (FROM tb_processo_audiencia_posterior),
         tb_processo_evento AS (FROM docket)
    FROM {{scheduled_agenda 2025-04-14}}
), labelled AS MATERIALIZED (
    FROM {{classify_hearings_v1}}
)
FROM labelled
UNION ALL
FROM later ANTI JOIN labelled USING (id_processo_audiencia)
WHERE status = 'Programada' OR dt_audiencia::DATE > ALL (SELECT dt_audiencia::DATE FROM labelled)
