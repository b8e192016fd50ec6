-- Each hearing's legacy label, and the first outcome movement in its five-day window.
WITH due AS (
    SELECT *, dt_audiencia::DATE::TIMESTAMP AS opens, opens + INTERVAL 5 DAY AS closes
    FROM {{held_hearings}} WHERE id_tipo_audiencia != 4 AND dt_fim::DATE <= $as_of - 6
), acts AS (
    SELECT id_processo, dt_atualizacao AS done, true AS movement FROM {{movement_kinds}}
    WHERE legacy_outcome
    UNION ALL
    SELECT id_processo_trf, dt_marcacao, false FROM tb_processo_audiencia
    WHERE id_tipo_audiencia = 4
)
SELECT due.*, $as_of AS as_of, if(count(done) > 0, 'Efetiva', 'Adiada') AS status,
       min(done) FILTER (movement) AS dt_primeiro_desfecho
FROM due LEFT JOIN acts ON acts.id_processo = due.id_processo AND done BETWEEN opens AND closes
GROUP BY ALL
