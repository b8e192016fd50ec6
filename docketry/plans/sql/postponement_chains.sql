WITH RECURSIVE typed AS (
    FROM tb_processo_audiencia JOIN {{evaluated_types}} USING (id_tipo_audiencia)
), links AS MATERIALIZED (
    SELECT h.id_processo_audiencia, h.id_processo_trf, h.dt_inicio,
           s.id_processo_audiencia AS target, s.dt_inicio AS target_start
    FROM typed h
    JOIN {{next_hearing}} n USING (id_processo_audiencia)
    JOIN typed s ON s.id_processo_audiencia = n.id_audiencia_proxima
    WHERE h.cd_status_audiencia = 'F' AND s.categoria = h.categoria AND s.dt_inicio > h.dt_inicio
), walk AS (
    SELECT *, 1 AS hops FROM links
    UNION ALL
    SELECT w.id_processo_audiencia, w.id_processo_trf, w.dt_inicio, l.target, l.target_start,
           hops + 1
    FROM walk w JOIN links l ON l.id_processo_audiencia = w.target
)
SELECT id_processo_audiencia, id_processo_trf, arg_max(target, hops) AS id_audiencia_final,
       max(hops) AS qtd_redesignacoes, max(target_start::DATE - dt_inicio::DATE)::INT AS dias_atraso
FROM walk GROUP BY ALL
