-- Each hearing with a closed window, with everything that happened inside it and after it.
WITH w AS MATERIALIZED (
    FROM {{hearing_windows}} WHERE janela_fechada
), acts AS (
    SELECT id_processo_trf, dt_criacao_expediente AS done, kind FROM {{diligence_documents}}
    UNION ALL
    SELECT id_processo_trf, dt_marcacao, 'exam' FROM {{active_exams}}
), diligences AS (
    SELECT w.id_processo_audiencia,
           count(*) FILTER (kind = 'Ofício') AS qtd_oficio,
           count(*) FILTER (kind = 'Carta Precatória') AS qtd_carta,
           count(*) FILTER (kind = 'Mandado') AS qtd_mandado,
           count(*) FILTER (kind = 'exam') AS qtd_pericia
    FROM w LEFT JOIN acts a
      ON a.id_processo_trf = w.id_processo AND a.done BETWEEN dt_inicio_janela AND dt_fim_janela
    GROUP BY ALL
), docket AS (
    SELECT w.id_processo_audiencia, m.*, m.dt_atualizacao > w.dt_audiencia AS later,
           m.dt_atualizacao BETWEEN dt_inicio_janela AND dt_fim_janela AS inside
    FROM w LEFT JOIN (FROM {{movement_kinds}} WHERE incompetence OR tp_desfecho IS NOT NULL) m
      ON m.id_processo = w.id_processo
), outcomes AS (
    SELECT id_processo_audiencia,
           count(*) FILTER (inside AND tp_desfecho = 'conclusao') > 0 AS fl_conclusao_sentenca,
           count(*) FILTER (inside AND tp_desfecho = 'acordo') > 0 AS fl_homologacao_acordo,
           count(*) FILTER (inside AND tp_desfecho IN ('merito', 'terminativa')) > 0 AS fl_sentenca,
           count(*) FILTER (inside AND tp_desfecho = 'terminativa') > 0 AS fl_sentenca_terminativa,
           count(*) FILTER (inside AND incompetence) > 0 AS fl_incompetencia,
           count(*) FILTER (inside AND id_evento = 473) > 0 AS claimant_absent,
           count(*) FILTER (inside AND tp_desfecho IS NOT NULL) > 0 AS ruled,
           count(*) FILTER (inside AND tp_desfecho != 'terminativa') > 0 AS ruled_on_merits,
           count(*) FILTER (later AND tp_desfecho IS NOT NULL) > 0 AS sa,
           count(*) FILTER (later AND tp_desfecho != 'terminativa') > 0 AS sa_on_merits
    FROM docket GROUP BY ALL
), successors AS (
    SELECT w.id_processo_audiencia, s.id_processo_audiencia AS id, s.id_tipo_audiencia AS kind,
           s.dt_marcacao, s.cd_status_audiencia IS DISTINCT FROM 'C' AS kept,
           s.dt_marcacao <= dt_limite_janela::TIMESTAMP AND kind IN (10, 25) AS closing,
           s.dt_marcacao <= dt_limite_janela::TIMESTAMP AND kind IN (4, 1, 20, 32, 33) AS judgment
    FROM w LEFT JOIN tb_processo_audiencia s
      ON s.id_processo_trf = w.id_processo AND s.dt_marcacao > w.dt_audiencia
), bookings AS (
    SELECT id_processo_audiencia, count(id) AS qtd_subsequentes,
           first(kind ORDER BY dt_marcacao, id) AS id_tipo_audiencia_proxima,
           min(dt_marcacao) AS dt_marcacao_proxima,
           count(*) FILTER (closing) > 0 AS fl_encerramento_instrucao,
           count(*) FILTER (judgment) > 0 AS fl_julgamento_designado,
           first(kind ORDER BY dt_marcacao, id) FILTER (kept) AS next_kept,
           count(*) FILTER (closing AND kept) > 0 AS closing_kept,
           count(*) FILTER (judgment AND kept) > 0 AS judgment_kept
    FROM successors GROUP BY ALL
)
SELECT *, fl_incompetencia AS inc, qtd_pericia > 0 AS pe,
       qtd_oficio + qtd_carta + qtd_mandado + qtd_pericia > 0 AS md,
       fl_encerramento_instrucao AS enc, ruled OR fl_julgamento_designado AS mj
FROM w
JOIN diligences USING (id_processo_audiencia)
JOIN outcomes USING (id_processo_audiencia)
JOIN bookings USING (id_processo_audiencia)
