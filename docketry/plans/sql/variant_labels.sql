-- Each hearing's rule and label under the rule in force ('vigente') and under every variant.
WITH varied AS (
    SELECT * REPLACE (
        if(variante = 'sem_canceladas', next_kept, id_tipo_audiencia_proxima)
            AS id_tipo_audiencia_proxima,
        if(variante = 'sem_canceladas', closing_kept, enc) AS enc,
        if(variante = 'so_merito', sa_on_merits, sa) AS sa,
        if(variante = 'so_merito', ruled_on_merits, ruled)
            OR if(variante = 'sem_canceladas', judgment_kept, fl_julgamento_designado) AS mj,
        md OR (variante = 'pericia_marcada' AND any_exam) AS md)
    FROM (SELECT *, EXISTS (FROM tb_processo_pericia e
                            WHERE e.id_processo_trf = w.id_processo
                              AND e.dt_marcacao BETWEEN dt_inicio_janela AND dt_fim_janela)
                                  AS any_exam
          FROM {{window_contents}} w),
         (VALUES ('vigente'), ('una_direta'), ('pericia_marcada'), ('sem_canceladas'),
                 ('so_merito'), ('inicial_restrita')) AS variants(variante)
), decided AS (
    SELECT v.*, id_tipo_audiencia_proxima IS NOT NULL AS has_next,
           coalesce(n.categoria = v.categoria, false) AS rebooked,
           v.categoria = 'UNA'
               AND coalesce(id_tipo_audiencia_proxima IN (6, 12, 24, 27, 10, 25), false) AS split,
           if(variante = 'inicial_restrita',
              n.categoria IN ('UNA', 'Instrução')
                  OR id_tipo_audiencia_proxima IN (10, 25, 4, 1, 20, 32, 33),
              has_next) AS moves_on,
           coalesce(if(inc, 'R0', NULL), if(rebooked, 'R1', NULL),
               CASE v.categoria
                   WHEN 'Instrução e Julgamento' THEN 'R1.5'
                   WHEN 'Inicial' THEN if(moves_on OR sa, 'R2', NULL)
                   WHEN 'UNA' THEN CASE
                       WHEN split THEN if(md, if(enc, 'R3a', 'R3c'), if(mj, 'R3b', 'R3c'))
                       WHEN has_next THEN 'R3d'
                       WHEN variante = 'una_direta' AND mj AND NOT md THEN 'R3e' END
                   ELSE CASE
                       WHEN md AND (enc OR mj) THEN if(enc, 'R4', 'R4a')
                       WHEN enc OR mj THEN if(mj, 'R4b', 'R4c')
                       WHEN has_next THEN 'R4d' END
               END, 'R9') AS regra_aplicada
    FROM varied v LEFT JOIN {{evaluated_types}} n
      ON n.id_tipo_audiencia = v.id_tipo_audiencia_proxima
)
SELECT *, if(regra_aplicada IN ('R1', 'R3c', 'R4c', 'R9'), 'Adiada', 'Efetiva') AS status
FROM decided
