SELECT id_execucao, fonte, dt_execucao, watermark_entrada_dt_audiencia,
       watermark_saida_dt_audiencia,
       qtd_audiencias_processadas,
       (watermark_saida_dt_audiencia::DATE - watermark_entrada_dt_audiencia::DATE)::INT
           AS dias_processados,
       coalesce(dias_processados > 45, false) AS fl_possivel_perda
FROM trilha_execucao
QUALIFY row_number() OVER (PARTITION BY fonte ORDER BY dt_execucao DESC, id_execucao DESC) <= 20
