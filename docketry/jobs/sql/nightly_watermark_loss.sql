-- Plays the loads through night by night.
WITH RECURSIVE nights AS MATERIALIZED (
    SELECT greatest(dt_limite_janela + 1, dt_fim::DATE + 4) AS dt_carga,
           list(dt_audiencia::DATE) AS days, row_number() OVER (ORDER BY dt_carga) AS n
    FROM {{hearing_windows}} WHERE janela_fechada GROUP BY 1
), loads AS (
    SELECT 0::BIGINT AS n, NULL::DATE AS dt_carga, 0::BIGINT AS qtd_carregadas,
           0::BIGINT AS qtd_perdidas,
           NULL::DATE AS watermark_entrada, DATE '2000-01-01' AS watermark_saida
    UNION ALL
    SELECT night.n, night.dt_carga,
           len([d FOR d IN days IF d > l.watermark_saida]),
           len([d FOR d IN days IF d <= l.watermark_saida]),
           l.watermark_saida,
           coalesce(list_max([d FOR d IN days IF d > l.watermark_saida]), l.watermark_saida)
    FROM loads l JOIN nights night ON night.n = l.n + 1
)
SELECT * EXCLUDE (n) FROM loads WHERE n > 0
