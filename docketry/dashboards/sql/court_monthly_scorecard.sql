WITH months AS MATERIALIZED (
    SELECT id_orgao_julgador, date_trunc('month', dt_audiencia)::DATE AS mes, count(*) AS qtd,
           count(*) FILTER (status = 'Efetiva') AS qtd_efetiva,
           count(*) FILTER (regra_aplicada = 'R9') AS qtd_omissao,
           count(*) FILTER (modalidade = 'Videoconferência') AS qtd_video
    FROM {{current_labels}} GROUP BY ALL
), paired AS (
    SELECT m.*, m.qtd_efetiva * p.qtd - p.qtd_efetiva * m.qtd AS gap, m.qtd * p.qtd AS base
    FROM months m LEFT JOIN months p
      ON p.id_orgao_julgador = m.id_orgao_julgador AND p.mes + INTERVAL 1 MONTH = m.mes
)
SELECT * EXCLUDE (gap, base),
       (20000 * qtd_efetiva + qtd) // nullif(2 * qtd, 0) / 100 AS pct_efetiva,
       sign(gap) * ((20000 * abs(gap) + base) // nullif(2 * base, 0)) / 100 AS delta_pct
FROM paired
