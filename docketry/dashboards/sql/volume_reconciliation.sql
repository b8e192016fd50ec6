WITH stored AS (
    SELECT id_orgao_julgador, opens::DATE AS held_on, 1 AS version
    FROM {{published_legacy}} SEMI JOIN {{evaluated_types}} USING (id_tipo_audiencia)
    UNION ALL SELECT id_orgao_julgador, held_on, 2 FROM {{loaded_facts}}
)
SELECT id_orgao_julgador, date_trunc('month', held_on)::DATE AS mes,
       count(*) FILTER (version = 1) AS qtd_v1, count(*) FILTER (version = 2) AS qtd_v2,
       (20000 * abs(qtd_v1 - qtd_v2) + qtd_v1) // nullif(2 * qtd_v1, 0) / 100 AS pct_delta,
       CASE WHEN pct_delta > 1 THEN 'VERMELHO' WHEN pct_delta > 0.5 THEN 'AMARELO'
            WHEN pct_delta >= 0 THEN 'VERDE' END AS nivel
FROM stored GROUP BY 1, 2
