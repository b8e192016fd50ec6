WITH counts AS (
    SELECT escopo, count(tipo_delta) AS n, count(class_v1) AS qtd_v1, count(class_v2) AS qtd_v2,
           count(*) FILTER (tipo_delta = 'Igual') AS same,
           count(*) FILTER (tipo_delta = 'Mudou') AS changed,
           count(*) FILTER (class_v2 = 'Efetiva') * qtd_v1
               - count(*) FILTER (class_v1 = 'Efetiva') * qtd_v2 AS gap,
           qtd_v1 * qtd_v2 AS base
    FROM (VALUES ('todos'), ('avaliados')) AS scopes(escopo)
    LEFT JOIN (FROM {{version_diff}} LEFT JOIN {{evaluated_types}} USING (id_tipo_audiencia))
      ON escopo = 'todos' OR categoria IS NOT NULL
    GROUP BY escopo
)
SELECT escopo, qtd_v1, qtd_v2,
       (20000 * qtd_v2 + qtd_v1) // nullif(2 * qtd_v1, 0) / 100 AS pct_volume,
       (20000 * same + n) // nullif(2 * n, 0) / 100 AS pct_igual,
       (20000 * changed + n) // nullif(2 * n, 0) / 100 AS pct_mudou,
       sign(gap) * ((20000 * abs(gap) + base) // nullif(2 * base, 0)) / 100 AS delta_pct_efetiva,
       coalesce(pct_volume BETWEEN 98 AND 102, false) AS ok_volume,
       coalesce(pct_igual > 90, false) AS ok_igual, coalesce(pct_mudou < 10, false) AS ok_mudou,
       coalesce(delta_pct_efetiva BETWEEN -5 AND 5, false) AS ok_taxa,
       if(ok_volume AND ok_igual AND ok_mudou AND ok_taxa, 'GO', 'NO-GO') AS decisao
FROM counts
