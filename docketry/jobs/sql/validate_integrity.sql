WITH legacy AS (
    SELECT escopo, count(status) AS qtd_v1, count(*) FILTER (status = 'Efetiva') AS e1
    FROM (VALUES ('todos'), ('avaliados')) AS scopes(escopo)
    LEFT JOIN (FROM {{legacy_labels}} LEFT JOIN {{evaluated_types}} USING (id_tipo_audiencia))
      ON escopo = 'todos' OR categoria IS NOT NULL
    GROUP BY escopo
), counts AS (
    SELECT *, abs(qtd_v1 - qtd_v2) AS missing, abs(e1 * qtd_v2 - e2 * qtd_v1) AS gap,
           qtd_v1 * qtd_v2 AS base
    FROM legacy,
         (SELECT count(*) AS qtd_v2, count(*) FILTER (status = 'Efetiva') AS e2
             FROM {{current_labels}})
)
SELECT escopo, qtd_v1, qtd_v2,
       (20000 * e1 + qtd_v1) // nullif(2 * qtd_v1, 0) / 100 AS pct_v1,
       (20000 * e2 + qtd_v2) // nullif(2 * qtd_v2, 0) / 100 AS pct_v2,
       (20000 * missing + qtd_v1) // nullif(2 * qtd_v1, 0) / 100 AS delta_qtd,
       (20000 * gap + base) // nullif(2 * base, 0) / 100 AS delta_pct,
       if(delta_qtd > 0.5, format('CRÍTICO: Perda de dados v1->v2 ({:.2f}%)', delta_qtd),
          if(delta_pct > 2, format('ALERTA: Regressão de % Efetiva ({:.2f}%)', delta_pct),
             'OK: Validação passou')) AS status_alerta
FROM counts
