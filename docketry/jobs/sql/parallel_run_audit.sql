WITH audits(n, dt_auditoria) AS (
    VALUES (1, DATE '2024-10-04'), (2, DATE '2025-02-14'), (3, $as_of)
), legacy AS (
    SELECT n, id_processo_audiencia, status AS v1
    FROM (FROM {{published_legacy}} SEMI JOIN {{evaluated_types}} USING (id_tipo_audiencia))
    JOIN audits ON as_of <= dt_auditoria
), facts AS (
    SELECT n, id_processo_audiencia, classificacao AS v2
    FROM {{loaded_facts}} JOIN audits ON nro_execucao <= n
), counts AS (
    SELECT dt_auditoria, count(v1) AS qtd_v1, count(v2) AS qtd_v2,
           count(v1) FILTER (v2 IS NULL) AS qtd_so_v1, count(v2) FILTER (v1 IS NULL) AS qtd_so_v2,
           count(*) FILTER (v1 != v2) AS qtd_divergentes,
           count(*) FILTER (v1 = 'Efetiva') AS e1, count(*) FILTER (v2 = 'Efetiva') AS e2,
           abs(e1 * qtd_v2 - e2 * qtd_v1) AS gap, qtd_v1 * qtd_v2 AS base
    FROM audits LEFT JOIN (FROM legacy FULL JOIN facts USING (n, id_processo_audiencia)) USING (n)
    GROUP BY dt_auditoria
)
SELECT * EXCLUDE (e1, e2, gap, base),
       (20000 * e1 + qtd_v1) // nullif(2 * qtd_v1, 0) / 100 AS pct_v1,
       (20000 * e2 + qtd_v2) // nullif(2 * qtd_v2, 0) / 100 AS pct_v2,
       (20000 * abs(qtd_v1 - qtd_v2) + qtd_v1) // nullif(2 * qtd_v1, 0) / 100 AS delta_qtd,
       (20000 * gap + base) // nullif(2 * base, 0) / 100 AS delta_pct,
       if(delta_qtd > 0.5, format('CRÍTICO: Perda de dados v1->v2 ({:.2f}%)', delta_qtd),
          if(delta_pct > 2, format('ALERTA: Regressão de % Efetiva ({:.2f}%)', delta_pct),
             'OK: Validação passou')) AS status_alerta
FROM counts
