-- Here and elsewhere, (20000 a + b) // 2b / 100 is the percentage a of b, rounded half up exactly.
SELECT tipo_delta, qtd, (20000 * qtd + total) // nullif(2 * total, 0) / 100 AS pct
FROM (SELECT tipo_delta, count(*) AS qtd, sum(count(*)) OVER () AS total
      FROM {{version_diff}} GROUP BY tipo_delta)
